"""Collect row counts and key skew statistics to size shuffles."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit

from duewatch.storage.scratch import materialize

# Keys with more rows than this are considered skewed and worth spreading across tasks.
CROWDED_ROWS = 5000
_MOST_CROWDED_KEYS = 1000
# At a few hundred bytes per row, this is roughly 50 MB in a sort or a hash table.
ROWS_PER_TASK = 200_000


class KeySkewStats(NamedTuple):
    """Total row count, skewed keys, and the approximate combined row count of those keys."""

    rows: int
    crowded: list
    crowded_rows: int

    @property
    def crowd_fits_a_task(self) -> bool:
        """Whether the rows of all skewed keys fit in a single task."""
        return self.crowded_rows <= ROWS_PER_TASK


def census(df: DataFrame, key: str) -> KeySkewStats:
    """Count rows and detect skewed keys in one pass, without shuffling the rows.

    Detection is approximate and may miss keys with under 0.1% of all rows, so use `crowded` only
    to choose an execution strategy.
    """
    return _build_skew_stats(*df.agg(*_skew_metrics(key)).first())


def materialize_with_skew_stats(
    df: DataFrame, key: str, label: str
) -> tuple[DataFrame, KeySkewStats]:
    """Materialize the DataFrame and collect key skew statistics during the write."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, *_skew_metrics(key)), label)
    return materialized_df, _build_skew_stats(**observation.get)


def materialize_with_count(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize the DataFrame and count its rows during the write."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, F.count("*").alias("count")), label
    )
    return materialized_df, observation.get["count"]


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], row_count: int, *, to_join: bool = False
) -> DataFrame:
    """Repartition by key into enough partitions for `row_count` rows. Assumes no key skew.

    By default, Spark coalesces partitions by compressed size, down to about one per core. Highly
    compressible rows then take many times that size in task memory.

    With `to_join`, use at least the session's shuffle partition count to avoid a second shuffle.
    """
    spark = df.sparkSession
    required_partitions = row_count // ROWS_PER_TASK + 1
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if required_partitions <= min(
        shuffle_partitions, spark.sparkContext.defaultParallelism
    ):
        return df.repartition(*keys)
    return df.repartition(
        (
            max(required_partitions, shuffle_partitions)
            if to_join
            else required_partitions
        ),
        *keys,
    )


def _skew_metrics(key: str) -> tuple[Column, Column]:
    top_keys = call_function("approx_top_k", col(key), lit(_MOST_CROWDED_KEYS))
    return F.count("*").alias("count"), top_keys.alias("heaviest")


def _build_skew_stats(count: int, heaviest: Sequence[Row]) -> KeySkewStats:
    skewed_counts = {
        value: frequency for value, frequency in heaviest if frequency > CROWDED_ROWS
    }
    return KeySkewStats(count, list(skewed_counts), sum(skewed_counts.values()))
