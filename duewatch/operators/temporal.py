"""Temporal joins that avoid a per-key Cartesian product. Keys and timestamps must not be null."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, struct, when, xxhash64

from duewatch.functions.logic import is_true
from duewatch.functions.times import hours_interval, time_slot
from duewatch.operators.edits import union_all
from duewatch.operators.joins import lookup
from duewatch.operators.ordered import with_running_aggregate


def as_of_join(
    df: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    history_time_col: str,
) -> DataFrame:
    """Left join each row to the latest `history_df` row for its key at or before its timestamp.

    Timestamp ties resolve to the history row with the greatest values in the remaining columns.
    The two DataFrames must not share column names other than the join keys.
    """
    value_cols = [
        name for name in history_df.columns if name not in (*keys, history_time_col)
    ]
    entries_df = history_df.select(
        *keys,
        col(history_time_col).alias(time_col),
        struct(history_time_col, *value_cols).alias("_entry")
    )
    # The hash is only there so rows with the same key and timestamp can be split across blocks.
    sort_cols = [time_col, col("_entry").isNull(), xxhash64("_entry", *df.columns)]
    filled_df = with_running_aggregate(
        union_all([df, entries_df]), keys, sort_cols, "_last", "max", "_entry"
    )
    return filled_df.where(col("_entry").isNull()).select(*df.columns, "_last.*")


def flag_followed_within(
    df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    limit_hours: int,
) -> DataFrame:
    """Add a `followed` flag for rows whose key has an event 0 to `limit_hours` hours later.

    Timestamps are bucketed into intervals of that length, so each row's range spans the end of its
    own bucket and the start of the next. Only the last event in the current bucket and the first
    in the next are needed, which reduces the range join to an aggregation and a lookup.
    """
    join_keys = [*keys, "_slot"]
    bucket = time_slot(time_col, limit_hours)
    is_current_bucket = col("_ahead") == 0
    event_bounds_df = (
        events_df.select(
            *keys, time_col, explode(array(lit(0), lit(1))).alias("_ahead")
        )
        .groupBy(*keys, (bucket - col("_ahead")).alias("_slot"))
        .agg(
            F.max(when(is_current_bucket, col(time_col))).alias("_last_of_own"),
            F.min(when(~is_current_bucket, col(time_col))).alias("_first_of_next"),
        )
    )
    is_followed = (col("_last_of_own") >= col(time_col)) | (
        col("_first_of_next") <= col(time_col) + hours_interval(limit_hours)
    )
    return lookup(df.withColumn("_slot", bucket), event_bounds_df, join_keys).select(
        *df.columns, is_true(is_followed).alias("followed")
    )
