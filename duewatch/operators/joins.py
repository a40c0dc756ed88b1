"""Skew-tolerant equi-joins that spread hot keys across tasks."""

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_set,
    equal_null,
    explode_outer,
    lit,
    pmod,
    xxhash64,
)

from duewatch.functions.logic import all_of, all_not_null

_SALT = "_salt"
_NUM_SALTS = 1024

LeftJoin = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: Literal["left", "inner", "left_semi", "left_anti"] = "left",
) -> DataFrame:
    """Join `rows` to a lookup `table` with few rows per key, using null-safe equality.

    Spark broadcasts the table if it is small enough, and otherwise splits skewed partitions of
    `rows`. Skew splitting requires the join to have its own shuffles, so it does not apply when the
    join shares partitioning with an upstream aggregate or downstream window, as when group totals
    are joined back to their rows. Null-safe keys hash differently from plain keys, which prevents
    that sharing and keeps this join splittable. Consecutive lookups on the same keys do share
    partitioning; where that matters, use a plain join for the first.
    """
    key_aliases = {key: f"_table_{key}" for key in keys}
    join_condition = all_of(
        equal_null(key, alias) for key, alias in key_aliases.items()
    )
    return rows.join(table.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def filter_by_keys(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key appears in `other`. Both sides may be heavily skewed.

    Uses an inner join to the distinct keys. With a semi join, the optimizer would drop the
    `distinct` as redundant and send all duplicates of a key to one task.
    """
    return lookup(rows, other.select(*keys).distinct(), keys, "inner")


def left_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a plain left join. Use when neither side has skewed keys."""
    return left.join(right, list(keys), "left")


def salted_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a left join, using salting to handle skewed keys on the right.

    Spark never splits the nullable side of an outer join, so the right rows are salted instead.
    Left rows are replicated only for the salts present for their key, so replicas never outnumber
    output rows and unmatched rows appear once. `right` is read twice.
    """
    salted_right = right.withColumn(
        _SALT, pmod(xxhash64(*right.columns), lit(_NUM_SALTS))
    )
    salts_per_key = (
        salted_right.where(all_not_null(*keys))
        .groupBy(*keys)
        .agg(collect_set(_SALT).alias(_SALT))
    )
    replicated_left = lookup(left, salts_per_key, keys).withColumn(
        _SALT, explode_outer(_SALT)
    )
    return replicated_left.join(salted_right, [*keys, _SALT], "left").drop(_SALT)
