"""Update, delete and insert operations expressed as DataFrame transformations."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, struct

from duewatch.functions.logic import is_true
from duewatch.operators.joins import LeftJoin, lookup

_CHANGE = "_change"


def update_from(
    df: DataFrame, updates: DataFrame, keys: Sequence[str], join: LeftJoin = lookup
) -> DataFrame:
    """Update rows whose key appears in `updates`, which must have one row per key.

    Each non-key column of `updates` overwrites the column of the same name, even with a null.
    Unmatched rows are left unchanged, so the row count is preserved.
    """
    update_cols = [name for name in updates.columns if name not in keys]
    joined = join(df, updates.select(*keys, struct(*update_cols).alias(_CHANGE)), keys)
    output_cols = [
        f"{_CHANGE}.{name}" if name in update_cols else name for name in df.columns
    ]
    return joined.withColumn(_CHANGE, coalesce(_CHANGE, struct(*update_cols))).select(
        *output_cols
    )


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Remove rows where the condition is true, keeping those where it is false or null."""
    return df.where(~is_true(condition))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_placeholder(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Add a placeholder row with the given values, and nulls elsewhere, if `df` is empty."""
    row_if_empty = df.limit(1).agg(count("*").alias("found")).where(col("found") == 0)
    placeholder = row_if_empty.select(
        *(lit(value).alias(name) for name, value in values.items())
    )
    return union_all([df, placeholder])
