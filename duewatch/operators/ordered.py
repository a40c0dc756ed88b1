"""Running aggregates over ordered groups of any size.

A standard window processes each group in a single task. These operators range-partition by key and
sort order instead, splitting large groups into consecutive blocks. Each block is processed
independently, and only one value per block is carried over to the next.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    spark_partition_id,
    struct,
)

from duewatch.operators.joins import lookup
from duewatch.storage.scratch import materialize

_BLOCK = "_block"
_CARRY_IN = "_carried"


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    agg_type: Literal["sum", "max", "min"],
    value_col: Column | str,
) -> DataFrame:
    """Add `output_col`: the sum, max or min of `value_col` over preceding rows with the same key.

    Rows are sorted by `order_by`. A key's first row gets 0 for `sum` and null otherwise. The `max`
    of a struct that starts with the sort columns yields the previous row. `df` is eagerly
    materialized to scratch storage because block boundaries are sampled and must be identical in
    both passes.
    """
    aggregate, combine = {
        "sum": (
            F.sum,
            lambda left, right: coalesce(left, lit(0)) + coalesce(right, lit(0)),
        ),
        "max": (F.max, greatest),
        "min": (F.min, least),
    }[agg_type]
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        _BLOCK, spark_partition_id()
    )
    blocks = materialize(partitioned, "ordered")
    block_keys = [*keys, _BLOCK]

    # Only the first and last key of a block can span multiple blocks, so both broadcasts hold at
    # most two rows per shuffle partition.
    key = struct(*keys)
    boundary_keys = blocks.groupBy(_BLOCK).agg(
        array(F.min(key), F.max(key)).alias("ends")
    )
    boundary_rows = lookup(
        blocks,
        broadcast(boundary_keys.select(_BLOCK, inline("ends"))),
        block_keys,
        "left_semi",
    )
    carry_in = (
        boundary_rows.groupBy(*block_keys)
        .agg(aggregate(value_col).alias(_CARRY_IN))
        .withColumn(
            _CARRY_IN, aggregate(_CARRY_IN).over(_preceding_rows_window(keys, [_BLOCK]))
        )
    )
    # Partition by ID to get one block per task; hash partitioning would give some tasks several.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    local_aggregates = blocks.repartitionById(num_partitions, _BLOCK).withColumn(
        output_col,
        aggregate(value_col).over(_preceding_rows_window(block_keys, order_by)),
    )
    return (
        lookup(local_aggregates, broadcast(carry_in), block_keys)
        .withColumn(output_col, combine(col(output_col), col(_CARRY_IN)))
        .drop(_BLOCK, _CARRY_IN)
    )


def lower_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the `row_count` and exact lower `median` of a non-null column for each key."""
    value_counts = df.groupBy(*keys, value_col).agg(count("*").alias("_count"))
    cumulative_counts = with_running_aggregate(
        value_counts, keys, [value_col], "_below", "sum", "_count"
    )
    group_sizes = df.groupBy(*keys).agg(count("*").alias("row_count"))
    count_below = col("_below")
    row_count = col("row_count")
    return (
        lookup(cumulative_counts, group_sizes, keys, "inner")
        .where(
            (2 * count_below < row_count)
            & (2 * (count_below + col("_count")) >= row_count)
        )
        .select(*keys, "row_count", col(value_col).alias("median"))
    )


def _preceding_rows_window(
    keys: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
