"""Sketch-based traffic metrics for large tables that avoid shuffling raw rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    struct,
    unix_date,
    xxhash64,
)

from duewatch.analytics.milestones import filter_dated_messages
from duewatch.functions.logic import all_not_null
from duewatch.functions.times import calendar_day

# HyperLogLog with 2^14 registers, for a standard error of 0.8%.
_SKETCH_BITS = 14


def estimate_distinct_invoices(
    messages: DataFrame, trailing_days: int = 30
) -> DataFrame:
    """Estimate distinct invoice counts per feed for each day and its trailing window.

    Builds one sketch per day and merges the daily sketches for the trailing estimate.
    """
    daily_sketches = (
        filter_dated_messages(messages)
        .groupBy("feed", calendar_day("file_ts").alias("file_date"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(xxhash64("inv_id"), _SKETCH_BITS).alias("sketch"),
        )
    )
    day_window = Window.partitionBy("feed").orderBy(unix_date("file_date"))
    trailing_sketch = hll_union_agg("sketch").over(
        day_window.rangeBetween(1 - trailing_days, 0)
    )
    return daily_sketches.withColumns(
        {
            "day_invoices": hll_sketch_estimate("sketch"),
            "trailing_invoices": hll_sketch_estimate(trailing_sketch),
        }
    ).drop("sketch")


def find_heavy_hitter_invoices(df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return row counts for invoices with at least `min_share` of the non-null `inv_id` rows.

    A frequent-items sketch finds candidates with no false negatives. A second scan counts only
    those candidates, so the result is exact.
    """
    ids = df.select("inv_id").where(all_not_null("inv_id"))
    frequent_items = ids.freqItems(["inv_id"], min_share / 2)
    candidates = frequent_items.select(explode("inv_id_freqItems").alias("candidate"))
    # The sketch holds at most 2 / min_share ids, which bounds the broadcast and collect_list sizes.
    counts = (
        ids.join(broadcast(candidates), col("inv_id") == col("candidate"), "left")
        .groupBy(col("candidate").alias("inv_id"))
        .agg(count("*").alias("estimated_rows"))
    )
    summary = counts.agg(
        collect_list(struct(*counts.columns)).alias("counts"),
        F.sum("estimated_rows").alias("total_rows"),
    )
    return summary.select(inline("counts"), "total_rows").where(
        all_not_null("inv_id")
        & (col("estimated_rows") / col("total_rows") >= min_share)
    )
