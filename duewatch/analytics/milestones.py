"""First request and first payment timestamps for each invoice."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duewatch.functions.logic import all_not_null
from duewatch.sources.catalog import Sources


def filter_dated_messages(feed: DataFrame) -> DataFrame:
    """Keep messages with a non-null `inv_id` and `file_ts`."""
    return feed.where(all_not_null("inv_id", "file_ts"))


def get_first_seen_times(feed: DataFrame, output_col: str) -> DataFrame:
    """Return the earliest `file_ts` per `inv_id` as `output_col`."""
    return (
        filter_dated_messages(feed)
        .groupBy("inv_id")
        .agg(F.min("file_ts").alias(output_col))
    )


def build_milestones(sources: Sources) -> DataFrame:
    """Return forwarded invoices of any status with `sent_ts` and `paid_ts` (null if unpaid)."""
    return (
        sources["invoice"]
        .join(get_first_seen_times(sources["payment_request"], "sent_ts"), "inv_id")
        .join(
            get_first_seen_times(sources["close_confirmation"], "paid_ts"),
            "inv_id",
            "left",
        )
    )
