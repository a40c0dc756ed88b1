"""A persisted table of each invoice's latest request, response and payment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from duewatch.functions.logic import all_not_null
from duewatch.sources.schemas import FEEDS
from duewatch.storage.tables import KeyedTable

_STAGES = dict(zip(("request", "post", "close"), FEEDS))
_SCHEMA = """
    inv_id string, request_msg_id bigint, request_ts timestamp_ntz, post_msg_id bigint,
    post_ts timestamp_ntz, close_msg_id bigint, close_ts timestamp_ntz
"""


class InvoiceProgress:
    """The highest message ID and its latest file timestamp, per invoice and feed.

    Merging takes the maximum, so it is idempotent and independent of batch boundaries and order.
    """

    def __init__(self, spark: SparkSession, target: str) -> None:
        self._table = KeyedTable(spark, target, _SCHEMA, ["inv_id"])

    def merge(self, messages_df: DataFrame) -> None:
        """Upsert a batch with the `Sources.messages()` schema, writing only the affected invoices."""
        valid_df = messages_df.where(all_not_null("inv_id", "msg_id"))
        batch_cols, agg_exprs, output_cols = [], [], []
        for stage, feed in _STAGES.items():
            column_map = {"msg_id": f"{stage}_msg_id", "file_ts": f"{stage}_ts"}
            in_feed = col("feed") == feed
            batch_cols += [
                when(in_feed, col(old)).alias(new) for old, new in column_map.items()
            ]
            agg_exprs.append(F.max(struct(*column_map.values())).alias(stage))
            output_cols.append(f"{stage}.*")
        combined_df = self._table.read(keys_of=valid_df).unionByName(
            valid_df.select("inv_id", *batch_cols)
        )
        self._table.upsert(
            combined_df.groupBy("inv_id")
            .agg(*agg_exprs)
            .select("inv_id", *output_cols),
            "merge",
        )

    def read(self) -> DataFrame:
        """Return one row per invoice seen in any feed."""
        return self._table.read()
