"""Load the message feeds from delivered CSV extracts into typed tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from duewatch.session import run_concurrently
from duewatch.sources.schemas import FEEDS, SCHEMAS
from duewatch.storage.delimited import READ_OPTIONS
from duewatch.storage.tables import PartitionedTable


class FeedLoader:
    """Loads each feed into a table of valid rows and a quarantine table under `target`.

    Every input row is written unchanged to exactly one of the two. The quarantine reasons are
    'malformed' (the record does not match the feed's schema; its raw text is kept), 'no_msg_id' and
    'no_inv_id'; without those ids a row can never be matched.
    """

    def __init__(self, spark: SparkSession, target: str) -> None:
        self._spark = spark
        self._target = target

    def load(self, input_dir: str) -> None:
        """Incrementally load new files from `<input_dir>/<feed>/`.

        A streaming checkpoint tracks processed files, so reruns are idempotent, even after an
        interruption.
        """
        run_concurrently(
            self._spark, [partial(self._load_feed, input_dir, feed) for feed in FEEDS]
        )

    def loaded(self, feed: str) -> DataFrame:
        """Return the valid rows of a feed."""
        return self._loaded(feed).read()

    def quarantined(self, feed: str) -> DataFrame:
        """Return the quarantined rows with their `reason` and, if malformed, their `raw_record`."""
        return self._quarantine(feed).read()

    def _load_feed(self, input_dir: str, feed: str) -> None:
        stream_df = (
            self._spark.readStream.schema(
                _add_string_field(SCHEMAS[feed], "raw_record")
            )
            .options(
                **READ_OPTIONS,
                columnNameOfCorruptRecord="raw_record",
                enforceSchema="false",
            )
            .csv(f"{input_dir}/{feed}")
        )
        query = (
            stream_df.writeStream.foreachBatch(partial(self._store, feed))
            .option("checkpointLocation", f"{self._target}/checkpoints/{feed}")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def _store(self, feed: str, batch_df: DataFrame, batch_id: int) -> None:
        quarantine_reason = (
            when(col("raw_record").isNotNull(), "malformed")
            .when(col("msg_id").isNull(), "no_msg_id")
            .when(col("inv_id").isNull(), "no_inv_id")
        )
        flagged_df = batch_df.withColumn("reason", quarantine_reason).persist()
        try:
            is_valid = col("reason").isNull()
            self._loaded(feed).replace(flagged_df.where(is_valid), f"batch-{batch_id}")
            self._quarantine(feed).replace(
                flagged_df.where(~is_valid), f"batch-{batch_id}"
            )
        finally:
            flagged_df.unpersist()

    def _loaded(self, feed: str) -> PartitionedTable:
        return PartitionedTable(
            self._spark, f"{self._target}/loaded/{feed}", SCHEMAS[feed]
        )

    def _quarantine(self, feed: str) -> PartitionedTable:
        schema = _add_string_field(
            _add_string_field(SCHEMAS[feed], "reason"), "raw_record"
        )
        return PartitionedTable(
            self._spark, f"{self._target}/quarantine/{feed}", schema
        )


def _add_string_field(schema: StructType, name: str) -> StructType:
    return StructType(list(schema)).add(name, "string")
