"""Streaming monitors for feed volume, invoice stages and carrier reject rates."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_sub,
    explode,
    lit,
    sequence,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from duewatch.functions.codes import normalize_code, is_code
from duewatch.functions.logic import all_not_null
from duewatch.functions.money import safe_divide
from duewatch.functions.times import calendar_day
from duewatch.operators.edits import union_all
from duewatch.operators.joins import lookup
from duewatch.sources.catalog import Sources
from duewatch.sources.schemas import FEEDS
from duewatch.storage.tables import KeyedTable, SnapshotTable
from duewatch.streaming.job import StreamJob, batch_label, deduplicate_stream


class FeedVolume(StreamJob):
    """Counts rows per feed and day, along with those missing ids or file metadata.

    Late-arriving rows update the counts for their file date.
    """

    streamed = FEEDS

    def read(self) -> DataFrame:
        return self._table.read()

    @cached_property
    def _table(self) -> SnapshotTable:
        schema = """
            feed string, file_date date, row_count bigint, missing_id_rows bigint,
            missing_file_rows bigint, last_msg_id bigint
        """
        return SnapshotTable(self._spark, f"{self._target}/volume", schema)

    def _writers(self, sources: Sources) -> dict[str, DataStreamWriter]:
        daily_df = (
            sources.messages()
            .groupBy("feed", calendar_day("file_ts").alias("file_date"))
            .agg(
                count("*").alias("row_count"),
                count_if(~all_not_null("msg_id", "inv_id")).alias("missing_id_rows"),
                count_if(~all_not_null("file_name", "isa")).alias("missing_file_rows"),
                F.max("msg_id").alias("last_msg_id"),
            )
        )
        return {
            "volume": daily_df.writeStream.outputMode("complete").foreachBatch(
                self._store
            )
        }

    def _store(self, daily_df: DataFrame, batch_id: int) -> None:
        self._table.replace(daily_df, batch_label(batch_id))


class InvoiceStage(StreamJob):
    """Tracks each invoice's furthest stage, when it was reached, and the latest message time."""

    streamed = FEEDS
    STAGES = ("paid", "accepted", "other_answer", "rejected", "forwarded")

    def read(self) -> DataFrame:
        return self._table.read()

    @cached_property
    def _table(self) -> KeyedTable:
        schema = "inv_id string, stage string, stage_since timestamp_ntz, last_ts timestamp_ntz"
        return KeyedTable(self._spark, f"{self._target}/stages", schema, ["inv_id"])

    def _writers(self, sources: Sources) -> dict[str, DataStreamWriter]:
        ranks = {stage: rank for rank, stage in enumerate(self.STAGES)}
        stage_rank = (
            when(col("feed") == "close_confirmation", ranks["paid"])
            .when(col("feed") == "payment_request", ranks["forwarded"])
            .when(is_code("result_type", "Accept"), ranks["accepted"])
            .when(is_code("result_type", "Reject"), ranks["rejected"])
            .otherwise(ranks["other_answer"])
        )
        stage_starts = [
            F.min(when(col("rank") == r, col("file_ts"))) for r in ranks.values()
        ]
        stages_df = (
            sources.messages()
            .where(all_not_null("inv_id"))
            .withColumn("rank", stage_rank)
            .groupBy("inv_id")
            .agg(
                lit(list(self.STAGES))[F.min("rank")].alias("stage"),
                array(*stage_starts)[F.min("rank")].alias("stage_since"),
                F.max("file_ts").alias("last_ts"),
            )
        )
        return {
            "stages": stages_df.writeStream.outputMode("update").foreachBatch(
                self._store
            )
        }

    def _store(self, updates_df: DataFrame, batch_id: int) -> None:
        self._table.upsert(updates_df, batch_label(batch_id))


class CarrierRejectRate(StreamJob):
    """Counts each carrier's distinct responses and rejections over sliding seven-day windows."""

    streamed = ("post_confirmation",)
    PERIOD_DAYS = 7

    def read(self) -> DataFrame:
        return self._table.read()

    @cached_property
    def _table(self) -> SnapshotTable:
        schema = """
            vendor string, period_start date, answer_count bigint, reject_count bigint,
            reject_rate double
        """
        return SnapshotTable(self._spark, f"{self._target}/rates", schema)

    def _writers(self, sources: Sources) -> dict[str, DataStreamWriter]:
        new_responses_df = deduplicate_stream(
            sources["post_confirmation"]
            .where(all_not_null("inv_id", "msg_id", "file_ts"))
            .select(
                "inv_id",
                "msg_id",
                "file_ts",
                normalize_code("result_type").alias("result"),
            )
        )
        carriers_df = (
            sources["invoice"].where(all_not_null("vendor")).select("inv_id", "vendor")
        )

        def merge_batch(batch_df: DataFrame, label: str) -> None:
            # Counts are additive, so skip batches replayed after a restart to avoid overcounting.
            if label not in self._table.labels():
                self._add(lookup(batch_df, carriers_df, ["inv_id"], "inner"), label)

        return {"rates": self._merging(new_responses_df, merge_batch)}

    def _add(self, responses_df: DataFrame, label: str) -> None:
        daily_df = responses_df.groupBy(
            "vendor", calendar_day("file_ts").alias("answered_on")
        ).agg(
            count("*").alias("answer_count"),
            count_if(is_code("result", "Reject")).alias("reject_count"),
        )
        window_starts = sequence(
            date_sub("answered_on", self.PERIOD_DAYS - 1), "answered_on"
        )
        rates_df = (
            union_all(
                [
                    self.read(),
                    daily_df.withColumn("period_start", explode(window_starts)),
                ]
            )
            .groupBy("vendor", "period_start")
            .agg(
                *(F.sum(name).alias(name) for name in ("answer_count", "reject_count"))
            )
            .withColumn(
                "reject_rate", safe_divide(col("reject_count"), col("answer_count"))
            )
        )
        self._table.replace(rates_df, label)
