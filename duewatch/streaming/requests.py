"""Streaming jobs that track the latest requests, unanswered requests and resend bursts."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, sequence
from pyspark.sql.streaming import DataStreamWriter

from duewatch.functions.logic import all_not_null
from duewatch.functions.times import hours_interval, start_of_day, time_slot
from duewatch.operators.temporal import flag_followed_within
from duewatch.reconciliation.messages import latest_requests
from duewatch.sources.catalog import Sources
from duewatch.sources.schemas import SCHEMAS
from duewatch.storage.folders import Folder
from duewatch.storage.tables import MergeOnReadTable, KeyedTable
from duewatch.streaming.job import StreamJob, deduplicate_stream

_REQUEST_COLUMNS = ("inv_id", "msg_id", "file_ts")


class LatestRequests(StreamJob):
    """Maintain the latest payment request for each invoice."""

    streamed = ("payment_request",)

    def read(self) -> DataFrame:
        return self._table.read()

    @cached_property
    def _table(self) -> MergeOnReadTable:
        schema = SCHEMAS["payment_request"]
        return MergeOnReadTable(
            self._spark, f"{self._target}/requests", schema, latest_requests
        )

    def _writers(self, sources: Sources) -> dict[str, DataStreamWriter]:
        return {"requests": self._merging(sources["payment_request"], self._table.add)}


class UnansweredRequests(StreamJob):
    """Maintain alerts for requests that were not answered by their deadline.

    The alerts table holds every request with no answer timestamped within its deadline. If such an
    answer arrives late, the alert is removed. Reads return alerts with a deadline before the run
    date.

    Answers are partitioned by period, and each batch reads only the partitions that could contain
    answers to its requests. Existing alerts only need to be checked against the batch's answers.
    """

    streamed = ("payment_request", "post_confirmation")
    PERIOD_HOURS = 168

    def read(self) -> DataFrame:
        return self._alerts.read().where(
            col("deadline") < start_of_day(self._config.run_date)
        )

    @cached_property
    def _answers(self) -> Folder:
        return Folder(self._spark, f"{self._target}/answers")

    @cached_property
    def _alerts(self) -> KeyedTable:
        schema = "inv_id string, msg_id bigint, file_ts timestamp_ntz, deadline timestamp_ntz"
        return KeyedTable(self._spark, f"{self._target}/alerts", schema, ["inv_id"])

    def _writers(self, sources: Sources) -> dict[str, DataStreamWriter]:
        messages = sources.messages(self.streamed).where(
            all_not_null("inv_id", "file_ts")
        )
        return {
            "alerts": self._merging(
                messages.select("feed", *_REQUEST_COLUMNS), self._merge
            )
        }

    def _merge(self, messages: DataFrame, label: str) -> None:
        answer_hours = self._config.answer_hours
        is_request = col("feed") == "payment_request"
        new_requests = messages.where(is_request & all_not_null("msg_id")).select(
            *_REQUEST_COLUMNS
        )
        new_answers = messages.where(~is_request).select("inv_id", "file_ts")
        answers = new_answers.unionByName(
            self._earlier_answers(new_requests, new_answers)
        )
        existing_alerts = self._alerts.read(keys_of=messages).select(*_REQUEST_COLUMNS)
        requests = existing_alerts.unionByName(new_requests).distinct()
        alerts = (
            flag_followed_within(requests, answers, ["inv_id"], "file_ts", answer_hours)
            .where(~col("followed"))
            .withColumn("deadline", col("file_ts") + hours_interval(answer_hours))
        )
        self._alerts.upsert(alerts, label, replacing=existing_alerts)
        # A retried batch appends its answers again, but the duplicates are harmless.
        period_answers = new_answers.withColumn(
            "period", time_slot("file_ts", self.PERIOD_HOURS)
        )
        period_answers.hint("rebalance", "period").write.parquet(
            self._answers.path, "append", "period"
        )

    def _earlier_answers(
        self, requests: DataFrame, template_df: DataFrame
    ) -> DataFrame:
        with_deadline = requests.withColumn(
            "deadline", col("file_ts") + hours_interval(self._config.answer_hours)
        )
        period_bounds = (
            time_slot(column, self.PERIOD_HOURS) for column in ("file_ts", "deadline")
        )
        # Safe to collect: the date range bounds the number of distinct periods.
        periods = (
            with_deadline.select(explode(sequence(*period_bounds))).distinct().collect()
        )
        partitions = {f"period={period}" for (period,) in periods}.intersection(
            self._answers.names()
        )
        paths = [
            f"{self._answers.path}/{partition}" for partition in sorted(partitions)
        ]
        return (
            self._spark.read.schema(template_df.schema).parquet(*paths)
            if paths
            else template_df.limit(0)
        )


class ResendBursts(StreamJob):
    """Detect bursts of at least three requests for an invoice, with gaps of at most a week.

    Requests are sessionized per invoice. Shorter sessions are also stored, since a late-arriving
    request can extend a session or merge two.
    """

    streamed = ("payment_request",)
    MAX_GAP_HOURS = 168
    MIN_REQUESTS = 3

    def read(self) -> DataFrame:
        return self._table.read().where(col("request_count") >= self.MIN_REQUESTS)

    @cached_property
    def _table(self) -> MergeOnReadTable:
        schema = """
            inv_id string, first_ts timestamp_ntz, last_ts timestamp_ntz, request_count bigint
        """
        return MergeOnReadTable(
            self._spark, f"{self._target}/bursts", schema, self._unite
        )

    def _writers(self, sources: Sources) -> dict[str, DataStreamWriter]:
        requests = (
            sources["payment_request"]
            .where(all_not_null(*_REQUEST_COLUMNS))
            .select(*_REQUEST_COLUMNS)
        )
        return {"bursts": self._merging(deduplicate_stream(requests), self._add)}

    def _add(self, new_requests: DataFrame, label: str) -> None:
        singleton_sessions = new_requests.select("inv_id", "file_ts", "file_ts", lit(1))
        self._table.add(singleton_sessions.toDF(*self._table.schema.names), label)

    def _unite(self, sessions: DataFrame) -> DataFrame:
        def merge_sessions(df: DataFrame, key: Column) -> DataFrame:
            return (
                df.withColumn("key", key)
                .groupBy("inv_id", "key")
                .agg(
                    F.min("first_ts").alias("first_ts"),
                    F.max("last_ts").alias("last_ts"),
                    F.sum("request_count").alias("request_count"),
                )
                .drop("key")
            )

        # Sessions that start in the same MAX_GAP_HOURS bucket always merge. Pre-aggregating them
        # limits the window below to one row per week, even for an invoice in a resend loop.
        weekly = merge_sessions(sessions, time_slot("first_ts", self.MAX_GAP_HOURS))
        window = Window.partitionBy("inv_id").orderBy("first_ts")
        previous_end = F.max("last_ts").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_break = col("first_ts") > previous_end + hours_interval(self.MAX_GAP_HOURS)
        return merge_sessions(
            weekly.withColumn("is_break", is_break), count_if("is_break").over(window)
        )
