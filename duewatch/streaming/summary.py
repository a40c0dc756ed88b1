"""Streaming job that incrementally updates the overdue summary during the day."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from duewatch.config import RunConfig
from duewatch.operators.joins import lookup
from duewatch.plans import reports
from duewatch.plans.reports import SUMMARY
from duewatch.reconciliation.invoices import filter_overdue_invoices
from duewatch.reconciliation.messages import get_current_messages
from duewatch.reconciliation.run import Reconciliation
from duewatch.sources.catalog import Sources
from duewatch.sources.schemas import FEEDS, SCHEMAS
from duewatch.storage.scratch import materialize, scratch_scope
from duewatch.storage.tables import KeyedTable, PartitionedTable, SnapshotTable
from duewatch.streaming.job import StreamJob, batch_label

_GROUP_SCHEMA = "currency string, issue_category string, issue_owner string"
_ROW_SCHEMA = f"inv_id string, vendor string, {_GROUP_SCHEMA}, amount decimal(19,4)"
_SUMMARY_SCHEMA = (
    f"scac string, {_GROUP_SCHEMA}, invoice_cnt bigint, invoice_amt decimal(19,4)"
)


class OverdueSummary(StreamJob):
    """Write a summary of all messages received so far after each micro-batch.

    The job stores the run date's overdue invoices, their current messages and their report rows.
    Each batch is merged into this state, and the affected invoices are reconciled again with the
    same logic as the daily run. Every write is an idempotent replacement rather than an append,
    so a batch can be retried after failing at any point.

    All messages are also logged, but the log is read only once per run date. Starting the job with
    a new run date reloads the invoices and rebuilds all state, even if no file has arrived.
    """

    streamed = FEEDS

    def read(self) -> DataFrame:
        return reports.sort_report(SUMMARY, self._summary().read())

    def _summary(self) -> SnapshotTable:
        return SnapshotTable(self._spark, f"{self._target}/summary", _SUMMARY_SCHEMA)

    def _writers(self, sources: Sources) -> dict[str, DataStreamWriter]:
        state = _SummaryState(sources, self._target, self._config, self._summary())
        state.start_day()
        return {"summary": sources.messages().writeStream.foreachBatch(state.merge)}


class _SummaryState:
    """The job's state tables, rebuilt for each run date and updated by each micro-batch."""

    def __init__(
        self, sources: Sources, target: str, config: RunConfig, summary: SnapshotTable
    ) -> None:
        self._sources = sources
        self._config = config
        self._summary = summary
        spark = sources["invoice"].sparkSession
        message_schema = sources.messages().schema.toNullable()
        make_keyed_table = partial(KeyedTable, spark, keys=["inv_id"])
        self._log = PartitionedTable(spark, f"{target}/received", message_schema)
        self._invoices = SnapshotTable(spark, f"{target}/invoices", SCHEMAS["invoice"])
        self._messages = make_keyed_table(f"{target}/messages", message_schema)
        self._rows = make_keyed_table(f"{target}/rows", _ROW_SCHEMA)

    def start_day(self) -> None:
        date_label = self._config.run_date.isoformat()
        if self._invoices.has(date_label):
            return
        with scratch_scope():
            overdue = filter_overdue_invoices(
                self._sources["invoice"], self._config.run_date
            )
            overdue = materialize(overdue, "invoices")
            if self._log.labels():
                self._messages.reset(
                    get_current_messages(
                        _filter_messages_by_invoice(overdue, self._log.read())
                    )
                )
                run = Reconciliation(
                    self._as_sources(overdue, self._messages.read()), self._config
                )
                self._rows.reset(run.reported_in_brief)
                self._summary.replace(reports.summarize(self._rows.read()), date_label)
            # Write the invoice snapshot last, since it marks the rebuild as complete.
            self._invoices.replace(overdue, date_label)

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        label = batch_label(batch_id)
        overdue = self._invoices.read()
        self._log.replace(batch, label)
        new_messages = self._log.read(label)
        with scratch_scope():
            combined = self._messages.read(keys_of=new_messages).unionByName(
                _filter_messages_by_invoice(overdue, new_messages)
            )
            current = materialize(get_current_messages(combined), "messages")
            self._messages.upsert(current, label)
            run = Reconciliation.touched_by(
                new_messages, self._as_sources(overdue, current), self._config
            )
            self._rows.upsert(run.reported_in_brief, label, replacing=current)
            self._summary.replace(reports.summarize(self._rows.read()), label)

    def _as_sources(self, invoices: DataFrame, messages: DataFrame) -> Sources:
        feeds = {feed: messages.where(col("feed") == feed) for feed in FEEDS}
        return self._sources.replace(invoice=invoices, **feeds)


def _filter_messages_by_invoice(invoices: DataFrame, messages: DataFrame) -> DataFrame:
    return lookup(messages, invoices.select("inv_id"), ["inv_id"], "inner")
