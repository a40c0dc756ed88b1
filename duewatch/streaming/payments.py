"""Streaming jobs that maintain the payment ledger and track payment load errors."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from duewatch.functions.logic import all_not_null
from duewatch.operators.edits import union_all
from duewatch.operators.joins import lookup, filter_by_keys
from duewatch.reconciliation.rules import load_error_owner
from duewatch.sources.catalog import Sources
from duewatch.sources.schemas import SCHEMAS
from duewatch.storage.folders import Folder
from duewatch.storage.tables import MergeOnReadTable, PartitionedTable
from duewatch.streaming.job import StreamJob, deduplicate_stream

_INVOICE_FILE_KEY = ["inv_id", "file_name"]
_PAYMENT_COLUMNS = [*_INVOICE_FILE_KEY, "msg_id", "check_num"]
_ERROR_COLUMNS = [*_INVOICE_FILE_KEY, "error_message"]


class PaymentLedger(StreamJob):
    """An append-only ledger that records each reported payment exactly once.

    Payments are deduplicated by content rather than by file or message id, so a redelivered file
    adds no rows. Rows with a null invoice id, timestamp or amount are quarantined.
    """

    streamed = ("close_confirmation",)

    def read(self) -> DataFrame:
        return self._ledger.read()

    def quarantined(self) -> DataFrame:
        """Return the invalid rows as they were received."""
        reader = self._spark.read.schema(SCHEMAS["close_confirmation"])
        return reader.parquet(f"{self._target}/quarantine")

    @cached_property
    def _ledger(self) -> PartitionedTable:
        schema = """
            inv_id string, check_num string, file_ts timestamp_ntz, paid_amount decimal(19,4),
            paid_currency string, known_invoice boolean, vendor string
        """
        return PartitionedTable(self._spark, f"{self._target}/ledger", schema)

    def _writers(self, sources: Sources) -> dict[str, DataStreamWriter]:
        confirmations = sources["close_confirmation"]
        is_valid = all_not_null("inv_id", "file_ts", "paid_amount")
        dedup_columns = [
            "inv_id",
            "check_num",
            "file_ts",
            "paid_amount",
            "paid_currency",
        ]
        new_payments = deduplicate_stream(
            confirmations.where(is_valid).select(*dedup_columns)
        )
        invoices = sources["invoice"].select(
            "inv_id", lit(True).alias("known_invoice"), "vendor"
        )

        def write_batch(payments: DataFrame, label: str) -> None:
            # A left join cannot broadcast its left side, so prefilter the invoices with an inner
            # join, which can broadcast the payments' invoice ids.
            matched_invoices = filter_by_keys(invoices, payments, ["inv_id"])
            entries = lookup(payments, matched_invoices, ["inv_id"]).fillna(
                False, ["known_invoice"]
            )
            self._ledger.replace(entries, label)

        quarantine_writer = confirmations.where(~is_valid).writeStream.format("parquet")
        return {
            "ledger": self._merging(new_payments, write_batch),
            "quarantine": quarantine_writer.option(
                "path", f"{self._target}/quarantine"
            ),
        }


class CloseErrors(StreamJob):
    """Join payments to load errors in any arrival order, recording each match once with its owner.

    Matches have no time limit, so both streams are stored in tables. Streaming state would cost
    memory and a lookup for every historical row. Each micro-batch is joined to those tables, and
    adaptive query execution handles skewed (invoice, file) join keys.
    """

    streamed = ("close_confirmation", "task_error")

    def read(self) -> DataFrame:
        schema = """
            inv_id string, file_name string, msg_id bigint, check_num string, error_message string,
            issue_owner string
        """
        if not Folder(self._spark, f"{self._target}/failures").names():
            return self._spark.createDataFrame([], schema)
        return self._spark.read.schema(schema).parquet(f"{self._target}/failures")

    def _writers(self, sources: Sources) -> dict[str, DataStreamWriter]:
        payments = sources["close_confirmation"].where(
            all_not_null(*_INVOICE_FILE_KEY, "msg_id")
        )
        errors = sources["task_error"].where(all_not_null(*_ERROR_COLUMNS))
        combined = union_all(
            [payments.select(*_PAYMENT_COLUMNS), errors.select(*_ERROR_COLUMNS)]
        )
        return {"failures": self._merging(combined, self._merge)}

    def _merge(self, batch: DataFrame, label: str) -> None:
        """Append only the batch's failures that are not yet stored, so retries are idempotent."""
        folder = Folder(self._spark, f"{self._target}/failures")
        existing_files = folder.names()
        if "_spark_metadata" in existing_files:
            raise RuntimeError(
                f"{folder.path} belongs to a file sink; start with a new target"
            )
        new_payments = batch.where(all_not_null("msg_id")).select(*_PAYMENT_COLUMNS)
        new_errors = batch.where(all_not_null("error_message")).select(*_ERROR_COLUMNS)
        # File names are mostly date-based, so Parquet predicate pushdown skips most of the history.
        in_file_range = col("file_name").between(
            *batch.agg(F.min("file_name"), F.max("file_name")).first()
        )
        payments = self._kept("payments", new_payments, label).where(in_file_range)
        errors = self._kept("errors", new_errors, label).where(in_file_range)
        matches = [
            lookup(
                new_payments.distinct(), errors.distinct(), _INVOICE_FILE_KEY, "inner"
            ),
            lookup(payments, new_errors.distinct(), _INVOICE_FILE_KEY, "inner"),
        ]
        failures = union_all(matches).distinct()
        if existing_files:
            failures = lookup(
                failures,
                self.read().where(in_file_range),
                failures.columns,
                "left_anti",
            )
        owner = load_error_owner("error_message", self._config)
        failures.withColumn("issue_owner", owner).write.parquet(
            folder.path, mode="append"
        )

    def _kept(self, table_name: str, new_rows: DataFrame, label: str) -> DataFrame:
        """Add a batch to a table and return all rows, including any duplicates across batches."""
        table_path = f"{self._target}/{table_name}"
        table = MergeOnReadTable(
            self._spark, table_path, new_rows.schema, fold=lambda df: df
        )
        table.add(new_rows.distinct(), label)
        return table.read()
