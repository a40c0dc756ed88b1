"""Split the message logs into an archive store for long-settled invoices and a live store.

Reports only cover open invoices, so the live store yields the same reports from far fewer rows.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, desc, lit, trunc, when

from duewatch.functions.codes import is_any_code
from duewatch.functions.logic import all_not_null
from duewatch.functions.times import calendar_day, start_of_day
from duewatch.operators.edits import union_all
from duewatch.operators.joins import lookup
from duewatch.operators.ranking import first_per_key
from duewatch.operators.sieve import KeyPrefilter
from duewatch.reconciliation.invoices import SETTLED
from duewatch.session import run_concurrently
from duewatch.sources.catalog import Sources
from duewatch.sources.schemas import FEEDS, SCHEMAS
from duewatch.storage.scratch import materialize, scratch_scope
from duewatch.storage.versions import Version, VersionLog

LOG_TABLES = (*FEEDS, "task_error")


def get_settled_invoices(
    invoices_df: DataFrame, changes_df: DataFrame, cutoff: date
) -> DataFrame:
    """Return `inv_id` and `settled_month` for invoices closed or voided before the cutoff.

    Both the invoice and its latest timestamped status change must have a settled status.
    """
    newest_first = [desc("changed_ts"), desc("change_id")]
    is_settled = is_any_code("status", SETTLED)
    return (
        first_per_key(
            changes_df.where(all_not_null("inv_id", "changed_ts")),
            ["inv_id"],
            newest_first,
        )
        .where(is_settled & (col("changed_ts") < start_of_day(cutoff)))
        .join(invoices_df.where(is_settled), "inv_id", "left_semi")
        .select(
            "inv_id", trunc(calendar_day("changed_ts"), "month").alias("settled_month")
        )
    )


class MessageArchive:
    """Message logs partitioned as `<table>/store=<live or archive>/settled_month=<day>/`.

    Each split is committed as one version under `target`, so all stores are updated atomically.
    """

    def __init__(self, spark: SparkSession, target: str) -> None:
        self._spark = spark
        self._versions = VersionLog(spark, target)

    def split(self, sources: Sources, cutoff: date) -> None:
        """Write every row of the full logs, unchanged, to either the live or the archive store.

        Rows are archived by invoice, regardless of their timestamp; null and unknown IDs stay live.
        The sources are not modified, and the version is committed only if the row counts match.
        """
        version = self._versions.begin(cutoff.isoformat())

        def write_table(
            settled_df: DataFrame, prefilter: KeyPrefilter, table: str
        ) -> None:
            # Rows excluded by the prefilter always stay live, so they are written without a shuffle.
            joined_df = lookup(
                prefilter.passing(sources[table]), settled_df, ["inv_id"]
            )
            store = when(all_not_null("settled_month"), "archive").otherwise("live")
            output_df = union_all(
                [joined_df, prefilter.held_back(sources[table])]
            ).withColumn("store", store)
            output_df.write.partitionBy("store", "settled_month").parquet(
                f"{version.path}/{table}"
            )
            if self._rows(version, table).count() != sources[table].count():
                raise RuntimeError(
                    f"the live and archived rows of {table} do not add up"
                )

        with scratch_scope():
            settled_df = get_settled_invoices(
                sources["invoice"], sources["status_change"], cutoff
            )
            settled_df = materialize(settled_df, "settled")
            prefilter = KeyPrefilter(settled_df, "inv_id")
            run_concurrently(
                self._spark,
                [
                    partial(write_table, settled_df, prefilter, table)
                    for table in LOG_TABLES
                ],
            )
        self._versions.commit(version)

    def live(self, sources: Sources) -> Sources:
        """Return the sources with each log table replaced by its live rows."""
        version = self._versions.newest()
        return sources.replace(
            **{
                table: self._rows(version, table).where(col("store") == "live")
                for table in LOG_TABLES
            }
        )

    def archived(self, table: str) -> DataFrame:
        """Return the archived rows of a log table, including `settled_month`."""
        df = self._rows(self._versions.newest(), table)
        return df.where(col("store") == "archive").drop("store")

    def sizes(self) -> DataFrame:
        """Return row and invoice counts per log table, store and month."""
        version = self._versions.newest()
        log_dfs = (
            self._rows(version, table).withColumn("table_name", lit(table))
            for table in LOG_TABLES
        )
        return (
            union_all(log_dfs)
            .groupBy("table_name", "store", "settled_month")
            .agg(
                count("*").alias("row_count"),
                count_distinct("inv_id").alias("invoice_count"),
            )
        )

    def _rows(self, version: Version, table: str) -> DataFrame:
        schema = f"{SCHEMAS[table].toDDL()}, store string, settled_month date"
        return self._spark.read.schema(schema).parquet(f"{version.path}/{table}")
