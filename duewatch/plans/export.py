"""Export the worklists as CSV files partitioned by owner and carrier."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    desc,
    length,
    lit,
    regexp_replace,
    sha2,
    substring,
)

from duewatch.config import RunConfig
from duewatch.functions.money import total
from duewatch.functions.text import null_to_empty
from duewatch.operators.joins import lookup
from duewatch.plans import reports
from duewatch.reconciliation.details import DETAIL_FIELDS
from duewatch.storage.delimited import READ_OPTIONS, WRITE_OPTIONS
from duewatch.storage.scratch import materialize, scratch_scope
from duewatch.storage.versions import VersionLog


class WorklistExport:
    """A versioned CSV export of the worklists under `target`.

    Each export is a new folder containing `files/owner=<owner>/carrier=<name>/*.csv` and a
    `manifest`. Once committed, it supersedes the previous export and shares no files with it, so
    carriers whose issues have cleared no longer appear. Earlier exports are not deleted:
    distribute the folder returned by `path`, not the whole target.
    """

    def __init__(self, spark: SparkSession, target: str) -> None:
        self._spark = spark
        self._versions = VersionLog(spark, target)

    def write(self, reported_df: DataFrame, config: RunConfig) -> None:
        """Export the reported rows of both owners, most overdue first and without placeholders."""
        version = self._versions.begin(config.run_date.isoformat())
        assigned_df = reported_df.where(col("issue_owner").isin(*config.owners))
        formatted_df = reports.format_worklist_dates(assigned_df).select(
            *reports.WORKLIST_HEADERS,
            _safe_folder_name("issue_owner").alias("owner"),
            _safe_folder_name("vendor").alias("carrier"),
            "issue_owner",
        )
        with scratch_scope():
            export_df = materialize(formatted_df, "export")
            # Range partitioning gives a small carrier one file and spreads a large one across tasks.
            # Set the partition count explicitly: Spark coalesces by byte size alone and would
            # otherwise write the many small folders from a single task.
            sort_cols = ["owner", "carrier", desc("days_past_due"), "inv_id"]
            num_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
            output_df = export_df.repartitionByRange(
                num_partitions, *sort_cols
            ).sortWithinPartitions(*sort_cols)
            output_df = reports.with_headers(
                reports.CUSTOMER, output_df.drop("issue_owner"), config
            )
            writer = output_df.write.partitionBy("owner", "carrier").options(
                **WRITE_OPTIONS
            )
            writer.csv(f"{version.path}/files")
            _build_manifest(export_df).write.options(**WRITE_OPTIONS).csv(
                f"{version.path}/manifest"
            )
        self._versions.commit(version)

    def path(self) -> str:
        """Return the path of the current export."""
        return self._versions.newest().path

    def manifest(self) -> DataFrame:
        """Return the relative `folder` and the `row_count` for each `owner` and `scac`."""
        schema = "owner string, scac string, folder string, row_count bigint"
        return self._read_csv("manifest", schema)

    def rows(self) -> DataFrame:
        """Read back all exported rows, with internal column names and an `owner` column."""
        column_types = {field.name: field.type for field in DETAIL_FIELDS}
        column_types.update(dict.fromkeys(reports.WORKLIST_DATES, "string"))
        columns_ddl = ", ".join(
            f"{name} {column_types[name]}" for name in reports.WORKLIST_HEADERS
        )
        csv_df = self._read_csv("files", f"{columns_ddl}, owner string, carrier string")
        export_df = csv_df.withColumn("folder", _partition_path()).drop(
            "owner", "carrier"
        )
        return lookup(
            export_df, self.manifest().select("folder", "owner"), ["folder"]
        ).drop("folder")

    def totals(self) -> DataFrame:
        """Return the files' control totals per owner and carrier, to reconcile with the worklists."""
        text_length = length(null_to_empty("issue_details")) + length(
            null_to_empty("review_remarks")
        )
        return (
            self.rows()
            .groupBy("owner", col("vendor").alias("scac"))
            .agg(
                count("*").alias("row_count"),
                count_distinct("inv_id").alias("invoice_count"),
                total("amount").alias("amount"),
                F.sum(text_length).alias("text_length"),
            )
        )

    def _read_csv(self, name: str, schema: str) -> DataFrame:
        return (
            self._spark.read.schema(schema)
            .options(**READ_OPTIONS)
            .csv(f"{self.path()}/{name}")
        )


def _build_manifest(df: DataFrame) -> DataFrame:
    counts_df = df.groupBy("issue_owner", "vendor", _partition_path()).count()
    return counts_df.toDF("owner", "scac", "folder", "row_count")


def _partition_path() -> Column:
    return concat(lit("files/owner="), "owner", lit("/carrier="), "carrier")


def _safe_folder_name(column: str) -> Column:
    """Build a short, filesystem-safe name with a hash suffix to avoid collisions."""
    prefix = regexp_replace(substring(column, 1, 24), "[^A-Za-z0-9]", "_")
    digest = substring(sha2(column, 256), 1, 16)
    return coalesce(concat(prefix, lit("-"), digest), lit("unknown"))
