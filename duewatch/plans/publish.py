"""Publish each run's reports atomically, so readers never see partial output."""

from collections.abc import Callable, Collection, Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, equal_null, isnull, lit

from duewatch.config import RunConfig
from duewatch.functions.logic import all_of
from duewatch.functions.money import total
from duewatch.operators.edits import union_all
from duewatch.plans import reports
from duewatch.plans.reports import PLACEHOLDER, REPORTS, SUMMARY, WORKLIST_HEADERS
from duewatch.reconciliation.series import RunSeries
from duewatch.session import run_concurrently
from duewatch.sources.catalog import Sources
from duewatch.storage.folders import Folder
from duewatch.storage.scratch import materialize, scratch_scope
from duewatch.storage.versions import Version, VersionLog


class StoredReports:
    """Read access to stored reports, independent of the storage backend.

    Args:
        read_table: Loads a stored report by name, with its display headers.
    """

    def __init__(self, read_table: Callable[[str], DataFrame]) -> None:
        self.table = read_table

    def read(self, report: str) -> DataFrame:
        """Read a report in display order, with internal column names."""
        return reports.sort_report(report, self._rows(report))

    def totals(self) -> DataFrame:
        """Return control totals for the three reports, per carrier and currency."""
        summary_df = self._rows(SUMMARY).select(
            lit(SUMMARY), "scac", "currency", "invoice_cnt", "invoice_amt"
        )
        invoice_count = (~_is_placeholder()).cast("bigint")
        worklist_dfs = [
            self._rows(report).select(
                lit(report), "vendor", "currency", invoice_count, "amount"
            )
            for report in (reports.CUSTOMER, reports.PROVIDER)
        ]
        columns = ("report", "scac", "currency", "invoices", "amount")
        return (
            union_all(df.toDF(*columns) for df in (summary_df, *worklist_dfs))
            .groupBy("report", "scac", "currency")
            .agg(
                count("*").alias("stored_rows"),
                F.sum("invoices").alias("invoice_count"),
                total("amount").alias("amount"),
            )
        )

    def sizes(self) -> DataFrame:
        """Return column, row and placeholder row counts for the three reports."""
        is_placeholder = _is_placeholder()

        def get_counts(report: str) -> DataFrame:
            df = self._rows(report)
            placeholder_count = count_if(
                lit(False) if report == SUMMARY else is_placeholder
            )
            return df.agg(
                lit(report).alias("report"),
                lit(len(df.columns)).alias("column_count"),
                count("*").alias("stored_rows"),
                placeholder_count.alias("placeholder_rows"),
            )

        return union_all(map(get_counts, REPORTS))

    def _rows(self, report: str) -> DataFrame:
        return reports.without_headers(report, self.table(report))


class Publication(StoredReports):
    """A snapshot of each report's latest published version. It stays readable after later runs."""

    def __init__(self, spark: SparkSession, versions: Mapping[str, Version]) -> None:
        super().__init__(lambda report: spark.read.parquet(self.folder(report)))
        self._spark = spark
        self._versions = versions
        self.run_dates = {
            name: date.fromisoformat(version.label)
            for name, version in versions.items()
        }

    def folder(self, report: str) -> str:
        """Return the path to a report's Parquet files."""
        if report not in self._versions:
            raise FileNotFoundError(f"the {report} report has not been published")
        return f"{self._versions[report].path}/{report}"

    def register_tables(self, database: str) -> None:
        """Create or update the `<database>.overdue_<report>` tables to point at these reports.

        This gives catalog users a stable table name for each report.
        """
        for report in self._versions:
            name = table_name(database, report)
            folder = self.folder(report)
            if not self._spark.catalog.tableExists(name):
                self._spark.catalog.createTable(name, folder, "parquet")
            elif self._spark.table(name).dtypes != self.table(report).dtypes:
                raise ValueError(
                    f"{name} exists with other columns than the {report} report has"
                )
            else:
                self._spark.sql(
                    f"ALTER TABLE {name} SET LOCATION {{folder}}", folder=folder
                )
                self._spark.catalog.refreshTable(name)


def table_name(database: str, report: str) -> str:
    """Return the qualified catalog table name for a report."""
    return f"{database}.overdue_{report}"


class StagedPublication:
    """An in-progress publication that is not visible to readers until `commit`."""

    def __init__(self, versions: VersionLog, config: RunConfig) -> None:
        self._versions = versions
        self._config = config
        self.version = versions.begin(config.run_date.isoformat())

    def write(self, report: str, df: DataFrame) -> None:
        """Stage one report with its display headers."""
        output_df = reports.with_headers(report, df, self._config)
        output_df.write.parquet(f"{self.version.path}/{report}")

    def commit(self) -> None:
        """Publish the staged reports, superseding those with the same names."""
        self._versions.commit(self.version)


class ReportStore:
    """Versioned storage for published reports."""

    def __init__(self, spark: SparkSession, target: str) -> None:
        self._spark = spark
        self._versions = VersionLog(spark, target)

    def current(self) -> Publication:
        """Return the latest committed version of each report."""
        latest_versions = {}
        for version in reversed(
            self._versions.committed() or [self._versions.newest()]
        ):
            latest_versions = (
                dict.fromkeys(Folder(self._spark, version.path).names(), version)
                | latest_versions
            )
            if latest_versions.keys() >= set(REPORTS):
                break
        return Publication(self._spark, latest_versions)

    def draft(self, config: RunConfig) -> StagedPublication:
        """Begin a staged publication."""
        return StagedPublication(self._versions, config)

    def publish(
        self, report_dfs: Mapping[str, DataFrame], config: RunConfig
    ) -> Publication:
        """Atomically replace only the given reports. On failure, nothing is published."""
        staged = self.draft(config)
        _write_concurrently(report_dfs, staged.write)
        staged.commit()
        return self.current()


def publish_reports(
    spark: SparkSession,
    sources: Sources | str,
    target: str,
    config: RunConfig | None = None,
    report_names: Collection[str] = REPORTS,
    series: RunSeries | None = None,
) -> Publication:
    """Run the daily job: reconcile the sources and replace the requested reports under `target`.

    Args:
        sources: The source tables, or the folder that contains them.
        config: The run configuration; defaults to a run for today.
        series: Lets several runs over the same sources share one reconciliation.
    """
    config = config or RunConfig()
    if isinstance(sources, str):
        sources = Sources.from_folder(spark, sources)
    with scratch_scope():
        report_dfs = reports.payment_visibility(sources, config, report_names, series)
        return ReportStore(spark, target).publish(report_dfs, config)


def deliver_reports(
    sources: Sources,
    target: Callable[[str, DataFrame], None],
    config: RunConfig,
    report_names: Collection[str] = REPORTS,
    series: RunSeries | None = None,
) -> None:
    """Call the `target` writer with each requested report's name and rows, using display headers.

    Use this for fixed paths and database tables, where writing requires deleting existing rows,
    which the library leaves to the caller. The rows of all reports are computed before the first
    write, so a failure in the sources leaves the target unchanged. Runs given the same `series`
    share one reconciliation.
    """
    with scratch_scope():
        report_dfs = reports.payment_visibility(sources, config, report_names, series)
        # Worklists only filter already materialized rows; materializing them would sort them twice.
        if SUMMARY in report_dfs:
            report_dfs[SUMMARY] = materialize(report_dfs[SUMMARY], SUMMARY)
        _write_concurrently(
            report_dfs,
            lambda name, df: target(name, _format_for_storage(name, df, config)),
        )


def _format_for_storage(report: str, df: DataFrame, config: RunConfig) -> DataFrame:
    return reports.with_headers(report, reports.sort_report(report, df), config)


def _write_concurrently(
    report_dfs: Mapping[str, DataFrame], writer: Callable[[str, DataFrame], None]
) -> None:
    spark = next(iter(report_dfs.values())).sparkSession
    run_concurrently(
        spark, [partial(writer, name, df) for name, df in report_dfs.items()]
    )


def _is_placeholder() -> Column:
    value_checks = [equal_null(name, lit(value)) for name, value in PLACEHOLDER.items()]
    null_checks = [isnull(name) for name in WORKLIST_HEADERS if name not in PLACEHOLDER]
    return all_of([*value_checks, *null_checks])
