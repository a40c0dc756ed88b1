"""Jobs exposed as named queries: each writes to scratch storage and reads back its output."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from duewatch.config import PINNED_RUN, RunConfig
from duewatch.functions.times import month_start_before
from duewatch.operators.edits import union_all
from duewatch.plans import reports
from duewatch.plans.archive import MessageArchive
from duewatch.plans.export import WorklistExport
from duewatch.plans.history import SummaryHistory, diff_issues
from duewatch.plans.publish import (
    ReportStore,
    StoredReports,
    deliver_reports,
    publish_reports,
)
from duewatch.plans.register import ISSUE_KEY, IssueRegister
from duewatch.reconciliation.run import Reconciliation, extract_overdue_sources
from duewatch.reconciliation.series import RunSeries
from duewatch.session import run_concurrently
from duewatch.sources.catalog import Sources
from duewatch.storage.scratch import (
    materialize,
    materialize_result,
    create_scratch_folder,
    scratch_scope,
)

_ONE_WEEK = timedelta(weeks=1)
_DAY_BEFORE_ANY_REQUEST = date(2000, 1, 1)
_BACKFILL_MONTHS = 6
_REGISTER_WEEKS = 3


def overdue_summary(
    spark: SparkSession, folder: str, config: RunConfig = PINNED_RUN
) -> DataFrame:
    """Return overdue invoice counts and amounts by carrier, currency, category and owner."""
    return _publish_single_report(spark, folder, reports.SUMMARY, config)


def customer_worklist(
    spark: SparkSession, folder: str, config: RunConfig = PINNED_RUN
) -> DataFrame:
    """Return the overdue invoices that require customer action."""
    return _publish_single_report(spark, folder, reports.CUSTOMER, config)


def provider_worklist(
    spark: SparkSession, folder: str, config: RunConfig = PINNED_RUN
) -> DataFrame:
    """Return the overdue invoices that require provider action."""
    return _publish_single_report(spark, folder, reports.PROVIDER, config)


def publish_overdue_reports(
    spark: SparkSession, folder: str, config: RunConfig = PINNED_RUN
) -> DataFrame:
    """Run the full daily job and return control totals for the three published reports."""
    return publish_reports(
        spark, folder, create_scratch_folder(spark, "reports"), config
    ).totals()


def publish_empty_reports(
    spark: SparkSession, folder: str, config: RunConfig = PINNED_RUN
) -> DataFrame:
    """Publish a normal run, then one with no issues, and return the resulting report sizes."""
    sources = Sources.from_folder(spark, folder)
    target = create_scratch_folder(spark, "reports")
    publish_reports(spark, sources, target, config)
    return publish_reports(
        spark, sources, target, config.on(_DAY_BEFORE_ANY_REQUEST)
    ).sizes()


def republish_after_stop(
    spark: SparkSession, folder: str, config: RunConfig = PINNED_RUN
) -> DataFrame:
    """Simulate recovery: publish last week's run, abort this run after one report, and rerun it."""
    sources = Sources.from_folder(spark, folder)
    target = create_scratch_folder(spark, "reports")
    with scratch_scope():
        series = RunSeries(sources, config)
        publish_reports(
            spark,
            sources,
            target,
            config.on(config.run_date - _ONE_WEEK),
            series=series,
        )
        (summary,) = reports.payment_visibility(
            sources, config, [reports.SUMMARY], series
        ).items()
        ReportStore(spark, target).draft(config).write(*summary)
    # An aborted job loses its scratch tables, so the rerun recomputes from the sources.
    return publish_reports(spark, sources, target, config).totals()


def replace_single_report(
    spark: SparkSession, folder: str, config: RunConfig = PINNED_RUN
) -> DataFrame:
    """Overwrite last week's reports one by one at fixed paths and return totals for each stage."""
    sources = Sources.from_folder(spark, folder)
    target = create_scratch_folder(spark, "reports")
    stages = [
        (config.run_date - _ONE_WEEK, reports.REPORTS),
        (config.run_date, [reports.SUMMARY]),
        (_DAY_BEFORE_ANY_REQUEST, [reports.CUSTOMER]),
        (config.run_date, [reports.PROVIDER]),
    ]
    series = RunSeries(sources, config.on(max(run_date for run_date, _ in stages)))

    def overwrite_report(report: str, df: DataFrame) -> None:
        """Overwrite a report. The folder is new, so only output from earlier stages can be lost."""
        df.write.parquet(f"{target}/{report}", mode="overwrite")

    stored_reports = StoredReports(
        lambda report: spark.read.parquet(f"{target}/{report}")
    )
    totals_dfs = []
    for stage, (run_date, report_names) in enumerate(stages, start=1):
        deliver_reports(
            sources, overwrite_report, config.on(run_date), report_names, series
        )
        stage_totals_df = stored_reports.totals().select(lit(stage).alias("stage"), "*")
        totals_dfs.append(materialize(stage_totals_df, "totals"))
    return union_all(totals_dfs)


def carrier_worklist_export(
    spark: SparkSession, folder: str, config: RunConfig = PINNED_RUN
) -> DataFrame:
    """Export both worklists as CSV per owner and carrier, and return the files' control totals."""
    export = WorklistExport(spark, create_scratch_folder(spark, "export"))
    export.write(
        Reconciliation(Sources.from_folder(spark, folder), config).reported, config
    )
    return export.totals()


def monthly_summary_backfill(
    spark: SparkSession, folder: str, config: RunConfig = PINNED_RUN
) -> DataFrame:
    """Backfill summaries for the last six month starts, recompute one, and return the history."""
    sources = Sources.from_folder(spark, folder)
    month_starts = [
        month_start_before(config.run_date, offset)
        for offset in reversed(range(_BACKFILL_MONTHS))
    ]
    history = SummaryHistory(spark, create_scratch_folder(spark, "history"))
    history.backfill(sources, month_starts, config)
    history.redo(sources, config.on(month_starts[_BACKFILL_MONTHS // 2]))
    return history.read()


def issue_changes_between_runs(
    spark: SparkSession, folder: str, config: RunConfig = PINNED_RUN
) -> DataFrame:
    """Return invoices that entered the reports, left them or changed category in the last week."""

    def compare_runs() -> DataFrame:
        overdue_sources = extract_overdue_sources(
            Sources.from_folder(spark, folder), config.run_date
        )
        previous_run = Reconciliation.replay(
            overdue_sources, config.on(config.run_date - _ONE_WEEK)
        )
        current_run = Reconciliation.replay(overdue_sources, config)
        reportable_dfs = run_concurrently(
            spark, [lambda: previous_run.reportable, lambda: current_run.reportable]
        )
        return diff_issues(*reportable_dfs)

    return materialize_result(spark, compare_runs, "changes")


def merge_issue_register(
    spark: SparkSession, folder: str, config: RunConfig = PINNED_RUN
) -> DataFrame:
    """Return the issue register after merging the last three weekly runs, the latest one twice."""
    run_dates = [
        config.run_date - weeks * _ONE_WEEK
        for weeks in reversed(range(_REGISTER_WEEKS))
    ]

    def replay_run(overdue_sources: Sources, run_date: date) -> tuple[DataFrame, date]:
        issues_df = Reconciliation.replay(overdue_sources, config.on(run_date)).issues
        return materialize(issues_df.select(*ISSUE_KEY), "issues"), run_date

    register = IssueRegister(spark, create_scratch_folder(spark, "register"))
    with scratch_scope():
        overdue_sources = extract_overdue_sources(
            Sources.from_folder(spark, folder), config.run_date
        )
        runs = run_concurrently(
            spark, [partial(replay_run, overdue_sources, day) for day in run_dates]
        )
        for issues_df, run_date in [*runs, runs[-1]]:
            register.merge(issues_df, run_date)
    return register.read()


def archive_settled_messages(
    spark: SparkSession, folder: str, config: RunConfig = PINNED_RUN
) -> DataFrame:
    """Archive with a six-month, then a three-month cutoff, and return live and archived counts."""
    sources = Sources.from_folder(spark, folder)
    archive = MessageArchive(spark, create_scratch_folder(spark, "archive"))
    for months in (6, 3, 3):
        archive.split(sources, month_start_before(config.run_date, months))
    return archive.sizes()


def _publish_single_report(
    spark: SparkSession, folder: str, report: str, config: RunConfig
) -> DataFrame:
    target = create_scratch_folder(spark, "reports")
    return publish_reports(spark, folder, target, config, [report]).read(report)
