"""Named analytics queries over a folder of source tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from duewatch.analytics import carriers, errors, exposure, flow, rollforward, traffic
from duewatch.analytics.milestones import build_milestones
from duewatch.config import PINNED_RUN, RunConfig
from duewatch.functions.times import month_start_before
from duewatch.operators.edits import union_all
from duewatch.reconciliation.accounting import bookings, enrich_accounting
from duewatch.reconciliation.invoices import get_forwarded_overdue_invoices
from duewatch.reconciliation.run import Reconciliation
from duewatch.sources.catalog import Sources
from duewatch.sources.schemas import FEEDS

_BACKLOG_PERIOD = timedelta(days=365)


def open_invoice_aging(
    spark: SparkSession, folder: str, config: RunConfig = PINNED_RUN
) -> DataFrame:
    """Return open payables in aging buckets, split by whether they were forwarded for payment."""
    sources = Sources.from_folder(spark, folder)
    return exposure.build_aging_report(
        sources["invoice"], sources["payment_request"], config.run_date
    )


def exposure_by_company(
    spark: SparkSession, folder: str, config: RunConfig = PINNED_RUN
) -> DataFrame:
    """Aggregate distinct reported invoices by company code and business unit, with subtotals."""
    run = Reconciliation(Sources.from_folder(spark, folder), config)
    reported_invoices = run.reportable.select(
        "inv_id", "currency", "amount", "days_past_due"
    )
    booked_invoices = enrich_accounting(
        reported_invoices.distinct(), bookings(run.sources, run.overdue)
    )
    return exposure.exposure_by_company(booked_invoices)


def top_overdue_per_carrier(
    spark: SparkSession, folder: str, config: RunConfig = PINNED_RUN
) -> DataFrame:
    """Return the five largest forwarded overdue invoices per carrier and currency to escalate."""
    sources = Sources.from_folder(spark, folder)
    invoices = get_forwarded_overdue_invoices(
        sources["invoice"], sources["payment_request"], config.run_date
    )
    return exposure.get_top_invoices_per_carrier(invoices, config.run_date)


def open_payables_rollforward(
    spark: SparkSession, folder: str, config: RunConfig = PINNED_RUN
) -> DataFrame:
    """Return the payables roll-forward for the run month and the previous twelve months."""
    sources = Sources.from_folder(spark, folder)
    start_month, end_month = (
        month_start_before(config.run_date, months_back) for months_back in (12, 0)
    )
    return rollforward.roll_forward(
        sources["invoice"], sources["status_change"], start_month, end_month
    )


def daily_unpaid_backlog(
    spark: SparkSession, folder: str, config: RunConfig = PINNED_RUN
) -> DataFrame:
    """Return the daily backlog of forwarded, past-due, unpaid invoices over the last year."""
    invoices = build_milestones(Sources.from_folder(spark, folder))
    return exposure.compute_daily_backlog(
        invoices, config.run_date - _BACKLOG_PERIOD, config.run_date
    )


def request_response_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Match each accept or reject to its request and compute the response time."""
    sources = Sources.from_folder(spark, folder)
    return flow.pair_responses_with_requests(
        sources["payment_request"], sources["post_confirmation"]
    )


def message_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts and durations of transitions between message types within an invoice."""
    return flow.compute_step_transitions(Sources.from_folder(spark, folder).messages())


def stage_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the invoices that reached each stage, by due month and currency."""
    sources = Sources.from_folder(spark, folder)
    return flow.stage_funnel(sources["invoice"], sources.messages())


def carrier_reject_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly rejects per carrier, flagging spikes above its recent baseline."""
    sources = Sources.from_folder(spark, folder)
    return carriers.detect_reject_spikes(
        sources["post_confirmation"], sources["invoice"]
    )


def carrier_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return each carrier's resends, rejects, on-time payment rate and time to payment."""
    return carriers.build_carrier_scorecard(Sources.from_folder(spark, folder))


def payment_time_curve(
    spark: SparkSession, folder: str, config: RunConfig = PINNED_RUN
) -> DataFrame:
    """Estimate the share of each carrier's invoices still unpaid by days since first request."""
    snapshot = Sources.from_folder(spark, folder).before(config.run_date)
    return carriers.estimate_payment_survival_curve(
        build_milestones(snapshot), config.run_date
    )


def approx_payment_time_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the p50, p90 and p99 time to payment for each carrier."""
    return carriers.estimate_payment_time_percentiles(
        build_milestones(Sources.from_folder(spark, folder))
    )


def error_reason_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank reject and load error reasons by the number of affected invoices."""
    sources = Sources.from_folder(spark, folder)
    return errors.rank_failure_reasons(
        errors.get_failures(sources["post_confirmation"], sources["task_error"])
    )


def error_message_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster reject and load error messages by root cause to inform new routing rules."""
    sources = Sources.from_folder(spark, folder)
    failures = errors.get_failures(sources["post_confirmation"], sources["task_error"])
    return errors.cluster_messages(failures)


def approx_distinct_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily and trailing 30-day distinct invoice counts for each feed."""
    return traffic.estimate_distinct_invoices(
        Sources.from_folder(spark, folder).messages()
    )


def approx_heavy_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy-hitter invoices in the feeds and payer lines, such as those in resend loops."""
    sources = Sources.from_folder(spark, folder)
    return union_all(
        traffic.find_heavy_hitter_invoices(sources[table]).select(
            lit(table).alias("source"), "*"
        )
        for table in (*FEEDS, "payer_detail")
    )
