"""Named queries that expose each reconciliation step over a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession

from duewatch.config import PINNED_RUN, RunConfig
from duewatch.reconciliation import accounting, messages, reviews, rules
from duewatch.reconciliation.details import find_constraint_violations
from duewatch.reconciliation.invoices import get_forwarded_overdue_invoices
from duewatch.reconciliation.owners import get_owner_name
from duewatch.reconciliation.run import Reconciliation
from duewatch.sources.catalog import Sources


def latest_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest payment request for each invoice in the request feed."""
    return messages.latest_requests(
        Sources.from_folder(spark, folder)["payment_request"]
    )


def past_due_requests(
    spark: SparkSession, folder: str, config: RunConfig = PINNED_RUN
) -> DataFrame:
    """Return forwarded invoices that are still open and past due, with their latest request."""
    sources = Sources.from_folder(spark, folder)
    return messages.get_past_due_requests(
        sources["payment_request"], sources["invoice"], config.run_date
    )


def resolved_post_confirmations(
    spark: SparkSession, folder: str, config: RunConfig = PINNED_RUN
) -> DataFrame:
    """Return the effective responses (accept, reject or other) for forwarded overdue invoices."""
    sources = Sources.from_folder(spark, folder)
    return messages.resolve_post_confirmations(
        sources["post_confirmation"], _get_forwarded_overdue(sources, config)
    )


def resolved_close_confirmations(
    spark: SparkSession, folder: str, config: RunConfig = PINNED_RUN
) -> DataFrame:
    """Return the latest payment per forwarded overdue invoice and check, with its load errors."""
    sources = Sources.from_folder(spark, folder)
    invoices = _get_forwarded_overdue(sources, config).select("inv_id", "amount")
    return messages.resolve_close_confirmations(
        sources["close_confirmation"], sources["task_error"], invoices
    )


def reconciled_stages(
    spark: SparkSession, folder: str, config: RunConfig = PINNED_RUN
) -> DataFrame:
    """Return the joined request, response and payment for each forwarded overdue invoice."""
    return Reconciliation(Sources.from_folder(spark, folder), config).stages


def classified_issues(
    spark: SparkSession, folder: str, config: RunConfig = PINNED_RUN
) -> DataFrame:
    """Return the reconciled rows with their rule-based category, payment state and owner."""
    return Reconciliation(Sources.from_folder(spark, folder), config).issues


def winning_reviews(
    spark: SparkSession, folder: str, config: RunConfig = PINNED_RUN
) -> DataFrame:
    """Return the effective manual review per invoice, with its original values."""
    run = Reconciliation(Sources.from_folder(spark, folder), config)
    return reviews.get_effective_reviews(run.issues, run.sources["overrides"])


def reviewed_issues(
    spark: SparkSession, folder: str, config: RunConfig = PINNED_RUN
) -> DataFrame:
    """Return the classified issues with each invoice's effective review applied."""
    return Reconciliation(Sources.from_folder(spark, folder), config).reviewed


def issues_in_grace(
    spark: SparkSession, folder: str, config: RunConfig = PINNED_RUN
) -> DataFrame:
    """Return the classified issues still within the grace period, as a preview of the next run."""
    return classified_issues(spark, folder, config).where(
        rules.is_within_grace_period(config)
    )


def accounting_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each invoice's booking key, business unit, account, vendor number and company code."""
    sources = Sources.from_folder(spark, folder)
    invoices = sources["invoice"].select("inv_id")
    return accounting.enrich_accounting(
        invoices, accounting.bookings(sources, invoices)
    )


def overdue_details(
    spark: SparkSession, folder: str, config: RunConfig = PINNED_RUN
) -> DataFrame:
    """Return the detail rows for all reports: each invoice's issue, owner and accounting data."""
    return Reconciliation(Sources.from_folder(spark, folder), config).details


def detail_constraint_violations(
    spark: SparkSession, folder: str, config: RunConfig = PINNED_RUN
) -> DataFrame:
    """Return the details' not-null and length violations, which a relational store would reject."""
    return find_constraint_violations(overdue_details(spark, folder, config))


def owner_name_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the account owner's name as a single row."""
    return get_owner_name(Sources.from_folder(spark, folder)["owners"])


def _get_forwarded_overdue(sources: Sources, config: RunConfig) -> DataFrame:
    return get_forwarded_overdue_invoices(
        sources["invoice"], sources["payment_request"], config.run_date
    )
