"""Named audit queries over a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession

from duewatch.audits import (
    accounting,
    cash,
    coverage,
    feeds,
    invoices,
    payments,
    reviews,
)
from duewatch.config import PINNED_RUN, RunConfig
from duewatch.reconciliation.run import Reconciliation
from duewatch.sources.catalog import Sources


def summary_double_counting(
    spark: SparkSession, folder: str, config: RunConfig = PINNED_RUN
) -> DataFrame:
    """Measure how much the summary overstates exposure due to invoices with multiple rows."""
    run = Reconciliation(Sources.from_folder(spark, folder), config)
    return coverage.measure_double_counting(run.reportable)


def unrouted_issues(
    spark: SparkSession, folder: str, config: RunConfig = PINNED_RUN
) -> DataFrame:
    """Find reported issues that are on neither worklist or have no category."""
    run = Reconciliation(Sources.from_folder(spark, folder), config)
    return coverage.find_unrouted_issues(run.reported_in_brief, config)


def unreported_overdue_invoices(
    spark: SparkSession, folder: str, config: RunConfig = PINNED_RUN
) -> DataFrame:
    """Find open, past-due invoices excluded from the reports, with the reason."""
    run = Reconciliation(Sources.from_folder(spark, folder), config)
    return coverage.find_unreported_invoices(run.overdue, run.issues, config)


def threshold_sensitivity(
    spark: SparkSession, folder: str, config: RunConfig = PINNED_RUN
) -> DataFrame:
    """Compute reported totals under different grace periods and minimum ages."""
    run = Reconciliation(Sources.from_folder(spark, folder), config)
    return coverage.threshold_sensitivity(run.issues, config)


def resend_hidden_invoices(
    spark: SparkSession, folder: str, config: RunConfig = PINNED_RUN
) -> DataFrame:
    """Find overdue invoices excluded from the reports only because a resend reset their age."""
    run = Reconciliation(Sources.from_folder(spark, folder), config)
    return coverage.find_invoices_hidden_by_resend(
        run.overdue, run.sources["payment_request"], config
    )


def superseded_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Find invoices with conflicting responses, whose rejects the reports discard."""
    return coverage.superseded_rejects(
        Sources.from_folder(spark, folder)["post_confirmation"]
    )


def review_outcomes(
    spark: SparkSession, folder: str, config: RunConfig = PINNED_RUN
) -> DataFrame:
    """Count each reviewer's manual reviews by outcome: applied, or the reason they were not."""
    run = Reconciliation(Sources.from_folder(spark, folder), config)
    return reviews.review_outcomes(run.issues, run.sources["overrides"])


def owner_reassignments(
    spark: SparkSession, folder: str, config: RunConfig = PINNED_RUN
) -> DataFrame:
    """Summarize manual overrides by routing rule and new owner, to find rules worth changing."""
    run = Reconciliation(Sources.from_folder(spark, folder), config)
    return reviews.owner_reassignments(run.issues, run.sources["overrides"], config)


def owner_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build ownership periods per invoice and issue category from the review log."""
    return reviews.owner_history(Sources.from_folder(spark, folder)["overrides"])


def paid_amount_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile paid and approved amounts, including invoices closed without a payment."""
    sources = Sources.from_folder(spark, folder)
    return payments.reconcile_paid_amounts(
        sources["invoice"], sources["close_confirmation"]
    )


def duplicate_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Find invoices paid the same amount by multiple checks."""
    return payments.duplicate_payments(
        Sources.from_folder(spark, folder)["close_confirmation"]
    )


def currency_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find invoices requested or paid in a currency other than their billing currency."""
    sources = Sources.from_folder(spark, folder)
    return payments.currency_conflicts(
        sources["invoice"], sources["payment_request"], sources["close_confirmation"]
    )


def check_remittances(spark: SparkSession, folder: str) -> DataFrame:
    """Sum payments per customer check, with subtotals for open and unknown invoices."""
    sources = Sources.from_folder(spark, folder)
    return payments.check_remittances(sources["close_confirmation"], sources["invoice"])


def linked_check_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group checks that share invoices and therefore must be reconciled together."""
    return payments.group_linked_checks(
        Sources.from_folder(spark, folder)["close_confirmation"]
    )


def unapplied_cash_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Match payments without a usable invoice id to the open invoices they most likely settle."""
    sources = Sources.from_folder(spark, folder)
    return cash.match_unapplied_cash(sources["close_confirmation"], sources["invoice"])


def duplicate_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Find invoices that a carrier submitted more than once under the same number."""
    return invoices.duplicate_invoices(Sources.from_folder(spark, folder)["invoice"])


def near_duplicate_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Find equal charges from the same carrier whose invoice numbers differ by one character."""
    return invoices.near_duplicate_invoices(
        Sources.from_folder(spark, folder)["invoice"]
    )


def invoice_amount_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find invoices with amounts far above the median for their carrier and currency."""
    return invoices.find_amount_outliers(Sources.from_folder(spark, folder)["invoice"])


def monetary_unit_audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a deterministic sample of closed invoices per currency, weighted by amount."""
    return invoices.draw_monetary_unit_sample(
        Sources.from_folder(spark, folder)["invoice"]
    )


def feed_file_register(spark: SparkSession, folder: str) -> DataFrame:
    """List every feed file with its record counts, id range and invoice load failure rate."""
    sources = Sources.from_folder(spark, folder)
    return feeds.build_file_register(sources.messages(), sources["task_error"])


def control_number_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Detect missing feed files from gaps in each feed's control numbers."""
    return feeds.find_control_number_gaps(Sources.from_folder(spark, folder).messages())


def redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find feed files that were reloaded under a new name."""
    return feeds.redelivered_files(Sources.from_folder(spark, folder).messages())


def late_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Find messages that were loaded out of order by more than two days."""
    return feeds.find_late_messages(Sources.from_folder(spark, folder).messages())


def orphan_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Find feed messages that match no invoice, and suggest one where the id is only malformed."""
    sources = Sources.from_folder(spark, folder)
    return feeds.orphan_messages(sources.messages(), sources["invoice"])


def unanswered_request_files(
    spark: SparkSession, folder: str, config: RunConfig = PINNED_RUN
) -> DataFrame:
    """Find request files that probably never reached the customer."""
    sources = Sources.from_folder(spark, folder)
    return feeds.unanswered_request_files(
        sources["payment_request"], sources["post_confirmation"], config
    )


def accounting_chain_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Explain why an invoice's accounting attributes are missing or ambiguous."""
    return accounting.audit_chains(Sources.from_folder(spark, folder))


def amount_allocation_by_company(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate each open invoice's amount across all company codes of its freight bills."""
    return accounting.allocate_by_company(Sources.from_folder(spark, folder))


def invoice_copy_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Trace all direct and transitive copies of each invoice."""
    return accounting.trace_copy_lineage(Sources.from_folder(spark, folder))
