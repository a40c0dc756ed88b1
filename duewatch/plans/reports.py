"""Build the summary report and the customer and provider worklists."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_format, desc

from duewatch.config import RunConfig
from duewatch.functions.codes import normalize_code
from duewatch.functions.money import total
from duewatch.operators.edits import with_placeholder
from duewatch.reconciliation.run import Reconciliation
from duewatch.reconciliation.series import RunSeries
from duewatch.sources.catalog import Sources
from duewatch.storage.scratch import materialize

SUMMARY = "summary"
CUSTOMER = "customer"
PROVIDER = "provider"
REPORTS = (SUMMARY, CUSTOMER, PROVIDER)

# Column names mapped to display headers, in output order. Consumers depend on these layouts.
SUMMARY_HEADERS = {
    "scac": "SCAC",
    "currency": "CURRENCY",
    "issue_category": "ISSUE CATEGORY",
    "issue_owner": "ISSUE OWNER",
    "invoice_cnt": "Invoice Cnt",
    "invoice_amt": "Invoice Amt",
}
WORKLIST_HEADERS = {
    "vendor": "SCAC",
    "currency": "PAYMT CURRENCY",
    "issue_category": "ISSUE CATEGORY",
    "issue_details": "ISSUE DETAILS",
    "days_past_due": "DAYS (PAST DUE)",
    "days_since_forwarded": "DAYS (FORWARDED)",
    "forwarded_inv_id": "INV_ID (810)",
    "inv_key": "INV_KEY (CARRIER)",
    "business_unit": "INV BUSINESS UNIT",
    "account_number": "ACCOUNT NUMBER",
    "vendor_number": "VENDOR NUMBER",
    "company_code": "COMPANY CODE",
    "amount": "PAYMT REQ AMT",
    "due_date": "INV DUE DATE",
    "forwarded_date": "PAYMT FORWARDED DATE",
    "forwarded_info": "810 FILE INFO",
    "post_received": "RECVD 824A?",
    "post_date": "824A RECVD DATE",
    "post_action": "824A ACT CODE",
    "booking_key": "824A BOOKING KEY",
    "post_info": "824A FILE INFO",
    "close_received": "RECVD 824B?",
    "check_num": "Check# In 824B",
    "close_date": "824B RECVD DATE",
    "close_info": "824B FILE INFO",
    "inv_id": "INV_ID ({provider})",
    "payment_state": "PAYMT STATUS",
    "review_remarks": "REVIEW REMARKS",
    "reviewed_by": "REVIEWED BY",
    "reviewed_on": "REVIEWED ON",
}
WORKLIST_DATES = ("due_date", "forwarded_date", "post_date", "close_date")
WORKLIST_DATE_FORMAT = "MM-dd-yyyy"

# Row added to an empty worklist to show that the job ran; all other columns are null.
PLACEHOLDER = {"vendor": "No Records", "forwarded_inv_id": "", "inv_id": ""}


def payment_visibility(
    sources: Sources,
    config: RunConfig,
    report_names: Collection[str] = REPORTS,
    series: RunSeries | None = None,
) -> dict[str, DataFrame]:
    """Return the requested reports by name, computing the reported rows once for consistency.

    Summary-only runs skip accounting attributes, and worklist-only runs skip other owners' rows.
    A run that is part of a `series` reuses the rows materialized by that series.
    """
    if not report_names or not set(report_names) <= set(REPORTS):
        raise ValueError(f"choose one or more of the reports {', '.join(REPORTS)}")
    run = series.run(sources, config) if series else Reconciliation(sources, config)
    owner_labels = {CUSTOMER: config.customer_label, PROVIDER: config.provider_label}
    owners = {
        report: owner
        for report, owner in owner_labels.items()
        if report in report_names
    }
    if not owners:
        return {SUMMARY: build_summary_report(run.reported_in_brief)}
    input_df = (
        run.reported if SUMMARY in report_names else run.reported_to(owners.values())
    )
    reported_df = input_df if series else materialize(input_df, "reported")
    summary = (
        {SUMMARY: build_summary_report(reported_df)} if SUMMARY in report_names else {}
    )
    return summary | {
        report: build_owner_report(reported_df, owner)
        for report, owner in owners.items()
    }


def build_summary_report(reported_df: DataFrame) -> DataFrame:
    """Build the summary report, sorted by descending invoice count."""
    return sort_report(SUMMARY, summarize(reported_df))


def summarize(reported_df: DataFrame) -> DataFrame:
    """Aggregate row counts and amounts by carrier, currency, category and owner.

    Totals are per row: an invoice with two checks or errors counts twice. Owners are grouped by
    normalized name, and each group is labeled with the spelling that sorts first.
    """
    group_keys = ["scac", "currency", "issue_category"]
    subtotals_df = (
        reported_df.withColumnRenamed("vendor", "scac")
        .groupBy(*group_keys, "issue_owner")
        .agg(count("*").alias("invoice_cnt"), F.sum("amount").alias("invoice_amt"))
    )
    summary_df = subtotals_df.groupBy(*group_keys, normalize_code("issue_owner")).agg(
        F.min("issue_owner").alias("issue_owner"),
        F.sum("invoice_cnt").alias("invoice_cnt"),
        total("invoice_amt").alias("invoice_amt"),
    )
    return summary_df.select(*SUMMARY_HEADERS)


def build_owner_report(reported_df: DataFrame, owner: str) -> DataFrame:
    """Build one owner's worklist, with a `PLACEHOLDER` row if it would otherwise be empty."""
    worklist_df = format_worklist_dates(reported_df.where(col("issue_owner") == owner))
    return sort_report(
        CUSTOMER, with_placeholder(worklist_df.select(*WORKLIST_HEADERS), PLACEHOLDER)
    )


def format_worklist_dates(details_df: DataFrame) -> DataFrame:
    """Format the `WORKLIST_DATES` columns as display strings."""
    return details_df.withColumns(
        {name: date_format(name, WORKLIST_DATE_FORMAT) for name in WORKLIST_DATES}
    )


def sort_report(report: str, df: DataFrame) -> DataFrame:
    """Sort a summary by descending count, or a worklist by carrier with the most overdue first."""
    if report == SUMMARY:
        return df.orderBy(
            desc("invoice_cnt"), "scac", "currency", "issue_category", "issue_owner"
        )
    return df.orderBy("vendor", desc("days_past_due"), "inv_id")


def with_headers(report: str, df: DataFrame, config: RunConfig) -> DataFrame:
    """Rename a report's columns to their display headers."""
    provider = config.provider_label.upper()
    headers = {
        name: header.format(provider=provider)
        for name, header in _get_headers(report).items()
    }
    return df.toDF(*(headers.get(name, name) for name in df.columns))


def without_headers(report: str, df: DataFrame) -> DataFrame:
    """Restore the column names changed by `with_headers`; extra trailing columns keep theirs."""
    columns = list(_get_headers(report))
    return df.toDF(*columns, *df.columns[len(columns) :])


def _get_headers(report: str) -> dict[str, str]:
    return SUMMARY_HEADERS if report == SUMMARY else WORKLIST_HEADERS
