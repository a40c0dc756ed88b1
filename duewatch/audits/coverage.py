"""Report coverage audits: omitted, double-counted and unrouted issues."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from duewatch.config import RunConfig
from duewatch.functions.codes import normalize_code, is_code
from duewatch.functions.logic import is_true, all_not_null
from duewatch.functions.money import sum_or_zero
from duewatch.functions.times import calendar_day, days_since
from duewatch.operators.joins import lookup
from duewatch.reconciliation.rules import meets_min_request_age, is_within_grace_period

_INVOICE_COLUMNS = ("vendor", "currency", "amount")


def measure_double_counting(reported: DataFrame) -> DataFrame:
    """Compare the summary's row-level totals with invoice-level totals per carrier and currency."""
    amount = col("amount")
    row_count = col("count")
    return (
        reported.groupBy("inv_id", *_INVOICE_COLUMNS)
        .count()
        .groupBy("vendor", "currency")
        .agg(
            F.sum(row_count).alias("row_count"),
            count("*").alias("invoice_count"),
            count_if(row_count > 1).alias("multiplied_invoices"),
            sum_or_zero(amount * row_count).alias("row_amount"),
            sum_or_zero(amount).alias("invoice_amount"),
            sum_or_zero(amount * (row_count - 1)).alias("overstated_amount"),
        )
    )


def find_unrouted_issues(reported: DataFrame, config: RunConfig) -> DataFrame:
    """Find reported issues on neither worklist or without a category, per invoice and reason."""
    owner = col("issue_owner")
    reason = (
        when(owner.isNull(), "no_owner")
        .when(~owner.isin(*config.owners), "other_owner")
        .when(col("issue_category").isNull(), "no_category")
    )
    detail_cols = [
        *_INVOICE_COLUMNS,
        "days_past_due",
        "issue_category",
        "issue_owner",
        "reviewed_by",
    ]
    return (
        reported.withColumn("reason", reason)
        .where(all_not_null("reason"))
        .groupBy("inv_id", "reason", *detail_cols)
        .agg(count("*").alias("row_count"))
    )


def find_unreported_invoices(
    overdue: DataFrame, issues: DataFrame, config: RunConfig
) -> DataFrame:
    """Find overdue invoices missing from the reports, with the reason each is excluded."""
    is_due = ~is_true(is_within_grace_period(config))
    reporting_status = issues.groupBy("inv_id").agg(
        bool_or(is_due).alias("is_due"),
        # Null if none of the invoice's due rows has a dated request.
        bool_or(when(is_due, meets_min_request_age(config))).alias("is_reported"),
    )
    reason = (
        when(col("is_due").isNull(), "never_forwarded")
        .when(~col("is_due"), "grace")
        .when(col("is_reported").isNull(), "undated_request")
        .otherwise("recently_forwarded")
    )
    return (
        overdue.join(reporting_status, "inv_id", "left")
        .where(~is_true("is_reported"))
        .select(
            "inv_id",
            reason.alias("reason"),
            *_INVOICE_COLUMNS,
            days_since("due_ts", config.run_date).alias("days_past_due"),
        )
    )


def threshold_sensitivity(
    issues: DataFrame,
    config: RunConfig,
    grace_days: Sequence[int] = (0, 2, 7),
    min_age_days: Sequence[int] = (0, 5, 10, 30),
) -> DataFrame:
    """Compute the row count and amount that each pair of thresholds would report, per currency."""
    scenarios = []
    for grace, min_age in product(grace_days, min_age_days):
        scenario_config = replace(config, grace_days=grace, min_age_days=min_age)
        scenarios.append(
            struct(
                lit(grace).alias("grace_days"),
                lit(min_age).alias("min_age_days"),
                (
                    meets_min_request_age(scenario_config)
                    & ~is_true(is_within_grace_period(scenario_config))
                ).alias("is_reported"),
            )
        )
    return (
        issues.groupBy(
            "currency", "issue_category", "days_past_due", "days_since_forwarded"
        )
        .agg(count("*").alias("rows"), F.sum("amount").alias("amount"))
        .select("currency", "rows", "amount", inline(array(*scenarios)))
        .where("is_reported")
        .groupBy("grace_days", "min_age_days", "currency")
        .agg(F.sum("rows").alias("row_count"), sum_or_zero("amount").alias("amount"))
    )


def find_invoices_hidden_by_resend(
    overdue: DataFrame, requests: DataFrame, config: RunConfig
) -> DataFrame:
    """Find overdue invoices whose first request is old enough to report but whose latest is not."""
    overdue_requests = lookup(
        requests.where(all_not_null("msg_id")),
        overdue.select("inv_id"),
        ["inv_id"],
        "left_semi",
    )
    request_history = (
        overdue_requests.groupBy("inv_id", "msg_id")
        .agg(F.min(calendar_day("file_ts")).alias("sent_on"))
        .groupBy("inv_id")
        .agg(
            F.min("sent_on").alias("first_forwarded"),
            max_by("sent_on", "msg_id").alias("last_forwarded"),
            count("*").alias("request_count"),
        )
        .withColumn("days_waiting", days_since("first_forwarded", config.run_date))
    )
    hidden_invoices = request_history.where(
        (col("days_waiting") > config.min_age_days)
        & (days_since("last_forwarded", config.run_date) <= config.min_age_days)
    )
    return overdue.select("inv_id", *_INVOICE_COLUMNS).join(hidden_invoices, "inv_id")


def superseded_rejects(responses: DataFrame) -> DataFrame:
    """Find invoices with a reject and another result, and flag if the discarded reject is newer."""
    is_reject = is_code("result", "Reject")
    # Reduce each invoice to one row per reject message and one per other result type.
    results = (
        responses.where(all_not_null("inv_id"))
        .withColumn("result", normalize_code("result_type"))
        .groupBy(
            "inv_id", "result", when(is_reject, col("msg_id")).alias("reject_msg_id")
        )
        .agg(F.max("msg_id").alias("msg_id"))
    )
    last_reject_id = F.max("reject_msg_id")
    last_other_id = F.max(when(~is_reject, col("msg_id")))
    return (
        results.groupBy("inv_id")
        .agg(
            (bool_or(is_reject) & bool_or(~is_reject)).alias("is_conflict"),
            (count_if(~is_reject) + 1).alias("result_count"),
            count("reject_msg_id").alias("reject_count"),
            last_reject_id.alias("last_reject_msg_id"),
            last_other_id.alias("last_other_msg_id"),
            is_true(last_reject_id > last_other_id).alias("reject_is_newer"),
        )
        .where("is_conflict")
        .drop("is_conflict")
    )
