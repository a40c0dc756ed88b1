"""Per-carrier invoice rejection and payment metrics.

The data can be heavily skewed by carrier. It is always pre-aggregated to weeks or day counts, so
per-carrier windows and medians are bounded by the date range rather than the invoice count.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    greatest,
    lit,
    median,
    percentile_approx,
    product,
    unix_date,
)

from duewatch.analytics.milestones import filter_dated_messages, get_first_seen_times
from duewatch.functions.codes import is_code
from duewatch.functions.logic import all_not_null
from duewatch.functions.times import calendar_day, hours_between, week_start
from duewatch.sources.catalog import Sources


def detect_reject_spikes(
    responses: DataFrame,
    invoices: DataFrame,
    prior_weeks: int = 8,
    min_rejects: int = 5,
) -> DataFrame:
    """Count weekly responses and rejects per carrier, flagging reject rates over twice baseline.

    The baseline covers the previous `prior_weeks` calendar weeks, including any with no responses.
    """
    per_invoice = (
        responses.where(all_not_null("inv_id", "msg_id", "file_ts"))
        .groupBy("inv_id", "msg_id", "file_ts")
        .agg(bool_or(is_code("result_type", "Reject")).alias("is_reject"))
        .groupBy("inv_id", week_start("file_ts").alias("week_start"))
        .agg(count("*").alias("answers"), count_if("is_reject").alias("rejects"))
    )
    weekly = (
        per_invoice.join(invoices.where(all_not_null("vendor")), "inv_id")
        .groupBy("vendor", "week_start")
        .agg(
            F.sum("answers").alias("answer_count"),
            F.sum("rejects").alias("reject_count"),
        )
    )
    week_window = Window.partitionBy("vendor").orderBy(unix_date("week_start"))
    baseline_window = week_window.rangeBetween(-7 * prior_weeks, -1)
    with_baseline = weekly.withColumns(
        {
            "prior_answers": coalesce(
                F.sum("answer_count").over(baseline_window), lit(0)
            ),
            "prior_rejects": coalesce(
                F.sum("reject_count").over(baseline_window), lit(0)
            ),
        }
    )
    # Cross-multiply the rates so rounding cannot flag exactly twice the baseline as a spike.
    current_scaled = col("reject_count").cast("decimal(18,0)") * col("prior_answers")
    baseline_scaled = col("prior_rejects").cast("decimal(18,0)") * col("answer_count")
    is_spike = (col("reject_count") >= min_rejects) & (
        current_scaled > 2 * baseline_scaled
    )
    return with_baseline.withColumn("is_spike", is_spike)


def build_carrier_scorecard(sources: Sources) -> DataFrame:
    """Summarize resends, rejects, payments and payment times of forwarded invoices per carrier."""
    sent_invoices = (
        filter_dated_messages(sources["payment_request"])
        .groupBy("inv_id")
        .agg(
            F.min("file_ts").alias("sent_ts"),
            (F.min("msg_id") < F.max("msg_id")).alias("resent"),
        )
    )
    rejects = sources["post_confirmation"].where(is_code("result_type", "Reject"))
    return (
        sources["invoice"]
        .join(sent_invoices, "inv_id")
        .join(get_first_seen_times(rejects, "rejected_ts"), "inv_id", "left")
        .join(
            get_first_seen_times(sources["close_confirmation"], "paid_ts"),
            "inv_id",
            "left",
        )
        .groupBy("vendor")
        .agg(
            count("*").alias("invoice_count"),
            count_if("resent").alias("resent_count"),
            count("rejected_ts").alias("rejected_count"),
            count("paid_ts").alias("paid_count"),
            avg((calendar_day("paid_ts") <= calendar_day("due_ts")).cast("int")).alias(
                "on_time_rate"
            ),
            median(datediff(calendar_day("paid_ts"), calendar_day("sent_ts"))).alias(
                "median_days_to_pay"
            ),
        )
    )


def estimate_payment_survival_curve(milestones: DataFrame, run_date: date) -> DataFrame:
    """Compute the Kaplan-Meier estimate of each carrier's share of invoices unpaid after `days`.

    Invoices still unpaid on the run date are right-censored at that date.
    """
    elapsed_days = datediff(
        coalesce(calendar_day("paid_ts"), lit(run_date)), calendar_day("sent_ts")
    )
    durations = milestones.groupBy(
        "vendor", greatest(elapsed_days, lit(0)).alias("days")
    ).agg(count("*").alias("ended"), count("paid_ts").alias("paid_count"))
    carrier_window = Window.partitionBy("vendor")
    survival_factor = 1 - col("paid_count") / col("at_risk")
    return (
        durations.withColumn(
            "at_risk", F.sum("ended").over(carrier_window.orderBy(desc("days")))
        )
        .where(col("paid_count") > 0)
        .select("vendor", "days", "at_risk", "paid_count")
        .withColumn(
            "unpaid_share",
            product(survival_factor).over(carrier_window.orderBy("days")),
        )
    )


def estimate_payment_time_percentiles(
    milestones: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate per-carrier percentiles of the hours from first request to first payment.

    Each estimate is an observed duration with a relative rank error of at most 1 / `accuracy`.
    """
    percentiles = percentile_approx(
        hours_between("sent_ts", "paid_ts"), [0.5, 0.9, 0.99], accuracy
    )
    return (
        milestones.where(col("paid_ts") >= col("sent_ts"))
        .groupBy("vendor")
        .agg(
            count("*").alias("invoice_count"),
            percentiles[0].alias("p50_hours"),
            percentiles[1].alias("p90_hours"),
            percentiles[2].alias("p99_hours"),
        )
    )
