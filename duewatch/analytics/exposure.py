"""Outstanding amounts by age, company, carrier and day, always aggregated per currency."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    date_add,
    date_sub,
    desc,
    explode,
    greatest,
    grouping,
    lead,
    least,
    lit,
    sequence,
    when,
)

from duewatch.functions.money import MONEY_TYPE, safe_divide, total, sum_or_zero
from duewatch.functions.times import calendar_day, days_since
from duewatch.operators.joins import lookup
from duewatch.operators.ranking import top_per_key
from duewatch.reconciliation.invoices import get_forwarded_ids, filter_open_invoices


def build_aging_report(
    invoices: DataFrame, requests: DataFrame, run_date: date
) -> DataFrame:
    """Sum open amounts into aging buckets by carrier, currency and forwarding status."""
    days_past_due = days_since("due_ts", run_date)
    buckets = {
        "not_due": days_past_due <= 0,
        "days_1_30": days_past_due.between(1, 30),
        "days_31_60": days_past_due.between(31, 60),
        "days_61_90": days_past_due.between(61, 90),
        "over_90": days_past_due > 90,
        "undated": days_past_due.isNull(),
    }
    bucket_totals = [
        sum_or_zero(when(condition, col("amount"))).alias(name)
        for name, condition in buckets.items()
    ]
    return (
        filter_open_invoices(invoices)
        .join(
            get_forwarded_ids(requests).withColumn("forwarded", lit(True)),
            "inv_id",
            "left",
        )
        .fillna(False, ["forwarded"])
        .groupBy("vendor", "currency", "forwarded")
        .agg(count("*").alias("invoice_count"), *bucket_totals)
    )


def exposure_by_company(booked_invoices: DataFrame) -> DataFrame:
    """Roll up invoices (one input row each) to business unit, company and currency `level`."""
    keys = ["currency", "company_code", "business_unit"]
    level = (
        when(grouping("company_code") == 1, "currency")
        .when(grouping("business_unit") == 1, "company")
        .otherwise("unit")
    )
    totals = booked_invoices.groupingSets([keys, keys[:2], keys[:1]], *keys).agg(
        level.alias("level"),
        count("*").alias("invoice_count"),
        total("amount").alias("amount"),
        F.max("days_past_due").alias("max_days_past_due"),
    )
    return totals.select("level", *keys, "invoice_count", "amount", "max_days_past_due")


def get_top_invoices_per_carrier(
    invoices: DataFrame, run_date: date, top_n: int = 5
) -> DataFrame:
    """Return the largest invoices per carrier and currency, with their `share` of the total."""
    group_keys = ["vendor", "currency"]
    positive_invoices = invoices.where(col("amount") > 0)
    top_invoices = top_per_key(
        positive_invoices, group_keys, [desc("amount"), "due_ts", "inv_id"], top_n
    )
    totals = positive_invoices.groupBy(*group_keys).agg(F.sum("amount").alias("total"))
    return lookup(top_invoices, totals, group_keys, "inner").select(
        *group_keys,
        "position",
        "inv_id",
        "amount",
        days_since("due_ts", run_date).alias("days_past_due"),
        safe_divide(col("amount"), col("total")).alias("share"),
    )


def compute_daily_backlog(
    milestones: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute the start-of-day backlog of forwarded, past-due, unpaid invoices per currency.

    Each invoice emits an entry and an exit delta instead of a row for every day in the backlog.
    The running total then processes at most one row per day.
    """
    end_exclusive = lit(end_date + timedelta(days=1))
    entry_date = greatest(
        date_add(greatest(calendar_day("due_ts"), calendar_day("sent_ts")), 1),
        lit(start_date),
    )
    exit_date = least(date_add(calendar_day("paid_ts"), 1), end_exclusive)
    deltas = explode(create_map(lit(1), entry_date, lit(-1), exit_date)).alias(
        "sign", "moved_on"
    )
    daily_deltas = (
        milestones.where(col("due_ts").isNotNull() & (entry_date < exit_date))
        .select("currency", "amount", deltas)
        .groupBy("currency", "moved_on")
        .agg(
            F.sum("sign").alias("invoices"),
            sum_or_zero(col("sign") * col("amount")).alias("amount"),
        )
    )
    day_window = Window.partitionBy("currency").orderBy("moved_on")
    running_totals = daily_deltas.select(
        "currency",
        "moved_on",
        date_sub(lead("moved_on").over(day_window), 1).alias("holds_until"),
        F.sum("invoices").over(day_window).alias("invoice_count"),
        F.sum("amount").over(day_window).cast(MONEY_TYPE).alias("amount"),
    )
    return running_totals.where(col("invoice_count") > 0).select(
        explode(sequence("moved_on", "holds_until")).alias("backlog_date"),
        "currency",
        "invoice_count",
        "amount",
    )
