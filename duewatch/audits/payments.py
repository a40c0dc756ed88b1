"""Reconcile reported payments against invoices and against each other.

A payment is the latest report per check and invoice, so repeated reports are not double-counted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    when,
)

from duewatch.functions.codes import normalize_currency, is_code
from duewatch.functions.logic import all_not_null
from duewatch.functions.money import MONEY_TYPE, sum_or_zero
from duewatch.operators.graphs import connected_components
from duewatch.operators.joins import lookup
from duewatch.reconciliation.messages import get_latest_payments, latest_requests
from duewatch.storage.scratch import materialize


def reconcile_paid_amounts(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Compare paid and approved amounts for every paid or closed invoice and assign a `verdict`.

    The verdicts are 'closed_unpaid', 'unknown' (an amount or currency is missing),
    'other_currency', 'exact', 'short' and 'over'. Only payments in the invoice currency are summed.
    """
    currency_totals = (
        get_latest_payments(payments)
        .groupBy("inv_id", normalize_currency("paid_currency").alias("paid_in"))
        .agg(
            count("*").alias("payments"),
            F.sum("paid_amount").alias("paid"),
            bool_and(all_not_null("paid_amount", "paid_currency")).alias("is_complete"),
        )
    )
    is_same_currency = col("paid_in") == normalize_currency("currency")
    paid_total = sum_or_zero(when(is_same_currency, col("paid")))
    difference = (paid_total - col("amount")).cast(MONEY_TYPE)
    verdict = (
        when(count("payments") == 0, "closed_unpaid")
        .when(
            ~(all_not_null("amount", "currency") & bool_and("is_complete")), "unknown"
        )
        .when(~bool_and(is_same_currency), "other_currency")
        .when(difference < 0, "short")
        .when(difference > 0, "over")
        .otherwise("exact")
    )
    return (
        invoices.join(currency_totals, "inv_id", "left")
        .where(all_not_null("payments") | is_code("status", "Closed"))
        .groupBy("inv_id", "currency", "amount")
        .agg(
            coalesce(F.sum("payments"), lit(0)).alias("payment_count"),
            paid_total.alias("paid_total"),
            difference.alias("difference"),
            verdict.alias("verdict"),
        )
    )


def duplicate_payments(payments: DataFrame) -> DataFrame:
    """Find invoices paid the same amount by multiple checks, with the recoverable excess."""
    dedup_keys = ["inv_id", "paid_currency", "paid_amount"]
    excess_amount = col("paid_amount") * (col("check_count") - 1)
    return (
        _get_latest_check_payments(payments)
        .where((col("paid_amount") > 0) & all_not_null("paid_currency"))
        .select(*dedup_keys, "check_num")
        .distinct()
        .groupBy(*dedup_keys)
        .agg(
            count("*").alias("check_count"),
            F.min("check_num").alias("first_check"),
            F.max("check_num").alias("last_check"),
        )
        .where(col("check_count") > 1)
        .withColumn("excess_amount", excess_amount.cast(MONEY_TYPE))
    )


def currency_conflicts(
    invoices: DataFrame, requests: DataFrame, payments: DataFrame
) -> DataFrame:
    """Find invoices whose currency differs from that of their current request or payment."""
    current_requests = latest_requests(
        requests.select("inv_id", "msg_id", "request_currency")
    )
    current_payments = get_latest_payments(
        payments.select("inv_id", "check_num", "msg_id", "paid_currency")
    )
    message_currencies = _select_message_currency(
        current_requests, "request", "request_currency"
    ).unionByName(
        _select_message_currency(current_payments, "payment", "paid_currency")
    )
    normalized_invoices = invoices.withColumn(
        "invoice_currency", normalize_currency("currency")
    )
    return (
        lookup(message_currencies, normalized_invoices, ["inv_id"], "inner")
        .where(col("message_currency") != col("invoice_currency"))
        .groupBy("inv_id", "stage", "message_currency", "invoice_currency", "amount")
        .agg(F.max("msg_id").alias("last_msg_id"))
    )


def check_remittances(payments: DataFrame, invoices: DataFrame) -> DataFrame:
    """Sum payments per check and currency, with subtotals for open and unknown invoices."""
    invoice_statuses = invoices.select(
        "inv_id", is_code("status", "Open").alias("is_open")
    )
    paid_amount = col("paid_amount")
    is_open = col("is_open")
    return (
        lookup(_get_latest_check_payments(payments), invoice_statuses, ["inv_id"])
        .groupBy("check_num", "paid_currency")
        .agg(
            count_distinct("inv_id").alias("invoice_count"),
            sum_or_zero(paid_amount).alias("paid_total"),
            sum_or_zero(when(is_open, paid_amount)).alias("open_total"),
            sum_or_zero(when(is_open.isNull(), paid_amount)).alias("unknown_total"),
            F.min("file_ts").alias("first_ts"),
            F.max("file_ts").alias("last_ts"),
        )
    )


def group_linked_checks(payments: DataFrame) -> DataFrame:
    """Group checks into connected components, linked transitively by shared invoices.

    The group id is the smallest check number in the group. Superseded reports are included.
    """
    invoice_checks = payments.where(all_not_null("inv_id", "check_num")).select(
        "inv_id", "check_num"
    )
    # Linking an invoice's checks to its smallest (the hub) gives the same components as all pairs.
    hubs = materialize(
        invoice_checks.groupBy("inv_id").agg(F.min("check_num").alias("hub")), "hubs"
    )
    edges = lookup(invoice_checks, hubs, ["inv_id"], "inner").select("check_num", "hub")
    components = connected_components(edges.toDF("node", "neighbour")).toDF(
        "check_num", "group_id"
    )
    # Count each invoice only at its hub to avoid double counting.
    invoice_counts = hubs.groupBy(col("hub").alias("check_num")).count()
    checks = (
        invoice_checks.select("check_num")
        .distinct()
        .join(invoice_counts, "check_num", "left")
        .join(components, "check_num", "left")
        .withColumn("group_id", coalesce("group_id", "check_num"))
    )
    group_sizes = checks.groupBy("group_id").agg(
        count("*").alias("group_checks"), F.sum("count").alias("group_invoices")
    )
    return lookup(
        checks.select("check_num", "group_id"), group_sizes, ["group_id"], "inner"
    )


def _get_latest_check_payments(payments: DataFrame) -> DataFrame:
    return get_latest_payments(payments.where(all_not_null("check_num")))


def _select_message_currency(
    messages: DataFrame, stage: str, currency_col: str
) -> DataFrame:
    return messages.select(
        "inv_id",
        "msg_id",
        lit(stage).alias("stage"),
        normalize_currency(currency_col).alias("message_currency"),
    )
