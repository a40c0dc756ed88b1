"""Select the invoices in scope for a run and look up invoices by variants of their ID."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, count, explode, when

from duewatch.functions.codes import is_code
from duewatch.functions.logic import all_not_null
from duewatch.functions.times import start_of_day
from duewatch.operators.joins import filter_by_keys

# Invoice statuses, grouped by whether payment is still owed to the carrier.
OWED = ("Open", "Hold")
SETTLED = ("Closed", "Void")


def filter_open_invoices(invoices: DataFrame) -> DataFrame:
    """Return open invoices, excluding those that are closed, voided or on hold."""
    return invoices.where(is_code("status", "Open"))


def filter_overdue_invoices(invoices: DataFrame, run_date: date) -> DataFrame:
    """Return open invoices due before the run date, excluding those with a null due date."""
    return filter_open_invoices(invoices).where(col("due_ts") < start_of_day(run_date))


def get_forwarded_ids(requests: DataFrame) -> DataFrame:
    """Return the distinct `inv_id` values that have been sent for payment."""
    return requests.where(all_not_null("inv_id", "msg_id")).select("inv_id").distinct()


def get_forwarded_overdue_invoices(
    invoices: DataFrame, requests: DataFrame, run_date: date
) -> DataFrame:
    """Return one row per overdue invoice that has been sent for payment."""
    return filter_overdue_invoices(invoices, run_date).join(
        get_forwarded_ids(requests), "inv_id"
    )


def build_invoice_lookup(
    invoices: DataFrame, id_variants: Sequence[Column], lookup_keys: DataFrame
) -> DataFrame:
    """Match each `spelling` in `lookup_keys` against the invoices' non-empty ID variants.

    Returns the `candidate_count` and, if the match is unique, its ID as `suggested_inv_id`.
    """
    exploded = invoices.select(
        "inv_id", explode(array_distinct(array(*id_variants))).alias("spelling")
    )
    return (
        filter_by_keys(exploded.where(col("spelling") != ""), lookup_keys, ["spelling"])
        .groupBy("spelling")
        .agg(
            count("*").alias("candidate_count"),
            when(count("*") == 1, F.min("inv_id")).alias("suggested_inv_id"),
        )
    )
