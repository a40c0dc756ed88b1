"""Invoice audits: duplicate billing, amount outliers and monetary unit sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, greatest, least, struct

from duewatch.functions.codes import is_code
from duewatch.functions.identifiers import normalize_invoice_key
from duewatch.functions.logic import all_not_null
from duewatch.functions.money import MONEY_TYPE, safe_divide, total
from duewatch.operators.joins import lookup
from duewatch.operators.ordered import lower_median, with_running_aggregate
from duewatch.operators.similarity import find_single_edit_pairs
from duewatch.storage.scratch import materialize

_CHARGE_KEYS = ("vendor", "currency", "amount")


def duplicate_invoices(invoices: DataFrame) -> DataFrame:
    """Find invoices with the same charge and invoice number, ignoring case and punctuation.

    The invoice due first in each group is treated as the original and excluded from the result.
    """
    dedup_keys = [*_CHARGE_KEYS, "clean_key"]
    candidates = _prepare_for_matching(invoices)
    sort_key = struct(col("due_ts").isNull(), "due_ts", "inv_id")
    duplicate_groups = (
        candidates.groupBy(*dedup_keys)
        .agg(
            F.min(sort_key)["inv_id"].alias("original_inv_id"),
            count("*").alias("group_size"),
        )
        .where(col("group_size") > 1)
    )
    return (
        lookup(candidates, duplicate_groups, dedup_keys, "inner")
        .where(col("inv_id") != col("original_inv_id"))
        .select("inv_id", "original_inv_id", *dedup_keys, "status", "group_size")
    )


def near_duplicate_invoices(invoices: DataFrame) -> DataFrame:
    """Find pairs of invoices for the same charge whose numbers differ by a single edit."""
    candidates = _prepare_for_matching(invoices).select(
        *_CHARGE_KEYS, "clean_key", "inv_id"
    )
    pairs = find_single_edit_pairs(candidates, _CHARGE_KEYS, "clean_key")
    sides = []
    for side in ("one", "other"):
        pairs = pairs.join(
            candidates.toDF(*_CHARGE_KEYS, side, f"{side}_id"), [*_CHARGE_KEYS, side]
        )
        sides.append(struct(col(f"{side}_id").alias("id"), col(side).alias("key")))
    first = least(*sides)
    second = greatest(*sides)
    return pairs.select(
        first["id"].alias("inv_id_a"),
        second["id"].alias("inv_id_b"),
        *_CHARGE_KEYS,
        first["key"].alias("key_a"),
        second["key"].alias("key_b"),
    )


def find_amount_outliers(
    invoices: DataFrame, min_group_size: int = 20, max_deviations: int = 10
) -> DataFrame:
    """Find high outliers per carrier and currency using the median absolute deviation (MAD).

    Small groups and groups that mostly charge one flat rate have no usable MAD and are skipped.
    """
    group_keys = ["vendor", "currency"]
    charges = invoices.where((col("amount") > 0) & all_not_null(*group_keys)).select(
        "inv_id", *_CHARGE_KEYS
    )
    medians = lower_median(charges, group_keys, "amount").where(
        col("row_count") >= min_group_size
    )
    medians = materialize(
        medians.select(*group_keys, col("median").alias("median_amount")), "medians"
    )
    with_median = lookup(charges, medians, group_keys, "inner")
    deviation = (col("amount") - col("median_amount")).cast(MONEY_TYPE)
    group_mads = lower_median(
        with_median.withColumn("deviation", F.abs(deviation)), group_keys, "deviation"
    )
    group_stats = medians.join(
        group_mads.select(*group_keys, col("median").alias("median_deviation")),
        group_keys,
    )
    mad = col("median_deviation")
    return (
        lookup(charges, group_stats.where(mad > 0), group_keys, "inner")
        .where(deviation > max_deviations * mad)
        .withColumn("score", safe_divide(deviation, mad))
    )


def draw_monetary_unit_sample(invoices: DataFrame, points: int = 100) -> DataFrame:
    """Draw a deterministic sample of closed invoices, weighting every monetary unit equally.

    Each currency's running total, ordered by invoice id, gets `points` evenly spaced sampling
    points, the last at its end. An invoice is selected if any fall in its range; `hits` counts them.
    """
    closed = invoices.where(
        is_code("status", "Closed") & (col("amount") > 0) & all_not_null("currency")
    ).select("inv_id", "currency", "vendor", "amount")
    running_totals = with_running_aggregate(
        closed, ["currency"], ["inv_id"], "start", "sum", "amount"
    )
    currency_totals = closed.groupBy("currency").agg(
        total("amount").alias("total_amount")
    )
    start = col("start").cast(MONEY_TYPE)
    end = (col("start") + col("amount")).cast(MONEY_TYPE)

    def count_points_up_to(position: Column) -> Column:
        return call_function("div", position * points, col("total_amount"))

    return (
        lookup(running_totals, currency_totals, ["currency"], "inner")
        .select(
            *closed.columns,
            end.alias("running_amount"),
            "total_amount",
            (count_points_up_to(end) - count_points_up_to(start))
            .cast("int")
            .alias("hits"),
        )
        .where(col("hits") > 0)
    )


def _prepare_for_matching(invoices: DataFrame) -> DataFrame:
    valid_invoices = invoices.where(
        all_not_null(*_CHARGE_KEYS) & col("inv_key").rlike(r"\p{Alnum}")
    )
    return valid_invoices.withColumn("clean_key", normalize_invoice_key("inv_key"))
