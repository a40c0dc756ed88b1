"""Audits of every path in an invoice's accounting chain, whereas the reports select only one."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    explode,
    lit,
    row_number,
    when,
)

from duewatch.functions.logic import all_not_null
from duewatch.functions.money import MONEY_TYPE, prorate
from duewatch.functions.text import null_to_empty
from duewatch.operators.counting import count_members
from duewatch.operators.graphs import find_descendants
from duewatch.operators.joins import left_join, lookup, salted_left_join
from duewatch.operators.sizing import CROWDED_ROWS
from duewatch.reconciliation.accounting import get_payer_lines, get_payment_copies
from duewatch.reconciliation.invoices import filter_open_invoices
from duewatch.sources.catalog import Sources
from duewatch.storage.scratch import materialize

# Depth that a path reaches in the accounting chain.
_COPY, _LINE, _BILL, _COST = range(4)


def audit_chains(sources: Sources) -> DataFrame:
    """Report each invoice's first missing link, or whether its complete chains are consistent.

    `bill_count` and `variant_count` count the freight bills and (company code, business unit)
    pairs on complete chains. The verdict is 'ambiguous' if there is more than one variant.
    """
    invoices = sources["invoice"].select("inv_id")
    copies = materialize(get_payment_copies(sources, invoices).distinct(), "copies")
    lines = materialize(_enrich_payer_lines(sources, get_payer_lines(sources)), "lines")
    depths = (
        lookup(
            copies,
            lines.groupBy("copy_id").agg(F.max("depth").alias("depth")),
            ["copy_id"],
        )
        .groupBy("inv_id")
        .agg(coalesce(F.max("depth"), lit(_COPY)).alias("depth"))
    )
    counts = _count_bills_and_variants(copies, lines.where(col("depth") == _COST))
    depth = col("depth")
    verdict = (
        when(col("inv_nid").isNull(), "no_surrogate")
        .when(depth.isNull(), "no_payment_copy")
        .when(depth == _COPY, "no_payer_line")
        .when(depth == _LINE, "no_freight_bill")
        .when(depth == _BILL, "no_cost_element")
        .when(col("variant_count") > 1, "ambiguous")
        .otherwise("ok")
    )
    return (
        invoices.join(sources["invoice_ext"], "inv_id", "left")
        .join(depths, "inv_id", "left")
        .join(counts, "inv_id", "left")
        .select("inv_id", verdict.alias("verdict"), "bill_count", "variant_count")
        .fillna(0)
    )


def _count_bills_and_variants(
    copies: DataFrame, complete_lines: DataFrame
) -> DataFrame:
    """Count bills and variants in one pass by exploding each line into a row of each type."""
    bill = array("fb_id")
    variant = array("company_code", "business_unit")
    member_map = create_map(lit(True), bill, lit(False), variant)
    members = complete_lines.select(
        "copy_id", explode(member_map).alias("is_bill", "member")
    )
    is_bill, count = col("is_bill"), col("count")
    return (
        count_members(copies, members, "inv_id", "copy_id", ["is_bill"])
        .groupBy("inv_id")
        .agg(
            F.sum(when(is_bill, count)).alias("bill_count"),
            F.sum(when(~is_bill, count)).alias("variant_count"),
        )
    )


def allocate_by_company(sources: Sources) -> DataFrame:
    """Allocate each open invoice across its company codes in proportion to freight bill count.

    Shares are truncated to four decimals, and the remainder goes to the lowest code so they sum
    exactly. An invoice without a complete chain is allocated in full to the code ''.
    """
    invoices = filter_open_invoices(sources["invoice"]).where(all_not_null("amount"))
    copies = materialize(get_payment_copies(sources, invoices).distinct(), "copies")
    complete_lines = _enrich_payer_lines(
        sources, get_payer_lines(sources, copies)
    ).where(col("depth") == _COST)
    bills = complete_lines.select(
        "copy_id", "fb_id", null_to_empty("company_code").alias("company_code")
    )
    weights = count_members(
        copies, materialize(bills, "bills"), "inv_id", "copy_id", ["company_code"]
    ).withColumnRenamed("count", "bill_count")

    # Each window partition has one row per company code, regardless of the invoice's bill count.
    invoice_window = Window.partitionBy("inv_id")
    amount = col("amount")
    bill_count = col("bill_count")
    share = coalesce(
        prorate(amount, bill_count, F.sum(bill_count).over(invoice_window)), amount
    )
    is_first = row_number().over(invoice_window.orderBy("company_code")) == 1
    remainder = when(is_first, amount - F.sum("share").over(invoice_window)).otherwise(
        0
    )
    return (
        invoices.join(weights, "inv_id", "left")
        .withColumn("share", share)
        .select(
            "inv_id",
            null_to_empty("company_code").alias("company_code"),
            "currency",
            coalesce(bill_count, lit(0)).alias("bill_count"),
            (col("share") + remainder).cast(MONEY_TYPE).alias("allocated_amount"),
        )
    )


def trace_copy_lineage(sources: Sources) -> DataFrame:
    """Return each invoice's descendant copies of any type, with their distance in `hops`."""
    surrogate_keys = sources["invoice_ext"]
    roots = surrogate_keys.join(sources["invoice"].select("inv_id"), "inv_id").toDF(
        "inv_id", "root"
    )
    edges = (
        sources["invoice_master"]
        .select("master_nid", "inv_nid")
        .toDF("parent", "child")
    )
    copies = find_descendants(roots.select("root"), edges)
    copies_with_ids = lookup(
        copies, surrogate_keys.toDF("copy_inv_id", "node"), ["node"]
    )
    return lookup(copies_with_ids, roots, ["root"], "inner").select(
        "inv_id", col("node").alias("copy_nid"), "copy_inv_id", "hops"
    )


def _enrich_payer_lines(sources: Sources, lines: DataFrame) -> DataFrame:
    """Enrich payer lines with their business unit, company codes and chain `depth`.

    Bills are joined to company codes first, so the lines are joined only once. The lines incur a
    second, salted join only if a sketch detects a skewed `fb_id` in the cost elements.
    """
    bills = sources["freight_bill"].select(
        "fb_id", "business_unit", lit(_BILL).alias("billed")
    )
    costs = (
        sources["cost_element"]
        .where(all_not_null("fb_id"))
        .withColumn("costed", lit(_COST))
    )
    copy_bill_pairs = lines.select("copy_id", "fb_id").distinct()
    (max_rows_per_bill,) = costs.selectExpr(
        "coalesce(get(approx_top_k(fb_id, 1), 0).count, 0)"
    ).first()
    if max_rows_per_bill > CROWDED_ROWS:
        enriched = salted_left_join(
            left_join(copy_bill_pairs, bills, ["fb_id"]), costs.distinct(), ["fb_id"]
        )
    else:
        bills_with_codes = left_join(
            bills.where(all_not_null("fb_id")), costs, ["fb_id"]
        ).distinct()
        enriched = lookup(copy_bill_pairs, bills_with_codes, ["fb_id"])
    depth = when(all_not_null("billed"), coalesce("costed", "billed")).otherwise(_LINE)
    return enriched.select(
        "copy_id", "fb_id", "business_unit", "company_code", depth.alias("depth")
    )
