"""Look up the accounting attributes of an invoice in the customer's ledger.

The join path is: invoice -> payment copy -> payer line -> freight bill and cost element. Any of
these joins may have no match or be one-to-many.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lit

from duewatch.functions.codes import is_code
from duewatch.functions.logic import all_not_null
from duewatch.functions.text import extract_booking_key, null_to_empty
from duewatch.operators.edits import update_from
from duewatch.operators.joins import LeftJoin, lookup, filter_by_keys
from duewatch.operators.ranking import first_per_key
from duewatch.operators.sieve import (
    RowFilterFactory,
    RowFilter,
    materialize_filtered,
    whole,
)
from duewatch.operators.sizing import census, materialize_with_count
from duewatch.sources.catalog import Sources

ACCOUNTING_COLUMNS = (
    "booking_key",
    "business_unit",
    "account_number",
    "vendor_number",
    "company_code",
)


def get_payment_copies(
    sources: Sources,
    invoices: DataFrame,
    filter_factory: RowFilterFactory = whole,
    invoice_filter: RowFilter | None = None,
) -> DataFrame:
    """Return `inv_id` and `copy_id` for each link from the given invoices to a payment copy."""
    surrogate_keys = sources["invoice_ext"]
    invoice_filter = invoice_filter or filter_factory(invoices, "inv_id", None)
    invoice_ids, id_count = materialize_filtered(
        surrogate_keys, invoice_filter, "masters"
    )
    candidates = invoice_ids.select("inv_id", col("inv_nid").alias("master_nid"))
    masters = candidates.join(invoices.select("inv_id"), "inv_id")
    links, link_count = materialize_filtered(
        sources["invoice_master"].where(is_code("env_type", "Payment")),
        filter_factory(candidates, "master_nid", id_count),
        "links",
    )
    link_filter = filter_factory(links, "inv_nid", link_count)
    copies = link_filter(surrogate_keys).withColumnRenamed("inv_id", "copy_id")
    return (
        links.join(masters, "master_nid")
        .join(copies, "inv_nid")
        .select("inv_id", "copy_id")
    )


def get_payer_lines(sources: Sources, copies: DataFrame | None = None) -> DataFrame:
    """Return payer lines keyed by `copy_id`, optionally filtered to the given payment copies."""
    lines = (
        sources["payer_detail"]
        .where(all_not_null("inv_id"))
        .withColumnRenamed("inv_id", "copy_id")
    )
    return lines if copies is None else filter_by_keys(lines, copies, ["copy_id"])


def bookings(
    sources: Sources,
    invoices: DataFrame,
    filter_factory: RowFilterFactory = whole,
    invoice_filter: RowFilter | None = None,
) -> DataFrame:
    """Return `inv_id` and `ACCOUNTING_COLUMNS` for each invoice with a complete join path.

    All attributes come from a single path: the first by copy, freight bill, company code and
    booking tag. Rows are deduplicated at each step, working back from the last table, so no join
    fans out and a consolidated copy with millions of lines is one row when joined to its invoices.

    Prefiltered lines are joined directly to their bills; the final join drops lines of unrelated
    copies. The bills are then shuffled a second time only if the lines are skewed on `fb_id`.

    Args:
        filter_factory: Builds the filter that restricts each table to the previous table's keys
            before they are joined. Filtered rows are materialized because both the next filter
            and the join read them.
        invoice_filter: An existing filter on the invoices' `inv_id` to reuse, if available.
    """
    copies, copy_count = materialize_with_count(
        get_payment_copies(sources, invoices, filter_factory, invoice_filter), "copies"
    )
    billed_lines = get_payer_lines(sources).where(all_not_null("fb_id"))
    candidates, line_count = materialize_filtered(
        billed_lines, filter_factory(copies, "copy_id", copy_count), "lines"
    )
    bill_filter = filter_factory(candidates, "fb_id", line_count)
    costs = bill_filter(sources["cost_element"])
    companies = costs.groupBy("fb_id").agg(F.min("company_code").alias("company_code"))
    bills = bill_filter(sources["freight_bill"]).join(companies, "fb_id")
    if candidates is billed_lines:
        lines = lookup(
            filter_by_keys(billed_lines, copies, ["copy_id"]), bills, ["fb_id"], "inner"
        )
    elif census(candidates, "fb_id").crowded:
        lines = lookup(candidates, bills, ["fb_id"], "inner")
    else:
        lines = candidates.join(bills, "fb_id")
    first_lines = first_per_key(
        lines, ["copy_id"], ["fb_id", asc_nulls_last("booking_tag")]
    )
    invoice_lines = lookup(copies, first_lines, ["copy_id"], "inner")
    return first_per_key(invoice_lines, ["inv_id"], ["copy_id"]).select(
        "inv_id",
        extract_booking_key("booking_tag").alias("booking_key"),
        "business_unit",
        null_to_empty("account_number").alias("account_number"),
        null_to_empty("vendor_number").alias("vendor_number"),
        null_to_empty("company_code").alias("company_code"),
    )


def enrich_accounting(
    df: DataFrame, invoice_bookings: DataFrame, join: LeftJoin = lookup
) -> DataFrame:
    """Add `ACCOUNTING_COLUMNS` from `invoice_bookings` by `inv_id`, using '' for unmatched rows."""
    with_defaults = df.withColumns(dict.fromkeys(ACCOUNTING_COLUMNS, lit("")))
    return update_from(with_defaults, invoice_bookings, ["inv_id"], join)
