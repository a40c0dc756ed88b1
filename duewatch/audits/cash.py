"""Match payments with a missing or unknown invoice id to open invoices.

Rules run from strongest to weakest evidence, and matched rows are excluded from later rules:

1. 'id': the reported id is a malformed version of exactly one invoice's id.
2. 'carrier_amount_month', 'carrier_amount': the carrier is inferred from the check's other lines
   and has a balance of exactly this amount, preferably due in the month of payment.
3. 'amount': no carrier can be inferred, but some balance has exactly this amount.
4. 'same_due_day', 'oldest_first': the payment equals the sum of all the carrier's open balances
   with the same due date, or of the oldest balances remaining after earlier payments (FIFO).

Invoices closed without a known payment are also candidates. Most unapplied payments belong to one
of those, and would otherwise be assigned to an open invoice that happens to have the same amount.
Void invoices were never owed, so they can only be matched by id.

No rule cross-joins payments and invoices. Each is an equi-join on amounts or their sums.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    least,
    lit,
    posexplode,
    right,
    sha2,
    to_json,
    trunc,
    when,
)

from duewatch.functions.codes import normalize_currency, is_code
from duewatch.functions.identifiers import forwarded_id, normalize_id
from duewatch.functions.logic import all_not_null
from duewatch.functions.money import MONEY_TYPE, total
from duewatch.functions.times import calendar_day
from duewatch.operators.edits import union_all
from duewatch.operators.joins import lookup, filter_by_keys
from duewatch.operators.ordered import with_running_aggregate
from duewatch.operators.ranking import first_per_key
from duewatch.operators.temporal import as_of_join
from duewatch.reconciliation.invoices import build_invoice_lookup
from duewatch.reconciliation.messages import get_latest_payments
from duewatch.storage.scratch import materialize, materialize_result

# The last digits of an id identify the invoice even when its prefix is wrong.
_SERIAL_LENGTH = 12
_ACCOUNT_KEYS = ("vendor", "currency")
# Output columns of every matching rule, by position.
_MATCH_COLUMNS = ("payment_id", "inv_id", "applied_amount", "confidence")


def match_unapplied_cash(payments: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return one row per unapplied payment and matched invoice (`meant_inv_id`).

    If that invoice is open and has a balance, the payment is applied to it: `inv_id` is also set,
    with an `applied_amount` capped at the balance. `matched_by` is the rule name or 'unmatched',
    and `confidence` is 1 divided by the number of equally good candidates. Negative amounts are
    labelled 'fee'; like null amounts, they are never applied.
    """
    return materialize_result(
        payments.sparkSession,
        partial(_match_unapplied_cash, payments, invoices),
        "matched",
    )


def _match_unapplied_cash(payments: DataFrame, invoices: DataFrame) -> DataFrame:
    cash = materialize(_get_unapplied_payments(payments, invoices), "cash")
    balances = materialize(_compute_balances(payments, invoices), "balances")

    rules = {
        "carrier_amount_month": partial(
            _match_by_rank, [*_ACCOUNT_KEYS, "amount", "month"]
        ),
        "carrier_amount": partial(_match_by_rank, [*_ACCOUNT_KEYS, "amount"]),
        "amount": _match_by_amount,
        "same_due_day": _match_by_due_date,
        "oldest_first": _match_fifo,
    }
    positive_cash = cash.where(col("amount") > 0)
    matches = _tag_matches("id", _match_by_id(positive_cash, balances))
    unresolved_cash = positive_cash.where(~all_not_null("named_inv_id"))
    non_void_balances = balances.where(~col("is_void"))
    for name, rule in rules.items():
        matches = matches.unionByName(
            _tag_matches(
                name, rule(*_get_unmatched(unresolved_cash, non_void_balances, matches))
            )
        )

    fallback_label = when(col("amount") < 0, "fee").when(
        all_not_null("named_inv_id"), "id"
    )
    is_open = col("is_open")
    has_resolved_id = all_not_null("named_inv_id")
    matches_with_status = matches.join(balances.select("inv_id", "is_open"), "inv_id")
    return cash.join(matches_with_status, "payment_id", "left").select(
        "msg_id",
        "reported_inv_id",
        "check_num",
        "file_ts",
        col("amount").alias("paid_amount"),
        col("currency").alias("paid_currency"),
        when(is_open, col("inv_id")).alias("inv_id"),
        when(is_open, col("applied_amount")).alias("applied_amount"),
        coalesce("inv_id", "named_inv_id").alias("meant_inv_id"),
        coalesce("matched_by", fallback_label, lit("unmatched")).alias("matched_by"),
        coalesce("confidence", when(has_resolved_id, 1.0)).alias("confidence"),
    )


def _compute_balances(payments: DataFrame, invoices: DataFrame) -> DataFrame:
    """Compute each invoice's outstanding balance (`amount`), net of payments under its own id."""
    paid_totals = (
        get_latest_payments(payments)
        .groupBy("inv_id", normalize_currency("paid_currency").alias("currency"))
        .agg(F.sum("paid_amount").alias("paid"))
    )
    return (
        invoices.withColumn("currency", normalize_currency("currency"))
        .join(paid_totals, ["inv_id", "currency"], "left")
        .select(
            "inv_id",
            *_ACCOUNT_KEYS,
            (col("amount") - coalesce("paid", lit(0))).cast(MONEY_TYPE).alias("amount"),
            is_code("status", "Open").alias("is_open"),
            is_code("status", "Void").alias("is_void"),
            calendar_day("due_ts").alias("day"),
            trunc(calendar_day("due_ts"), "month").alias("month"),
        )
        .where((col("amount") > 0) & all_not_null("currency"))
    )


def _get_unapplied_payments(payments: DataFrame, invoices: DataFrame) -> DataFrame:
    """Deduplicate payments with no known invoice and add the inferred payee and resolved id."""
    unmatched = lookup(
        payments, invoices.select("inv_id"), ["inv_id"], "left_anti"
    ).select(
        "msg_id",
        col("inv_id").alias("reported_inv_id"),
        "check_num",
        col("paid_amount").alias("amount"),
        normalize_currency("paid_currency").alias("currency"),
        "file_ts",
        "file_name",
    )
    # Keep only the first file that reports a payment; later reports are duplicates. Without a
    # check number, two rows count as the same payment only if their timestamps also match.
    ts_if_no_check = when(~all_not_null("check_num"), col("file_ts"))
    dedup_keys = ["reported_inv_id", "check_num", "amount", "currency", ts_if_no_check]
    file_order = [asc_nulls_last("file_ts"), asc_nulls_last("file_name")]
    cash = first_per_key(unmatched.distinct(), dedup_keys, file_order, ties=True)
    row_json = to_json(array(*(col(name).cast("string") for name in unmatched.columns)))
    cash = materialize(cash, "unknown-payments")
    return (
        cash.transform(lookup, _infer_payees(cash, payments, invoices), ["check_num"])
        .transform(lookup, _resolve_invoice_ids(cash, invoices), ["reported_inv_id"])
        .withColumn("payment_id", sha2(row_json, 256))
        .withColumns(
            {
                "day": calendar_day("file_ts"),
                "month": trunc(calendar_day("file_ts"), "month"),
            }
        )
    )


def _infer_payees(
    cash: DataFrame, payments: DataFrame, invoices: DataFrame
) -> DataFrame:
    """For each check with unapplied cash, return the most frequent carrier on its other lines."""
    line_counts = (
        filter_by_keys(payments.where(all_not_null("check_num")), cash, ["check_num"])
        .join(invoices.where(all_not_null("vendor")), "inv_id")
        .groupBy("check_num", "vendor")
        .count()
    )
    return first_per_key(line_counts, ["check_num"], [desc("count"), "vendor"]).drop(
        "count"
    )


def _resolve_invoice_ids(cash: DataFrame, invoices: DataFrame) -> DataFrame:
    """Resolve `reported_inv_id` to a unique invoice by normalized id, falling back to its serial."""
    normalized_id = normalize_id("reported_inv_id")
    serial_length = lit(_SERIAL_LENGTH)
    reported_variants = (
        cash.select("reported_inv_id")
        .distinct()
        .select(
            "*", posexplode(array(normalized_id, right(normalized_id, serial_length)))
        )
        .toDF("reported_inv_id", "doubt", "spelling")
    )
    invoice_variants = [
        col("inv_id"),
        forwarded_id("inv_id"),
        right("inv_id", serial_length),
    ]
    unique_matches = build_invoice_lookup(
        invoices, invoice_variants, reported_variants
    ).where(all_not_null("suggested_inv_id"))
    return first_per_key(
        reported_variants.join(unique_matches, "spelling"),
        ["reported_inv_id"],
        ["doubt"],
    ).select("reported_inv_id", col("suggested_inv_id").alias("named_inv_id"))


def _match_by_id(cash: DataFrame, balances: DataFrame) -> DataFrame:
    """Apply payments to their resolved invoice, oldest first, until its balance is exhausted."""
    keys = ["inv_id", "currency"]
    resolved_cash = cash.where(all_not_null("named_inv_id")).withColumnRenamed(
        "named_inv_id", "inv_id"
    )
    running_totals = with_running_aggregate(
        resolved_cash, keys, ["day", "payment_id"], "used", "sum", "amount"
    )
    applied_amount = least("amount", col("balance") - col("used")).cast(MONEY_TYPE)
    return (
        lookup(
            running_totals,
            balances.select(*keys, col("amount").alias("balance")),
            keys,
            "inner",
        )
        .where(applied_amount > 0)
        .select("payment_id", "inv_id", applied_amount, lit(1.0))
    )


def _match_by_rank(
    keys: Sequence[str], cash: DataFrame, balances: DataFrame
) -> DataFrame:
    """Rank payments and balances by date within each key, then join them on key and rank."""
    cash = cash.where(all_not_null(*keys))
    candidates = filter_by_keys(balances, cash, keys)
    combined = union_all(
        [
            cash.select(*keys, "day", "payment_id"),
            candidates.select(*keys, "day", "inv_id"),
        ]
    ).withColumn("is_cash", all_not_null("payment_id"))
    order = [asc_nulls_last("day"), "payment_id", "inv_id"]
    ranked = with_running_aggregate(
        combined, [*keys, "is_cash"], order, "turn", "sum", lit(1)
    )
    ranked_payments = ranked.where(col("is_cash")).select(*keys, "turn", "payment_id")
    ranked_balances = ranked.where(~col("is_cash")).select(*keys, "turn", "inv_id")
    return (
        ranked_payments.join(ranked_balances, [*keys, "turn"])
        .transform(lookup, ranked_balances.groupBy(*keys).count(), keys, "inner")
        .select("payment_id", "inv_id", "amount", 1 / col("count"))
    )


def _match_by_amount(cash: DataFrame, balances: DataFrame) -> DataFrame:
    return _match_by_rank(
        ["currency", "amount"], cash.where(~all_not_null("vendor")), balances
    )


def _match_by_due_date(cash: DataFrame, balances: DataFrame) -> DataFrame:
    due_date_keys = [*_ACCOUNT_KEYS, "day"]
    open_balances = filter_by_keys(
        balances.where(col("is_open") & all_not_null(*due_date_keys)),
        cash,
        _ACCOUNT_KEYS,
    )
    # Balances due on the same day are matched as one total, keyed by their smallest invoice id.
    daily_totals = open_balances.groupBy(*due_date_keys).agg(
        F.min("inv_id"), total("amount")
    )
    daily_totals = materialize(
        daily_totals.toDF(*due_date_keys, "inv_id", "amount"), "due-days"
    )
    matched_days = (
        _match_by_rank([*_ACCOUNT_KEYS, "amount"], cash, daily_totals)
        .toDF(*_MATCH_COLUMNS)
        .join(daily_totals, "inv_id")
    )
    settled = lookup(
        open_balances,
        matched_days.select(*due_date_keys, "payment_id", "confidence"),
        due_date_keys,
        "inner",
    )
    return settled.select("payment_id", "inv_id", "amount", "confidence")


def _match_fifo(cash: DataFrame, balances: DataFrame) -> DataFrame:
    """Iteratively settle each carrier's oldest balances until no more payments match."""
    cash = materialize(cash.where(all_not_null(*_ACCOUNT_KEYS)), "queued-cash")
    balances = materialize(
        filter_by_keys(balances.where("is_open"), cash, _ACCOUNT_KEYS),
        "queued-balances",
    )
    matches = new_matches = materialize(
        _match_by_running_total(cash, balances), "series"
    )
    while not new_matches.isEmpty():
        new_matches = materialize(
            _match_by_running_total(*_get_unmatched(cash, balances, matches)), "series"
        )
        matches = matches.unionByName(new_matches)
    return matches


def _match_by_running_total(cash: DataFrame, balances: DataFrame) -> DataFrame:
    """Match each carrier's payments to its balances by aligning their running totals.

    Alignment starts at the first payment that equals a prefix sum of the balances, oldest first.
    From there, a payment whose range starts and ends on balance boundaries settles those within it.
    """

    def with_cumulative_range(df: DataFrame, tie_breaker: str) -> DataFrame:
        order = [asc_nulls_last("day"), tie_breaker]
        running_totals = with_running_aggregate(
            df, _ACCOUNT_KEYS, order, "start", "sum", "amount"
        )
        return running_totals.withColumn("end", col("start") + col("amount"))

    balance_ranges, payment_ranges = with_cumulative_range(
        balances, "inv_id"
    ), with_cumulative_range(cash, "payment_id")
    balance_ranges = materialize(
        balance_ranges.select(*_ACCOUNT_KEYS, "inv_id", "amount", "start", "end"),
        "owed",
    )

    def filter_on_boundary(
        df: DataFrame, value_col: str, boundary_col: str
    ) -> DataFrame:
        boundaries = balance_ranges.select(
            *_ACCOUNT_KEYS, col(boundary_col).alias(value_col)
        )
        return df.join(boundaries, [*_ACCOUNT_KEYS, value_col], "left_semi")

    offsets = (
        filter_on_boundary(payment_ranges, "amount", "end")
        .groupBy(*_ACCOUNT_KEYS)
        .agg(F.min("start").alias("origin"))
    )
    shifted_ranges = lookup(payment_ranges, offsets, _ACCOUNT_KEYS, "inner").select(
        *_ACCOUNT_KEYS,
        "payment_id",
        (col("start") - col("origin")).alias("paid_from"),
        (col("end") - col("origin")).alias("paid_to"),
    )
    aligned = filter_on_boundary(
        filter_on_boundary(shifted_ranges, "paid_from", "start"), "paid_to", "end"
    )
    return (
        as_of_join(balance_ranges, aligned, _ACCOUNT_KEYS, "start", "paid_from")
        .where(col("end") <= col("paid_to"))
        .select("payment_id", "inv_id", "amount", lit(1.0).alias("confidence"))
    )


def _get_unmatched(
    cash: DataFrame, balances: DataFrame, matches: DataFrame
) -> tuple[DataFrame, DataFrame]:
    unmatched_cash = cash.join(matches, "payment_id", "left_anti")
    return unmatched_cash, balances.join(matches, "inv_id", "left_anti")


def _tag_matches(rule_name: str, matches: DataFrame) -> DataFrame:
    return materialize(
        matches.toDF(*_MATCH_COLUMNS).withColumn("matched_by", lit(rule_name)),
        "matches",
    )
