"""Deduplicate the three message feeds and drop superseded messages.

"Latest" always means the highest `msg_id` (load order), never the newest file timestamp. A message
may have several rows; all its distinct rows are kept.

Most invoices are settled, so each feed is filtered to in-scope invoices and deduplicated before
ranking. Feeds are never filtered by date, because an old accept still overrides a new reject.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from duewatch.functions.codes import normalize_code, is_code
from duewatch.functions.logic import all_not_null
from duewatch.operators.joins import LeftJoin, lookup, salted_left_join
from duewatch.operators.ranking import first_per_key, latest_per_key
from duewatch.operators.sieve import KeyPrefilter
from duewatch.operators.sizing import census, repartition_by_row_count
from duewatch.reconciliation.invoices import filter_overdue_invoices
from duewatch.storage.scratch import materialize

_FILE_COLUMNS = ("file_name", "file_ts", "isa")


def latest_requests(requests: DataFrame) -> DataFrame:
    """Return the latest payment request per invoice, keeping all input columns."""
    return _get_latest_messages(requests, ["inv_id"])


def get_latest_payments(payments: DataFrame) -> DataFrame:
    """Return the latest payment per invoice and check; a null `check_num` is its own group."""
    return _get_latest_messages(payments, ["inv_id", "check_num"])


def get_current_messages(messages: DataFrame) -> DataFrame:
    """Drop duplicate and superseded rows from `Sources.messages`, for all feeds in one pass.

    Keeps each invoice's latest request, latest response per result type, latest payment per check
    and load errors. Applying this to subsets of the input first gives the same result.
    """
    return latest_per_key(messages.distinct(), _message_key_columns(), "msg_id")


def get_current_messages_by_invoice(messages: DataFrame) -> DataFrame:
    """Return current messages with a non-null `inv_id`, shuffling most rows once instead of twice.

    A single task deduplicates and ranks an invoice's messages. Only skewed invoices are split
    across tasks, and if their rows exceed one task's capacity, superseded messages are prefiltered
    during the scan. This takes up to four passes, so `messages` is materialized to scratch space:
    filter it to the in-scope invoices first.
    """
    keyed_messages = materialize(messages.where(all_not_null("inv_id")), "received")
    skew_stats = census(keyed_messages, "inv_id")
    is_skewed = col("inv_id").isin(skew_stats.crowded)
    non_skewed = repartition_by_row_count(
        keyed_messages.where(~is_skewed), ["inv_id"], skew_stats.rows
    )
    skewed = keyed_messages.where(is_skewed)
    if not skew_stats.crowd_fits_a_task:
        skewed = _prefilter_latest_messages(skewed)
    return get_current_messages(non_skewed).unionByName(get_current_messages(skewed))


def get_past_due_requests(
    requests: DataFrame, invoices: DataFrame, run_date: date
) -> DataFrame:
    """Return the latest request per open, past-due invoice, joined with the invoice columns."""
    overdue = filter_overdue_invoices(invoices, run_date).select(
        "inv_id", "vendor", "due_ts", "inv_key", "amount", "currency"
    )
    return latest_requests(lookup(requests, overdue, ["inv_id"], "inner")).drop(
        "msg_id"
    )


def resolve_post_confirmations(responses: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return the effective responses for the given invoices; see `get_effective_responses`."""
    in_scope = lookup(
        responses, invoices.select("inv_id"), ["inv_id"], "inner"
    ).distinct()
    return get_effective_responses(
        latest_per_key(in_scope, ["inv_id", normalize_code("result_type")], "msg_id")
    )


def get_effective_responses(latest_responses: DataFrame) -> DataFrame:
    """Select the effective responses from the latest response per result type.

    A reject applies only if the invoice has no other result. Any other response overrides it, even
    an older one or one with a null result or message ID.
    """
    effective = first_per_key(
        latest_responses, ["inv_id"], [is_code("result_type", "Reject")], ties=True
    )
    columns = ["inv_id", "result_type", *_FILE_COLUMNS, "error_message"]
    return effective.where(all_not_null("msg_id")).select(*columns)


def resolve_close_confirmations(
    payments: DataFrame, errors: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Return the latest payment per check for the given invoices, joined with its load errors.

    `invoices` must have an `inv_id`; its other columns are passed through to the output.
    """
    latest_payments = get_latest_payments(
        lookup(payments, invoices, ["inv_id"], "inner")
    ).select(
        *invoices.columns, "check_num", *_FILE_COLUMNS, "paid_amount", "paid_currency"
    )
    return with_load_errors(latest_payments, errors.distinct())


def with_load_errors(
    payments: DataFrame, errors: DataFrame, join: LeftJoin = salted_left_join
) -> DataFrame:
    """Left join payments to already deduplicated `errors`; `error_message` is null if unmatched.

    Errors match on invoice and file name, so resending a check in a new file clears its errors.
    """
    joined = join(payments, errors, ["inv_id", "file_name"])
    return joined.select(*payments.columns, "error_message")


def _message_key_columns() -> list[Column | str]:
    """Return the deduplication key; a message supersedes earlier messages with the same key."""
    load_error = when(col("feed") == "task_error", col("error_message"))
    return ["inv_id", "feed", normalize_code("result_type"), "check_num", load_error]


def _prefilter_latest_messages(messages: DataFrame) -> DataFrame:
    """Prefilter to the latest message per key without shuffling rows; may keep false positives."""
    latest = messages.groupBy(*_message_key_columns()).agg(
        F.max("msg_id").alias("msg_id")
    )
    latest_ids = materialize(latest.select("msg_id").distinct(), "latest")
    return KeyPrefilter(latest_ids, "msg_id").passing(messages)


def _get_latest_messages(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    return latest_per_key(
        feed.where(all_not_null("inv_id", "msg_id")).distinct(), keys, "msg_id"
    )
