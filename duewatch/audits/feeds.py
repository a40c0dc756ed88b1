"""Feed delivery audits: missing or redelivered files, and late-arriving or orphan messages.

`messages` always has the schema of `Sources.messages()`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, struct

from duewatch.config import RunConfig
from duewatch.functions.identifiers import (
    parse_control_number,
    forwarded_id,
    normalize_id,
)
from duewatch.functions.logic import all_not_null
from duewatch.functions.money import safe_divide
from duewatch.functions.times import days_since, hours_interval, hours_between
from duewatch.operators.joins import lookup
from duewatch.operators.ordered import with_running_aggregate
from duewatch.operators.temporal import flag_followed_within
from duewatch.reconciliation.invoices import build_invoice_lookup
from duewatch.storage.scratch import materialize


def build_file_register(messages: DataFrame, errors: DataFrame) -> DataFrame:
    """List every feed file with its record counts, message id range and invoice failure rate."""
    file_keys = ["feed", "file_name"]
    file_stats = messages.groupBy(*file_keys).agg(
        F.min("file_ts").alias("file_ts"),
        count("*").alias("row_count"),
        count_distinct("msg_id").alias("message_count"),
        F.min("msg_id").alias("first_msg_id"),
        F.max("msg_id").alias("last_msg_id"),
    )
    failures = errors.where(
        all_not_null("inv_id", "file_name", "error_message")
    ).select("inv_id", "file_name", lit(True).alias("failed"))
    file_invoices = messages.select(*file_keys, "inv_id").distinct()
    invoice_counts = (
        lookup(file_invoices, failures.distinct(), ["inv_id", "file_name"])
        .groupBy(*file_keys)
        .agg(
            count("inv_id").alias("invoice_count"),
            count("failed").alias("failed_invoices"),
        )
    )
    return lookup(file_stats, invoice_counts, file_keys, "inner").select(
        *file_keys,
        "file_ts",
        "row_count",
        "message_count",
        "invoice_count",
        "first_msg_id",
        "last_msg_id",
        "failed_invoices",
        safe_divide(col("failed_invoices"), col("invoice_count")).alias("failure_rate"),
    )


def find_control_number_gaps(messages: DataFrame) -> DataFrame:
    """Find gaps in each feed's control numbers, which indicate files created but never received."""
    control_numbers = (
        messages.groupBy("feed", parse_control_number("isa").alias("number"))
        .agg(F.min("file_ts").alias("first_ts"), F.max("file_ts").alias("last_ts"))
        .where(all_not_null("number"))
    )
    with_previous = with_running_aggregate(
        control_numbers,
        ["feed"],
        ["number"],
        "previous",
        "max",
        struct("number", "last_ts"),
    )
    return with_previous.select(
        "feed",
        (col("previous.number") + 1).alias("gap_start"),
        (col("number") - 1).alias("gap_end"),
        (col("number") - col("previous.number") - 1).alias("missing_count"),
        col("previous.last_ts").alias("before_ts"),
        col("first_ts").alias("after_ts"),
    ).where(col("missing_count") > 0)


def redelivered_files(messages: DataFrame) -> DataFrame:
    """Find files that reuse a previously loaded control number, and count the shared invoices."""
    control_keys = ["feed", "control_number"]
    delivery_keys = ["feed", "control_number", "file_name"]
    valid_messages = messages.withColumn(
        "control_number", parse_control_number("isa")
    ).where(all_not_null("control_number", "file_name", "msg_id"))
    first_loaded_file = F.min(struct("msg_id", "file_name"))["file_name"]
    duplicate_groups = (
        valid_messages.groupBy(*delivery_keys)
        .agg(F.min("msg_id").alias("msg_id"))
        .groupBy(*control_keys)
        .agg(
            first_loaded_file.alias("original_file_name"),
            count("*").alias("deliveries"),
        )
        .where(col("deliveries") > 1)
    )
    file_invoices = lookup(
        valid_messages,
        materialize(duplicate_groups, "redelivered"),
        control_keys,
        "inner",
    )
    file_invoices = materialize(
        file_invoices.select(*delivery_keys, "original_file_name", "inv_id").distinct(),
        "contents",
    )
    is_original = col("file_name") == col("original_file_name")
    original_invoices = file_invoices.where(is_original).select(
        *control_keys, "inv_id", lit(True).alias("shared")
    )
    return (
        file_invoices.where(~is_original)
        .join(original_invoices, [*control_keys, "inv_id"], "left")
        .groupBy(*delivery_keys, "original_file_name")
        .agg(
            count("inv_id").alias("invoice_count"),
            count("shared").alias("shared_invoices"),
        )
    )


def find_late_messages(messages: DataFrame, tolerance_hours: int = 48) -> DataFrame:
    """Find messages loaded after much newer ones, where taking the highest id yields stale data."""
    message_timestamps = (
        messages.where(all_not_null("msg_id", "file_ts"))
        .groupBy("feed", "msg_id")
        .agg(F.min("file_ts").alias("file_ts"))
    )
    return (
        with_running_aggregate(
            message_timestamps,
            ["feed"],
            ["msg_id"],
            "newest_earlier_ts",
            "max",
            "file_ts",
        )
        .where(
            col("file_ts") + hours_interval(tolerance_hours) < col("newest_earlier_ts")
        )
        .withColumn("hours_late", hours_between("file_ts", "newest_earlier_ts"))
    )


def orphan_messages(messages: DataFrame, invoices: DataFrame) -> DataFrame:
    """Find the ids in each feed that match no invoice, and suggest one where it is unambiguous.

    An invoice is a candidate if its id or forwarded id equals the normalized orphan id.
    """
    orphans = (
        messages.groupBy("feed", "inv_id")
        .agg(count("*").alias("row_count"), F.max("file_ts").alias("last_ts"))
        .transform(lookup, invoices.select("inv_id"), ["inv_id"], "left_anti")
    )
    orphans = materialize(
        orphans.withColumn("spelling", normalize_id("inv_id")), "orphans"
    )
    suggestions = build_invoice_lookup(
        invoices, [col("inv_id"), forwarded_id("inv_id")], orphans
    )
    return (
        lookup(orphans, suggestions, ["spelling"])
        .drop("spelling")
        .fillna(0, ["candidate_count"])
    )


def unanswered_request_files(
    requests: DataFrame, responses: DataFrame, config: RunConfig
) -> DataFrame:
    """Find request files that were probably lost: most of their invoices had no timely response."""
    valid_requests = requests.where(all_not_null("file_name", "inv_id", "file_ts"))
    eligible_files = (
        valid_requests.groupBy("file_name")
        .agg(F.min("file_ts").alias("file_ts"))
        .where(days_since("file_ts", config.run_date) > config.min_age_days)
    )
    file_invoices = lookup(
        valid_requests.select("file_name", "inv_id").distinct(),
        eligible_files,
        ["file_name"],
        "inner",
    )
    valid_responses = responses.where(all_not_null("inv_id", "file_ts"))
    return (
        flag_followed_within(
            file_invoices, valid_responses, ["inv_id"], "file_ts", config.answer_hours
        )
        .groupBy("file_name", "file_ts")
        .agg(
            count("*").alias("invoice_count"),
            count_if("followed").alias("answered_count"),
        )
        .where(2 * col("answered_count") < col("invoice_count"))
    )
