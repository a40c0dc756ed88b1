"""Join the request, response and payment for each invoice."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, struct, when

from duewatch.config import RunConfig
from duewatch.functions.codes import is_code
from duewatch.functions.identifiers import forwarded_id
from duewatch.functions.text import file_description
from duewatch.functions.times import calendar_day, days_since
from duewatch.operators.joins import LeftJoin, salted_left_join


def reconcile(
    requests: DataFrame,
    responses: DataFrame,
    payments: DataFrame,
    config: RunConfig,
    join: LeftJoin = salted_left_join,
) -> DataFrame:
    """Left join requests to responses and payments on `inv_id`, adding ages and status flags.

    The inputs are the resolved feeds from `duewatch.reconciliation.messages`. The response and
    payment may be missing. An invoice with multiple checks, errors or responses gets one row per
    combination; some may look like duplicates, but the reports count them all.
    """
    with_responses = join(requests, _nest_as_struct(responses, "post"), ["inv_id"])
    with_payments = join(with_responses, _nest_as_struct(payments, "close"), ["inv_id"])
    return with_payments.select(
        "inv_id",
        forwarded_id("inv_id").alias("forwarded_inv_id"),
        "vendor",
        "inv_key",
        "amount",
        "currency",
        calendar_day("due_ts").alias("due_date"),
        days_since("due_ts", config.run_date).alias("days_past_due"),
        calendar_day("file_ts").alias("forwarded_date"),
        days_since("file_ts", config.run_date).alias("days_since_forwarded"),
        file_description("file_name", "isa").alias("forwarded_info"),
        _is_received("post").alias("post_received"),
        calendar_day("post.file_ts").alias("post_date"),
        "post.result_type",
        _post_action().alias("post_action"),
        file_description("post.file_name", "post.isa").alias("post_info"),
        _is_received("close").alias("close_received"),
        "close.check_num",
        calendar_day("close.file_ts").alias("close_date"),
        file_description("close.file_name", f"{config.close_info_isa}.isa").alias(
            "close_info"
        ),
        col("close.error_message").alias("issue_details"),
    )


def _nest_as_struct(messages: DataFrame, stage: str) -> DataFrame:
    fields = [name for name in messages.columns if name != "inv_id"]
    return messages.select("inv_id", struct(*fields).alias(stage))


def _is_received(stage: str) -> Column:
    """Return 'YES' if the stage's message has a non-null `file_name`, otherwise 'NO'."""
    return when(col(f"{stage}.file_name").isNotNull(), "YES").otherwise("NO")


def _post_action() -> Column:
    """Format the response for reports; a reject shows its reason, or 'Accept' if it was paid."""
    result = col("post.result_type")
    return (
        when(~is_code(result, "Reject"), result)
        .when(col("close.file_name").isNotNull(), "Accept")
        .otherwise(concat(result, lit(" - "), "post.error_message"))
    )
