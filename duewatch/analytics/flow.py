"""Invoice flow metrics from request through response to payment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    trunc,
    when,
)

from duewatch.functions.codes import is_code
from duewatch.functions.logic import all_not_null
from duewatch.functions.money import safe_divide
from duewatch.functions.times import (
    SECONDS_PER_HOUR,
    calendar_day,
    hours_between,
    seconds_between,
)
from duewatch.operators.ordered import with_running_aggregate
from duewatch.operators.temporal import as_of_join

# Event types, in tie-break order for events with the same timestamp.
STEPS = ("request", "reject", "other", "accept", "close")
_MESSAGE_COLUMNS = ("inv_id", "msg_id", "file_ts")


def pair_responses_with_requests(
    requests: DataFrame, responses: DataFrame
) -> DataFrame:
    """As-of join each response to its invoice's latest request and compute the hours elapsed."""
    request_events, response_events = (
        feed.where(all_not_null(*_MESSAGE_COLUMNS))
        .select(*_MESSAGE_COLUMNS)
        .distinct()
        .toDF("inv_id", f"{stage}_msg_id", f"{stage}_ts")
        for stage, feed in (("request", requests), ("post", responses))
    )
    return as_of_join(
        response_events, request_events, ["inv_id"], "post_ts", "request_ts"
    ).select(
        *response_events.columns,
        "request_msg_id",
        "request_ts",
        hours_between("request_ts", "post_ts").alias("response_hours"),
    )


def compute_step_transitions(messages: DataFrame) -> DataFrame:
    """Compute counts and durations of transitions between an invoice's consecutive `STEPS`."""
    events = (
        messages.where(all_not_null(*_MESSAGE_COLUMNS))
        .select(*_MESSAGE_COLUMNS, _step_index().alias("step"))
        .distinct()
    )
    order_cols = ["file_ts", "step", "msg_id"]
    with_previous = with_running_aggregate(
        events, ["inv_id"], order_cols, "previous", "max", struct("file_ts", "step")
    )
    seconds = seconds_between("previous.file_ts", "file_ts")
    transition_stats = (
        with_previous.where(all_not_null("previous"))
        .groupBy(col("previous.step").alias("from_step"), col("step").alias("to_step"))
        .agg(
            count("*").alias("transition_count"),
            count_distinct("inv_id").alias("invoice_count"),
            safe_divide(F.sum(seconds), count("*") * SECONDS_PER_HOUR).alias(
                "mean_hours"
            ),
            safe_divide(F.max(seconds), lit(SECONDS_PER_HOUR)).alias("max_hours"),
        )
    )
    step_names = lit(list(STEPS))
    return transition_stats.withColumns(
        {column: step_names[col(column)] for column in ("from_step", "to_step")}
    )


def stage_funnel(invoices: DataFrame, messages: DataFrame) -> DataFrame:
    """Count invoices reaching each stage by due month and currency, even if they skipped stages."""
    feed = col("feed")
    stages = {
        "forwarded_count": feed == "payment_request",
        "answered_count": feed == "post_confirmation",
        "accepted_count": is_code("result_type", "Accept"),
        "paid_count": feed == "close_confirmation",
    }
    stage_flags = messages.groupBy("inv_id").agg(
        *(bool_or(condition).alias(stage) for stage, condition in stages.items())
    )
    return (
        invoices.join(stage_flags, "inv_id", "left")
        .groupBy(trunc(calendar_day("due_ts"), "month").alias("due_month"), "currency")
        .agg(
            count("*").alias("invoice_count"),
            *(count_if(stage).alias(stage) for stage in stages),
            count_if(is_code("status", "Closed")).alias("closed_count"),
        )
    )


def _step_index() -> Column:
    return (
        when(col("feed") == "payment_request", STEPS.index("request"))
        .when(col("feed") == "close_confirmation", STEPS.index("close"))
        .when(is_code("result_type", "Reject"), STEPS.index("reject"))
        .when(is_code("result_type", "Accept"), STEPS.index("accept"))
        .otherwise(STEPS.index("other"))
    )
