"""Month-end roll-forward of carrier payables from opening to closing balance."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    struct,
    trunc,
    zeroifnull,
)

from duewatch.functions.codes import is_any_code, is_code
from duewatch.functions.logic import is_true, all_not_null
from duewatch.functions.money import MONEY_TYPE, sum_or_zero
from duewatch.functions.times import calendar_day
from duewatch.operators.edits import union_all
from duewatch.operators.ordered import with_running_aggregate
from duewatch.reconciliation.invoices import OWED, SETTLED

_MOVEMENT_COLUMNS = ("received", "reopened", "closed", "voided")


def roll_forward(
    invoices: DataFrame, changes: DataFrame, start_month: date, end_month: date
) -> DataFrame:
    """Compute the opening balance, movements and closing balance per currency and month.

    Owed status comes solely from the full status log, including changes before `start_month`. Every
    invoice currency gets a row for each month through `end_month`, even with no movements.
    """
    movements = count_monthly_movements(changes).join(invoices, "inv_id")
    months = explode(
        sequence(lit(start_month), lit(end_month), expr("INTERVAL 1 MONTH"))
    )
    month_spine = invoices.select("currency").distinct().withColumn("month", months)
    monthly = (
        union_all([movements, month_spine])
        .groupBy("month", "currency")
        .agg(
            *(
                sum_or_zero(col(name) * col("amount")).alias(name)
                for name in _MOVEMENT_COLUMNS
            ),
            F.sum("net_count").alias("net_count"),
        )
    )
    cumulative_window = Window.partitionBy("currency").orderBy("month")
    closing_balance = F.sum(_net_movement()).over(cumulative_window)
    return monthly.select(
        "month",
        "currency",
        (closing_balance - _net_movement()).cast(MONEY_TYPE).alias("opening"),
        *_MOVEMENT_COLUMNS,
        closing_balance.cast(MONEY_TYPE).alias("closing"),
        zeroifnull(F.sum("net_count").over(cumulative_window)).alias("closing_count"),
    ).where(col("month").between(start_month, end_month))


def count_monthly_movements(changes: DataFrame) -> DataFrame:
    """Count how often each invoice was received, reopened, closed and voided per `month`.

    Only transitions between owed and not owed count as movements. An invoice's first such
    transition is classified as received.
    """
    order_cols = ["changed_ts", "change_id"]
    valid_changes = changes.where(
        all_not_null("inv_id", "changed_ts") & is_any_code("status", OWED + SETTLED)
    )
    flagged_changes = valid_changes.withColumn("is_owed", is_any_code("status", OWED))
    with_previous = with_running_aggregate(
        flagged_changes,
        ["inv_id"],
        order_cols,
        "before",
        "max",
        struct(*order_cols, "is_owed"),
    )
    is_first = row_number().over(Window.partitionBy("inv_id").orderBy("month")) == 1
    return (
        with_previous.where(col("is_owed") != is_true("before.is_owed"))
        .groupBy("inv_id", trunc(calendar_day("changed_ts"), "month").alias("month"))
        .agg(
            count_if("is_owed").cast("int").alias("opened"),
            count_if(is_code("status", "Closed")).cast("int").alias("closed"),
            count_if(is_code("status", "Void")).cast("int").alias("voided"),
        )
        .withColumn("received", is_first.cast("int"))
        .withColumn("reopened", col("opened") - col("received"))
        .select(
            "inv_id", "month", *_MOVEMENT_COLUMNS, _net_movement().alias("net_count")
        )
    )


def _net_movement() -> Column:
    return col("received") + col("reopened") - col("closed") - col("voided")
