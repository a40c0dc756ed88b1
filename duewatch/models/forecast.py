"""Forecast the cash that goes out in the coming weeks, from what was paid before.

An invoice with a balance is in some state: the furthest stage that it has reached, and how far it
is from the day on which its carrier is usually paid. Looking back from the start of every past week
shows what share of the balances in each state was paid one, two, ... weeks later. Those shares are
applied to today's balances. All other payments, mostly on invoices that are yet to be forwarded,
are expected to follow the trend of the forwarded invoices.

Weeks are counted from the run date: week 0 starts on it, and week -1 has just ended.
"""

from datetime import date
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log1p,
    median,
    sequence,
    sign,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from duewatch.analytics.milestones import first_seen, milestones
from duewatch.functions.codes import currency_code, is_any_code, is_code
from duewatch.functions.logic import is_true, present
from duewatch.functions.money import MONEY
from duewatch.functions.times import day, days_since
from duewatch.operators.edits import union_all
from duewatch.operators.joins import lookup
from duewatch.operators.ranking import top_per_key
from duewatch.reconciliation.invoices import OWED
from duewatch.sources.catalog import Sources
from duewatch.storage.scratch import materialize, materialize_result

_STATE = ("stage", "lateness")
_TIMELINE = ("sent", "accepted", "rejected", "paid", "days_late")

# A smaller rest of an invoice is a bank fee or a rounding difference, which nobody pays.
_SETTLED_SHARE = 0.02
# A due date that is this far from the invoice's forwarding is a placeholder.
_ABSURD_DAYS = 3650
# Bands of lateness are this many days wide at first, and twice that after _WIDENING_DAYS.
_BAND_DAYS = 2
_WIDENING_DAYS = 40
_WEEKS_FOR_A_TREND = 8


def forecast_payments(
    sources: Sources, run_date: date, weeks: int = 8, half_life_weeks: float = 26.0
) -> DataFrame:
    """Per currency and week from the run date on, the amount that is expected to be paid.

    `forecast_amount` is `open_amount`, from the balances of the forwarded invoices that are open or
    on hold, plus `new_amount`, from all others. `expected_invoices` counts both. A few large
    invoices can decide a week, and `standard_error` says by how much. New payments so large that
    they come less than once a week are missing from a typical one, so their excess over that size
    is given apart, as `reserve_amount`; add it when summing over many weeks.

    Messages from the run date on are ignored, but `invoice.status` is taken as it is. To forecast
    from a past day, pass the invoices as they stood on that day.

    Args:
        half_life_weeks: Every past week is learned from; one that is this much older counts half.
    """
    growth = 2 ** (1 / half_life_weeks)
    build = partial(_forecast, sources.before(run_date), run_date, weeks, growth)
    return materialize_result(sources["invoice"].sparkSession, build, "forecast")


def _forecast(sources: Sources, run_date: date, weeks: int, growth: float) -> DataFrame:
    """A week counts `growth` times as much as the one before it."""
    payments = materialize(
        _weekly_payments(sources["close_confirmation"], run_date), "payments"
    )
    invoices = materialize(_timelines(sources, payments, run_date), "timelines")
    parts = [
        _from_open(invoices, weeks, growth),
        _from_new(payments, invoices, weeks, growth),
    ]
    open_amount, new_amount = (F.sum(part).cast(MONEY) for part in ("open", "new"))
    week_start = date_add(lit(run_date), 7 * col("ahead"))
    return (
        union_all(parts)
        .fillna(0.0, ["count", "open", "new", "reserve", "variance"])
        .groupBy("currency", week_start.alias("week_start"))
        .agg(
            F.round(F.sum("count"), 2).alias("expected_invoices"),
            open_amount.alias("open_amount"),
            new_amount.alias("new_amount"),
            (open_amount + new_amount).cast(MONEY).alias("forecast_amount"),
            sqrt(F.sum("variance")).cast(MONEY).alias("standard_error"),
            F.sum("reserve").cast(MONEY).alias("reserve_amount"),
        )
    )


def _weekly_payments(reports: DataFrame, run_date: date) -> DataFrame:
    """The `amount` paid per invoice, currency and week. A check counts when first reported."""
    time_if_no_check = when(~present("check_num"), col("file_ts")).alias("time")
    currency = currency_code("paid_currency").alias("currency")
    return (
        reports.where(present("paid_amount"))
        .groupBy("inv_id", "check_num", time_if_no_check, currency, "paid_amount")
        .agg(F.min(_week("file_ts", run_date)).alias("week"))
        .groupBy("inv_id", "currency", "week")
        .agg(F.sum("paid_amount").cast("double").alias("amount"))
    )


def _timelines(sources: Sources, payments: DataFrame, run_date: date) -> DataFrame:
    """The forwarded invoices with their `_TIMELINE` and their `payments`, one for each week."""
    invoices = milestones(sources).where(col("amount") != 0)
    for result, name in (("Accept", "accepted_ts"), ("Reject", "rejected_ts")):
        answers = sources["post_confirmation"].where(is_code("result_type", result))
        invoices = invoices.join(first_seen(answers, name), "inv_id", "left")
    invoices = materialize(invoices, "milestones")

    is_plausible = F.abs(datediff(day("due_ts"), day("sent_ts"))) < _ABSURD_DAYS
    margin = median(datediff(day("paid_ts"), day("due_ts"))).cast("int")
    margins = invoices.where(is_plausible).groupBy("vendor").agg(margin.alias("margin"))
    days_late = when(
        is_plausible, days_since("due_ts", run_date) - zeroifnull("margin")
    )
    received = (
        payments.groupBy("inv_id", "week")
        .agg(F.sum("amount").alias("amount"))
        .groupBy("inv_id")
        .agg(sort_array(collect_list(struct("week", "amount"))).alias("payments"))
    )
    return lookup(
        invoices.join(received, "inv_id", "left"), margins, ["vendor"]
    ).select(
        "inv_id",
        currency_code("currency").alias("currency"),
        col("amount").cast("double"),
        is_any_code("status", OWED).alias("is_owed"),
        *(_week(f"{event}_ts", run_date).alias(event) for event in _TIMELINE[:-1]),
        days_late.alias("days_late"),
        coalesce("payments", array()).alias("payments"),
    )


def _from_open(invoices: DataFrame, weeks: int, growth: float) -> DataFrame:
    """What today's balances are expected to bring in each week `ahead`.

    It is not known when an unpaid invoice was closed or voided, so the rates are learned with such
    invoices left in. They are then raised by the share that those have of each state today.
    """
    balance = when(col("is_owed"), col("balance")).otherwise(0.0)
    today = (
        _unsettled(invoices.withColumn("week", lit(0)))
        .groupBy("currency", *_STATE)
        .agg(
            count("*").alias("invoices"),
            count_if("is_owed").alias("owed"),
            F.sum(balance).alias("balance"),
            F.sum(balance * balance).alias("squares"),
        )
    )
    alive = today.groupBy(*_STATE).agg(
        (F.sum("owed") / F.sum("invoices")).alias("alive")
    )
    # Raising must not make a balance more than fully paid.
    scale = greatest(
        "alive", least(F.sum("rate").over(Window.partitionBy(*_STATE)), lit(1))
    )
    rates = lookup(
        _rates(invoices, weeks, growth), alive.where("alive > 0"), _STATE, "inner"
    )
    rates = rates.withColumns(
        {name: try_divide(name, scale) for name in ("rate", "chance")}
    )
    rate = col("rate")
    return lookup(today, rates, _STATE, "inner").select(
        "currency",
        "ahead",
        (col("owed") * col("chance")).alias("count"),
        (col("balance") * rate).alias("open"),
        (col("squares") * F.abs(rate * (1 - rate))).alias("variance"),
    )


def _rates(invoices: DataFrame, weeks: int, growth: float) -> DataFrame:
    """Per state and week `ahead`, the `rate` of a balance that is paid, and the `chance` of any.

    Amounts are put in whole percent of their invoice, so that no currency or large invoice
    outweighs the others, and so that invoices with the same history can be taken together.
    """
    moved = aggregate(
        "payments", lit(0.0), lambda total, paid: total + F.abs(paid["amount"])
    )
    whole = sign("amount") * greatest(F.abs("amount"), moved)
    percent = col("whole") / 100
    histories = invoices.withColumn("whole", whole).select(
        *_TIMELINE,
        F.round(col("amount") / percent).alias("amount"),
        transform(
            "payments",
            lambda paid: paid.withField("amount", F.round(paid["amount"] / percent)),
        ).alias("payments"),
    )
    cohorts = histories.groupBy(*histories.columns).count()

    week = col("week")
    later = col("week") + col("ahead")
    weight = col("count") * F.pow(lit(growth), week)
    paid = _paid_in(later, later)
    return (
        _unsettled(
            cohorts.withColumn("week", explode(sequence(col("sent") + 1, lit(0))))
        )
        .withColumn("ahead", _each_week_ahead(weeks))
        .where(later < 0)
        .groupBy(*_STATE, "ahead")
        .agg(
            try_divide(F.sum(weight * paid), F.sum(weight * col("balance"))).alias(
                "rate"
            ),
            try_divide(F.sum(weight * (paid != 0).cast("int")), F.sum(weight)).alias(
                "chance"
            ),
        )
    )


def _from_new(
    payments: DataFrame, invoices: DataFrame, weeks: int, growth: float
) -> DataFrame:
    """What each week `ahead` is expected to bring apart from today's balances.

    A past payment is an example of that if, so many weeks before it, its invoice was unknown, not
    yet forwarded or already settled. It recurs as often as the invoices that will be forwarded in
    time are a multiple of those that have had the time to be paid like it.
    """
    # The calendar bounds the number of weeks.
    forwarded = dict(invoices.groupBy("sent").count().collect())
    pace, had_time = _forwarding(forwarded, weeks, growth)

    waited = col("paid_in") - col("sent")
    ahead = col("ahead")
    amount = col("paid_amount")
    wait = when(waited.between(0, ahead), waited).otherwise(0)
    times = try_divide(pace[ahead - wait], had_time[wait])
    busy_weeks = len(forwarded)
    peaks = (
        top_per_key(
            payments.where("amount > 0"), ["currency"], [desc("amount")], busy_weeks
        )
        .where(col("position") == busy_weeks)
        .select("currency", col("amount").alias("weekly_peak"))
    )
    usual = least(amount, "weekly_peak")
    return (
        lookup(payments, peaks, ["currency"])
        .withColumnsRenamed({"amount": "paid_amount", "week": "paid_in"})
        .transform(lookup, invoices.drop("currency"), ["inv_id"])
        .withColumn("ahead", _each_week_ahead(weeks))
        .withColumn("week", col("paid_in") - ahead)
        .where(~is_true((col("sent") < col("week")) & _has_balance()))
        .select(
            "currency",
            "ahead",
            times.alias("count"),
            (times * usual).alias("new"),
            (times * (amount - usual)).alias("reserve"),
            (times * amount * amount).alias("variance"),
        )
    )


def _forwarding(
    forwarded: dict[int, int], weeks: int, growth: float
) -> tuple[Column, Column]:
    """Two arrays by week ahead: the invoices that it will forward, and those older than that."""
    past = np.arange(min(forwarded, default=-1), 0)
    counts = np.array([forwarded.get(week, 0) for week in past])
    older = [float(counts[past < -wait].sum()) for wait in range(weeks)]
    if len(past) > 1:
        # The history may begin in the middle of its first week.
        past, counts = past[1:], counts[1:]
    degree = 1 if len(past) >= _WEEKS_FOR_A_TREND else 0
    trend = np.polyfit(past, counts, degree, w=growth ** (past / 2))
    return lit(np.polyval(trend, np.arange(weeks)).clip(0).tolist()), lit(older)


def _unsettled(invoices: DataFrame) -> DataFrame:
    """The invoices that had a `balance` when their `week` began, with their `_STATE`."""
    week = col("week")
    stages = (
        when(col(stage) < week, stage) for stage in ("paid", "accepted", "rejected")
    )
    late = col("days_late") + 7 * week
    band = (
        sign(late) * log1p(F.abs(late) / _WIDENING_DAYS) * _WIDENING_DAYS / _BAND_DAYS
    )
    return invoices.where(_has_balance()).withColumns(
        {"balance": _balance(), "stage": coalesce(*stages), "lateness": floor(band)}
    )


def _has_balance() -> Column:
    return try_divide(_balance(), col("amount")) > _SETTLED_SHARE


def _balance() -> Column:
    return col("amount") - _paid_in(col("paid"), col("week") - 1)


def _paid_in(first_week: Column, last_week: Column) -> Column:
    within = F.filter(
        "payments", lambda paid: paid["week"].between(first_week, last_week)
    )
    return aggregate(within, lit(0.0), lambda total, paid: total + paid["amount"])


def _week(time: str, run_date: date) -> Column:
    return floor(-days_since(time, run_date) / 7).cast("int")


def _each_week_ahead(weeks: int) -> Column:
    return explode(sequence(lit(0), lit(weeks - 1)))
