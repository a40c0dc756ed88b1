"""Test models against simple baselines on out-of-time data, and with little or no training data."""

from collections import defaultdict
from datetime import date, timedelta
from functools import partial
from itertools import product

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from duewatch import Sources
from duewatch.functions.times import start_of_day
from duewatch.models import queries
from duewatch.models.forecast import forecast_payments
from duewatch.operators.edits import union_all
from duewatch.operators.ranking import first_per_key
from duewatch.session import run_concurrently
from duewatch.sql_text import render_template
from tests.support import before_run_date, database, make_sources, rows, write_tables


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.1")


def with_baseline(predictions_df, folder, sql):
    """Add baseline columns by running `sql` over the predictions (`scored`) and source tables."""
    with database(folder) as connection:
        connection.register("scored", predictions_df.toArrow())
        return connection.execute(render_template(sql)).df()


def area_under_curve(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_reject_risk_beats_historical_carrier_reject_rate(spark, folder):
    sql = """
        WITH answered AS (
            SELECT vendor, arg_min(lower(rtrim(result_type)) = 'reject', file_ts) AS rejected
            FROM post_confirmation JOIN invoice USING (inv_id)
            WHERE file_ts < '2023-11-01' GROUP BY inv_id, vendor
        ), rates AS (SELECT vendor, avg(rejected::INT) AS rate FROM answered GROUP BY vendor)
        SELECT scored.*, coalesce(rate, (SELECT avg(rejected::INT) FROM answered)) AS baseline
        FROM scored JOIN invoice USING (inv_id) LEFT JOIN rates USING (vendor)
        WHERE rejected IS NOT NULL
    """
    scored = with_baseline(queries.reject_risk_model(spark, folder), folder, sql)
    baseline_auc = area_under_curve(scored.baseline, scored.rejected)
    assert (
        area_under_curve(scored.reject_probability, scored.rejected)
        > baseline_auc + 0.02
    )
    assert scored.reject_probability.between(0, 1).all()
    assert scored.reject_probability.mean() == pytest.approx(
        scored.rejected.mean(), abs=0.02
    )


def test_days_to_pay_beats_historical_carrier_median(spark, folder):
    sql = """
        SELECT scored.*, baseline
        FROM scored JOIN invoice USING (inv_id) JOIN (
            SELECT vendor, median(paid_ts::DATE - sent_ts::DATE) AS baseline FROM {{milestones}}
            WHERE sent_ts < '2023-11-01' AND paid_ts < '2023-11-01' GROUP BY vendor
        ) USING (vendor)
        WHERE actual_days IS NOT NULL
    """
    scored = with_baseline(queries.days_to_pay_model(spark, folder), folder, sql)
    model_mae = (scored.predicted_days - scored.actual_days).abs().mean()
    assert model_mae < (scored.baseline - scored.actual_days).abs().mean()


def test_owner_suggestion_beats_most_frequent_owner_per_category(spark, folder):
    sql = """
        SELECT scored.*, baseline FROM scored LEFT JOIN (
            SELECT lower(rtrim(issue_category)) AS category,
                   mode(lower(rtrim(owner_override))) AS baseline
            FROM overrides WHERE reviewed_on < '2023-12-01' GROUP BY category
        ) USING (category)
    """
    scored = with_baseline(queries.owner_suggestion_model(spark, folder), folder, sql)
    accuracy = (scored.suggested_owner == scored.actual_owner).mean()
    assert accuracy > (scored.baseline == scored.actual_owner).mean() + 0.02


@pytest.fixture(scope="module")
def backtest(spark, folder):
    """Return past forecasts, each using only data available at the time, with actual payments."""
    sources = Sources.from_folder(spark, folder)

    def forecast_as_of(day: date) -> DataFrame:
        changes_df = sources["status_change"].where(
            col("changed_ts") < start_of_day(day)
        )
        latest_df = first_per_key(
            changes_df, ["inv_id"], [desc("changed_ts"), desc("change_id")]
        )
        invoices_df = sources["invoice"].drop("status").join(latest_df, "inv_id")
        forecast_df = forecast_payments(
            sources.before(day).replace(invoice=invoices_df), day
        )
        return forecast_df.where("currency IS NOT NULL").withColumn("made_on", lit(day))

    sql = """
        WITH paid AS (
            SELECT inv_id, upper(rtrim(paid_currency)) AS currency, paid_amount,
                   min(file_ts)::DATE AS day
            FROM close_confirmation
            GROUP BY inv_id, check_num, CASE WHEN check_num IS NULL THEN file_ts END, 2, 3
        )
        SELECT scored.*,
            count(DISTINCT inv_id) FILTER (day - week_start BETWEEN 0 AND 6) AS paid_invoices,
            sum(paid_amount) FILTER (day - week_start BETWEEN 0 AND 6) AS paid_amount,
            sum(paid_amount) FILTER (made_on - day BETWEEN 1 AND 56) / 8 AS trailing_mean
        FROM scored JOIN paid USING (currency) GROUP BY ALL
    """
    cutoff_dates = [
        date(2023, 6, 15) + timedelta(weeks=8 * index) for index in range(4)
    ]
    forecasts = run_concurrently(
        spark, [partial(forecast_as_of, day) for day in cutoff_dates]
    )
    return with_baseline(union_all(forecasts), folder, sql)


def relative_errors(backtest, column):
    return (backtest[column] / backtest.paid_amount - 1).abs()


def test_forecast_beats_trailing_mean_overall(backtest):
    errors, baseline_errors = (
        relative_errors(backtest, c) for c in ("forecast_amount", "trailing_mean")
    )
    assert (
        errors.median() < baseline_errors.median()
        and errors.mean() < baseline_errors.mean()
    )


def test_forecast_weekly_invoice_counts_are_within_tolerance(backtest):
    assert len(backtest) == 8 * backtest.currency.nunique() * backtest.made_on.nunique()
    total_abs_error = (backtest.expected_invoices - backtest.paid_invoices).abs().sum()
    assert total_abs_error < 0.10 * backtest.paid_invoices.sum()


def test_forecast_standard_error_is_calibrated(backtest):
    abs_z_scores = (
        backtest.forecast_amount - backtest.paid_amount
    ).abs() / backtest.standard_error
    assert (abs_z_scores < 2).mean() > 0.9
    assert abs_z_scores.median() > 0.3


@pytest.mark.xfail(
    strict=True, reason="open goal: a few large invoices leave a median miss of 22%"
)
def test_forecast_median_relative_error_is_below_20_percent(backtest):
    assert relative_errors(backtest, "forecast_amount").median() < 0.20


def test_forecast_when_customer_always_pays_on_due_date(spark):
    # One invoice a week, forwarded two weeks before it is due; the last two are still open.
    due_offsets = {str(week): 7 * week - 3 for week in range(-1, 20)}
    sources = make_sources(
        spark,
        invoice=[
            dict(inv_id=inv_id, due_ts=before_run_date(days))
            for inv_id, days in due_offsets.items()
        ],
        payment_request=[
            dict(inv_id=inv_id, file_ts=before_run_date(days + 14))
            for inv_id, days in due_offsets.items()
        ],
        close_confirmation=[
            dict(inv_id=inv_id, file_ts=before_run_date(days))
            for inv_id, days in due_offsets.items()
        ],
    )
    forecast_df = forecast_payments(sources, before_run_date(0).date(), weeks=3)
    assert sorted(rows(forecast_df)) == [
        ("EUR", before_run_date(0).date(), 1.0, 100, 0, 100, 0, 0),
        ("EUR", before_run_date(-7).date(), 1.0, 100, 0, 100, 0, 0),
        ("EUR", before_run_date(-14).date(), 1.0, 0, 100, 100, 100, 0),
    ]


def test_forecast_includes_remaining_balance_and_ignores_due_date_outlier(spark):
    # Each invoice is paid 60 on its due date and 40 a week later; the latest has 40 outstanding.
    due_offsets = {str(week): 7 * week + 3 for week in range(60)}
    instalments = [
        dict(
            inv_id=inv_id,
            check_num=str(amount),
            paid_amount=amount,
            file_ts=before_run_date(days - delay),
        )
        for inv_id, days in due_offsets.items()
        for amount, delay in [(60, 0), (40, 7)]
    ]
    sources = make_sources(
        spark,
        invoice=[
            dict(inv_id=inv_id, due_ts=before_run_date(days))
            for inv_id, days in (due_offsets | {"1900": 45_000}).items()
        ],
        payment_request=[
            dict(inv_id=inv_id, file_ts=before_run_date(days + 14))
            for inv_id, days in (due_offsets | {"1900": 0}).items()
        ],
        close_confirmation=2 * instalments,
    )
    forecast_df = forecast_payments(sources, before_run_date(0).date(), weeks=1)
    assert rows(forecast_df) == [
        ("EUR", before_run_date(0).date(), 1.0, 40, 0, 40, 0, 0)
    ]


def test_forecast_handles_dirty_and_empty_tables(spark, messy_folder):
    forecast_df = queries.weekly_payment_forecast(spark, messy_folder)
    assert forecast_df.count() == forecast_df.drop("currency").dropna().count() > 0
    assert rows(forecast_payments(make_sources(spark), before_run_date(0).date())) == []


def test_models_learn_separable_pattern_despite_dirty_rows(spark, tmp_path):
    """One carrier is always initially rejected, paid late and made issue owner; the other never is."""
    tables = defaultdict(list)
    for index, (is_slow, days_ago) in enumerate(
        product([True, False], [200] * 30 + [40])
    ):
        key = dict(inv_id=f"{'slow' if is_slow else 'fast'}{index}")
        first_response = key | dict(
            file_ts=before_run_date(days_ago - 1),
            result_type="REJECT " if is_slow else None,
        )
        review = key | dict(issue_category="any", reviewed_on=before_run_date(days_ago))
        tables["invoice"].append(
            key | dict(vendor=str(is_slow), due_ts=before_run_date(days_ago - 20))
        )
        tables["payment_request"] += [
            key | dict(file_ts=before_run_date(days_ago)),
            key | dict(file_ts=None),
        ] * 2
        tables["post_confirmation"] += [
            first_response,
            first_response | dict(result_type="Accept"),
        ]
        tables["post_confirmation"].append(
            key | dict(file_ts=before_run_date(days_ago - 2), result_type="Reject")
        )
        tables["close_confirmation"].append(
            key | dict(file_ts=before_run_date(days_ago - (30 if is_slow else 15)))
        )
        for owner in ("Carrier" if is_slow else "Customer", None):
            tables["overrides"].append(review | dict(owner_override=owner))
    folder = write_tables(tmp_path, tables)

    fast, slow = sorted(queries.reject_risk_model(spark, folder).collect())
    assert (fast.rejected, slow.rejected) == (False, True)
    assert fast.reject_probability < 0.2 and slow.reject_probability > 0.8
    days_to_pay_df = queries.days_to_pay_model(spark, folder)
    assert sorted(rows(days_to_pay_df, "actual_days", "predicted_days")) == [
        (15, 15.0),
        (30, 30.0),
    ]
    owners = rows(
        queries.owner_suggestion_model(spark, folder), "actual_owner", "suggested_owner"
    )
    assert sorted(owners) == [("carrier", "carrier"), ("customer", "customer")]


@pytest.mark.parametrize("has_history", [False, True])
def test_models_score_unseen_values_after_little_or_no_training(
    spark, tmp_path, has_history
):
    sent_times = (
        {"new": before_run_date(5), "old": before_run_date(200)}
        if has_history
        else {"new": before_run_date(5)}
    )
    dirty_invoice = dict(
        inv_id="new",
        vendor=None,
        amount=None,
        currency=None,
        due_ts=before_run_date(45000),
    )
    review = dict(issue_category="any", owner_override="Bank")
    tables = dict(
        invoice=[dirty_invoice, dict(inv_id="old")],
        payment_request=[
            dict(inv_id=inv_id, file_ts=ts) for inv_id, ts in sent_times.items()
        ],
        post_confirmation=[
            dict(inv_id="old", file_ts=before_run_date(199), result_type="Reject")
        ],
        close_confirmation=[dict(inv_id="old", file_ts=before_run_date(170))],
        overrides=[
            dict(inv_id=inv_id, reviewed_on=ts, **review)
            for inv_id, ts in sent_times.items()
        ],
    )
    folder = write_tables(tmp_path, tables)
    risk, days, owner = (1.0, 30.0, "bank") if has_history else (0.0, 0.0, None)
    assert rows(queries.reject_risk_model(spark, folder)) == [("new", None, risk)]
    assert rows(queries.days_to_pay_model(spark, folder)) == [("new", None, days)]
    assert rows(queries.owner_suggestion_model(spark, folder), "suggested_owner") == [
        (owner,)
    ]
