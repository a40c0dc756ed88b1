"""Boundary tests for audit and analytics thresholds, with hand-computed expected results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from duewatch.analytics import carriers, exposure
from duewatch.analytics.milestones import build_milestones
from duewatch.analytics.traffic import find_heavy_hitter_invoices
from duewatch.audits import accounting, feeds, invoices, payments
from duewatch.config import PINNED_RUN
from tests.support import before_run_date, make_df, make_sources, rows


def test_outlier_requires_more_than_ten_deviations_and_group_of_twenty(spark):
    amounts = [*[99, 100, 101] * 6, 110, 111]
    amounts_by_carrier = {
        "enough": amounts,
        "too few": amounts[1:],
        "flat rate": [100] * 19 + [999],
    }
    invoice_rows = [
        dict(inv_id=f"{carrier}{i}", vendor=carrier, amount=amount)
        for carrier, carrier_amounts in amounts_by_carrier.items()
        for i, amount in enumerate(carrier_amounts)
    ]
    outliers_df = invoices.find_amount_outliers(
        make_sources(spark, invoice=invoice_rows)["invoice"]
    )
    assert rows(outliers_df) == [("enough19", "enough", "EUR", 111, 100, 1, 11.0)]


def test_sampling_point_on_boundary_selects_earlier_invoice(spark):
    amounts = {"a": 25, "b": 1, "c": 74}
    closed_invoices = [
        dict(inv_id=inv_id, status="Closed", amount=amount)
        for inv_id, amount in amounts.items()
    ]
    sample_df = invoices.draw_monetary_unit_sample(
        make_sources(spark, invoice=closed_invoices)["invoice"], points=4
    )
    assert dict(rows(sample_df, "inv_id", "hits")) == {"a": 1, "c": 3}


def test_payment_verdicts(spark):
    verdicts = ["exact", "short", "over", "other_currency", "unknown", "closed_unpaid"]
    sources = make_sources(
        spark,
        invoice=[dict(inv_id=verdict, status="Closed") for verdict in verdicts]
        + [dict(inv_id="open")],
        close_confirmation=[
            dict(inv_id="exact", paid_amount=1),
            dict(inv_id="exact", msg_id=2, paid_currency="eur "),
            dict(inv_id="short"),
            dict(inv_id="short", paid_amount=-3),
            dict(inv_id="over"),
            dict(inv_id="over", check_num=None),
            dict(inv_id="other_currency", paid_currency="USD"),
            dict(inv_id="unknown", paid_amount=None),
        ],
    )
    reconciled_df = payments.reconcile_paid_amounts(
        sources["invoice"], sources["close_confirmation"]
    )
    differences = [0, -3, 100, -100, -100, -100]
    assert set(rows(reconciled_df, "inv_id", "verdict", "difference")) == set(
        zip(verdicts, verdicts, differences)
    )


def test_allocations_sum_to_invoice_amount_when_invoices_share_a_copy(spark):
    surrogate_keys = {"c": 0, "bill": 1, "credit": 2}
    company_codes = {"1": "B", "2": "B", "3": None}
    sources = make_sources(
        spark,
        invoice=[
            dict(inv_id="bill"),
            dict(inv_id="credit", amount=-1),
            dict(inv_id="unlinked"),
        ],
        invoice_ext=[
            dict(inv_id=inv_id, inv_nid=nid) for inv_id, nid in surrogate_keys.items()
        ],
        invoice_master=[
            dict(master_nid=master_nid, inv_nid=0) for master_nid in (1, 2, 2)
        ],
        payer_detail=[dict(inv_id="c", fb_id=bill_id) for bill_id in "11234"],
        freight_bill=[dict(fb_id=bill_id) for bill_id in company_codes],
        cost_element=[
            dict(fb_id=bill_id, company_code=code)
            for bill_id, code in company_codes.items()
        ],
    )
    assert sorted(rows(accounting.allocate_by_company(sources).drop("currency"))) == [
        ("bill", "", 1, Decimal("33.3334")),
        ("bill", "B", 2, Decimal("66.6666")),
        ("credit", "", 1, Decimal("-0.3334")),
        ("credit", "B", 2, Decimal("-0.6666")),
        ("unlinked", "", 0, 100),
    ]


def test_message_delayed_exactly_two_days_is_not_late(spark):
    timestamps = [
        before_run_date(0),
        before_run_date(2),
        before_run_date(2, microseconds=1),
        None,
    ]
    requests = [
        dict(msg_id=msg_id, file_ts=file_ts)
        for msg_id, file_ts in enumerate(timestamps)
    ]
    late_df = feeds.find_late_messages(
        make_sources(spark, payment_request=requests).messages()
    )
    assert rows(late_df, "msg_id", "newest_earlier_ts") == [(2, before_run_date(0))]


def test_gap_detection_ignores_malformed_control_numbers(spark):
    requests = [
        dict(isa=isa) for isa in ["001", "2", "3 ", "4\n", "+5", "0000000006", "7"]
    ]
    gaps_df = feeds.find_control_number_gaps(
        make_sources(spark, payment_request=requests).messages()
    )
    assert rows(gaps_df, "gap_start", "gap_end", "missing_count") == [(3, 6, 4)]


def test_half_answered_request_file_is_not_flagged(spark):
    invoices_by_file = {"half": "12", "third": "123"}
    sources = make_sources(
        spark,
        payment_request=[
            dict(file_name=name, inv_id=i)
            for name in invoices_by_file
            for i in invoices_by_file[name]
        ],
        post_confirmation=[
            dict(inv_id="1", file_ts=before_run_date(5)),
            dict(inv_id="2", file_ts=before_run_date(11)),
        ],
    )
    unanswered_df = feeds.unanswered_request_files(
        sources["payment_request"], sources["post_confirmation"], PINNED_RUN
    )
    assert rows(unanswered_df) == [("third", before_run_date(10), 3, 1)]


def test_exactly_twice_the_baseline_reject_rate_is_not_a_spike(spark):
    def make_weekly_confirmations(carrier, week_start, reject_count):
        results = ["Reject"] * reject_count + ["Accept"] * (10 - reject_count)
        return [
            dict(inv_id=carrier, msg_id=msg_id, file_ts=week_start, result_type=result)
            for msg_id, result in enumerate(results)
        ]

    confirmations = []
    for carrier, reject_count in (("twice", 6), ("more", 7)):
        confirmations += make_weekly_confirmations(carrier, datetime(2023, 1, 2), 3)
        confirmations += make_weekly_confirmations(
            carrier, datetime(2023, 2, 27), reject_count
        )
    sources = make_sources(
        spark,
        invoice=[dict(inv_id=name, vendor=name) for name in ("twice", "more")],
        post_confirmation=confirmations,
    )
    weekly_df = carriers.detect_reject_spikes(
        sources["post_confirmation"], sources["invoice"]
    )
    assert rows(weekly_df.where("is_spike")) == [
        ("more", date(2023, 2, 27), 10, 7, 10, 3, True)
    ]


@pytest.fixture
def four_invoices(spark):
    """Return milestones for four invoices due six days ago.

    Two were paid after 4 and 8 days; the other two are still unpaid after 6 and 10 days.
    """
    sent_days_ago = {"a": 10, "b": 10, "c": 6, "d": 10}
    paid_days_ago = {"a": 6, "b": 2}
    sources = make_sources(
        spark,
        invoice=[
            dict(inv_id=inv_id, due_ts=before_run_date(6)) for inv_id in sent_days_ago
        ],
        payment_request=[
            dict(inv_id=inv_id, file_ts=before_run_date(days))
            for inv_id, days in sent_days_ago.items()
        ],
        close_confirmation=[
            dict(inv_id=inv_id, file_ts=before_run_date(days))
            for inv_id, days in paid_days_ago.items()
        ],
    )
    return build_milestones(sources)


def test_survival_curve_right_censors_unpaid_invoices(four_invoices):
    curve_df = carriers.estimate_payment_survival_curve(
        four_invoices, PINNED_RUN.run_date
    )
    assert sorted(rows(curve_df)) == [("ACME", 4, 4, 1, 0.75), ("ACME", 8, 2, 1, 0.375)]


def test_events_at_midnight_change_the_next_days_backlog(four_invoices):
    backlog_df = exposure.compute_daily_backlog(
        four_invoices, before_run_date(30).date(), PINNED_RUN.run_date
    )
    assert sorted(rows(backlog_df, "backlog_date", "invoice_count")) == [
        (before_run_date(days).date(), count)
        for days, count in zip(range(5, -1, -1), [3, 3, 3, 3, 2, 2])
    ]


def test_exactly_one_percent_is_a_heavy_hitter_regardless_of_row_position(spark):
    invoice_ids = (
        ["early"] * 30
        + [str(n) for n in range(2911)]
        + ["late"] * 30
        + ["almost"] * 29
        + [None]
    )
    heavy_hitters_df = find_heavy_hitter_invoices(
        make_df(spark, "inv_id string", [(inv_id,) for inv_id in invoice_ids])
    )
    assert sorted(rows(heavy_hitters_df)) == [("early", 30, 3000), ("late", 30, 3000)]
