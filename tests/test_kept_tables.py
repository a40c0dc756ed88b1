"""Tests for tables that persist state across runs."""

from datetime import date

import pytest

from duewatch import Sources
from duewatch.config import PINNED_RUN
from duewatch.plans.history import SummaryHistory
from duewatch.plans.progress import InvoiceProgress
from duewatch.plans.refresh import DetailStore
from duewatch.plans.register import IssueRegister
from tests.support import before_run_date, row_multiset, make_df, make_sources, rows

WEEKS = [date(2024, 1, day) for day in (4, 11, 18, 25)]


def unavailable(table):
    raise AssertionError(f"{table} should not be needed")


def test_backfill_skips_completed_dates_and_redo_overwrites_one_date(spark, tmp_path):
    def build_sources(amount):
        return make_sources(
            spark,
            invoice=[dict(inv_id="1", due_ts=before_run_date(60), amount=amount)],
            payment_request=[dict(inv_id="1", file_ts=before_run_date(28))],
            post_confirmation=[dict(inv_id="1", file_ts=before_run_date(15))],
        )

    history = SummaryHistory(spark, str(tmp_path))
    history.backfill(build_sources(100), WEEKS[:3], PINNED_RUN)
    history.backfill(Sources(unavailable), WEEKS[:3], PINNED_RUN)
    history.redo(build_sources(7), PINNED_RUN.on(WEEKS[1]))

    assert history.run_dates() == set(WEEKS[:3])
    assert sorted(rows(history.read(), "run_date", "issue_owner", "invoice_amt")) == [
        (WEEKS[1], "Customer", 7),
        (WEEKS[2], "Provider", 100),
    ]


def test_register_opens_clears_and_reopens_issues(spark, tmp_path):
    def make_issues(*ids):
        return make_df(
            spark,
            "inv_id string, issue_category string",
            [(inv_id, None) for inv_id in ids],
        )

    register = IssueRegister(spark, str(tmp_path))
    register.merge(make_issues("stays", "clears", "returns", "returns"), WEEKS[0])
    register.merge(make_issues("stays"), WEEKS[1])
    register.merge(make_issues("stays", "returns", "new"), WEEKS[3])
    register.merge(make_issues("stays", "returns", "new"), WEEKS[3])
    with pytest.raises(ValueError, match="after 2024-01-25"):
        register.merge(make_issues(), WEEKS[2])

    assert sorted(rows(register.read().drop("issue_category"))) == [
        ("clears", WEEKS[0], WEEKS[0], 1, WEEKS[1]),
        ("new", WEEKS[3], WEEKS[3], 1, None),
        ("returns", WEEKS[0], WEEKS[3], 2, None),
        ("stays", WEEKS[0], WEEKS[3], 3, None),
    ]


def test_progress_merge_keeps_highest_message_id(spark, tmp_path):
    first_batch = make_sources(
        spark, payment_request=[dict(inv_id="1", msg_id=5, file_ts=None)]
    )
    second_batch = make_sources(
        spark,
        payment_request=[dict(inv_id="1", msg_id=4), dict(inv_id="2", msg_id=None)],
        close_confirmation=[
            dict(inv_id="1", file_ts=before_run_date(2)),
            dict(inv_id="1", file_ts=before_run_date(1)),
        ],
    )
    progress = InvoiceProgress(spark, str(tmp_path))
    for batch in (first_batch, second_batch, first_batch):
        progress.merge(batch.messages())
    assert rows(progress.read()) == [("1", 5, None, None, None, 1, before_run_date(1))]


def test_refresh_recomputes_only_invoices_with_new_messages(spark, tmp_path):
    inv_ids = ["paid twice", "in grace", "accepted", "untouched"]
    initial = dict(
        invoice=[
            dict(
                inv_id=inv_id, due_ts=before_run_date(1 if inv_id == "in grace" else 9)
            )
            for inv_id in inv_ids
        ],
        payment_request=[dict(inv_id=inv_id) for inv_id in inv_ids],
        post_confirmation=[dict(inv_id="accepted")],
    )
    updates = dict(
        post_confirmation=[
            dict(inv_id="in grace"),
            dict(inv_id="accepted", msg_id=2, result_type="Reject"),
        ],
        close_confirmation=[
            dict(inv_id="paid twice", check_num=check) for check in "12"
        ],
    )
    combined = {
        name: initial.get(name, []) + updates.get(name, [])
        for name in initial | updates
    }
    combined["invoice"] = [invoice | dict(amount=1) for invoice in initial["invoice"]]

    store = DetailStore(spark, str(tmp_path), PINNED_RUN)
    store.rebuild(make_sources(spark, **initial))
    for _ in range(2):
        store.refresh(
            make_sources(spark, **combined), [make_sources(spark, **updates).messages()]
        )
        assert row_multiset(store.read(), "inv_id", "payment_state", "amount") == {
            ("paid twice", "Payment Confirmed-824B Not Loaded", 1): 2,
            ("accepted", "PostConfirmed-Accept", 1): 1,
            ("untouched", "Forwarded", 100): 1,
        }

    next_day_store = DetailStore(
        spark, str(tmp_path), PINNED_RUN.on(before_run_date(-1).date())
    )
    next_day_store.refresh(
        make_sources(spark, **combined), [make_sources(spark).messages()]
    )
    assert set(rows(next_day_store.read(), "inv_id")) == {
        (inv_id,) for inv_id in inv_ids
    }
