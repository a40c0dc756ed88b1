"""Tests for streaming jobs, using hand-built micro-batches to simulate late and out-of-order data."""

import itertools
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from duewatch.config import PINNED_RUN
from duewatch.streaming.monitors import CarrierRejectRate, FeedVolume, InvoiceStage
from duewatch.streaming.payments import CloseErrors, PaymentLedger
from duewatch.streaming.requests import LatestRequests, ResendBursts, UnansweredRequests
from duewatch.streaming.summary import OverdueSummary
from tests.support import (
    before_run_date,
    make_arrow_table,
    row_multiset,
    make_sources,
    rows,
)


class MicroBatchRunner:
    """Run one micro-batch at a time, each with a new job instance writing to the same target."""

    def __init__(self, spark, folder: Path, job_type, **tables):
        self._landing = folder / "landing"
        self._target = folder / "target"
        self._tables = make_sources(spark, **tables)
        self._numbers = itertools.count()
        self.config = PINNED_RUN
        self.job = lambda: job_type(spark, str(self._target), self.config)
        for table in job_type.streamed:
            (self._landing / table).mkdir(parents=True)

    def deliver(self, **tables):
        for table, records in tables.items():
            path = self._landing / table / f"{next(self._numbers)}.parquet"
            pq.write_table(
                make_arrow_table(table, [dict(inv_id="1") | row for row in records]),
                path,
            )
        self.job().run(str(self._landing), self._tables)
        return self.job().read()

    @contextmanager
    def unreadable(self, pattern: str):
        """Temporarily overwrite matching Parquet files with dummy bytes so any read fails the job."""
        original_contents = {
            path: path.read_bytes()
            for path in self._target.glob(f"{pattern}/*.parquet")
        }
        assert original_contents
        for path in original_contents:
            path.write_bytes(b"garbage")
        yield
        for path, content in original_contents.items():
            path.write_bytes(content)

    def assert_survives_a_crash(self):
        """Delete the last checkpoint commit and assert that replaying the batch is idempotent."""
        expected = row_multiset(self.job().read())
        for commits_dir in self._target.glob("checkpoints/*/commits"):
            last_commit = max(commits_dir.glob("[0-9]*"))
            last_commit.unlink()
            (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)
        assert row_multiset(self.deliver()) == expected


@pytest.fixture
def feed(spark, tmp_path):
    return lambda job_type, **tables: MicroBatchRunner(
        spark, tmp_path, job_type, **tables
    )


def test_latest_requests_are_selected_by_msg_id_not_arrival_order(feed):
    runner = feed(LatestRequests)
    runner.deliver(
        payment_request=[dict(msg_id=5), dict(inv_id="2"), dict(inv_id=None)]
    )
    latest_df = runner.deliver(
        payment_request=[
            dict(msg_id=4, request_key="smaller"),
            dict(msg_id=5, request_key="tie"),
            dict(msg_id=5),
            dict(
                inv_id="2", msg_id=2, file_ts=before_run_date(99), request_key="larger"
            ),
        ]
    )
    assert sorted(rows(latest_df, "inv_id", "request_key")) == [
        ("1", "K1"),
        ("1", "tie"),
        ("2", "larger"),
    ]
    runner.assert_survives_a_crash()


def test_late_arriving_confirmation_clears_alert_only_if_event_time_meets_deadline(
    feed,
):
    runner = feed(UnansweredRequests)
    alerts_df = runner.deliver(
        payment_request=[
            {},
            dict(inv_id="late"),
            dict(inv_id="fresh", file_ts=before_run_date(5)),
        ],
        post_confirmation=[dict(inv_id="early")],
    )
    assert sorted(rows(alerts_df, "inv_id")) == [("1",), ("late",)]
    alerts_df = runner.deliver(
        payment_request=[dict(inv_id="early")],
        post_confirmation=[
            dict(file_ts=before_run_date(5)),
            dict(inv_id="late", file_ts=before_run_date(5, seconds=-1)),
        ],
    )
    assert rows(alerts_df) == [("late", 1, before_run_date(10), before_run_date(5))]
    runner.assert_survives_a_crash()


def test_late_request_merges_two_bursts(feed):
    def make_requests(*days_ago):
        return [dict(file_ts=before_run_date(days)) for days in days_ago]

    runner = feed(ResendBursts)
    assert rows(runner.deliver(payment_request=make_requests(30, 29, 28, 14, 1))) == [
        ("1", before_run_date(30), before_run_date(28), 3)
    ]
    assert rows(runner.deliver(payment_request=make_requests(21, 29))) == [
        ("1", before_run_date(30), before_run_date(14), 5)
    ]
    runner.assert_survives_a_crash()


def test_ledger_deduplicates_payments_and_quarantines_invalid_records(feed):
    runner = feed(PaymentLedger, invoice=[dict(inv_id="1")])
    runner.deliver(close_confirmation=[{}, {}, dict(paid_amount=None)])
    redelivered_payment = dict(msg_id=9, file_name="again")
    ledger_df = runner.deliver(
        close_confirmation=[redelivered_payment, dict(inv_id="2"), dict(inv_id=None)]
    )
    assert sorted(rows(ledger_df, "inv_id", "known_invoice", "vendor")) == [
        ("1", True, "ACME"),
        ("2", False, None),
    ]
    runner.assert_survives_a_crash()
    assert row_multiset(runner.job().quarantined(), "inv_id") == {("1",): 1, (None,): 1}


def test_errors_join_to_payments_regardless_of_arrival_order(feed):
    runner = feed(CloseErrors)
    runner.deliver(
        close_confirmation=[{}], task_error=[dict(inv_id="2", error_message="")]
    )
    failures_df = runner.deliver(
        close_confirmation=[{}, dict(inv_id="2")],
        task_error=[dict(error_message="Mismatch"), dict(error_message="Mismatch"), {}],
    )
    assert sorted(rows(failures_df, "inv_id", "issue_owner")) == [
        ("1", "Provider"),
        ("2", "Customer"),
    ]
    runner.assert_survives_a_crash()


def test_invoice_stage_never_regresses(feed):
    runner = feed(InvoiceStage)
    runner.deliver(
        close_confirmation=[dict(file_ts=None)], payment_request=[dict(inv_id="2")]
    )
    stages_df = runner.deliver(
        post_confirmation=[{}, dict(inv_id="2", result_type=None)]
    )
    assert sorted(rows(stages_df)) == [
        ("1", "paid", None, before_run_date(9)),
        ("2", "other_answer", before_run_date(9), before_run_date(9)),
    ]
    runner.assert_survives_a_crash()


def test_late_rows_update_volume_for_their_event_date(feed):
    runner = feed(FeedVolume)
    runner.deliver(payment_request=[{}, dict(file_ts=None, isa=None)])
    assert row_multiset(runner.deliver(payment_request=[dict(msg_id=None)])) == {
        ("payment_request", before_run_date(10).date(), 2, 1, 0, 1): 1,
        ("payment_request", None, 1, 0, 1, 1): 1,
    }
    runner.assert_survives_a_crash()


def test_reject_rate_counts_each_confirmation_once_in_seven_sliding_windows(feed):
    runner = feed(CarrierRejectRate, invoice=[dict(inv_id="1")])
    runner.deliver(post_confirmation=[{}, dict(inv_id="unknown")])
    next_batch = [
        dict(result_type="ACCEPT "),
        dict(result_type="Reject", file_ts=before_run_date(3)),
    ]
    rates = dict(
        rows(
            runner.deliver(post_confirmation=next_batch), "period_start", "reject_rate"
        )
    )
    assert [rates[start] for start in sorted(rates)] == [0.0] * 6 + [0.5] + [1.0] * 6
    runner.assert_survives_a_crash()


def test_summary_reclassifies_invoice_and_drops_empty_groups(feed):
    runner = feed(
        OverdueSummary, invoice=[dict(inv_id="1"), dict(inv_id="2", vendor="B")]
    )
    summary_df = runner.deliver(payment_request=[{}, dict(inv_id="2")])
    assert rows(summary_df, "scac", "issue_owner") == [
        ("ACME", "Customer"),
        ("B", "Customer"),
    ]
    resent_request = dict(inv_id="2", msg_id=2, file_ts=before_run_date(1))
    summary_df = runner.deliver(
        payment_request=[resent_request], post_confirmation=[{}]
    )
    assert rows(summary_df, "scac", "issue_owner") == [("ACME", "Provider")]
    runner.assert_survives_a_crash()

    runner.config = PINNED_RUN.on(before_run_date(-7).date())
    summary_df = runner.deliver()
    assert rows(summary_df, "scac", "issue_owner") == [
        ("ACME", "Provider"),
        ("B", "Customer"),
    ]


def test_newly_overdue_invoice_is_classified_using_earlier_messages(feed):
    runner = feed(OverdueSummary, invoice=[dict(inv_id="1", due_ts=before_run_date(0))])
    rejection = dict(result_type="Reject")
    assert (
        rows(runner.deliver(payment_request=[{}], post_confirmation=[rejection])) == []
    )
    runner.config = PINNED_RUN.on(before_run_date(-1).date())
    assert rows(runner.deliver(), "issue_category") == [("824A Received - Reject",)]


@pytest.mark.parametrize(
    "job_type, history",
    [
        (OverdueSummary, "received/0*"),
        (UnansweredRequests, "answers/period=*"),
        (LatestRequests, "requests/0*"),
        (ResendBursts, "bursts/0*"),
    ],
)
def test_micro_batch_does_not_scan_history(feed, job_type, history):
    runner = feed(job_type, invoice=[dict(inv_id="1")])
    old_records = [dict(inv_id="old", file_ts=before_run_date(100))]
    runner.deliver(**dict.fromkeys(job_type.streamed, old_records))
    with runner.unreadable(history):
        runner.deliver(payment_request=[dict(msg_id=msg_id) for msg_id in (1, 2, 3)])
    assert not runner.job().read().isEmpty()


def test_errors_are_matched_without_state_store(feed, tmp_path):
    runner = feed(CloseErrors)
    assert rows(runner.deliver(close_confirmation=[dict(file_name=None)])) == []
    runner.deliver(close_confirmation=[dict(check_num=None), dict(file_name="z")])
    runner.deliver(task_error=[dict(error_message="late")])
    failures_df = runner.deliver(
        close_confirmation=[dict(check_num=None)],
        task_error=[dict(error_message="late")],
    )
    assert rows(failures_df) == [("1", "b", 1, None, "late", "Customer")]
    assert not list(tmp_path.glob("target/checkpoints/*/state/*"))


def test_replay_completes_partially_appended_error_batch(feed, tmp_path, set_conf):
    set_conf({"spark.sql.files.maxRecordsPerFile": "1"})
    runner = feed(CloseErrors)
    runner.deliver(
        close_confirmation=[{}, dict(msg_id=2)], task_error=[dict(error_message="")]
    )
    output_files = tmp_path.glob("target/failures/*.parquet")
    file_to_delete = next(
        file for file in output_files if pq.read_metadata(file).num_rows
    )
    for path in [file_to_delete, *tmp_path.glob("target/checkpoints/*/commits/*")]:
        path.unlink()
    assert row_multiset(runner.deliver(), "msg_id") == {(1,): 1, (2,): 1}
