"""Tests that shuffle volume scales with the invoices a job processes, not with source table size."""

import uuid
from collections.abc import Callable

import pytest

from duewatch import Reconciliation, Sources
from duewatch.audits import accounting
from duewatch.config import PINNED_RUN
from duewatch.named_queries import NAMED_QUERIES
from duewatch.operators import sieve, sizing
from duewatch.plans.archive import MessageArchive
from duewatch.plans.publish import deliver_reports
from duewatch.plans.refresh import DetailStore
from duewatch.reconciliation.reviews import apply_overrides
from duewatch.sql_text import load_statement
from tests.support import (
    before_run_date,
    assert_matches_sql,
    row_multiset,
    write_tables,
)

INVOICE_COUNT = 3000
LINE_COUNT = 10 * INVOICE_COUNT
OPEN_INVOICE_COUNT = 10


@pytest.fixture(autouse=True)
def no_table_fits_a_broadcast(set_conf):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "1"})


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write accepted invoices with ten bills each; the first few are open, one only a day overdue."""
    inv_ids = [str(n) for n in range(INVOICE_COUNT)]
    tables = dict(
        invoice=[
            dict(
                inv_id=inv_id,
                status="Open" if n < OPEN_INVOICE_COUNT else "Closed",
                due_ts=before_run_date(10 if n else 1),
            )
            for n, inv_id in enumerate(inv_ids)
        ],
        payment_request=[dict(inv_id=inv_id) for inv_id in inv_ids],
        post_confirmation=[dict(inv_id=inv_id) for inv_id in inv_ids],
        overrides=[dict(inv_id="1", issue_category="other", owner_override="Bank")],
        status_change=[
            dict(
                change_id=1,
                inv_id=inv_ids[-1],
                status="Closed",
                changed_ts=before_run_date(40),
            )
        ],
        invoice_ext=[dict(inv_id=str(n), inv_nid=n) for n in range(2 * INVOICE_COUNT)],
        invoice_master=[
            dict(master_nid=n, inv_nid=INVOICE_COUNT + n) for n in range(INVOICE_COUNT)
        ],
        payer_detail=[
            dict(inv_id=str(INVOICE_COUNT + n // 10), fb_id=str(n))
            for n in range(LINE_COUNT)
        ],
        freight_bill=[
            dict(fb_id=str(n), business_unit="RETAIL") for n in range(LINE_COUNT)
        ],
        cost_element=[
            dict(fb_id=str(n), company_code="0100") for n in range(LINE_COUNT)
        ],
    )
    return write_tables(tmp_path_factory.mktemp("settled"), tables)


@pytest.fixture
def sources(spark, folder):
    return Sources.from_folder(spark, folder)


@pytest.fixture
def all_open(sources):
    return sources.replace(invoice=sources["invoice"].replace("Closed", "Open"))


@pytest.fixture
def shuffled(spark):
    """Yield a function that counts the shuffle records written since the test started."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex

    def count_shuffle_records() -> int:
        tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()
        jvm_sc.listenerBus().waitUntilEmpty()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stage_ids = {
            stage_id
            for job in jobs
            for stage_id in job.stageIds
            if tracker.getStageInfo(stage_id)
        }
        return sum(
            jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
            for stage_id in stage_ids
        )

    sc.setLocalProperty("spark.jobGroup.id", job_group)
    yield count_shuffle_records
    sc.setLocalProperty("spark.jobGroup.id", None)


def make_collecting_writer(collected: dict, *columns: str) -> Callable:
    return lambda report_name, df: collected.update(
        {report_name: row_multiset(df, *columns)}
    )


def test_bills_of_settled_invoices_are_not_shuffled(sources, shuffled):
    assert row_multiset(
        Reconciliation(sources, PINNED_RUN).bookings, "company_code"
    ) == {("0100",): OPEN_INVOICE_COUNT}
    assert 0 < shuffled() < LINE_COUNT


def test_single_worklist_joins_bookings_without_shuffling_all_bills(sources, shuffled):
    collected = {}
    deliver_reports(
        sources,
        make_collecting_writer(collected, "COMPANY CODE"),
        PINNED_RUN,
        ["provider"],
    )
    assert collected == {"provider": {("0100",): OPEN_INVOICE_COUNT - 1}}
    assert 0 < shuffled() < LINE_COUNT


def test_issues_without_overrides_are_not_shuffled(sources, shuffled):
    issues_df = sources["invoice"].selectExpr(
        "inv_id", "'other' issue_category", "'' issue_owner"
    )
    reviewed_df = apply_overrides(issues_df, sources["overrides"], PINNED_RUN)
    assert row_multiset(reviewed_df, "issue_owner") == {
        ("",): INVOICE_COUNT - 1,
        ("Bank",): 1,
    }
    assert 0 < shuffled() < INVOICE_COUNT / 10


def test_run_without_overdue_invoices_does_not_shuffle_messages(sources, shuffled):
    assert not row_multiset(
        Reconciliation(sources, PINNED_RUN.on(before_run_date(100).date())).stages
    )
    assert shuffled() < INVOICE_COUNT / 10


def test_daily_run_avoids_full_table_shuffles(sources, shuffled):
    collected = {}
    deliver_reports(sources, make_collecting_writer(collected, "SCAC"), PINNED_RUN)
    assert collected == {
        "summary": {("ACME",): 1},
        "customer": {("No Records",): 1},
        "provider": {("ACME",): OPEN_INVOICE_COUNT - 1},
    }
    assert 0 < shuffled() < INVOICE_COUNT


def test_archiving_does_not_shuffle_live_messages(
    spark, sources, tmp_path, monkeypatch, shuffled
):
    monkeypatch.setattr(sieve, "LISTED_KEYS", 0)
    archive = MessageArchive(spark, str(tmp_path))
    archive.split(sources, PINNED_RUN.run_date)
    assert 0 < shuffled() < 2 * INVOICE_COUNT
    assert row_multiset(archive.sizes(), "store", "row_count") == {
        ("live", INVOICE_COUNT - 1): 2,
        ("archive", 1): 2,
    }


def test_detail_rebuild_and_refresh_avoid_full_table_shuffles(
    spark, sources, tmp_path, shuffled
):
    store = DetailStore(spark, str(tmp_path), PINNED_RUN)
    confirmations_df = sources["post_confirmation"]
    store.rebuild(
        sources.replace(post_confirmation=confirmations_df.where("inv_id != '1'"))
    )
    store.refresh(sources, [confirmations_df.where("inv_id = '1'")])
    assert row_multiset(store.read(), "post_received", "company_code") == {
        ("YES", "0100"): OPEN_INVOICE_COUNT - 1
    }
    assert 0 < shuffled() < INVOICE_COUNT


def test_classification_does_not_shuffle_messages_of_settled_invoices(
    spark, folder, shuffled
):
    issues_df = NAMED_QUERIES["classified_issues"](spark, folder)
    assert row_multiset(issues_df, "issue_owner") == {("Provider",): OPEN_INVOICE_COUNT}
    assert 0 < shuffled() < INVOICE_COUNT / 10


def test_prefilter_false_positives_do_not_add_stage_rows(
    sources, monkeypatch, shuffled
):
    monkeypatch.setattr(sieve, "LISTED_KEYS", 0)
    monkeypatch.setattr(sieve, "MAX_BLOCKS", 1)
    invoices_df = sources["invoice"].where("int(inv_id) < 50").replace("Closed", "Open")
    run = Reconciliation(sources.replace(invoice=invoices_df), PINNED_RUN)
    assert (
        sieve.KeyPrefilter(run.overdue, "inv_id")
        .passing(sources["payment_request"])
        .count()
        > 50
    )
    assert row_multiset(run.stages, "inv_id", "post_received") == {
        (str(n), "YES"): 1 for n in range(50)
    }
    assert 0 < shuffled() < INVOICE_COUNT


def test_grace_preview_does_not_shuffle_messages_of_settled_invoices(
    spark, folder, shuffled
):
    assert row_multiset(NAMED_QUERIES["issues_in_grace"](spark, folder), "inv_id") == {
        ("0",): 1
    }
    assert 0 < shuffled() < INVOICE_COUNT / 10


def test_chain_audit_salts_only_when_bill_keys_are_skewed(
    sources, monkeypatch, shuffled
):
    expected = {(str(n), "ok", 10, 1): 1 for n in range(INVOICE_COUNT)}
    assert row_multiset(accounting.audit_chains(sources)) == expected
    unsalted_count = shuffled()
    assert 0 < unsalted_count < 12 * LINE_COUNT
    monkeypatch.setattr(accounting, "CROWDED_ROWS", -1)
    assert row_multiset(accounting.audit_chains(sources)) == expected
    assert shuffled() - unsalted_count > unsalted_count


def test_detail_rebuild_shuffles_lines_bills_and_costs_once(
    spark, all_open, tmp_path, shuffled
):
    store = DetailStore(spark, str(tmp_path), PINNED_RUN)
    store.rebuild(all_open)
    assert 0 < shuffled() < 3 * LINE_COUNT + 20 * INVOICE_COUNT
    assert row_multiset(store.read(), "post_received", "company_code") == {
        ("YES", "0100"): INVOICE_COUNT - 1
    }


def test_messages_are_reduced_in_one_shuffle(all_open, shuffled):
    stages_df = Reconciliation(all_open, PINNED_RUN).stages
    assert 0 < shuffled() < 3 * INVOICE_COUNT
    assert row_multiset(stages_df, "post_received") == {("YES",): INVOICE_COUNT}


def test_details_do_not_depend_on_hot_key_selection(spark, messy_folder, monkeypatch):
    monkeypatch.setattr(sizing, "CROWDED_ROWS", 0)
    monkeypatch.setattr(sizing, "_MOST_CROWDED_KEYS", 20)
    details_df = NAMED_QUERIES["overdue_details"](spark, messy_folder)
    assert_matches_sql(details_df, messy_folder, load_statement("overdue_details"))
