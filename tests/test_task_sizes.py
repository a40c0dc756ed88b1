"""Tests that task count scales with message volume, keeping rows per task bounded."""

import uuid

import pytest
from pyspark.sql.functions import spark_partition_id

from duewatch.named_queries import NAMED_QUERIES
from duewatch.operators import sieve, sizing
from duewatch.sql_text import load_statement
from tests.support import (
    before_run_date,
    assert_matches_sql,
    row_multiset,
    write_tables,
)

INVOICE_COUNT = 3000
ROWS_PER_TASK = 500


@pytest.fixture(autouse=True)
def tasks_are_small(set_conf, monkeypatch):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "1"})
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", ROWS_PER_TASK)


@pytest.fixture
def tables():
    """Build tables of accepted, paid invoices that are one day overdue and have payment load errors."""
    id_rows = [dict(inv_id=str(i)) for i in range(INVOICE_COUNT)]
    return dict(
        invoice=[dict(row, due_ts=before_run_date(1)) for row in id_rows],
        payment_request=id_rows,
        post_confirmation=id_rows,
        close_confirmation=id_rows,
        task_error=[dict(row, error_message="mismatch") for row in id_rows],
    )


@pytest.fixture
def largest_task(spark):
    """Yield a function that returns the maximum shuffle records read by any task so far in the test."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex

    def get_max_shuffle_records() -> int:
        tracker = sc.statusTracker()
        scala_sc = sc._jsc.sc()
        scala_sc.listenerBus().waitUntilEmpty()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stages = {
            stage
            for job in jobs
            for stage in job.stageIds
            if tracker.getStageInfo(stage)
        }
        task_lists = [
            scala_sc.statusStore().taskList(stage, 0, 1000) for stage in stages
        ]
        tasks = [
            task_list.apply(i)
            for task_list in task_lists
            for i in range(task_list.size())
        ]
        return max(
            task.taskMetrics().get().shuffleReadMetrics().recordsRead()
            for task in tasks
        )

    sc.setLocalProperty("spark.jobGroup.id", job_group)
    yield get_max_shuffle_records
    sc.setLocalProperty("spark.jobGroup.id", None)


def test_message_ranking_keeps_task_size_bounded(spark, tables, tmp_path, largest_task):
    issues_df = NAMED_QUERIES["classified_issues"](
        spark, write_tables(tmp_path, tables)
    )
    assert 0 < largest_task() < 2 * ROWS_PER_TASK
    assert row_multiset(issues_df, "issue_category") == {
        ("824B Validation Error",): INVOICE_COUNT
    }


def test_duplicate_messages_do_not_cause_task_skew(
    spark, tables, tmp_path, largest_task
):
    duplicates = [dict(inv_id="0", msg_id=2, isa="9")] * (sizing.CROWDED_ROWS + 1)
    skewed_tables = dict(tables, payment_request=tables["payment_request"] + duplicates)
    issues_df = NAMED_QUERIES["classified_issues"](
        spark, write_tables(tmp_path, skewed_tables)
    )
    assert 0 < largest_task() < 2 * ROWS_PER_TASK
    assert row_multiset(issues_df.where("inv_id = '0'"), "forwarded_info") == {
        ("Filename: r - ISA: 9",): 1
    }


def test_stage_reconciliation_keeps_task_size_bounded(
    spark, tables, tmp_path, largest_task
):
    stages_df = NAMED_QUERIES["reconciled_stages"](
        spark, write_tables(tmp_path, tables)
    )
    assert row_multiset(stages_df, "post_action", "issue_details") == {
        ("Accept", "mismatch"): INVOICE_COUNT
    }
    assert 0 < largest_task() < 2 * ROWS_PER_TASK


def test_issues_in_grace_keeps_task_size_bounded(spark, tables, tmp_path, largest_task):
    tables["invoice"][0]["due_ts"] = before_run_date(2)
    in_grace_df = NAMED_QUERIES["issues_in_grace"](
        spark, write_tables(tmp_path, tables)
    )
    assert row_multiset(in_grace_df, "inv_id") == {
        (str(i),): 1 for i in range(1, INVOICE_COUNT)
    }
    assert 0 < largest_task() < 2 * ROWS_PER_TASK


def test_task_size_stays_bounded_for_non_skewed_invoices(spark, tables, tmp_path):
    errors = [
        dict(inv_id="0", error_message=str(i)) for i in range(sizing.CROWDED_ROWS)
    ]
    skewed_tables = dict(tables, task_error=tables["task_error"] + errors)
    in_grace_df = NAMED_QUERIES["issues_in_grace"](
        spark, write_tables(tmp_path, skewed_tables)
    )
    expected = {
        (row["inv_id"], row["error_message"]): 1 for row in skewed_tables["task_error"]
    }
    assert row_multiset(in_grace_df, "inv_id", "issue_details") == expected
    non_skewed_df = in_grace_df.withColumn("task", spark_partition_id()).where(
        "inv_id != '0'"
    )
    assert max(row_multiset(non_skewed_df, "task").values()) < ROWS_PER_TASK


def test_superseded_resends_do_not_cause_task_skew(
    spark, tables, tmp_path, largest_task
):
    latest_msg_id = sizing.CROWDED_ROWS + 2
    resends = [
        dict(inv_id="0", msg_id=msg_id, isa=str(msg_id))
        for msg_id in range(2, latest_msg_id + 1)
    ]
    skewed_tables = dict(tables, payment_request=tables["payment_request"] + resends)
    in_grace_df = NAMED_QUERIES["issues_in_grace"](
        spark, write_tables(tmp_path, skewed_tables)
    )
    assert row_multiset(in_grace_df, "forwarded_info") == {
        ("Filename: r - ISA: 1",): INVOICE_COUNT - 1,
        (f"Filename: r - ISA: {latest_msg_id}",): 1,
    }
    assert 0 < largest_task() < 2 * ROWS_PER_TASK


@pytest.mark.parametrize("crowded_keys, listed_keys", [(20, 10_000), (1000, 0)])
def test_skewed_key_isolation_does_not_change_issues(
    spark, messy_folder, monkeypatch, crowded_keys, listed_keys
):
    monkeypatch.setattr(sizing, "CROWDED_ROWS", 0)
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(sizing, "_MOST_CROWDED_KEYS", crowded_keys)
    monkeypatch.setattr(sieve, "LISTED_KEYS", listed_keys)
    issues_df = NAMED_QUERIES["classified_issues"](spark, messy_folder)
    assert_matches_sql(issues_df, messy_folder, load_statement("classified_issues"))


def test_skewed_null_key_does_not_drop_other_invoices(
    spark, tables, tmp_path, set_conf
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    tables["invoice"].append(dict(inv_id=None))
    tables["task_error"] += [
        dict(error_message=str(i)) for i in range(sizing.CROWDED_ROWS + 1)
    ]
    in_grace_df = NAMED_QUERIES["issues_in_grace"](
        spark, write_tables(tmp_path, tables)
    )
    assert row_multiset(in_grace_df, "inv_id") == {
        (str(i),): 1 for i in range(INVOICE_COUNT)
    }
