"""Tests that jobs avoid redundant source scans without changing their results."""

import re
from collections import Counter
from dataclasses import replace

import pytest

from duewatch import Reconciliation, Sources, publish_reports
from duewatch.config import PINNED_RUN
from duewatch.named_queries import NAMED_QUERIES
from duewatch.operators import sieve
from duewatch.reconciliation.series import RunSeries
from duewatch.sources.schemas import DAILY_TABLES
from duewatch.sql_text import load_statement
from tests.messy import generate_messy_tables
from tests.support import (
    before_run_date,
    assert_matches_sql,
    row_multiset,
    write_tables,
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write messy tables, adding invoices due around midnight a week ago or with duplicate or null IDs."""
    tables = generate_messy_tables(seed=1)
    due_ts_by_id = {
        "before": before_run_date(7, microseconds=1),
        "at": before_run_date(7),
        "twice": before_run_date(20),
        None: before_run_date(20),
    }
    inv_ids = [*due_ts_by_id, "twice", "undated"]
    edge_cases = dict(
        invoice=[
            dict(inv_id=inv_id, due_ts=due_ts_by_id.get(inv_id)) for inv_id in inv_ids
        ],
        payment_request=[
            dict(inv_id=inv_id, file_ts=before_run_date(13)) for inv_id in inv_ids
        ],
    )
    extended_tables = {
        table: [*records, *edge_cases.get(table, [])]
        for table, records in tables.items()
    }
    return write_tables(tmp_path_factory.mktemp("edges"), extended_tables)


@pytest.fixture(scope="module")
def sources(spark, folder):
    return Sources.from_folder(spark, folder)


@pytest.fixture(scope="module")
def series(sources):
    return RunSeries(sources, PINNED_RUN)


@pytest.fixture
def scans(spark, set_conf):
    """Return a function counting the queries that scanned each source table since its last call."""
    set_conf({"spark.sql.maxMetadataStringLength": "1000"})
    status_store = spark._jsparkSession.sharedState().statusStore()
    seen_ids = set()

    def poll_new_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        executions_by_id = {
            execution.executionId(): execution
            for execution in map(executions.apply, range(executions.size()))
        }
        new_executions = [
            executions_by_id[execution_id]
            for execution_id in executions_by_id.keys() - seen_ids
        ]
        seen_ids.update(executions_by_id)
        return new_executions

    def count_scans() -> Counter:
        plans = [
            execution.physicalPlanDescription() for execution in poll_new_executions()
        ]
        return Counter(
            table for plan in plans for table in {*re.findall(r"(\w+)\.parquet]", plan)}
        )

    poll_new_executions()
    return count_scans


@pytest.mark.parametrize(
    "listed_keys, review_scans", [(10_000, 2), (0, 3)], ids=["listed", "filter"]
)
def test_daily_job_scans_feeds_invoices_and_bills_once(
    spark, messy_folder, tmp_path, monkeypatch, scans, listed_keys, review_scans
):
    monkeypatch.setattr(sieve, "LISTED_KEYS", listed_keys)
    publication = publish_reports(spark, messy_folder, str(tmp_path), PINNED_RUN)
    single_scans = dict.fromkeys(set(DAILY_TABLES) - {"owners"}, 1)
    assert scans() == single_scans | {"invoice_ext": 2, "overrides": review_scans}
    assert_matches_sql(
        publication.totals(), messy_folder, load_statement("report_totals")
    )


def test_materialized_rows_produce_same_details_as_full_tables(sources, set_conf):
    materialized_details = row_multiset(Reconciliation(sources, PINNED_RUN).details)
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert materialized_details == row_multiset(
        Reconciliation(sources, PINNED_RUN).details
    )


def test_replacing_reports_individually_adds_no_source_scans(
    spark, messy_folder, scans
):
    NAMED_QUERIES["publish_overdue_reports"](spark, messy_folder)
    baseline_scans = scans()
    totals_df = NAMED_QUERIES["replace_single_report"](spark, messy_folder)
    assert baseline_scans and scans() == baseline_scans
    assert_matches_sql(
        totals_df, messy_folder, load_statement("report_totals_by_stage")
    )


def test_recovery_reconciles_once_before_and_once_after_interruption(
    spark, messy_folder, scans
):
    NAMED_QUERIES["publish_overdue_reports"](spark, messy_folder)
    baseline_scans = scans()
    totals_df = NAMED_QUERIES["republish_after_stop"](spark, messy_folder)
    assert baseline_scans and scans() == baseline_scans + baseline_scans
    assert_matches_sql(totals_df, messy_folder, load_statement("report_totals"))


@pytest.mark.parametrize("days_earlier", [0, 7, 50_000])
def test_series_run_details_match_standalone_run(sources, series, days_earlier):
    config = PINNED_RUN.on(before_run_date(days_earlier).date())
    expected = row_multiset(Reconciliation(sources, config).details)
    assert row_multiset(series.run(sources, config).details) == expected
    assert bool(expected) == (days_earlier <= 7)


def test_series_rejects_later_dates_and_mismatched_inputs(sources, series):
    with pytest.raises(ValueError, match="ends on 2024-02-01"):
        series.run(sources, PINNED_RUN.on(before_run_date(-1).date()))
    with pytest.raises(ValueError, match="same sources and settings"):
        series.run(sources, replace(PINNED_RUN, provider_label="Hub"))
    with pytest.raises(ValueError, match="same sources and settings"):
        series.run(sources.before(PINNED_RUN.run_date), PINNED_RUN)
