"""Tests for building, publishing and exporting reports."""

import csv
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from duewatch import (
    Reconciliation,
    ReportStore,
    Sources,
    payment_visibility,
    publish_reports,
)
from duewatch.audits.coverage import find_unreported_invoices, find_unrouted_issues
from duewatch.config import PINNED_RUN
from duewatch.plans.export import WorklistExport
from duewatch.plans.publish import deliver_reports
from duewatch.plans.reports import (
    CUSTOMER,
    PROVIDER,
    SUMMARY,
    build_owner_report,
    build_summary_report,
)
from tests.support import before_run_date, row_multiset, make_sources, rows

NEXT_RUN = PINNED_RUN.on(date(2024, 2, 2))
# Synthetic error message containing every character that requires CSV quoting.
ERROR = ' says "no",\r\ntwice '


@pytest.fixture(scope="module")
def sources(spark):
    invoices = [
        dict(inv_id="b9", vendor="B/1", due_ts=before_run_date(9)),
        dict(inv_id="a3", vendor="A", due_ts=before_run_date(3)),
        dict(inv_id="a7", vendor="A", due_ts=before_run_date(7), amount=None),
        dict(inv_id="a5", vendor="A", due_ts=before_run_date(5)),
        dict(inv_id="recent", vendor="A"),
    ]
    request_age_days = {"b9": 10, "a3": 6, "a7": 10, "a5": 10, "recent": 5}
    return make_sources(
        spark,
        invoice=invoices,
        payment_request=[
            dict(inv_id=inv_id, file_ts=before_run_date(days))
            for inv_id, days in request_age_days.items()
        ],
        close_confirmation=[dict(inv_id="b9"), dict(inv_id="b9", check_num="C2")],
        task_error=[dict(inv_id="b9", error_message=ERROR)],
    )


@pytest.fixture(scope="module")
def reports(sources):
    return payment_visibility(sources, PINNED_RUN)


@pytest.fixture
def store(spark, reports, tmp_path):
    report_store = ReportStore(spark, str(tmp_path))
    report_store.publish(reports, PINNED_RUN)
    return report_store


def test_summary_counts_rows_and_sorts_largest_groups_first(store):
    assert rows(store.current().read(SUMMARY)) == [
        ("A", "EUR", "No 824A OR 824B Received", "Customer", 3, 200),
        ("B/1", "EUR", "824B Validation Error", "Customer", 2, 200),
    ]


def test_worklist_is_sorted_by_carrier_then_most_overdue(store):
    assert rows(store.current().read(CUSTOMER), "inv_id", "due_date", "post_date") == [
        ("a7", "01-25-2024", None),
        ("a5", "01-27-2024", None),
        ("a3", "01-29-2024", None),
        ("b9", "01-23-2024", None),
        ("b9", "01-23-2024", None),
    ]


def test_empty_worklist_is_stored_with_headers_and_one_placeholder_row(store):
    (placeholder,) = store.current().table(PROVIDER).collect()
    non_null_values = {
        header: value
        for header, value in placeholder.asDict().items()
        if value is not None
    }
    assert non_null_values == {
        "SCAC": "No Records",
        "INV_ID (810)": "",
        "INV_ID (PROVIDER)": "",
    }
    assert len(placeholder) == 30
    assert dict(store.current().table(SUMMARY).dtypes)["Invoice Amt"] == "decimal(19,4)"


def test_every_overdue_invoice_and_reported_row_is_accounted_for(spark, messy_folder):
    run = Reconciliation(Sources.from_folder(spark, messy_folder), PINNED_RUN)
    reported = rows(run.reported, "inv_id")
    unreported = rows(
        find_unreported_invoices(run.overdue, run.issues, PINNED_RUN), "inv_id"
    )
    assert sorted([*set(reported), *unreported]) == sorted(rows(run.overdue, "inv_id"))

    summary_count = sum(
        count for (count,) in rows(build_summary_report(run.reported), "invoice_cnt")
    )
    worklist_count = sum(
        build_owner_report(run.reported, owner).count() for owner in PINNED_RUN.owners
    )
    unrouted = rows(
        find_unrouted_issues(run.reported, PINNED_RUN), "reason", "row_count"
    )
    unrouted_count = sum(count for reason, count in unrouted if reason != "no_category")
    assert len(reported) == summary_count == worklist_count + unrouted_count


def test_publish_overwrites_all_reports_and_defaults_to_today(spark, store, tmp_path):
    start_date = date.today()
    publish_reports(spark, make_sources(spark), str(tmp_path))
    assert start_date <= store.current().run_dates[SUMMARY] <= date.today()
    assert sorted(rows(store.current().sizes())) == [
        ("customer", 30, 1, 1),
        ("provider", 30, 1, 1),
        ("summary", 6, 0, 0),
    ]


def test_failed_publish_preserves_previous_reports_and_can_be_retried(store, reports):
    previous_totals = row_multiset(store.current().totals())
    failing_df = reports[CUSTOMER].withColumn(
        "inv_key", raise_error("disk full").cast("string")
    )
    with pytest.raises(PySparkException):
        store.publish(
            {SUMMARY: reports[SUMMARY].limit(1), CUSTOMER: failing_df}, NEXT_RUN
        )
    assert set(store.current().run_dates.values()) == {PINNED_RUN.run_date}
    assert row_multiset(store.current().totals()) == previous_totals

    store.publish(reports, NEXT_RUN)
    assert set(store.current().run_dates.values()) == {NEXT_RUN.run_date}
    assert row_multiset(store.current().totals()) == previous_totals


def test_publishing_one_report_leaves_others_unchanged(store, reports):
    worklist = row_multiset(store.current().table(CUSTOMER))
    store.publish({SUMMARY: reports[SUMMARY].limit(1)}, NEXT_RUN)
    assert store.current().table(SUMMARY).count() == 1
    assert row_multiset(store.current().table(CUSTOMER)) == worklist
    assert store.current().run_dates == {
        SUMMARY: NEXT_RUN.run_date,
        CUSTOMER: PINNED_RUN.run_date,
        PROVIDER: PINNED_RUN.run_date,
    }


def test_nothing_is_delivered_if_any_report_fails(sources):
    failing_df = sources["invoice"].withColumn(
        "inv_key", raise_error("unreadable").cast("string")
    )
    delivered = {}
    with pytest.raises(PySparkException):
        deliver_reports(
            sources.replace(invoice=failing_df), delivered.__setitem__, PINNED_RUN
        )
    assert delivered == {}


def test_registered_tables_point_to_latest_publication(spark, store, reports):
    store.current().register_tables("default")
    assert spark.table("default.overdue_summary").count() == 2
    updated_reports = {**reports, SUMMARY: reports[SUMMARY].limit(1)}
    store.publish(updated_reports, NEXT_RUN).register_tables("default")
    assert rows(spark.sql("SELECT `Invoice Cnt` FROM default.overdue_summary")) == [
        (3,)
    ]


def test_read_before_first_publish_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nothing has been committed"):
        ReportStore(spark, str(tmp_path)).current()


def test_export_writes_standard_csv_without_stale_files(spark, sources, tmp_path):
    reported_df = Reconciliation(sources, PINNED_RUN).reported
    export = WorklistExport(spark, str(tmp_path))
    export.write(reported_df, PINNED_RUN)
    carrier_folders = {
        row.scac: Path(export.path(), row.folder) for row in export.manifest().collect()
    }
    exported_rows = []
    for path in carrier_folders["B/1"].glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            exported_rows += csv.DictReader(file)
    assert [(row["SCAC"], row["ISSUE DETAILS"], len(row)) for row in exported_rows] == [
        ("B/1", ERROR, 30)
    ] * 2

    export.write(reported_df.where(col("vendor") == "A"), NEXT_RUN)
    assert rows(export.totals()) == [("Customer", "A", 3, 3, 200, 0)]
    assert len(list(Path(export.path()).glob("files/*/carrier=*"))) == 1

    export.write(reported_df.limit(0), NEXT_RUN)
    assert rows(export.totals()) == rows(export.manifest()) == []
