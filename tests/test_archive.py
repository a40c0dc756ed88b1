"""Tests for archiving the messages of settled invoices."""

from datetime import date

from duewatch import Reconciliation, Sources
from duewatch.config import PINNED_RUN
from duewatch.plans.archive import LOG_TABLES, MessageArchive, get_settled_invoices
from tests.support import before_run_date, row_multiset, make_sources, rows


def test_invoice_and_latest_dated_status_change_must_both_be_settled(spark):
    changes = [
        ("tie", "Open", before_run_date(40)),
        ("tie", "VOID ", before_run_date(40)),
        ("tie", "Open", None),
    ]
    changes += [
        ("at cutoff", "Closed", before_run_date(9)),
        ("open again", "Closed", before_run_date(40)),
    ]
    sources = make_sources(
        spark,
        invoice=[
            dict(inv_id="tie", status="closed"),
            dict(inv_id="at cutoff", status="Closed"),
            dict(inv_id="open again"),
        ],
        status_change=[
            dict(
                change_id=change_id, inv_id=inv_id, status=status, changed_ts=changed_ts
            )
            for change_id, (inv_id, status, changed_ts) in enumerate(changes)
        ],
    )
    settled_df = get_settled_invoices(
        sources["invoice"], sources["status_change"], before_run_date(9).date()
    )
    assert rows(settled_df) == [("tie", date(2023, 12, 1))]


def test_split_preserves_all_rows_and_live_store_yields_same_issues(
    spark, messy_folder, tmp_path
):
    sources = Sources.from_folder(spark, messy_folder)
    archive = MessageArchive(spark, str(tmp_path))
    archive.split(sources, PINNED_RUN.run_date)
    live_sources = archive.live(sources)
    for table in LOG_TABLES:
        archived = row_multiset(archive.archived(table).drop("settled_month"))
        assert archived and archived + row_multiset(
            live_sources[table]
        ) == row_multiset(sources[table])
    before, after = (
        row_multiset(Reconciliation(tables, PINNED_RUN).issues)
        for tables in (sources, live_sources)
    )
    assert before == after
