"""Tests for the command-line interface."""

from datetime import date

import pytest
from pyspark.errors import AnalysisException

from duewatch import ReportStore
from duewatch.cli import main
from duewatch.sources.schemas import DAILY_TABLES, FEEDS
from duewatch.storage.delimited import WRITE_OPTIONS
from tests.support import make_sources, rows, write_tables


@pytest.fixture
def arguments(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("duewatch.cli.build_session", lambda: spark)
    tables = dict(invoice=[dict(inv_id="1")], payment_request=[dict(inv_id="1")])
    return [
        "--sources",
        write_tables(tmp_path / "sources", tables),
        "--run-date",
        "2024-03-01",
    ]


def test_load_then_publish(spark, arguments, tmp_path):
    inbox, feeds, target = (tmp_path / name for name in ("inbox", "feeds", "reports"))
    sources = make_sources(
        spark, payment_request=[dict(inv_id="1")], post_confirmation=[dict(inv_id="1")]
    )
    for feed in FEEDS:
        sources[feed].write.options(**WRITE_OPTIONS).csv(str(inbox / feed))
    main(["load", f"--inbox={inbox}", f"--target={feeds}"])
    options = [f"--target={target}", f"--loaded-feeds={feeds}", "--provider-label=Hub"]
    main(["publish", *arguments, *options])

    published = ReportStore(spark, str(target)).current()
    assert published.run_dates["provider"] == date(2024, 3, 1)
    assert rows(published.table("provider"), "INV_ID (HUB)", "DAYS (PAST DUE)") == [
        ("1", 39)
    ]


def test_publish_from_two_databases_into_named_tables(spark):
    review = dict(
        inv_id="1", issue_category="No 824A OR 824B Received", owner_override="Provider"
    )
    sources = make_sources(
        spark,
        invoice=[dict(inv_id="1")],
        payment_request=[dict(inv_id="1")],
        overrides=[review],
    )
    for database in ("freight", "reporting"):
        spark.sql(f"CREATE DATABASE {database}")
    for table in DAILY_TABLES:
        database = "reporting" if table == "overrides" else "freight"
        sources[table].write.saveAsTable(f"{database}.{table}")

    def publish(run_date, *extra_args):
        database_args = ["--database=freight", "--reporting-database=reporting"]
        main(["publish", *database_args, f"--run-date={run_date}", *extra_args], spark)

    def read_days_past_due():
        return rows(spark.table("reporting.overdue_provider"), "DAYS (PAST DUE)")

    publish("2024-02-01")
    assert read_days_past_due() == [(10,)]
    publish("2024-02-02", "--reports", "provider")
    assert (
        read_days_past_due() == [(11,)]
        and spark.table("reporting.overdue_summary").count() == 1
    )

    spark.sql("ALTER TABLE freight.cost_element RENAME TO freight.mislaid")
    with pytest.raises(AnalysisException, match="cost_element"):
        publish("2024-02-03")
    assert read_days_past_due() == [(11,)]


@pytest.mark.parametrize(
    "command",
    [
        ["export"],
        ["register"],
        ["backfill", "2024-02-15"],
        ["archive", "2024-01-01"],
        ["stream", "latest_requests"],
    ],
)
def test_command_commits_to_its_target(spark, arguments, tmp_path, command):
    landing = tmp_path / "landing"
    target = tmp_path / "target"
    if command[0] == "stream":
        requests_df = make_sources(spark, payment_request=[dict(inv_id="1")])[
            "payment_request"
        ]
        requests_df.write.parquet(str(landing / "payment_request"))
        command = [*command, f"--landing={landing}"]
    main([*command, *arguments, f"--target={target}"])
    assert list(target.glob("**/_committed/0*"))


def test_query_receives_run_date_when_supported(spark, arguments, tmp_path, capsys):
    main(
        [
            "query",
            "top_overdue_per_carrier",
            *arguments,
            "--output",
            str(tmp_path / "top"),
        ]
    )
    assert rows(spark.read.parquet(str(tmp_path / "top")), "days_past_due") == [(39,)]
    main(["query", "latest_requests", *arguments])
    assert "request_currency" in capsys.readouterr().out


def test_list_describes_every_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert lines and all(line.endswith(".") for line in lines)
