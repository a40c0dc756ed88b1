"""Test approximate aggregates against exact results, and error clusters against known causes."""

import bisect
from datetime import timedelta

import pytest

from duewatch.analytics import queries
from duewatch.analytics.errors import cluster_messages
from duewatch.sql_text import render_template
from tests.support import database, make_df, rows


@pytest.fixture(params=["realistic", "messy"])
def folder(request, data_dir, messy_folder):
    return messy_folder if request.param == "messy" else str(data_dir / "sf0.1")


def test_approx_distinct_invoice_counts_are_within_tolerance(spark, folder):
    sql = """
        SELECT (feed, file_ts::DATE), list(inv_id) FROM {{feed_messages}}
        WHERE inv_id IS NOT NULL AND file_ts IS NOT NULL GROUP BY ALL
    """
    ids_by_feed_day = dict(database(folder).execute(render_template(sql)).fetchall())
    estimates = rows(queries.approx_distinct_invoices(spark, folder))
    assert {row[:3] for row in estimates} == {
        (*key, len(ids)) for key, ids in ids_by_feed_day.items()
    }
    for feed, day, _, *approx_counts in estimates:
        for days, estimate in zip((1, 30), approx_counts, strict=True):
            daily_ids = [
                ids_by_feed_day.get((feed, day - timedelta(lag)), [])
                for lag in range(days)
            ]
            assert estimate == pytest.approx(
                len(set().union(*daily_ids)), rel=0.04, abs=2
            )


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, folder):
    sql = """
        SELECT vendor, list_sort(list(date_diff('microsecond', sent_ts, paid_ts) / 3.6e9))
        FROM {{milestones}} WHERE paid_ts >= sent_ts GROUP BY vendor
    """
    hours_by_carrier = dict(database(folder).execute(render_template(sql)).fetchall())
    estimates = rows(queries.approx_payment_time_percentiles(spark, folder))
    assert {row[:2] for row in estimates} == {
        (name, len(h)) for name, h in hours_by_carrier.items()
    }
    for carrier, count, *percentiles in estimates:
        for quantile, hours in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            min_rank = bisect.bisect_left(hours_by_carrier[carrier], hours - 1e-9) + 1
            max_rank = bisect.bisect_right(hours_by_carrier[carrier], hours + 1e-9)
            tolerance = count / 1000 + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * count <= max_rank + tolerance


def test_clustering_groups_messages_by_cause_and_ignores_boilerplate(spark):
    # Synthetic messages grouped by root cause; some end with the same stack trace.
    stack_trace = "\n\tat the loader main step, giving up retries" * 3
    causes = [
        ["Purchase order 12 not found", "No purchase  order 7 on file" + stack_trace],
        [
            "Unknown payee 1" + stack_trace,
            "UNKNOWN PAYEE 22 ",
            "Payee 3 is not known to the ledger",
        ],
        ["Payee account 5 is blocked" + stack_trace],
        ["Error:\ntax code missing on line 4", "Missing tax code"],
        ["Empfänger 9 ungültig"],
        [None, ""],
    ]
    errors = [
        (str(n), "1", message)
        for n, messages in enumerate(causes)
        for message in messages
    ]
    schema = "source string, inv_id string, error_message string"
    clustered = set(
        rows(cluster_messages(make_df(spark, schema, errors)), "source", "root_cause")
    )
    assert len(clustered) == len({cause for _, cause in clustered}) == len(causes)


def test_realistic_message_variants_share_a_root_cause(spark, data_dir):
    clusters_df = queries.error_message_clusters(spark, str(data_dir / "sf0.01"))
    root_causes = dict(rows(clusters_df, "wording", "root_cause"))
    assert (
        root_causes["cost center # closed, cannot post"]
        == "cost centre # is closed for posting"
    )
    assert root_causes["posting period # is not open"] == "posting period # is not open"
    assert all(
        cause == root_causes[message.split("\n")[0]]
        for message, cause in root_causes.items()
    )
