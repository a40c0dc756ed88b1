"""Tests for reading, loading and profiling source tables."""

from collections import Counter
from datetime import datetime, timezone
from decimal import Decimal

import pytest

from duewatch import Sources
from duewatch.sources.extracts import FeedLoader
from duewatch.sources.profile import profile_columns
from duewatch.sources.schemas import FEEDS, SCHEMAS, SchemaError, conform_to_schema
from duewatch.storage.delimited import WRITE_OPTIONS
from tests.support import row_multiset, make_df, make_sources, rows


def test_schema_error_names_missing_column(spark):
    with pytest.raises(SchemaError, match=r"invoice\.due_ts is missing"):
        conform_to_schema("invoice", make_sources(spark)["invoice"].drop("due_ts"))


@pytest.mark.parametrize(
    ("column", "kind"),
    [
        ("amount", "double"),
        ("amount", "decimal(19,6)"),
        ("inv_key", "int"),
        ("due_ts", "string"),
    ],
)
def test_lossy_cast_is_rejected(spark, column, kind):
    invoices_df = make_sources(spark)["invoice"]
    with pytest.raises(SchemaError, match=rf"invoice\.{column} has type"):
        conform_to_schema(
            "invoice", invoices_df.withColumn(column, invoices_df[column].cast(kind))
        )


def test_catalog_table_is_conformed_to_declared_schema(spark):
    schema = """
        extra int, INV_ID string, status string, due_ts timestamp, vendor string, inv_key string,
        amount decimal(9,2), currency string
    """
    due_ts = datetime(2023, 11, 5, 6, 30, 0, 1)
    row = (
        1,
        "1",
        "Open",
        due_ts.replace(tzinfo=timezone.utc),
        "A",
        "K",
        Decimal("1.25"),
        "EUR",
    )
    make_df(spark, schema, [row]).createOrReplaceGlobalTempView("invoice")
    invoices_df = Sources.from_database(spark, "global_temp")["invoice"]
    assert invoices_df.schema == SCHEMAS["invoice"]
    assert rows(invoices_df) == [
        ("1", "Open", due_ts, "A", "K", Decimal("1.25"), "EUR")
    ]


def test_profile_includes_empty_tables(spark):
    text_df = make_df(
        spark, "text string", [("a",), ("a",), ("A ",), (" ",), ("",), (None,)]
    )
    empty_df = make_df(spark, "text string, number int", [])
    assert sorted(rows(profile_columns({"full": text_df, "none": empty_df}))) == [
        ("full", "text", 6, 1, 4, 2, 2),
        ("none", "number", 0, 0, 0, None, None),
        ("none", "text", 0, 0, 0, 0, None),
    ]


def test_extract_load_is_lossless_and_idempotent(spark, messy_folder, tmp_path):
    sources = Sources.from_folder(spark, messy_folder)
    inbox = tmp_path / "inbox"
    for feed in FEEDS:
        sources[feed].write.options(**WRITE_OPTIONS).csv(str(inbox / feed))
    loader = FeedLoader(spark, str(tmp_path / "tables"))
    loader.load(str(inbox))
    loader.load(str(inbox))
    for feed in FEEDS:
        quarantined_rows = row_multiset(loader.quarantined(feed), *SCHEMAS[feed].names)
        assert row_multiset(loader.loaded(feed)) + quarantined_rows == row_multiset(
            sources[feed]
        )
        assert quarantined_rows == row_multiset(
            sources[feed].where("msg_id IS NULL OR inv_id IS NULL")
        )


def test_invalid_records_are_quarantined_with_reason(spark, tmp_path):
    for feed in FEEDS:
        (tmp_path / "inbox" / feed).mkdir(parents=True)
    # Synthetic input file in which only the first data record is valid.
    csv_lines = [
        ",".join(SCHEMAS["payment_request"].names),
        '1,A,f,2024-01-02 03:04:05.5,007,"",',
        ",,f,,,,",
        "3,,f,,,,",
        "four,D,f,,,,",
    ]
    (tmp_path / "inbox/payment_request/day.csv").write_text("\n".join(csv_lines) + "\n")
    loader = FeedLoader(spark, str(tmp_path / "tables"))
    loader.load(str(tmp_path / "inbox"))

    file_ts = datetime(2024, 1, 2, 3, 4, 5, 500000)
    assert rows(loader.loaded("payment_request")) == [
        (1, "A", "f", file_ts, "007", "", None)
    ]
    quarantined_rows = loader.quarantined("payment_request").collect()
    assert Counter(
        (row.reason, (row.raw_record or "").strip()) for row in quarantined_rows
    ) == {
        ("no_msg_id", ""): 1,
        ("no_inv_id", ""): 1,
        ("malformed", "four,D,f,,,,"): 1,
    }
    assert rows(loader.loaded("post_confirmation")) == []
