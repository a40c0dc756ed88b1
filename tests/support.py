"""Helpers for building small test inputs and comparing results."""

import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, time, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from duewatch import Sources
from duewatch.config import PINNED_RUN
from duewatch.sources.schemas import SCHEMAS

Tables = Mapping[str, Sequence[dict]]


def before_run_date(days: float = 0, **timedelta_kwargs: float) -> datetime:
    """A moment before the start of the run date."""
    return datetime.combine(PINNED_RUN.run_date, time()) - timedelta(
        days=days, **timedelta_kwargs
    )


# Default column values, so that each test specifies only the fields it cares about.
ROW_DEFAULTS = {
    "invoice": dict(
        status="Open",
        due_ts=before_run_date(10),
        vendor="ACME",
        inv_key="K1",
        amount=100,
        currency="EUR",
    ),
    "payment_request": dict(
        msg_id=1,
        file_name="r",
        file_ts=before_run_date(10),
        isa="1",
        request_key="K1",
        request_currency="EUR",
    ),
    "post_confirmation": dict(
        msg_id=1,
        result_type="Accept",
        file_name="a",
        file_ts=before_run_date(9),
        isa="2",
    ),
    "close_confirmation": dict(
        msg_id=1,
        check_num="C1",
        file_name="b",
        file_ts=before_run_date(8),
        isa="3",
        paid_amount=100,
        paid_currency="EUR",
    ),
    "task_error": dict(file_name="b"),
    "overrides": dict(
        review_remarks="note", reviewed_by="analyst", reviewed_on=before_run_date(3)
    ),
    "invoice_master": dict(env_type="Payment"),
}


def make_arrow_table(table: str, records: Iterable[dict]) -> pa.Table:
    records_with_defaults = [
        {**ROW_DEFAULTS.get(table, {}), **record} for record in records
    ]
    return pa.Table.from_pylist(records_with_defaults, to_arrow_schema(SCHEMAS[table]))


def make_sources(spark: SparkSession, **tables: Iterable[dict]) -> Sources:
    """Build Sources from the given rows; all other tables are empty."""
    return Sources(
        lambda name: spark.createDataFrame(
            make_arrow_table(name, tables.get(name, [])), SCHEMAS[name]
        )
    )


def write_tables(folder: Path, tables: Tables) -> str:
    """Write every source table to the folder as Parquet, populated with the given rows."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_df(
    spark: SparkSession, schema_ddl: str, data: Iterable[Sequence]
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in data]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(rows(df, *columns))


def database(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
    return connection


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """Assert that columns and rows match the SQL result, ignoring row order and float rounding."""
    cursor = database(folder).execute(sql)
    assert df.columns == [column[0] for column in cursor.description]
    actual = sorted(rows(df), key=_row_sort_key)
    expected = sorted(cursor.fetchall(), key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} should be {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows should be {len(expected)}"


def _row_sort_key(row: tuple) -> list:
    return [
        () if value is None or isinstance(value, float) else (value,) for value in row
    ]


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other
