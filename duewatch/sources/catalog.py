"""Unified access to the source tables, independent of where they are stored."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from duewatch.functions.times import start_of_day
from duewatch.operators.edits import union_all
from duewatch.sources.schemas import FEEDS, SCHEMAS, conform_to_schema

# The event-time column of each table that retains history.
EVENT_TIME_COLUMNS = {**dict.fromkeys(FEEDS, "file_ts"), "overrides": "reviewed_on"}


class Sources:
    """Catalog of source tables, accessed by name, as in `sources["invoice"]`.

    Each table is loaded and validated against its declared schema on first access, so a job
    requires only the tables it uses.

    Args:
        load_table: Returns the DataFrame for a table name. Any Spark source works, including JDBC.
    """

    def __init__(self, load_table: Callable[[str], DataFrame]) -> None:
        self._open_table = load_table
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Sources":
        """Read tables from Parquet files or folders named `<folder>/<table>.parquet`."""
        return cls(lambda table: spark.read.parquet(f"{folder}/{table}.parquet"))

    @classmethod
    def from_database(
        cls, spark: SparkSession, database: str, **db_by_table: str
    ) -> "Sources":
        """Read tables or views from a database in the session catalog.

        Keyword arguments map individual tables to other databases, as in `overrides="reporting"`.
        """
        return cls(
            lambda table: spark.table(f"{db_by_table.get(table, database)}.{table}")
        )

    def __getitem__(self, table: str) -> DataFrame:
        if table not in SCHEMAS:
            raise KeyError(f"unknown source table {table!r}")
        if table not in self._opened:
            self._opened[table] = conform_to_schema(table, self._open_table(table))
        return self._opened[table]

    def replace(self, **tables: DataFrame) -> "Sources":
        """Return a copy of these sources with the given tables replaced."""
        return Sources(lambda table: tables[table] if table in tables else self[table])

    def before(self, cutoff_date: date) -> "Sources":
        """Return the sources as of the start of `cutoff_date`, for replaying a past run.

        Messages and reviews with a null event time are excluded. Tables without history are
        unchanged.
        """

        def load_table(table: str) -> DataFrame:
            if table not in EVENT_TIME_COLUMNS:
                return self[table]
            return self[table].where(
                col(EVENT_TIME_COLUMNS[table]) < start_of_day(cutoff_date)
            )

        return Sources(load_table)

    def messages(self, feeds: Sequence[str] = FEEDS) -> DataFrame:
        """Union the feeds, with the source table name in `feed` and nulls for missing columns."""
        return union_all(
            self[feed].select(lit(feed).alias("feed"), "*") for feed in feeds
        )
