"""A persistent issue register that tracks when each issue first appeared and when it cleared."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

from duewatch.operators.edits import union_all
from duewatch.storage.tables import SnapshotTable

ISSUE_KEY = ("inv_id", "issue_category")
_SCHEMA = """
    inv_id string, issue_category string, first_seen date, last_seen date, runs_seen int,
    cleared_on date
"""


class IssueRegister:
    """A table with one row per invoice and category seen in any run. Rows are never deleted."""

    def __init__(self, spark: SparkSession, target: str) -> None:
        self._table = SnapshotTable(spark, target, _SCHEMA)

    def merge(self, issues_df: DataFrame, run_date: date) -> None:
        """Merge a run: insert new issues, reopen recurring ones and mark absent ones as cleared.

        A run date that is already recorded is skipped.

        Raises:
            ValueError: If a later run has been recorded, since clearing depends on run order.
        """
        recorded_dates = set(map(date.fromisoformat, self._table.labels()))
        if run_date in recorded_dates:
            return
        if recorded_dates and run_date < max(recorded_dates):
            raise ValueError(f"cannot record {run_date} after {max(recorded_dates)}")

        run_date_lit = lit(run_date)
        current_issues_df = (
            issues_df.select(*ISSUE_KEY)
            .distinct()
            .withColumns(
                {
                    "first_seen": run_date_lit,
                    "last_seen": run_date_lit,
                    "runs_seen": lit(1),
                }
            )
        )
        is_cleared = F.max("last_seen") < run_date_lit
        merged_df = (
            union_all([self.read(), current_issues_df])
            .groupBy(*ISSUE_KEY)
            .agg(
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
                F.sum("runs_seen").cast("int").alias("runs_seen"),
                when(is_cleared, coalesce(F.max("cleared_on"), run_date_lit)).alias(
                    "cleared_on"
                ),
            )
        )
        self._table.replace(merged_df, run_date.isoformat())

    def read(self) -> DataFrame:
        """Read the register. `cleared_on` is null for issues still open in the latest run."""
        return self._table.read()
