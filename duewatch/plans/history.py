"""Backfill historical summaries and compare issues between runs."""

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    lit,
    nullif,
    sort_array,
    when,
)

from duewatch.config import RunConfig
from duewatch.plans.reports import summarize
from duewatch.reconciliation.run import Reconciliation, extract_overdue_sources
from duewatch.session import run_concurrently
from duewatch.sources.catalog import Sources
from duewatch.storage.scratch import scratch_scope
from duewatch.storage.tables import PartitionedTable

_SCHEMA = """
    run_date date, scac string, currency string, issue_category string, issue_owner string,
    invoice_cnt bigint, invoice_amt decimal(19,4)
"""


class SummaryHistory:
    """A persisted table of summaries, partitioned by run date.

    Historical summaries are replayed from the messages and reviews dated before their run date.
    Invoices and load errors have no history, so their current state is used.
    """

    def __init__(self, spark: SparkSession, target: str) -> None:
        self._spark = spark
        self._table = PartitionedTable(spark, target, _SCHEMA)

    def backfill(
        self, sources: Sources, run_dates: Iterable[date], config: RunConfig
    ) -> None:
        """Backfill missing run dates, committing each one independently."""
        missing_dates = sorted(set(run_dates) - self.run_dates())
        if not missing_dates:
            return
        with scratch_scope():
            overdue_sources = extract_overdue_sources(sources, missing_dates[-1])
            jobs = [
                partial(self.redo, overdue_sources, config.on(day))
                for day in missing_dates
            ]
            run_concurrently(self._spark, jobs)

    def redo(self, sources: Sources, config: RunConfig) -> None:
        """Compute the summary for one run date and overwrite its partition."""
        with scratch_scope():
            run = Reconciliation.replay(sources, config)
            summary_df = summarize(run.reported_in_brief)
            partition_df = summary_df.withColumn("run_date", lit(config.run_date))
            self._table.replace(partition_df, config.run_date.isoformat())

    def run_dates(self) -> set[date]:
        """Return the completed run dates, including those with an empty summary."""
        return set(map(date.fromisoformat, self._table.labels()))

    def read(self) -> DataFrame:
        """Read the summaries for all stored run dates."""
        return self._table.read()


def diff_issues(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return invoices added ('new'), removed ('gone') or recategorized ('moved') between two runs."""
    is_after = col("is_after")
    combined_df = before_df.withColumn("is_after", lit(False)).unionByName(
        after_df.withColumn("is_after", lit(True))
    )
    comparison_df = combined_df.groupBy("inv_id", "vendor", "currency", "amount").agg(
        _concat_categories(~is_after).alias("categories_before"),
        _concat_categories(is_after).alias("categories_after"),
    )
    previous = col("categories_before")
    current = col("categories_after")
    change_type = (
        when(previous.isNull(), "new").when(current.isNull(), "gone").otherwise("moved")
    )
    return comparison_df.where(~previous.eqNullSafe(current)).select(
        "inv_id",
        change_type.alias("change"),
        previous,
        current,
        "vendor",
        "currency",
        "amount",
    )


def _concat_categories(in_run: Column) -> Column:
    """Aggregate an invoice's distinct categories in one run (at most six) into a sorted string."""
    category = when(in_run, coalesce("issue_category", lit("Unclassified")))
    return nullif(array_join(sort_array(collect_set(category)), "; "), lit(""))
