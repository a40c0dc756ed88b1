"""Report on several run dates from one reconciliation of the sources."""

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from duewatch.config import RunConfig
from duewatch.functions.times import days_since
from duewatch.reconciliation import rules
from duewatch.reconciliation.run import Reconciliation
from duewatch.sources.catalog import Sources
from duewatch.storage.scratch import materialize_result


class RunSeries:
    """Runs over the same sources that differ only in run date, up to `last_config.run_date`.

    An invoice's messages, category, review and booking do not depend on the run date, and an
    overdue invoice stays overdue on later dates. The last run's issues are therefore materialized
    eagerly to scratch space, and each run filters them by due date and recomputes their ages.
    """

    def __init__(self, sources: Sources, last_config: RunConfig) -> None:
        self._sources = sources
        self._last = last_config
        without_grace = Reconciliation(sources, replace(last_config, grace_days=0))
        spark = sources["invoice"].sparkSession
        self._issues = materialize_result(
            spark, lambda: without_grace.details, "series"
        )

    def run(self, sources: Sources, config: RunConfig) -> Reconciliation:
        """Return one run, for reading details and reported rows; reviews are already applied."""
        if sources is not self._sources or config.on(self._last.run_date) != self._last:
            raise ValueError(
                "the runs of a series must have the same sources and settings"
            )
        if config.run_date > self._last.run_date:
            raise ValueError(
                f"the series ends on {self._last.run_date}, before {config.run_date}"
            )
        overdue = self._issues.where(col("due_date") < lit(config.run_date))
        age_columns = {
            "days_past_due": days_since("due_date", config.run_date),
            "days_since_forwarded": days_since("forwarded_date", config.run_date),
        }
        return _SeriesRun(sources, config, overdue.withColumns(age_columns))


class _SeriesRun(Reconciliation):
    """A run whose issues already include reviews and accounting attributes."""

    def __init__(self, sources: Sources, config: RunConfig, issues: DataFrame) -> None:
        super().__init__(sources, config)
        self.issues = issues

    @cached_property
    def details(self) -> DataFrame:
        return rules.apply_grace_period(self.reviewed, self.config)

    def _review(self, issues: DataFrame) -> DataFrame:
        return issues

    def _book(self, issues: DataFrame) -> DataFrame:
        return issues
