"""Incrementally refresh a run date's detail rows as new messages and reviews arrive."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from duewatch.config import RunConfig
from duewatch.operators.edits import union_all
from duewatch.reconciliation.details import DETAIL_SCHEMA
from duewatch.reconciliation.run import Reconciliation
from duewatch.sources.catalog import Sources
from duewatch.storage.scratch import scratch_scope
from duewatch.storage.tables import KeyedTable


class DetailStore:
    """Persisted detail rows for one run date. Aging changes daily, so a new date needs a rebuild."""

    def __init__(self, spark: SparkSession, target: str, config: RunConfig) -> None:
        self._table = KeyedTable(
            spark, f"{target}/{config.run_date}", DETAIL_SCHEMA, ["inv_id"]
        )
        self._config = config

    def rebuild(self, sources: Sources) -> None:
        """Recompute and overwrite the detail rows for all invoices."""
        with scratch_scope():
            self._table.reset(Reconciliation(sources, self._config).details)

    def refresh(self, sources: Sources, incoming_dfs: Iterable[DataFrame]) -> None:
        """Recompute and upsert only the invoices affected by new rows.

        Each invoice is recomputed from its full history, which may yield more rows, fewer or none.
        This makes a refresh idempotent and safe to retry after a failure. Falls back to a full
        rebuild if nothing is stored for the run date yet.

        Args:
            sources: The complete sources, including the new rows.
            incoming_dfs: DataFrames of new rows, each with an `inv_id` column.
        """
        if not self._table.labels():
            self.rebuild(sources)
            return
        affected_ids_df = union_all(df.select("inv_id") for df in incoming_dfs)
        with scratch_scope():
            run = Reconciliation.touched_by(affected_ids_df, sources, self._config)
            self._table.upsert(
                run.details,
                "refresh",
                replacing=self._table.read(keys_of=affected_ids_df),
            )

    def read(self) -> DataFrame:
        """Read the current detail rows."""
        return self._table.read()
