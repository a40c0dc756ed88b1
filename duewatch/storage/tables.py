"""Parquet tables that support full overwrites, partition overwrites and upserts by key.

Every write is atomic because it commits one new version (see `duewatch.storage.versions`). A table
that has never been written reads as empty.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from duewatch.operators.edits import union_all
from duewatch.operators.joins import lookup, filter_by_keys
from duewatch.storage.versions import Version, VersionLog


class _Table:
    _FULL = "full"

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType | str
    ) -> None:
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._spark = spark
        self._versions = VersionLog(spark, root)

    def labels(self) -> set[str]:
        """Return the labels of all committed versions."""
        return {version.label for version in self._versions.committed()}

    def _live_versions(self) -> list[Version]:
        """Return the versions from the latest full snapshot onward, or all if there is none."""
        versions = self._versions.committed()
        snapshot_indices = [
            i for i, version in enumerate(versions) if version.label == self._FULL
        ]
        return versions[max(snapshot_indices, default=0) :]

    def _write(self, df: DataFrame, label: str) -> None:
        version = self._versions.begin(label)
        df.to(self.schema).write.parquet(version.path)
        self._versions.commit(version)

    def _scan(self, versions: Sequence[Version], schema: StructType) -> DataFrame:
        if not versions:
            null_columns = [
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self._spark.range(0).select(*null_columns).where(lit(False))
        return self._spark.read.schema(schema).parquet(
            *(version.path for version in versions)
        )


class SnapshotTable(_Table):
    """A table that is fully overwritten on every write."""

    def replace(self, df: DataFrame, label: str) -> None:
        """Overwrite the table with `df`, which may be derived from the table itself."""
        self._write(df, label)

    def read(self) -> DataFrame:
        """Return the latest snapshot."""
        return self._scan(self._versions.committed()[-1:], self.schema)

    def has(self, label: str) -> bool:
        """Return whether the latest snapshot was committed with this label."""
        return any(
            version.label == label for version in self._versions.committed()[-1:]
        )


class PartitionedTable(_Table):
    """A table partitioned by label, such as a run date or a micro-batch id."""

    def replace(self, df: DataFrame, label: str) -> None:
        """Create or overwrite one partition, leaving the others unchanged."""
        self._write(df, label)

    def read(self, label: str | None = None) -> DataFrame:
        """Return the current rows of all partitions, or only of the partition `label`."""
        latest = {version.label: version for version in self._versions.committed()}
        return self._scan(
            list(latest.values()) if label is None else [latest[label]], self.schema
        )


class MergeOnReadTable(_Table):
    """A table that appends deltas without reading existing data and merges them on read.

    The merge function `fold` must return the same rows even if some deltas were already merged.
    Once there are more than `max_parts` live versions, they are compacted to keep reads cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        fold: Callable[[DataFrame], DataFrame],
        max_parts: int = 256,
    ) -> None:
        super().__init__(spark, root, schema)
        self._fold = fold
        self._max_parts = max_parts

    def add(self, df: DataFrame, label: str) -> None:
        """Append a delta, unless one has already been committed with this label."""
        if label not in self.labels():
            self._write(self._fold(df), label)
        if len(self._live_versions()) > self._max_parts:
            self._write(self.read(), self._FULL)

    def read(self) -> DataFrame:
        """Merge the live versions and return the current rows."""
        return self._fold(self._scan(self._live_versions(), self.schema))


class KeyedTable(_Table):
    """A table that supports upserts by key; a key may have multiple rows.

    An upsert writes only the affected keys, so its cost scales with the size of the change rather
    than the table. Reads resolve each key to the latest version that modified it. After
    `max_changes` upserts the table is compacted into a full snapshot to keep reads cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        keys: Sequence[str],
        max_changes: int = 16,
    ) -> None:
        super().__init__(spark, root, schema)
        self._keys = list(keys)
        self._max_changes = max_changes
        self._stored_schema = (
            StructType(list(self.schema))
            .add("_removed", "boolean")
            .add("_version", "integer")
        )

    def reset(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        self.upsert(df, self._FULL)

    def upsert(
        self, df: DataFrame, label: str, replacing: DataFrame | None = None
    ) -> None:
        """Upsert `df`, replacing all existing rows with matching keys.

        Existing rows for the keys in `replacing` are also deleted, even if `df` has none for them.
        """
        delta_df = df.withColumn("_removed", lit(False))
        if replacing is not None:
            tombstones_df = (
                replacing.select(*self._keys)
                .distinct()
                .withColumn("_removed", lit(True))
            )
            delta_df = union_all([delta_df, tombstones_df])
        version = self._versions.begin(label)
        versioned_df = delta_df.withColumn("_version", lit(version.number))
        versioned_df.to(self._stored_schema).write.parquet(version.path)
        self._versions.commit(version)
        if len(self._live_versions()) > 1 + self._max_changes:
            self.reset(self.read())

    def read(self, keys_of: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys present in `keys_of`."""

        def scan(versions: Sequence[Version]) -> DataFrame:
            stored_df = self._scan(versions, self._stored_schema)
            return (
                stored_df
                if keys_of is None
                else filter_by_keys(stored_df, keys_of, self._keys)
            )

        live = self._live_versions()
        df = scan(live).where(~col("_removed"))
        if len(live) > 1:
            latest_df = (
                scan(live[1:])
                .groupBy(*self._keys)
                .agg(F.max("_version").alias("_last"))
            )
            df = lookup(df, latest_df, self._keys).where(
                col("_version") == coalesce("_last", "_version")
            )
        return df.select(*self.schema.names)
