"""Tests for atomic table writes and scratch space cleanup."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from duewatch.storage.scratch import (
    materialize,
    materialize_result,
    create_scratch_folder,
    scratch_scope,
)
from duewatch.storage.tables import (
    MergeOnReadTable,
    KeyedTable,
    PartitionedTable,
    SnapshotTable,
)
from tests.support import row_multiset, make_df, rows

SCHEMA = "key string, value int"


def test_failed_write_is_not_committed_and_needs_no_cleanup(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), SCHEMA)
    assert rows(table.read()) == []
    table.replace(make_df(spark, SCHEMA, [("a", 1)]), "first")
    with pytest.raises(PySparkException):
        table.replace(
            table.read().withColumn("value", raise_error("lost").cast("int")), "second"
        )
    assert (rows(table.read()), table.labels()) == ([("a", 1)], {"first"})

    table.replace(table.read().withColumn("value", col("value") + 1), "second")
    assert rows(table.read()) == [("a", 2)]


def test_partition_overwrite_preserves_other_partitions(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), SCHEMA)
    for label, value in (("a", 1), ("b", 2), ("a", 3)):
        table.replace(make_df(spark, SCHEMA, [(label, value)]), label)
    assert sorted(rows(table.read())) == [("a", 3), ("b", 2)]


def test_label_with_path_traversal_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="label"):
        SnapshotTable(spark, str(tmp_path), SCHEMA).replace(
            make_df(spark, SCHEMA, []), "../other"
        )


@pytest.mark.parametrize("max_changes", [1, 16])
def test_keyed_table_upserts_and_deletes_by_key(spark, tmp_path, max_changes):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], max_changes)
    table.upsert(
        make_df(spark, SCHEMA, [("a", 1), ("a", 2), ("b", 3), (None, 4), ("c", 5)]),
        "one",
    )
    replaced_keys_df = make_df(spark, "key string", [("a",), ("b",), ("c",)])
    table.upsert(
        make_df(spark, SCHEMA, [("a", 6), ("a", 6)]), "two", replacing=replaced_keys_df
    )
    assert row_multiset(table.read()) == {("a", 6): 2, (None, 4): 1}

    table.upsert(make_df(spark, SCHEMA, [("b", 7), (None, 8)]), "three")
    assert row_multiset(table.read()) == {("a", 6): 2, ("b", 7): 1, (None, 8): 1}
    assert row_multiset(table.read(keys_of=replaced_keys_df)) == {
        ("a", 6): 2,
        ("b", 7): 1,
    }

    table.reset(make_df(spark, SCHEMA, [("d", 9)]))
    assert rows(table.read()) == [("d", 9)]


@pytest.mark.parametrize("max_parts", [1, 16])
def test_merge_on_read_table_add_is_idempotent_per_label(spark, tmp_path, max_parts):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("value").cast("int").alias("value"))

    table = MergeOnReadTable(spark, str(tmp_path), SCHEMA, sum_by_key, max_parts)
    for label in ("one", "two", "two", "three"):
        table.add(make_df(spark, SCHEMA, [("a", 1), ("a", 1)]), label)
    assert rows(table.read()) == [("a", 6)]


def test_materialize_result_cleans_up_intermediate_data(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    result_df = materialize_result(
        spark, lambda: materialize(spark.range(3), "step"), "result"
    )
    assert [
        path.name.split("-")[0] for path in set(checkpoint_dir.iterdir()) - paths_before
    ] == ["result"]
    assert result_df.count() == 3


def test_scratch_scope_cleans_up_only_its_own_folders(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    unscoped_dir = Path(create_scratch_folder(spark, "outside"))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch_scope():
        assert materialize(spark.range(3), "inside").count() == 3
        assert set(checkpoint_dir.iterdir()) > paths_before
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert unscoped_dir in paths_before


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_spark, "anything")
