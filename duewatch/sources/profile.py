"""Completeness profiling of the source tables, to run before relying on the daily reports."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    length,
    lit,
    posexplode,
    trim,
    when,
)
from pyspark.sql.types import StringType

from duewatch.functions.logic import all_not_null
from duewatch.operators.edits import union_all
from duewatch.sources.catalog import Sources
from duewatch.sources.schemas import FOREIGN_KEYS


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of exact statistics per table and column, including for empty tables.

    `blank_count` (empty or only spaces) and `max_length` are null for non-string columns.
    Each table is scanned once, and duplicate values are pre-aggregated before the shuffle.
    """
    metadata, unpivoted_dfs = [], []
    for table_name, df in tables.items():
        values = array(*(col(name).cast("string") for name in df.columns))
        unpivoted_dfs.append(
            df.select(posexplode(values).alias("position", "value")).select(
                (col("position") + len(metadata)).alias("column_id"), "value"
            )
        )
        metadata += [
            (table_name, f.name, isinstance(f.dataType, StringType)) for f in df.schema
        ]

    value, frequency = col("value"), col("count")
    stats_df = (
        union_all(unpivoted_dfs)
        .groupBy("column_id", "value")
        .count()
        .groupBy("column_id")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(when(value.isNull(), frequency)).alias("null_count"),
            count(value).alias("distinct_count"),
            F.sum(when(trim(value) == "", frequency)).alias("blank_count"),
            F.max(length(value)).alias("max_length"),
        )
    )
    table_names, column_names, is_string = (
        lit(list(entries))[col("column_id")] for entries in zip(*metadata)
    )
    column_ids_df = stats_df.sparkSession.range(len(metadata)).select(
        col("id").cast("int")
    )
    return (
        column_ids_df.toDF("column_id")
        .join(stats_df, "column_id", "left")
        .fillna(0, ["row_count", "null_count", "distinct_count", "blank_count"])
        .select(
            table_names.alias("table_name"),
            column_names.alias("column_name"),
            "row_count",
            "null_count",
            "distinct_count",
            when(is_string, col("blank_count")).alias("blank_count"),
            when(is_string, col("max_length")).alias("max_length"),
        )
    )


def profile_links(sources: Sources) -> DataFrame:
    """Count dangling rows and ids for each of the `FOREIGN_KEYS` that has non-null values."""

    def select_ids(qualified_column: str) -> DataFrame:
        table, column = qualified_column.split(".")
        return sources[table].select(col(column).alias("id")).where(all_not_null("id"))

    def count_dangling(parent_key: str, foreign_keys: Sequence[str]) -> DataFrame:
        child_df = union_all(
            select_ids(fk).withColumn("origin", lit(fk)) for fk in foreign_keys
        )
        parent_df = select_ids(parent_key).distinct().withColumn("known", lit(True))
        is_dangling = ~all_not_null("known")
        return (
            child_df.groupBy("origin", "id")
            .count()
            .join(parent_df, "id", "left")
            .groupBy("origin")
            .agg(
                lit(parent_key).alias("target"),
                F.sum("count").alias("row_count"),
                F.sum(when(is_dangling, col("count")).otherwise(0)).alias(
                    "dangling_rows"
                ),
                count_if(is_dangling).alias("dangling_ids"),
            )
        )

    return union_all(
        count_dangling(parent_key, fks) for parent_key, fks in FOREIGN_KEYS.items()
    )
