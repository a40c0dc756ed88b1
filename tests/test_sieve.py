"""Tests that the key prefilter has no false negatives, regardless of how it stores its keys."""

import pytest
from pyspark.sql.functions import lit, nullif

from duewatch.operators import sieve
from tests.support import row_multiset, make_df


@pytest.mark.parametrize(
    "limits, most_passing",
    [
        ({}, 500),
        (dict(LISTED_KEYS=0), 650),
        (dict(LISTED_KEYS=0, MAX_BLOCKS=8), 1500),
        (dict(MAX_BLOCKS=1), 5000),
    ],
    ids=["listed", "filter", "full filter", "open"],
)
def test_matching_rows_pass_and_no_rows_are_lost_or_duplicated(
    spark, monkeypatch, limits, most_passing
):
    for name, value in limits.items():
        monkeypatch.setattr(sieve, name, value)
    df = spark.range(5000).select(
        "id", nullif("id", lit(0)).cast("string").alias("key")
    )
    matching_df = df.where("id % 10 = 0")
    prefilter = sieve.KeyPrefilter(
        matching_df.union(matching_df.where("id < 100")), "key"
    )
    passing_rows = row_multiset(prefilter.passing(df))
    assert row_multiset(matching_df) <= passing_rows
    assert passing_rows.total() <= most_passing
    assert passing_rows + row_multiset(prefilter.held_back(df)) == row_multiset(df)


@pytest.mark.parametrize("keys", [["a", None], []], ids=["repeated and null", "none"])
def test_materialize_filtered_preserves_and_counts_matching_rows(spark, keys):
    df = make_df(spark, "key string", [["a"], ["a"], [None], [None], [""]])
    keys_df = make_df(spark, "key string", [[key] for key in keys])
    result_df, row_count = sieve.materialize_filtered(
        df, sieve.sieved(keys_df, "key", len(keys)), "rows"
    )
    assert row_multiset(result_df) == {(key,): 2 for key in keys}
    assert row_count == 2 * len(keys)


def test_unfiltered_table_is_not_materialized(spark):
    df = spark.range(3)
    result_df, row_count = sieve.materialize_filtered(df, sieve.whole(df, "id"), "rows")
    assert result_df is df and row_count is None
