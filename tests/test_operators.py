"""Test generic operators against brute-force results on skewed keys and edge-case rows."""

import itertools
import random
import statistics
from collections import Counter
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from duewatch.functions.money import prorate
from duewatch.operators.counting import count_members
from duewatch.operators.edits import delete_where, update_from, with_placeholder
from duewatch.operators.graphs import connected_components, find_descendants
from duewatch.operators.joins import lookup, salted_left_join
from duewatch.operators.ordered import lower_median, with_running_aggregate
from duewatch.operators.ranking import latest_per_key
from duewatch.operators.similarity import find_single_edit_pairs, build_similarity_edges
from duewatch.operators.temporal import as_of_join, flag_followed_within
from tests.support import before_run_date, row_multiset, make_df, rows

KEYS = ["hot"] * 6 + ["a", "b", "x", "y"]


@pytest.fixture
def chance():
    return random.Random(7)


@pytest.fixture
def many_blocks(set_conf):
    """Disable AQE partition coalescing so that groups span multiple partitions."""
    set_conf(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "9",
        }
    )


def test_latest_per_key_optionally_keeps_ties_and_ranks_nulls_last(spark):
    df = make_df(
        spark, "key string, at int", [("a", 2), ("a", 2), ("a", None), (None, None)]
    )
    assert row_multiset(latest_per_key(df, ["key"], "at")) == {
        ("a", 2): 2,
        (None, None): 1,
    }
    assert row_multiset(latest_per_key(df, ["key"], "at", ties=False)) == {
        ("a", 2): 1,
        (None, None): 1,
    }


def test_edits_follow_sql_null_semantics(spark):
    df = make_df(spark, "key string, value int", [("a", 1), ("b", 2), ("c", None)])
    updates_df = make_df(spark, "key string, value int", [("a", None), ("z", 9)])
    assert dict(rows(update_from(df, updates_df, ["key"]))) == {
        "a": None,
        "b": 2,
        "c": None,
    }
    assert dict(rows(delete_where(df, col("value") > 1))) == {"a": 1, "c": None}
    assert row_multiset(with_placeholder(df, {"key": "none"})) == row_multiset(df)
    assert rows(with_placeholder(df.limit(0), {"key": "none"})) == [("none", None)]


def test_lookup_matches_null_with_null_but_not_with_empty(spark):
    df = make_df(spark, "key string", [(None,), ("",), ("a",)])
    lookup_df = make_df(spark, "key string, found int", [(None, 1), ("a", 2)])
    assert dict(rows(lookup(df, lookup_df, ["key"]))) == {None: 1, "": None, "a": 2}


def test_salted_join_matches_unsalted_join(spark, chance):
    keys = ["hot", "hot", "a", "unmatched", None]
    left_df = make_df(spark, "key string, one int", [(key, 1) for key in keys])
    right_rows = [
        (chance.choice([*KEYS, None]), chance.randrange(50)) for _ in range(300)
    ]
    right_df = make_df(spark, "key string, other int", right_rows)
    assert row_multiset(salted_left_join(left_df, right_df, ["key"])) == row_multiset(
        left_df.join(right_df, "key", "left")
    )


@pytest.mark.parametrize("how", ["sum", "max", "min"])
def test_running_aggregate_spans_partitions(spark, chance, many_blocks, how):
    pool = [None, None, *range(-50, 50)]
    records = [
        (chance.choice([*KEYS, None]), ts, chance.choice(pool)) for ts in range(300)
    ]

    def compute_expected(key, ts):
        preceding = [v for k, t, v in records if k == key and t > ts and v is not None]
        extremes = {
            "max": max(preceding, default=None),
            "min": min(preceding, default=None),
        }
        return extremes.get(how, sum(preceding))

    df = make_df(spark, "key string, at int, value int", records)
    result_df = with_running_aggregate(
        df, ["key"], [desc("at")], "so_far", how, "value"
    )
    assert row_multiset(result_df) == Counter(
        (*row, compute_expected(*row[:2])) for row in records
    )


def test_lower_median(spark, chance, many_blocks):
    records = [(chance.choice(KEYS), chance.randrange(60)) for _ in range(200)]
    records += [(None, 1), (None, 2), ("alone", 3)]
    groups = {key: [v for k, v in records if k == key] for key, _ in records}
    result_df = lower_median(
        make_df(spark, "key string, value int", records), ["key"], "value"
    )
    assert set(rows(result_df)) == {
        (key, len(group), statistics.median_low(group)) for key, group in groups.items()
    }


def test_count_members_deduplicates_across_overlapping_groups(spark, chance):
    links = {
        (owner, chance.choice([*KEYS, f"own{owner}"])) for owner in [*range(30)] * 3
    }
    groups = [*KEYS, "unlinked", *(f"own{owner}" for owner in range(15))]
    members = [
        (chance.choice(groups), chance.choice(["red", None]), chance.randrange(12))
        for _ in range(200)
    ]
    result_df = count_members(
        make_df(spark, "owner int, group string", links),
        make_df(spark, "group string, kind string, id int", members),
        "owner",
        "group",
        ["kind"],
    )
    joined = {
        (owner, *rest)
        for owner, group in links
        for key, *rest in members
        if key == group
    }
    counts = Counter((owner, kind) for owner, kind, _ in joined)
    assert row_multiset(result_df) == Counter(
        (*key, count) for key, count in counts.items()
    )


def test_as_of_join(spark, chance, many_blocks):
    probes = [
        (chance.choice([*KEYS, "new"]), before_run_date(chance.randrange(30)))
        for _ in range(150)
    ]
    history = [
        (chance.choice(KEYS), before_run_date(chance.randrange(25)), n)
        for n in range(100)
    ]

    def get_latest_as_of(key, ts):
        return max(
            ((t, n) for k, t, n in history if k == key and t <= ts),
            default=(None, None),
        )

    result_df = as_of_join(
        make_df(spark, "key string, at timestamp_ntz", probes),
        make_df(spark, "key string, since timestamp_ntz, n int", history),
        ["key"],
        "at",
        "since",
    )
    assert row_multiset(result_df) == Counter(
        (*probe, *get_latest_as_of(*probe)) for probe in probes
    )


def test_flag_followed_within_uses_inclusive_bounds(spark, chance):
    def generate_rows(count):
        # About half of the timestamps are before 1970, where time bucket indices are negative.
        days = [chance.randrange(40) + chance.choice([0, 45000]) for _ in range(count)]
        return [
            (
                chance.choice(KEYS),
                before_run_date(d, microseconds=chance.choice([-1, 0, 1])),
            )
            for d in days
        ]

    probes = generate_rows(400)
    events = generate_rows(25)
    schema = "key string, at timestamp_ntz"
    result_df = flag_followed_within(
        make_df(spark, schema, probes),
        make_df(spark, schema, events),
        ["key"],
        "at",
        48,
    )
    assert row_multiset(result_df) == Counter(
        (
            key,
            ts,
            any(k == key and ts <= t <= ts + timedelta(hours=48) for k, t in events),
        )
        for key, ts in probes
    )


def test_single_edit_pairs_match_brute_force(spark):
    texts = [
        "".join(t)
        for length in range(5)
        for t in itertools.product("AB1", repeat=length)
    ]

    def is_single_edit(left, right):
        shorter, longer = sorted((left, right), key=len)
        if len(shorter) == len(longer):
            return sum(a != b for a, b in zip(left, right)) == 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    df = make_df(
        spark, "key int, text string", [(1, text) for text in texts * 2] + [(2, "A")]
    )
    assert row_multiset(find_single_edit_pairs(df, ["key"], "text")) == Counter(
        (1, *pair)
        for pair in itertools.combinations(sorted(texts), 2)
        if is_single_edit(*pair)
    )


def test_similarity_graph_stays_sparse_for_many_similar_sets(spark):
    similar_sets = [(n, ["a", "b", "c", "d", f"own{n}"]) for n in range(200)]
    members = [
        (n, item, 1)
        for n, items in [*similar_sets, (999, ["a", "x", "y"])]
        for item in items
    ]
    edges = rows(
        build_similarity_edges(
            make_df(spark, "node int, item string, weight int", members), 0.5
        )
    )
    assert {node for edge in edges for node in edge} == set(range(200))
    assert len(edges) < 10 * len(similar_sets)


def test_similarity_components_match_brute_force_with_frequent_items(spark):
    rng = np.random.default_rng(0)
    weights = np.zeros((3000, 120), int)
    for row in weights:
        row[rng.choice(4, 2)] = 2
        row[rng.choice(120, 5)] = rng.choice([1, 2, 2], 5)
    exact_edges = [
        (node, int(neighbour))
        for node, row in enumerate(weights)
        for neighbour in np.flatnonzero(
            2 * np.minimum(row, weights[:node]).sum(1)
            >= np.maximum(row, weights[:node]).sum(1)
        )
    ]
    members = [
        (*index, int(weights[tuple(index)])) for index in np.argwhere(weights).tolist()
    ]
    edges_df = build_similarity_edges(
        make_df(spark, "node int, item int, weight int", members), 0.5, 50
    )
    expected = row_multiset(
        connected_components(make_df(spark, "node int, neighbour int", exact_edges))
    )
    assert len({component for _, component in expected}) > 100
    assert row_multiset(connected_components(edges_df)) == expected


def test_find_descendants_uses_shortest_paths_and_handles_cycles(spark):
    chain = [(n, n + 1) for n in range(1, 6)]
    edges = [
        *chain,
        *chain,
        (6, 1),
        (6, 3),
        (2, 2),
        (1, 4),
        (7, 6),
        (None, 9),
        (3, None),
    ]
    roots_df = make_df(spark, "root long", [(1,), (7,), (8,)])
    result_df = find_descendants(
        roots_df, make_df(spark, "parent long, child long", edges)
    )
    assert sorted(rows(result_df)) == [
        *[(1, node, hops) for node, hops in {2: 1, 3: 2, 4: 1, 5: 2, 6: 3}.items()],
        *[
            (7, node, hops)
            for node, hops in {1: 2, 2: 3, 3: 2, 4: 3, 5: 4, 6: 1}.items()
        ],
    ]


def test_connected_components_of_long_chain_and_star_graphs(spark):
    chain = [(n, n + 1) for n in range(300)]
    star = [(2000, n) for n in range(1000, 1100)]
    edges_df = make_df(
        spark, "node int, neighbour int", [*chain, *star, (5000, 5000), (None, 1)]
    )
    expected = dict.fromkeys(range(301), 0) | dict.fromkeys(
        [2000, *range(1000, 1100)], 1000
    )
    assert sorted(rows(connected_components(edges_df))) == sorted(expected.items())
    assert rows(connected_components(edges_df.limit(0))) == []


def test_prorate_truncates_toward_zero_at_any_magnitude(spark):
    max_amount = Decimal("999999999999999.9999")
    cases = [(Decimal(2), 1, 3), (Decimal(-2), 1, 3), (max_amount, 10**12 - 1, 10**12)]
    df = make_df(spark, "amount decimal(19,4), part long, whole long", cases)
    assert rows(df.select(prorate(*map(col, df.columns)))) == [
        (Decimal("0.6666"),),
        (Decimal("-0.6666"),),
        (Decimal("999999999998999.9999"),),
    ]
