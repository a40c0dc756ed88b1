import random
import re
from itertools import combinations

import pyarrow as pa
import pytest

from duewatch.llm import queries
from duewatch.llm.minhash import drop_near_duplicates, find_near_duplicates
from duewatch.llm.shingles import SimilarityConfig
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    connected_components,
    make_documents,
    random_text,
    with_clashing_columns,
    words,
)
from tests.support import row_multiset, rows


def shingle_set(text: str | None) -> set[tuple]:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    }


def brute_force_clusters(docs: list[tuple], threshold_percent: int) -> set[tuple]:
    shingles = {doc_id: shingle_set(text) for doc_id, text in docs}
    edges = [
        (left, right)
        for left, right in combinations(shingles, 2)
        if (overlap := len(shingles[left] & shingles[right]))
        and 100 * overlap
        >= threshold_percent * (len(shingles[left]) + len(shingles[right]) - overlap)
    ]
    roots = connected_components(shingles, edges)
    return {
        (node, len(shingles[node]), root, node == root) for node, root in roots.items()
    }


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    tokens = text.split()
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{rng.randrange(3)}"
    return " ".join(tokens)


@pytest.mark.parametrize("percent, tile_load", [(85, 500_000), (80, 6000)])
def test_result_matches_brute_force(spark, percent, tile_load):
    rng = random.Random(percent)
    large_group = [
        apply_random_edits(random_text("crowd", 120), rng.randint(1, 4), rng)
        for _ in range(150)
    ]
    small_groups = [
        apply_random_edits(random_text(seed, 8 * seed), n, rng)
        for seed in range(1, 40)
        for n in (0, 1, 3)
    ]
    chain = [
        " ".join(random_text("chain", 500).split()[start:][:100])
        for start in range(0, 400, 7)
    ]
    boilerplate = [
        f"{random_text('notice', 30)} {random_text(-seed, seed % 12)}"
        for seed in range(80)
    ]
    texts = [
        *large_group,
        *small_groups,
        *chain,
        *boilerplate,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    texts += ["One Two", "one\ttwo", "one two three", "É a b c d", "é a b c d"]
    docs = list(zip(rng.sample(range(-100, 1000), len(texts)), texts))
    result = find_near_duplicates(
        make_documents(spark, docs), SimilarityConfig(percent), tile_load
    )
    assert set(rows(result)) == brute_force_clusters(docs, percent)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    def make_text(num_shingles: int, prefix: str) -> str:
        return " ".join(f"{prefix}{i}" for i in range(num_shingles + 4))

    docs = [
        (1, make_text(100, "a")),
        (2, make_text(85, "a")),
        (3, make_text(100, "b")),
        (4, make_text(84, "b")),
    ]
    docs += [
        (5, make_text(200_000, "c")),
        (6, make_text(170_000, "c")),
        (7, make_text(100_000, "c")),
    ]
    result = find_near_duplicates(make_documents(spark, docs), SimilarityConfig(85))
    assert sorted(rows(result, "component_id")) == [
        (1,),
        (1,),
        (3,),
        (4,),
        (5,),
        (5,),
        (7,),
    ]


def test_tile_of_near_duplicates_emits_one_edge_per_duplicate():
    similarity, num_docs = SimilarityConfig(), 300
    texts = pa.array([f"{random_text('base', 200)} end{i}" for i in range(num_docs)])
    side_flags = {"is_left": [True] * num_docs, "is_right": [True] * num_docs}
    tile = pa.table(
        {
            "doc_id": range(num_docs),
            "shingles": similarity.shingles(texts),
            **side_flags,
        }
    )
    assert similarity.link(tile).to_pydict() == {
        "node": list(range(1, num_docs)),
        "neighbour": [0] * (num_docs - 1),
    }


def test_large_near_duplicate_and_template_groups_skip_pairwise_comparison(spark):
    class FailOnLinkConfig(SimilarityConfig):
        def link(self, tile):
            raise AssertionError("these documents need not be compared with each other")

    near_duplicates = [f"{random_text('base', 200)} end{i}" for i in range(1500)]
    templates = [
        f"{random_text('form', 150)} {random_text(i, 50)}" for i in range(1500)
    ]
    docs = make_documents(
        spark, enumerate([*near_duplicates, *templates, *1500 * near_duplicates[:1]])
    )
    deduplicated = find_near_duplicates(docs, FailOnLinkConfig()).where("kept")
    assert sorted(rows(deduplicated, "doc_id")) == [
        (doc_id,) for doc_id in (0, *range(1500, 3000))
    ]


def test_drop_handles_null_ids_duplicates_and_column_collisions(spark):
    text = random_text("same", 50)
    docs = [
        (None, text),
        (2, text),
        (2, text),
        (3, text),
        (4, None),
        (5, ""),
        (6, "other"),
    ]
    df = with_clashing_columns(
        make_documents(spark, docs), "key", "row", "kept", "_rank"
    )
    result = drop_near_duplicates(df)
    assert result.columns == df.columns
    assert row_multiset(result, "doc_id", "kept") == {
        (doc_id, "mine"): 1 for doc_id in (None, 2, 4, 5, 6)
    }


def test_empty_input(spark):
    assert rows(find_near_duplicates(make_documents(spark, []))) == []


def test_query_matches_brute_force(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    docs = rows(queries.read_table(spark, input_dir), "doc_id", "text")
    assert set(rows(queries.minhash_dedup(spark, input_dir))) == brute_force_clusters(
        docs, 85
    )
