import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duewatch.llm import queries, substrings
from duewatch.llm.arrays import sizes_to_offsets
from duewatch.llm.fm_index import FMIndex, WaveletTree
from duewatch.llm.substrings import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_clashing_columns,
    words,
)
from tests.support import row_multiset, rows

PHRASES_STRATEGY = st.lists(
    st.tuples(st.integers(0, 5), st.lists(st.integers(0, 3), max_size=12)),
    min_size=1,
    max_size=9,
)


def expected_retained_words(docs: list[tuple], window: int) -> list[list[str]]:
    tokenized_docs = [(doc_id, words(text)) for doc_id, text in docs]
    first_doc_by_ngram = {}
    for doc_id, tokens in sorted(tokenized_docs):
        for start in range(len(tokens) - window + 1):
            first_doc_by_ngram.setdefault(tuple(tokens[start : start + window]), doc_id)
    retained = []
    for doc_id, tokens in tokenized_docs:
        removed_positions = set()
        for start in range(len(tokens) - window + 1):
            if first_doc_by_ngram[tuple(tokens[start : start + window])] < doc_id:
                removed_positions.update(range(start, start + window))
        retained.append(
            [
                word
                for position, word in enumerate(tokens)
                if position not in removed_positions
            ]
        )
    return retained


def flatten_phrases(phrases: list[tuple]) -> tuple[np.ndarray, ...]:
    symbols = np.array([symbol for _, phrase in phrases for symbol in phrase], np.int64)
    ages = np.array([age for age, _ in phrases])
    return symbols, sizes_to_offsets([len(phrase) for _, phrase in phrases]), ages


def test_wavelet_tree_rank_matches_prefix_counts():
    sequence = np.minimum(np.random.default_rng(0).zipf(1.5, 640) - 1, 40)
    tree = WaveletTree(sequence, 45)
    positions = np.arange(641)
    for symbol in range(45):
        ranks = tree.rank(np.full(641, symbol), positions[None])[0]
        assert ranks.tolist() == sizes_to_offsets(sequence == symbol).tolist()


@settings(max_examples=300, deadline=None, database=None)
@given(indexed=PHRASES_STRATEGY, streamed=PHRASES_STRATEGY)
def test_matching_statistics_equal_brute_force(indexed, streamed):
    def longest_match_length(suffix: str, age: int) -> int:
        older_texts = [
            "".join(map(str, phrase))
            for indexed_age, phrase in indexed
            if indexed_age < age
        ]
        return sum(
            any(suffix[: end + 1] in text for text in older_texts)
            for end in range(len(suffix))
        )

    expected = [
        longest_match_length("".join(map(str, phrase[start:])), age)
        for age, phrase in streamed
        for start in range(len(phrase))
    ]
    assert (
        FMIndex(*flatten_phrases(indexed), 4)
        .matching_statistics(*flatten_phrases(streamed))
        .tolist()
        == expected
    )


@pytest.mark.parametrize(
    "window, vocabulary, crowd",
    [(1, 900, 3), (4, 9, 1000), (5, 6, 4), (13, 2, 10), (13, 500, 5)],
)
def test_result_matches_brute_force_across_many_blocks(
    spark, window, vocabulary, crowd
):
    rng = random.Random(window)
    passages = [
        random_text(seed, rng.randrange(8, 60), vocabulary) for seed in range(6)
    ]
    texts = [
        "\n".join(
            [
                random_text(-seed, seed % 20, vocabulary),
                *rng.sample(passages, seed % 3),
                "end",
            ]
        )
        for seed in range(120)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *texts[:20],
        "la " * 200,
        "la " * 13,
        "la " * 12,
    ]
    docs = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    result = remove_repeated_passages(
        make_documents(spark, docs), window, block_bytes=2000, crowd=crowd
    )
    actual = {
        doc_id: (words(text), *counts) for doc_id, text, *counts, _ in rows(result)
    }
    assert actual == {
        doc_id: (retained, len(words(text)), len(words(text)) - len(retained))
        for (doc_id, text), retained in zip(docs, expected_retained_words(docs, window))
    }


def test_passage_shared_by_all_blocks_is_streamed_through_its_bucket_and_shard(
    spark, set_conf
):
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"})
    texts = [
        f"{random_text(n, 2, 5)} {random_text('notice', 4)} {random_text(-n, 2, 5)}"
        for n in range(500)
    ]
    docs = list(enumerate(texts))
    result = remove_repeated_passages(
        make_documents(spark, docs), 5, block_bytes=150, crowd=60
    )
    actual = [words(text) for _, text in sorted(rows(result, "doc_id", "text"))]
    assert actual == expected_retained_words(docs, 5)


def test_preserves_whitespace_and_reports_removed_spans(spark):
    docs = make_documents(
        spark, [(1, "a b c"), (2, " x\ta  b\nc \n y\na b c"), (3, None), (4, "  ")]
    )
    assert sorted(rows(remove_repeated_passages(docs, 3))) == [
        (1, "a b c", 3, 0, []),
        (2, " x\ty\n", 8, 6, [(1, 4), (5, 8)]),
        (3, None, 0, 0, []),
        (4, "  ", 0, 0, []),
    ]


def test_handles_null_ids_ties_duplicates_and_clashing_columns(spark):
    docs = [
        (None, "a b c"),
        (5, "a b c"),
        (5, "a b c"),
        (5, "a b c d"),
        (6, "b c d"),
        (6, "b c d"),
    ]
    clashing_df = with_clashing_columns(
        make_documents(spark, docs), "block", "key", "rest", "n_words"
    )
    result = remove_repeated_passages(clashing_df, 3)
    assert row_multiset(
        result, "doc_id", "text", "n_words", "block", "rest", "`dotted.name`"
    ) == {
        (None, "a b c", 3, "mine", "mine", "mine"): 1,
        (5, "a b c", 3, "mine", "mine", "mine"): 2,
        (5, "a b c d", 4, "mine", "mine", "mine"): 1,
        (6, "", 3, "mine", "mine", "mine"): 2,
    }


@pytest.mark.parametrize(
    "flood",
    [[(2, "a b c d")] * 900, [(None, "")] * 900, [(n, None) for n in range(2, 900)]],
)
def test_duplicate_rows_and_empty_texts_do_not_skew_blocks(spark, monkeypatch, flood):
    original_cut = substrings._cut

    def cut_with_size_check(docs, intervals):
        assert len(docs) < 200
        return original_cut(docs, intervals)

    monkeypatch.setattr(substrings, "_cut", cut_with_size_check)
    docs = with_clashing_columns(
        make_documents(spark, [(1, "a b c"), *flood]), "key", "rest"
    )
    result = remove_repeated_passages(docs, 3, block_bytes=3000)
    assert row_multiset(result, "doc_id", "text", "key") == Counter(
        [
            (1, "a b c", "mine"),
            *((doc_id, text and "d", "mine") for doc_id, text in flood),
        ]
    )


def test_very_long_texts_and_words(spark):
    long_text = random_text("long", 300_000)
    long_word = "z" * 1_000_000
    suffix = " ".join([*long_text.split()[-12:], long_word])
    docs = make_documents(
        spark, [(1, f"{long_text} {long_word}"), (2, suffix), (3, suffix + "z")]
    )
    assert sorted(rows(remove_repeated_passages(docs), "doc_id", "n_removed")) == [
        (1, 0),
        (2, 13),
        (3, 0),
    ]


def test_empty_input_and_null_text(spark):
    assert rows(remove_repeated_passages(make_documents(spark, []))) == []
    assert rows(remove_repeated_passages(make_documents(spark, [(1, None)]))) == [
        (1, None, 0, 0, [])
    ]


def test_query_matches_brute_force_and_shuffles_texts_once(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    docs = rows(queries.read_table(spark, folder), "doc_id", "text")
    result = queries.substring_dedup(spark, folder)
    assert set(rows(result)) == {
        (
            doc_id,
            len(words(text)),
            len(words(text)) - len(retained),
            hashlib.sha256(" ".join(retained).encode()).hexdigest(),
        )
        for (doc_id, text), retained in zip(docs, expected_retained_words(docs, 13))
    }
    final_plan = (
        result._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    )
    assert final_plan.count("FileScan") == 1
