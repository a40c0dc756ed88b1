import random
import re
from collections import Counter

import pytest

from duewatch.llm import queries
from duewatch.llm.quality import ABSTAIN, BAD, GOOD, VoteModel, score_quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_clashing_columns,
    words,
)
from tests.support import row_multiset, rows

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_base_metrics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + offset
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 20 or 100 * len(repeated_positions) > 30 * len(tokens),
    )


def test_vote_model_recovers_accuracies_without_labels():
    rng = random.Random(0)
    true_model = VoteModel(0.7, (0.95, 0.9, 0.7, 0.99, 0.6), (0.9, 0.6, 0.8, 0.3, 0.9))

    def sample_votes(label: int) -> tuple[int, ...]:
        accuracies = (
            true_model.right_on_good if label == GOOD else true_model.right_on_bad
        )
        return tuple(
            (
                ABSTAIN
                if rng.random() < 0.3
                else label if rng.random() < accuracy else -label
            )
            for accuracy in accuracies
        )

    pattern_counts = Counter(
        sample_votes(GOOD if rng.random() < 0.7 else BAD) for _ in range(100_000)
    )
    fitted = VoteModel.fit(pattern_counts, 5)
    assert fitted.good_share == pytest.approx(true_model.good_share, abs=0.02)
    assert fitted.right_on_good == pytest.approx(true_model.right_on_good, abs=0.02)
    assert fitted.right_on_bad == pytest.approx(true_model.right_on_bad, abs=0.02)


def test_vote_model_fits_no_bad_class_on_clean_corpus():
    assert (
        VoteModel.fit(
            {(GOOD, GOOD, GOOD): 900, (GOOD, ABSTAIN, GOOD): 99}, 3
        ).good_share
        > 0.99
    )


def test_metrics_match_brute_force_on_edge_case_long_and_duplicate_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(random_text(seed, seed, vocabulary=2) for seed in range(90)),
    ]
    texts += [
        "a\n\n \na\na \na\r\n#*$%&|<>@",
        "la " * 8,
        "la " * 9,
        random_text("long", 100_000, 5),
    ]
    docs = [(i % 50 or None, text) for i, text in enumerate(texts)] + [(1, "")]
    clashing_df = with_clashing_columns(
        make_documents(spark, docs), "words", "votes", "kept", "marks"
    )
    result = score_quality(clashing_df)
    assert row_multiset(result, "doc_id", *BASE_METRIC_COLUMNS) == Counter(
        (n, *expected_base_metrics(text)) for n, text in docs
    )
    assert result.where("base_failed AND kept OR NOT quality BETWEEN 0 AND 1").isEmpty()


def test_empty_input(spark):
    assert rows(score_quality(make_documents(spark, []))) == []


def test_verdicts_are_more_accurate_than_all_must_pass_baseline(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    labels = dict(
        rows(queries.read_table(spark, folder, "labels"), "doc_id", "quality")
    )
    scored = (
        score_quality(queries.read_table(spark, folder))
        .where("NOT base_failed")
        .collect()
    )
    scored = [row for row in scored if row.doc_id in labels]
    correct_count = sum(row.kept == labels[row.doc_id] for row in scored)
    assert correct_count > 0.98 * len(scored)
    assert correct_count > sum(
        (BAD not in tuple(row.votes)) == labels[row.doc_id] for row in scored
    )


def test_query_matches_brute_force(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    docs = rows(queries.read_table(spark, folder), "doc_id", "text")
    actual = set(
        rows(queries.quality_verdicts(spark, folder), "doc_id", *BASE_METRIC_COLUMNS)
    )
    assert actual == {(doc_id, *expected_base_metrics(text)) for doc_id, text in docs}
