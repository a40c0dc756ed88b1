import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from tokenizers.models import Unigram
from tokenizers.pre_tokenizers import Metaspace

from duewatch.llm import queries
from duewatch.llm.arrays import from_arrow_binary
from duewatch.llm.spans import SpanCache, resolve_tokenizer_path
from duewatch.llm.token_counts import UnigramVocabulary, token_count
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_clashing_columns,
)
from tests.support import rows


def reference_token_counts(
    vocabulary: UnigramVocabulary, texts: list[str | None]
) -> list[int]:
    unk_id = list(vocabulary.scores).index(vocabulary.unknown)
    tokenizer = Tokenizer(
        Unigram(list(vocabulary.scores.items()), unk_id, vocabulary.byte_fallback)
    )
    tokenizer.pre_tokenizer = Metaspace()
    return [len(tokenizer.encode(text or "").ids) for text in texts]


@pytest.fixture
def vocabulary() -> UnigramVocabulary:
    return UnigramVocabulary.from_sentencepiece(
        resolve_tokenizer_path(queries.SCORED_PIECES)
    )


def test_tie_break_prefers_longest_last_piece():
    scores = {
        "<unk>": 0.0,
        "▁": -1.0,
        "a": -1.0,
        "b": -1.0,
        "c": -1.0,
        "▁ab": -3.0,
        "bc": -2.0,
    }
    vocabulary = UnigramVocabulary(scores)
    assert vocabulary.count(pa.array(["abc"])).to_pylist() == [3]
    assert reference_token_counts(vocabulary, ["abc"]) == [3]


@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("seed", range(10))
def test_counts_match_reference_with_tied_scores_and_unknown_characters(
    seed, byte_fallback
):
    rng = random.Random(seed)
    pieces = {"".join(rng.choices("▁abcé", k=rng.randint(1, 4))) for _ in range(25)}
    scores = {
        piece: rng.choice([-0.1, -0.2, -0.3, -1.0, -2.0]) for piece in sorted(pieces)
    }
    scores |= {"<unk>": 0.0} | {f"<0x{byte:02X}>": 0.0 for byte in range(256)}
    vocabulary = UnigramVocabulary(scores, byte_fallback=byte_fallback)
    alphabet = [*"aabbcé  ▁日\n", "<unk>"]
    texts = ["".join(rng.choices(alphabet, k=length % 25)) for length in range(400)]
    assert vocabulary.count(pa.array(texts)).to_pylist() == reference_token_counts(
        vocabulary, texts
    )


def test_span_cache_returns_all_results_at_capacity():
    cache = SpanCache(lambda spans: map(len, spans), pa.int64(), capacity=4)
    for seed in range(5):
        text = " " + random_text(seed, 30, vocabulary=20)
        data, offsets = from_arrow_binary(pa.array([text]))
        lengths, _ = cache.results(data, offsets, data == ord(" "))
        assert lengths.to_pylist() == [len(word) + 1 for word in text.split()]


def test_handles_edge_case_long_and_duplicate_rows(spark, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        random_text("long", 400_000),
        "ab" * 100_000,
    ]
    docs = with_clashing_columns(
        make_documents(spark, [(None, text) for text in texts]), "n_tokens"
    )
    result = docs.withColumn("n_tokens", token_count(spark, vocabulary, "text"))
    assert [count for (count,) in rows(result, "n_tokens")] == reference_token_counts(
        vocabulary, texts
    )


def test_empty_input(spark, vocabulary):
    assert rows(make_documents(spark, []), token_count(spark, vocabulary, "text")) == []


def test_query_matches_reference_tokenizer(spark, data_dir, vocabulary):
    folder = str(data_dir / "sf0.001")
    doc_ids, texts = zip(*rows(queries.read_table(spark, folder), "doc_id", "text"))
    counts = dict(
        rows(queries.unigram_token_counts(spark, folder), "doc_id", "n_tokens")
    )
    assert counts == dict(zip(doc_ids, reference_token_counts(vocabulary, texts)))
