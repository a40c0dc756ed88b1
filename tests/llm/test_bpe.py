import hashlib
import json
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from duewatch.llm import queries
from duewatch.llm.bpe import BytePairCodec, Vocabulary
from duewatch.llm.spans import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_clashing_columns,
)
from tests.support import make_df, rows

TOKENIZER_PATH = resolve_tokenizer_path(queries.BYTE_LEVEL_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
EDGE_CASE_FRAGMENTS = [
    *"  \n\t\r  \x85\x1c'stdl.,!<|>01aAé日🙂",
    "<|endoftext|>",
    " the",
    "'re",
]
TEXT_STRATEGY = st.one_of(
    st.text(max_size=30),
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=20).map("".join),
)


def library_ids(text: str | None) -> list[int]:
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary(Path(TOKENIZER_PATH).read_text(encoding="utf-8"))


@settings(max_examples=1000, deadline=None, database=None)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=6))
def test_token_ids_match_reference_tokenizer(vocabulary, texts):
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(library_ids, texts))
    assert vocabulary.decode(ids).to_pylist() == texts


@pytest.mark.parametrize("seed", range(20))
def test_random_merges_with_overlaps_and_unreachable_tokens(seed):
    rng, config = random.Random(seed), json.loads(REFERENCE_TOKENIZER.to_str())
    tokens, merges = ["a", "b"], []
    while len(merges) < 25:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 7:
            tokens.append(left + right)
            merges.append([left, right])
    vocab = [token for token in config["model"]["vocab"] if len(token) == 1] + tokens[
        2:
    ]
    config["model"] |= {
        "vocab": {token: n for n, token in enumerate(vocab)},
        "merges": merges,
    }
    config = json.dumps(config | {"added_tokens": []})
    texts = ["".join(rng.choices("aab", k=length % 40)) for length in range(200)]
    reference = Tokenizer.from_str(config)
    assert Vocabulary(config).encode(pa.array(texts)).to_pylist() == [
        reference.encode(text).ids for text in texts
    ]


def test_round_trips_edge_case_long_and_duplicate_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        random_text("long", 400_000),
        "ab" * 100_000,
        " " * 5000,
    ]
    docs = with_clashing_columns(
        make_documents(spark, [(None, text) for text in texts]), "ids"
    )
    codec = BytePairCodec(spark, TOKENIZER_PATH)
    encoded = docs.withColumn("ids", codec.encode("text"))
    assert rows(encoded, "ids", codec.decode("ids")) == [
        (library_ids(text), text or "") for text in texts
    ]


def test_decode_handles_unknown_ids_and_truncated_utf8(spark):
    truncated_ids = library_ids("a🙂")[:-1]
    id_lists = [None, [], [64, 99_999, 65], [64, None, -1], truncated_ids, [50256]]
    decoded = make_df(spark, "ids array<int>", [(ids,) for ids in id_lists]).select(
        BytePairCodec(spark, TOKENIZER_PATH).decode("ids")
    )
    expected = [
        "",
        "",
        "ab",
        "a",
        REFERENCE_TOKENIZER.decode(truncated_ids),
        "<|endoftext|>",
    ]
    assert rows(decoded) == [(text,) for text in expected]


def test_empty_input(spark):
    assert (
        rows(
            make_documents(spark, []),
            BytePairCodec(spark, TOKENIZER_PATH).round_trip("text"),
        )
        == []
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(spark, resolve_tokenizer_path("word_bpe_49k.json"))


def test_query_matches_reference_tokenizer(spark, data_dir):
    def hash_text(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    input_dir = str(data_dir / "sf0.001")
    docs = rows(queries.read_table(spark, input_dir), "doc_id", "text")
    encoded = {doc_id: library_ids(text) for doc_id, text in docs}
    assert set(rows(queries.bpe_round_trip(spark, input_dir))) == {
        (
            doc_id,
            len(ids),
            hash_text(",".join(map(str, ids))),
            hash_text(REFERENCE_TOKENIZER.decode(ids, False)),
        )
        for doc_id, ids in encoded.items()
    }
