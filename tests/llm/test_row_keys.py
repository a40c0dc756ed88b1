"""Results must not be affected by 64-bit hash collisions, which occur across billions of rows."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from duewatch.llm.columns import row_key
from duewatch.llm.language import TextModel, filter_by_language
from duewatch.llm.minhash import find_near_duplicates
from duewatch.llm.mixing import MixtureConfig, mix_documents
from duewatch.llm.substrings import remove_repeated_passages
from tests.llm.support import random_text
from tests.support import row_multiset, make_df, rows

SCHEMA = "doc_id long, text string, lang string, source string"
ORIGINALS = {n: random_text(n, 60) for n in range(8)}
NEAR_DUPLICATES = {n: f"{ORIGINALS[0]} w{n}" for n in range(10, 18)}
BLANKS = {20: None, 21: "", 22: " "}
TEXTS = ORIGINALS | NEAR_DUPLICATES | BLANKS


@pytest.fixture
def colliding(spark, monkeypatch):
    """Return the test documents, with text hashes limited to two values to force collisions."""
    original_hash = xxhash64

    def colliding_hash(*columns):
        has_text = any(
            isinstance(column, str) and column == "text" for column in columns
        )
        return (
            pmod(original_hash(*columns), lit(2))
            if has_text
            else original_hash(*columns)
        )

    monkeypatch.setattr(F, "xxhash64", colliding_hash)
    return make_df(spark, SCHEMA, [(n, text, "en", "web") for n, text in TEXTS.items()])


def test_language_filter_drops_only_the_rejected_rows(colliding):
    filtered_df = filter_by_language(colliding, TextModel.fit(colliding))
    assert dict(rows(filtered_df, "doc_id", "text")) == ORIGINALS | NEAR_DUPLICATES


def test_collisions_do_not_change_near_duplicate_components(colliding):
    actual = rows(
        find_near_duplicates(colliding, tile_load=1000), "doc_id", "component_id"
    )
    assert sorted(actual) == [(n, 0 if n in NEAR_DUPLICATES else n) for n in TEXTS]


def test_repeated_passages_are_removed_from_the_correct_rows(colliding):
    deduplicated = rows(remove_repeated_passages(colliding), "doc_id", "text")
    assert dict(deduplicated) == TEXTS | {n: f"w{n}" for n in NEAR_DUPLICATES}


def test_full_budget_mix_includes_each_document_once(colliding):
    mixed_df = mix_documents(colliding, MixtureConfig(budget_share=1.0))
    assert row_multiset(mixed_df, "doc_id", "text") == dict.fromkeys(
        (ORIGINALS | NEAR_DUPLICATES).items(), 1
    )


def test_row_key_distinguishes_nulls_in_different_columns(spark):
    docs = make_df(spark, SCHEMA, [(1, "web", "en", None), (1, None, "en", "web")])
    assert docs.select(row_key("source")).distinct().count() == 2
