import pytest
from pyspark.sql.functions import col

from duewatch.llm import queries
from duewatch.llm.language import (
    TextModel,
    extract_document_signals,
    identify_languages,
    filter_by_language,
    extract_page_signals,
)
from duewatch.llm.sampling import sample_by_label
from tests.llm.support import make_documents, with_clashing_columns
from tests.support import row_multiset, make_df, rows

SCHEMA = "doc_id long, text string, lang string, source string"
# The texts have similar lengths and share one word, so "hotel" scores almost equally for both.
ENGLISH = "the quick brown fox jumps by this hotel"
GERMAN = "ja zwölf Katzen dösen neben dem hotel"


@pytest.fixture(scope="module")
def model(spark) -> TextModel:
    examples = [
        (1, ENGLISH, "en", "s"),
        (2, GERMAN, "de", "s"),
        (3, "ignored", None, "s"),
    ]
    return TextModel.fit(make_df(spark, SCHEMA, examples))


def test_page_context_resolves_ambiguous_text(spark, model):
    # All URLs are synthetic.
    pages = [
        (None, f"http://news.haus.example/{n}", f"<p>{GERMAN}</p>") for n in range(40)
    ]
    pages += [
        (None, f"http://en.haus.example/{n}", f"<p>{ENGLISH}</p>") for n in range(15)
    ]
    pages += [
        (None, f"http://house.example/{n}", f"<p>{ENGLISH}</p>") for n in range(40)
    ]
    pages += [
        ("no context", None, "hotel"),
        ("host", "HTTPS://user@News.Haus.example:8080/x", "hotel"),
        ("host against domain", "http://en.haus.example/x", "hotel"),
        ("domain", "http://new.haus.example", "hotel"),
        ("suffix", "http://example.de/x", "hotel"),
        ("markup", "not an address", "<HTML class=a LANG='de-AT'>hotel"),
        ("meta", None, '<meta http-equiv="Content-Language" content="de">hotel'),
        ("text against all", "http://news.haus.example/y", f"<html lang=de>{ENGLISH}"),
        (
            "script",
            None,
            f"<script>{9 * ENGLISH}</script><!-- {9 * ENGLISH} -->{GERMAN}",
        ),
        ("foreign", "http://house.example/z", "совсем другой язык"),
        ("no letters", "http://house.example/z", "<html lang=en>12 + 34"),
        ("null", None, None),
    ]
    df = make_df(spark, "name string, url string, html string", pages)
    predictions = identify_languages(extract_page_signals(df, col("name")), model)
    assert dict(rows(predictions.dropna(subset="key"), "key", "language")) == {
        **dict.fromkeys(
            ["no context", "host against domain", "text against all"], "en"
        ),
        **dict.fromkeys(["host", "domain", "suffix", "markup", "meta", "script"], "de"),
        **dict.fromkeys(["foreign", "no letters", "null"], "und"),
    }


def test_overrides_unreliable_declared_language(spark, model):
    pages = [(0, None, f"<html lang=en>{GERMAN}")] * 50 + [(0, None, ENGLISH)] * 50
    pages.append((1, None, "<html lang=en>hotel"))
    df = make_df(spark, "id long, url string, html string", pages)
    predictions = identify_languages(
        extract_page_signals(df, col("id")), model, suffix_languages={}
    )
    assert rows(predictions.where("key = 1"), "declared", "language") == [("en", "de")]


def test_filter_handles_edge_case_long_and_duplicate_rows(spark, model):
    matching = [
        (1, GERMAN, None, "s"),
        (1, GERMAN, None, "s"),
        (None, GERMAN, "en", None),
    ]
    matching.append((2, f"{ENGLISH} " * 20_000 + f"{GERMAN} " * 50_000, "de", "s"))
    non_matching = [(1, text, "de", "s") for text in (ENGLISH, None, "", "日本")]
    docs = with_clashing_columns(
        make_df(spark, SCHEMA, matching + non_matching), "key", "row", "host"
    )
    result = filter_by_language(docs, model, wanted=["de"])
    assert result.columns == docs.columns
    assert row_multiset(result, "doc_id", "host") == {
        (1, "mine"): 2,
        (None, "mine"): 1,
        (2, "mine"): 1,
    }


def test_empty_input(spark):
    docs = make_df(spark, SCHEMA, [])
    assert rows(filter_by_language(docs, TextModel.fit(docs))) == []


def test_training_sample_respects_limits(spark):
    docs = make_documents(spark, [(n, "x" * (10 if n % 2 else 1)) for n in range(100)])
    labels = [
        (n, "rare" if n < 4 else "long" if n % 2 else "short") for n in range(100)
    ]
    sample = sample_by_label(
        docs, make_df(spark, "doc_id long, label string", labels), 2, 20, 55
    )
    assert sample["label"].to_pylist() == ["long"] * 5 + ["short"] * 20


def test_held_out_accuracy(spark, data_dir):
    docs = queries.read_table(spark, str(data_dir / "sf0.01"))
    is_held_out = col("doc_id") % 2 == 0
    signals = extract_document_signals(docs.where(is_held_out), col("lang"))
    predictions = rows(
        identify_languages(signals, TextModel.fit(docs.where(~is_held_out)))
    )
    assert sum(label == predicted for label, predicted, *_ in predictions) > 0.97 * len(
        predictions
    )


def test_query_covers_every_page_and_document(spark, data_dir):
    input_dir = str(data_dir / "sf0.001")
    predictions = queries.page_and_document_languages(spark, input_dir)
    for table, key in [("documents", "doc_id"), ("pages", "page_id")]:
        input_df = queries.read_table(spark, input_dir, table)
        assert row_multiset(predictions.dropna(subset=key), key) == row_multiset(
            input_df, key
        )
