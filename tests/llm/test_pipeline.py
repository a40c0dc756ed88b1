import pytest

import corpus_pipeline
from duewatch.llm import queries
from duewatch.storage.scratch import materialize
from tests.llm.support import random_text, with_clashing_columns
from tests.llm.test_bpe import REFERENCE_TOKENIZER, library_ids
from tests.support import make_df, rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def texts() -> dict[int | None, str | None]:
    clean_texts = {n: random_text(n, 100) + "\n" for n in range(40)}
    return clean_texts | {
        50: None,
        51: "12 34 56",
        52: clean_texts[0],
        53: clean_texts[1] + " w1",
        54: f"{random_text('own', 90)} {random_text(2, 60)}",
        55: random_text(3, 20),
        None: random_text("no id", 30),
    }


def test_each_stage_processes_previous_stage_output(spark, texts):
    values = [
        (n, text, "en", "small" if n in range(10) else None, text and len(text))
        for n, text in texts.items()
    ]
    docs = make_df(spark, SCHEMA, values + values[:1])
    docs = with_clashing_columns(docs, "row", "key", "n_words", "coded")
    results = [docs]
    for name, stage in corpus_pipeline.STAGES:
        assert results[-1].dtypes == docs.dtypes
        results.append(materialize(stage(spark, results[-1], "unused"), name))
    _, language_filtered, deduplicated, spans_removed, mixed = (
        dict(rows(df, "doc_id", "text")) for df in results[:-1]
    )

    assert set(texts) - set(language_filtered) == {50, 51}
    assert set(language_filtered) - set(deduplicated) == {52, 53}
    assert results[2].count() == len(deduplicated)
    assert spans_removed == {n: texts[n] for n in (*range(40), None)} | {
        54: random_text("own", 90) + " "
    }
    assert results[3].where("n_chars != length(text)").isEmpty()
    assert 0.4 < results[4].where("source = 'small'").count() / results[4].count() < 0.5
    assert results[5].count() == results[4].count()
    for doc_id, ids, decodes_to_text in rows(
        results[5], "doc_id", "token_ids", "decodes_to_text"
    ):
        assert decodes_to_text and ids == library_ids(mixed[doc_id])


def test_long_texts_are_not_truncated(spark, tmp_path):
    texts = [random_text(("long", n), 100_000) for n in range(5)]
    docs = make_df(
        spark, SCHEMA, [(n, text, "en", None, None) for n, text in enumerate(texts)]
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    encoded = rows(corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "token_ids")
    assert len(encoded) == 4
    assert all(
        REFERENCE_TOKENIZER.decode(ids) == texts[doc_id] for doc_id, ids in encoded
    )


def test_empty_input(spark, tmp_path):
    make_df(spark, SCHEMA, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []


def test_pipeline_deduplicates_text_across_doc_ids(spark, data_dir):
    input_dir = str(data_dir / "sf0.001")
    encoded = dict(rows(corpus_pipeline.run(spark, input_dir), "doc_id", "token_ids"))
    assert len({REFERENCE_TOKENIZER.decode(ids) for ids in encoded.values()}) == len(
        encoded
    )
    assert 0.5 < len(encoded) / queries.read_table(spark, input_dir).count() < 0.9
