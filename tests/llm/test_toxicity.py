import zlib

import pyarrow as pa
import pytest

from duewatch.llm import queries
from duewatch.llm.toxicity import ToxicityModel, score_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_clashing_columns,
)
from tests.support import make_df, rows

LABEL_SCHEMA = "doc_id long, toxic int"
# Nonsense words that stand in for insults.
INSULTS = ["grumblewort", "grumblesnout", "snarf"]


def non_toxic_text(seed: int, sentence_count: int) -> str:
    return " ".join(
        f"{random_text((seed, n), 8, vocabulary=300)}." for n in range(sentence_count)
    )


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    def make_text(n: int) -> str:
        insult = f"w1 {INSULTS[n % 3]} w{n}." if n % 4 == 0 else ""
        return f"{non_toxic_text(n, 1 + n % 5)} {insult} {non_toxic_text(-n, n % 7)}"

    docs = make_documents(
        spark, [*((n, make_text(n)) for n in range(240)), (300, None), (None, "w1")]
    )
    labels = [
        *((n, int(n % 4 == 0)) for n in range(240)),
        (0, 1),
        (300, 1),
        (None, 1),
        (5, None),
    ]
    return ToxicityModel.fit(
        with_clashing_columns(docs, "label", "toxic", "position"),
        make_df(spark, LABEL_SCHEMA, labels),
    )


def test_reports_toxic_sentences_with_offsets(model):
    text = "Grüße w1 w2. You «SNARF”, w3!\nw4 w5\nw6 grumbleface w7? w8."
    clean, toxic = model.assess(pa.array(["w1 w2.", text])).to_pylist()
    assert clean["score"] < 0.01 and toxic["score"] > 0.99
    assert [
        (offence["start"], offence["sentence"]) for offence in toxic["offences"]
    ] == [
        (text.index("You"), "You «SNARF”, w3!"),
        (text.index("w6"), "w6 grumbleface w7?"),
    ]


def test_sentence_scores_combine_by_noisy_or(model):
    weak_model = ToxicityModel(model.features, model.weights / 10, -3.0)
    texts = pa.array(["", "snarf.", "snarf. snarf."])
    baseline, once, twice = weak_model.assess(texts).field("score").tolist()
    assert (1 - twice) / (1 - baseline) == pytest.approx(
        ((1 - once) / (1 - baseline)) ** 2
    )


def test_handles_edge_case_long_and_duplicate_rows(spark, model):
    long_text = non_toxic_text(1, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        long_text.replace(".", ""),
        f"{long_text} snarf",
    ]
    docs = with_clashing_columns(
        make_documents(spark, [(None, text) for text in texts]), "score"
    )
    scores = [
        score for (score,) in rows(docs, score_toxicity(spark, model, "text")["score"])
    ]
    assert [score >= 0.5 for score in scores] == [False] * (len(texts) - 1) + [True]
    assert 0 < scores[0] == scores[1] == min(scores)


def test_empty_documents_and_labels(spark):
    empty_df = make_documents(spark, [])
    untrained_model = ToxicityModel.fit(empty_df, make_df(spark, LABEL_SCHEMA, []))
    assert rows(empty_df, score_toxicity(spark, untrained_model, "text")) == []
    assert untrained_model.assess(pa.array(["snarf"]))[0]["score"].as_py() < 1e-9


def held_out_f1(spark, folder: str, label_filter: str) -> float:
    labels = dict(
        rows(
            queries.read_table(spark, folder, "labels").where(label_filter),
            "doc_id",
            "toxic",
        )
    )
    scored = queries.toxicity_scores(spark, folder).collect()
    assert len(scored) == queries.read_table(spark, folder).count()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored
    )
    pairs = [
        (r.predicted, labels[r.doc_id])
        for r in scored
        if r.held_out and r.doc_id in labels
    ]
    return 2 * pairs.count((1, 1)) / sum(map(sum, pairs))


NOISY_LABELS = pytest.mark.xfail(
    reason="some junk is labelled toxic although it holds no insult"
)


@pytest.mark.parametrize(
    "scale, which, least_f1",
    [
        ("sf0.01", "true", 0.7),
        ("sf0.1", "quality = 1", 0.97),
        pytest.param("sf0.1", "true", 0.97, marks=NOISY_LABELS),
    ],
)
def test_held_out_f1_exceeds_threshold(spark, data_dir, scale, which, least_f1):
    assert held_out_f1(spark, str(data_dir / scale), which) > least_f1
