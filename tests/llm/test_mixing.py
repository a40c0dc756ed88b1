import math
from collections import Counter
from itertools import accumulate

import pytest

from duewatch.llm import queries
from duewatch.llm.mixing import MixtureConfig, mix_documents, build_mixing_schedule
from tests.llm.support import random_text, with_clashing_columns, words
from tests.support import row_multiset, make_df, rows

SCHEMA = "doc_id long, text string, source string"
SIZES = {9000: 1, 900: 1, 50: 2}


def weights(exponent: float) -> list[float]:
    raw_weights = [
        size**exponent for size, count in SIZES.items() for _ in range(count)
    ]
    return [weight / sum(raw_weights) for weight in raw_weights]


def test_bisection_meets_entropy_target():
    source_weights = weights(
        MixtureConfig(target_entropy=0.9, max_epochs=100).exponent(SIZES)
    )
    assert -sum(
        weight * math.log(weight, 4) for weight in source_weights
    ) == pytest.approx(0.9)


def test_max_epochs_takes_precedence_over_entropy_target():
    source_weights = weights(
        MixtureConfig(target_entropy=0.9, max_epochs=3, budget_share=1).exponent(SIZES)
    )
    assert source_weights[-1] * 10_000 / 50 == pytest.approx(3)


def test_exponent_boundary_cases():
    assert MixtureConfig(target_entropy=0.1).exponent(SIZES) == 1
    assert MixtureConfig(target_entropy=1, max_epochs=100).exponent(
        SIZES
    ) == pytest.approx(0, abs=1e-6)
    assert (
        MixtureConfig().exponent({7: 1})
        == MixtureConfig().exponent({7: 5})
        == MixtureConfig().exponent({})
        == 1
    )


def test_schedule_fills_each_quota_with_full_epochs_first(spark):
    sources = ["hot"] * 600 + ["warm"] * 90 + [None] * 40
    values = [
        (n, random_text(n, 5 + n % 20), source) for n, source in enumerate(sources)
    ]
    config = MixtureConfig(
        target_entropy=0.9, max_epochs=4, budget_share=1, block_tokens=60
    )
    docs = make_df(spark, SCHEMA, values)
    schedule = (
        build_mixing_schedule(docs, config)
        .orderBy("progress", "source", "offset")
        .collect()
    )

    sizes = Counter(source for _, text, source in values for _ in words(text))
    raw_weights = {
        source: size ** schedule[0].exponent for source, size in sizes.items()
    }
    for source in sizes:
        source_rows = [row for row in schedule if row.source == source]
        quota = raw_weights[source] / sum(raw_weights.values()) * sizes.total()
        *offsets, total_tokens = accumulate(
            (row.n_tokens for row in source_rows), initial=0
        )
        assert [row.offset for row in source_rows] == offsets
        assert quota - 25 < total_tokens <= quota
        sample_counts = Counter(row.doc_id for row in source_rows)
        epochs = quota / sizes[source]
        assert {
            sample_counts[n] for n, name in enumerate(sources) if name == source
        } == {
            math.floor(epochs),
            math.ceil(epochs),
        }
        first_half_tokens = sum(
            row.n_tokens for row in source_rows if row.progress < 0.5
        )
        assert first_half_tokens == pytest.approx(quota / 2, rel=0.2)

    def get_doc_order(epoch: int) -> list[int]:
        return [
            row.doc_id for row in schedule if row.source is None and row.epoch == epoch
        ]

    assert get_doc_order(0) != get_doc_order(1) and sorted(get_doc_order(0)) == sorted(
        get_doc_order(1)
    )
    assert set(build_mixing_schedule(docs.repartition(7), config).collect()) == set(
        schedule
    )


def test_handles_edge_case_rows_and_column_collisions(spark):
    long_text = random_text("long", 200_000)
    valid_rows = [
        (1, "a b", "s"),
        (1, "c", "s"),
        (None, "d", None),
        (4, long_text, "t"),
    ]
    values = [*valid_rows, (1, "a b", "s"), (2, None, "s"), (3, " ", "blank")]
    docs = with_clashing_columns(
        make_df(spark, SCHEMA, values), "key", "row", "epoch", "n_tokens"
    )
    result = mix_documents(docs, MixtureConfig(target_entropy=0, budget_share=2))
    assert result.columns == docs.columns
    assert row_multiset(result, "doc_id", "text", "source", "key") == {
        (*row, "mine"): 2 for row in valid_rows
    }


def test_empty_input(spark):
    assert rows(build_mixing_schedule(make_df(spark, SCHEMA, []))) == []


def test_query_respects_token_budget(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    total_tokens = sum(
        len(words(text))
        for (text,) in rows(queries.read_table(spark, input_dir), "text")
    )
    sampled_tokens = sum(
        count
        for (count,) in rows(queries.temperature_mixture(spark, input_dir), "n_tokens")
    )
    assert 0.75 * total_tokens < sampled_tokens <= 0.8 * total_tokens
