"""Mix sources with temperature sampling, and schedule which documents to read in which order.

A source's weight is its token fraction raised to an exponent, then normalised: 1 preserves the
corpus distribution and 0 weights all sources equally. Its quota is its weight times the token
budget. Its documents are hash-partitioned into blocks, each epoch reads the blocks in a new random
order, and reading stops at the quota. All document-level processing uses the DataFrame API.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    floor,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from duewatch.llm.columns import row_key, split_words, wrap_rows
from duewatch.operators.joins import lookup
from duewatch.operators.ordered import with_running_aggregate
from duewatch.operators.ranking import first_per_key
from duewatch.storage.scratch import materialize


@dataclass(frozen=True)
class MixtureConfig:
    """Targets and limits for mixing sources.

    Args:
        target_entropy: Target entropy of the weights, as a fraction of the uniform entropy.
        max_epochs: Maximum number of passes over a source. Takes precedence over `target_entropy`.
        budget_share: Token budget, as a multiple of the corpus token count.
        block_tokens: Approximate number of tokens read consecutively from one source.
    """

    target_entropy: float = 0.99
    max_epochs: float = 2.0
    budget_share: float = 0.8
    block_tokens: int = 1 << 16
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.budget_share <= self.max_epochs:
            raise ValueError("the budget must be positive and fit into max_epochs")
        if not 0 <= self.target_entropy <= 1 or self.block_tokens < 1:
            raise ValueError("target_entropy is from 0 to 1, and a block is not empty")

    def exponent(self, size_counts: Mapping[int, int]) -> float:
        """Return the exponent closest to 1 that meets the target, as far as `max_epochs` allows.

        Args:
            size_counts: Mapping from source size in tokens to the number of sources of that size.
        """
        n_sources = _power_sum(size_counts, 0)
        budget = self.budget_share * _power_sum(size_counts, 1)
        if n_sources < 2:
            return 1.0

        def meets_target_entropy(exponent: float) -> bool:
            total = _power_sum(size_counts, exponent)
            weights = (
                (size**exponent / total, count) for size, count in size_counts.items()
            )
            entropy = -math.fsum(
                count * weight * math.log(weight) for weight, count in weights
            )
            return entropy >= self.target_entropy * math.log(n_sources)

        def is_within_max_epochs(exponent: float) -> bool:
            epochs = (
                budget
                * min(size_counts) ** (exponent - 1)
                / _power_sum(size_counts, exponent)
            )
            return epochs <= self.max_epochs

        return max(
            _bisect(meets_target_entropy, 0.0, 1.0),
            _bisect(is_within_max_epochs, 1.0, 0.0),
        )


def build_mixing_schedule(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    n_tokens: Column | None = None,
) -> DataFrame:
    """Build a schedule with one row for each time a document is read.

    The columns are `doc_id`, `source`, `n_tokens`, `epoch`, `block`, `offset` (tokens already read
    from the source), `progress`, the source's `weight` and `quota`, the `exponent`, and the row's
    `key`. Sorting by `progress`, `source` and `offset` interleaves the blocks so that the target
    mix holds throughout. A source never exceeds its quota, and falls short by less than one
    document. The result depends on the seed but not on row order or partitioning.

    Null sources and IDs are treated as ordinary values. Rows are deduplicated by ID, text and
    source. Documents without tokens, including null texts, are skipped, and long documents are
    never truncated. Other columns are ignored, and empty input produces empty output.

    Args:
        n_tokens: Expression for a document's token count. Defaults to its word count.
    """
    token_count = F.size(split_words("text")) if n_tokens is None else n_tokens
    doc_lengths = docs.groupBy(row_key("source").alias("key"), "doc_id", "source").agg(
        F.max(token_count).cast("long").alias("n_tokens")
    )
    non_empty = materialize(doc_lengths, "lengths").where(col("n_tokens") > 0)
    quotas = _compute_quotas(
        non_empty.groupBy("source").agg(F.sum("n_tokens").alias("size")), config
    )

    def seeded_hash(*columns: str) -> Column:
        return xxhash64(lit(config.seed), *columns)

    doc_blocks = lookup(non_empty, quotas, ["source"], "inner").withColumn(
        "block", pmod(seeded_hash("key.hash"), ceil(col("size") / config.block_tokens))
    )
    block_epochs = (
        doc_blocks.groupBy("source", "size", "quota", "block")
        .agg(F.sum("n_tokens").alias("block_size"))
        .withColumn("epoch", explode(sequence(lit(0), expr("(quota - 1) div size"))))
    )
    order = ["epoch", seeded_hash("source", "epoch", "block"), "block"]
    block_schedule = (
        with_running_aggregate(
            block_epochs, ["source"], order, "block_offset", "sum", "block_size"
        )
        .where(col("block_offset") < col("quota"))
        .select("source", "block", "epoch", "block_offset")
    )
    block_window = Window.partitionBy("source", "block").orderBy(
        seeded_hash("key.hash"), "doc_id"
    )
    return (
        doc_blocks.withColumn(
            "before", F.sum("n_tokens").over(block_window) - col("n_tokens")
        )
        .transform(lookup, block_schedule, ["source", "block"], "inner")
        .withColumn("offset", col("block_offset") + col("before"))
        .where(col("offset") + col("n_tokens") <= col("quota"))
        .withColumn("progress", col("block_offset") / col("quota"))
        .select(
            *("doc_id", "source", "n_tokens", "epoch", "block", "offset", "progress"),
            *("weight", "quota", "exponent", "key"),
        )
    )


def mix_documents(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    n_tokens: Column | None = None,
) -> DataFrame:
    """Return each row, with all columns, once per occurrence in `build_mixing_schedule`."""
    scheduled_keys = build_mixing_schedule(docs, config, n_tokens).select("key")
    deduplicated = first_per_key(
        wrap_rows(docs, key=row_key("source")), ["key"], ["row.doc_id"]
    )
    return deduplicated.join(scheduled_keys, "key").select("row.*")


def _compute_quotas(sources: DataFrame, config: MixtureConfig) -> DataFrame:
    """Derive `exponent`, `weight` and `quota` from `size`, dropping sources with a zero quota."""
    sources = materialize(sources, "source-sizes")
    # Safe to collect: sources totalling n tokens have fewer than sqrt(2 n) distinct sizes.
    size_counts = dict(sources.groupBy("size").count().collect())
    exponent = config.exponent(size_counts)
    weight = F.pow("size", exponent) / (_power_sum(size_counts, exponent) or 1.0)
    # The epsilon stops floating-point error from taking a token off a whole-number quota.
    target_tokens = weight * (
        config.budget_share * _power_sum(size_counts, 1) * (1 + 1e-14)
    )
    quota = floor(least(target_tokens, config.max_epochs * col("size")))
    return sources.withColumns(
        {"exponent": lit(exponent), "weight": weight, "quota": quota}
    ).where(col("quota") > 0)


def _power_sum(size_counts: Mapping[int, int], exponent: float) -> float:
    return math.fsum(count * size**exponent for size, count in size_counts.items())


def _bisect(
    predicate: Callable[[float], bool], feasible: float, target: float
) -> float:
    """Find the point closest to `target` that satisfies `predicate`, given that `feasible` does."""
    if predicate(target):
        return target
    for _ in range(50):
        midpoint = (feasible + target) / 2
        feasible, target = (
            (midpoint, target) if predicate(midpoint) else (feasible, midpoint)
        )
    return feasible
