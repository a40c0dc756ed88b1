"""Score document quality with weak supervision, learning each rule's accuracy without labels.

When documents must pass every filter, each added rule drops more good documents. Here each rule
instead votes good, votes bad or abstains. Expectation-maximisation (Dawid and Skene, 1979)
estimates the rules' accuracy from their agreement across the corpus, and Bayes' rule combines the
votes.

Text metrics are computed in one pass with built-in functions, and the texts are never shuffled.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    exp,
    get,
    least,
    length,
    lit,
    log,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from duewatch.llm.columns import let, split_words
from duewatch.storage.scratch import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1

_MIN_WORDS = 20
_REPEAT_WINDOW = 8
_MAX_REPEAT_PERCENT = 30

# The model is fitted to vote pattern counts, and there can be up to 3 ** n_rules patterns.
_MAX_RULES = 12


def labelling_rule(is_good: Column, is_bad: Column) -> Column:
    """Build a rule that votes BAD if `is_bad`, else GOOD if `is_good`, and otherwise abstains."""
    return when(is_bad, BAD).when(is_good, GOOD).otherwise(ABSTAIN)


def default_rules() -> dict[str, Column]:
    """Return rules over `compute_text_metrics` columns, for prose in space-delimited languages."""

    def low_ratio_rule(
        count_col: str, total_col: str, good: float, bad: float
    ) -> Column:
        ratio = try_divide(count_col, total_col)
        return labelling_rule(ratio <= good, ratio > bad)

    def high_ratio_rule(
        count_col: str, total_col: str, good: float, bad: float
    ) -> Column:
        ratio = try_divide(count_col, total_col)
        return labelling_rule(ratio >= good, ratio < bad)

    word_length = try_divide("word_chars", "n_words")
    lexical_diversity = try_divide(log("n_distinct_words"), log("n_words"))
    return {
        "symbols": low_ratio_rule("n_symbols", "n_words", good=0.03, bad=0.1),
        "capitals": low_ratio_rule("n_capitals", "word_chars", good=0.1, bad=0.3),
        "digits": low_ratio_rule("n_digits", "word_chars", good=0.05, bad=0.25),
        "exclamations": low_ratio_rule("n_exclamations", "n_words", good=0.03, bad=0.2),
        "repeated_lines": low_ratio_rule("n_dup_lines", "n_lines", good=0.1, bad=0.3),
        "repeated_phrases": low_ratio_rule(
            "n_repeat_words", "n_words", good=0.05, bad=0.2
        ),
        "letters": high_ratio_rule("n_letters", "word_chars", good=0.92, bad=0.8),
        "short_words": high_ratio_rule("n_short_words", "n_words", good=0.15, bad=0.05),
        "sentences": high_ratio_rule("n_stops", "n_words", good=0.02, bad=0.005),
        "word_length": labelling_rule(
            word_length.between(3, 9), ~word_length.between(2, 12)
        ),
        "variety": labelling_rule(lexical_diversity >= 0.9, lexical_diversity < 0.7),
    }


@dataclass(frozen=True)
class VoteModel:
    """A label model of each rule's accuracy on good and bad documents.

    Args:
        good_share: Prior probability that a document is good.
        right_on_good: Each rule's accuracy on good documents, excluding abstentions.
        right_on_bad: Each rule's accuracy on bad documents, excluding abstentions. This is low for
            rules that detect only one kind of bad document.
    """

    good_share: float
    right_on_good: tuple[float, ...]
    right_on_bad: tuple[float, ...]

    @classmethod
    def fit(
        cls, pattern_counts: Mapping[tuple[int, ...], int], n_rules: int
    ) -> "VoteModel":
        """Fit the model to vote pattern counts using expectation-maximisation.

        Pseudo-counts from a prior in which the rules are mostly correct prevent label switching
        and spurious classes on a small or homogeneous corpus.
        """
        initial = cls(0.8, (0.95,) * n_rules, (0.4,) * n_rules)

        def estimate(hits: float, misses: float, prior: float) -> float:
            return (hits + 5 * prior) / (hits + misses + 5)

        model = initial
        sorted_patterns = sorted(pattern_counts.items())
        for _ in range(500):
            n_good = n_bad = 0.0
            votes_on_good, votes_on_bad = (
                [[0.0] * 3 for _ in range(n_rules)] for _ in range(2)
            )
            weights = model.weights()
            for votes, count in sorted_patterns:
                log_odds = model.prior_odds + sum(map(dict.get, weights, votes))
                p_good = 0.5 + 0.5 * math.tanh(log_odds / 2)
                n_good = n_good + count * p_good
                n_bad = n_bad + count * (1 - p_good)
                for rule_idx, vote in enumerate(votes):
                    votes_on_good[rule_idx][vote] += count * p_good
                    votes_on_bad[rule_idx][vote] += count * (1 - p_good)
            previous = model
            model = cls(
                estimate(n_good, n_bad, initial.good_share),
                tuple(
                    estimate(n[GOOD], n[BAD], initial.right_on_good[0])
                    for n in votes_on_good
                ),
                tuple(
                    estimate(n[BAD], n[GOOD], initial.right_on_bad[0])
                    for n in votes_on_bad
                ),
            )
            if math.dist(previous._numbers(), model._numbers()) < 1e-9:
                break
        return model

    @property
    def prior_odds(self) -> float:
        """The prior log-odds that a document is good."""
        return math.log(self.good_share / (1 - self.good_share))

    def weights(self) -> list[dict[int, float]]:
        """Return each rule's log-odds contribution per vote. Rules below chance get zero weight."""
        return [
            {
                GOOD: max(math.log(sensitivity / (1 - specificity)), 0.0),
                ABSTAIN: 0.0,
                BAD: min(math.log((1 - sensitivity) / specificity), 0.0),
            }
            for sensitivity, specificity in zip(self.right_on_good, self.right_on_bad)
        ]

    def probability(self, votes: list[Column]) -> Column:
        """Return the posterior probability that a document is good given its votes."""
        log_odds = lit(self.prior_odds)
        for vote, weight in zip(votes, self.weights(), strict=True):
            log_odds += (
                when(vote == GOOD, weight[GOOD])
                .when(vote == BAD, weight[BAD])
                .otherwise(0.0)
            )
        return 1 / (1 + exp(-log_odds))

    def _numbers(self) -> tuple[float, ...]:
        return self.good_share, *self.right_on_good, *self.right_on_bad


def score_quality(
    docs: DataFrame,
    rules: Mapping[str, Column] | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the `compute_text_metrics` columns plus `votes`, `quality`, `base_failed` and `kept`.

    `quality` is the probability that the document is good. Regardless of that score, a document
    fails the base check if it has fewer than 20 words or over 30% of them are in repeated phrases,
    so null and empty texts fail. Every row is scored and used to fit the model, including
    duplicates and rows with a null ID. Other columns are ignored, and empty input produces empty
    output.
    """
    rules = default_rules() if rules is None else rules
    if not 0 < len(rules) <= _MAX_RULES:
        raise ValueError(f"there must be from 1 to {_MAX_RULES} rules")
    votes = struct(*(rule.alias(name) for name, rule in rules.items()))
    with_votes = materialize(compute_text_metrics(docs), "text-measures").withColumn(
        "votes", votes
    )
    pattern_counts = {
        tuple(pattern): count
        for pattern, count in with_votes.groupBy("votes").count().collect()
    }
    model = VoteModel.fit(pattern_counts, len(rules))

    n_words = col("n_words")
    too_repetitive = 100 * col("n_repeat_words") > _MAX_REPEAT_PERCENT * n_words
    return (
        with_votes.withColumn(
            "quality", model.probability([col("votes")[name] for name in rules])
        )
        .withColumn("base_failed", (n_words < _MIN_WORDS) | too_repetitive)
        .withColumn("kept", ~col("base_failed") & (col("quality") >= min_probability))
    )


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and counts over each row's full text. All counts are 0 for null text.

    `word_chars` counts code points in words, and `n_symbols` counts the characters `#*$%&|<>`.
    Blank lines are ignored, and `n_dup_lines` counts lines that duplicate an earlier one.
    `n_repeat_words` counts words covered by an 8-gram that occurs more than once in the text.
    """
    text = coalesce("text", lit(""))
    parsed = docs.select(
        "doc_id",
        split_words("text").alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias(
            "lines"
        ),
        regexp_replace(text, r"[a-z \p{Ll}\p{Lo}\p{M}\x09-\x0D]+", "").alias("marks"),
        regexp_count(text, lit(r" \p{Ll}{1,3}(?= )")).alias("n_short_words"),
    )

    def count_chars(char_class: str) -> Column:
        return length(regexp_replace("marks", f"[^{char_class}]+", ""))

    word_chars = length(concat_ws("", "words"))
    counts = {
        "n_words": size("words"),
        "word_chars": word_chars,
        "n_symbols": count_chars("#*$%&|<>"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
        "n_lines": size("lines"),
        "n_distinct_words": size(array_distinct("words")),
        "n_short_words": col("n_short_words"),
        "n_letters": word_chars - length("marks") + count_chars(r"\p{L}"),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_digits": count_chars(r"\p{N}"),
        "n_exclamations": count_chars("!"),
        "n_stops": count_chars(".?。"),
    }
    return parsed.select(
        "doc_id", *(n.cast("long").alias(name) for name, n in counts.items())
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Most texts take a fast path because all their n-gram hashes are distinct. For the rest, the
    n-grams themselves are sorted so that duplicates are adjacent.
    """
    starts = sequence(lit(1), size(words) - _REPEAT_WINDOW + 1)

    def ngram_at(start: Column) -> Column:
        return F.slice(words, start, _REPEAT_WINDOW)

    def find_repeated_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_phrase, next_phrase = (
                get(sorted_entries, i + step)["phrase"] for step in (-1, 1)
            )
            return (entry["phrase"] == prev_phrase) | (entry["phrase"] == next_phrase)

        return sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(sorted_starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return least(start - get(sorted_starts, i - 1), lit(_REPEAT_WINDOW))

        return aggregate(
            transform(sorted_starts, count_new_words), lit(0), lambda acc, x: acc + x
        )

    def entry_at(start: Column) -> Column:
        return struct(
            array_join(ngram_at(start), " ").alias("phrase"), start.alias("start")
        )

    distinct_hashes = array_distinct(
        transform(starts, lambda start: xxhash64(ngram_at(start)))
    )
    return (
        when(size(words) <= _REPEAT_WINDOW, 0)
        .when(size(distinct_hashes) == size(words) - _REPEAT_WINDOW + 1, 0)
        .otherwise(
            let(
                let(sort_array(transform(starts, entry_at)), find_repeated_starts),
                count_covered_words,
            )
        )
    )
