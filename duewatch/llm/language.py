"""Identify the language of a page from its text, markup and URL using Bayes' rule.

    P(language | page)  ~  P(text | language)  P(declared | language)  P(language | host)

The text likelihood comes from byte trigrams. The other two factors are estimated from corpus-wide
counts, using each page's text-only prediction as a soft label. Language distributions are smoothed
hierarchically: host towards domain, domain towards suffix, and suffix towards the corpus. As a
result, the likelihood dominates for long texts, short texts rely more on the host prior, and a
declared language is weighted by its observed reliability. Counts are leave-one-out: a page is
always excluded from the counts used to classify it.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_min,
    array_position,
    broadcast,
    coalesce,
    col,
    create_map,
    element_at,
    exp,
    greatest,
    lit,
    log,
    nullif,
    regexp_extract,
    regexp_replace,
    transform,
    trim,
    try_element_at,
    when,
    zip_with,
)

from duewatch.llm.arrays import from_arrow_binary, segment_sums, to_arrow_lists
from duewatch.llm.columns import let, row_key, wrap_rows
from duewatch.llm.sampling import sample_by_label
from duewatch.llm.tasks import sliced_udf
from duewatch.llm.words import is_lower_letter
from duewatch.operators.joins import lookup
from duewatch.storage.scratch import materialize, materialize_result

UNDETERMINED = "und"

# Main language of some country-code TLDs. This is only a prior; observed counts soon outweigh it.
SUFFIX_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "de": "de",
    "es": "es",
    "fr": "fr",
    "it": "it",
    "mx": "es",
    "nl": "nl",
    "pt": "pt",
    "uk": "en",
    "us": "en",
}

_BUCKET_BITS = 16
# Fraction of a text's trigrams modelled as uniform noise, to allow for names and quotations.
_UNKNOWN_LANGUAGE_PRIOR = 0.01
# Assumed reliability of a declared language or suffix before any counts are observed.
_INITIAL_RELIABILITY = 0.8

_MARKUP_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1\s*>|\z)|<[^<>]*>|&#?\w+;"
)
_LANGUAGE_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b[^<>]*content-language[^<>]*content\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)
_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
_DOMAIN_PATTERN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"
_SUFFIX_PATTERN = r"\.([a-z][^.]*)$"


@dataclass(frozen=True)
class TextModel:
    """Log-probabilities of hashed trigrams per language. The first language, "und", is uniform."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_languages: int = 100,
        docs_per_language: int = 500,
        bytes_per_language: int = 1 << 20,
    ) -> "TextModel":
        """Fit on the `lang` and `text` columns of a random sample within the given limits."""
        labels = docs.select("doc_id", nullif("lang", lit(UNDETERMINED)).alias("label"))
        sample = sample_by_label(
            docs, labels, max_languages, docs_per_language, bytes_per_language
        )
        languages = pc.unique(sample["label"]).to_pylist()
        probs = [np.full(1 << _BUCKET_BITS, 0.5**_BUCKET_BITS)]
        for language in languages:
            trigrams, _ = _hash_trigrams(
                sample.filter(pc.field("label") == language)["text"]
            )
            freqs = np.bincount(trigrams, minlength=1 << _BUCKET_BITS) / max(
                len(trigrams), 1
            )
            probs.append(
                (1 - _UNKNOWN_LANGUAGE_PRIOR) * freqs
                + _UNKNOWN_LANGUAGE_PRIOR * probs[0]
            )
        return cls((UNDETERMINED, *languages), np.log(probs))

    def log_likelihoods(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's log-likelihood per language, or all zeros if it has no letters."""
        trigrams, offsets = _hash_trigrams(texts)
        totals = [
            segment_sums(table.take(trigrams), offsets)
            for table in self.log_probabilities
        ]
        # Each byte appears in three trigrams but should only count once.
        scores = np.column_stack(totals).ravel() / 3
        return to_arrow_lists(scores, len(self.languages) * np.arange(len(offsets)))


def extract_page_signals(pages: DataFrame, key: Column) -> DataFrame:
    """Extract the input columns for `identify_languages` from `url` and `html`."""
    declared = coalesce(
        *(
            _extract_or_null(col("html"), pattern)
            for pattern in _LANGUAGE_DECLARATION_PATTERNS
        )
    )
    return pages.select(
        key.alias("key"),
        regexp_replace("html", _MARKUP_PATTERN, " ").alias("text"),
        F.lower(declared).alias("declared"),
        _extract_or_null(F.lower(trim("url")), _HOST_PATTERN).alias("host"),
    )


def extract_document_signals(docs: DataFrame, key: Column) -> DataFrame:
    """Extract signals from plain documents, with no declared language and `source` as the host."""
    declared = lit(None).cast("string").alias("declared")
    return docs.select(key.alias("key"), "text", declared, col("source").alias("host"))


def identify_languages(
    signals: DataFrame,
    model: TextModel,
    smoothing: float = 10.0,
    suffix_languages: Mapping[str, str] = SUFFIX_LANGUAGES,
) -> DataFrame:
    """Predict the language of each row.

    The output columns are `key`, `language`, `probability`, `text_language`, `declared` and `host`.

    Text that matches no known language is labelled "und". Text without letters, including null and
    empty text, is labelled "und" with probability 0. A null declared language or host contributes
    no evidence. Ties are broken by the model's language order. Texts are not truncated, rows are
    not deduplicated, and the key can be any value. Other columns are ignored, and empty input
    produces empty output.

    Args:
        signals: Rows with `key`, `text`, the `declared` language and `host`.
        smoothing: Number of pages at which a group's own counts weigh as much as its parent prior.
    """
    spark = signals.sparkSession
    languages = lit(list(model.languages))
    model_bc = spark.sparkContext.broadcast(model)
    score_udf = sliced_udf(
        spark, lambda texts: model_bc.value.log_likelihoods(texts), "array<double>"
    )
    has_letters = array_min("scores") < 0
    is_known = col("declared").isin(*model.languages)
    scored = signals.select(
        "key", "declared", "host", score_udf("text").alias("scores")
    ).withColumns(
        {
            "claim": when(is_known, col("declared")).when(~is_known, UNDETERMINED),
            "own": when(has_letters, _softmax(col("scores"))).otherwise(col("scores")),
        }
    )
    pages = materialize(scored, "language-scores")

    def sum_counts(df: DataFrame, keys: list[str], output_col: str) -> DataFrame:
        totals = (F.sum(col("own")[i]) for i in range(len(model.languages)))
        return df.groupBy(*keys).agg(array(*totals).alias(output_col))

    groups = materialize(
        sum_counts(pages, ["host", "claim"], "own"), "language-counts"
    ).withColumns(
        {
            "domain": _extract_or_null(col("host"), _DOMAIN_PATTERN),
            "suffix": _extract_or_null(col("host"), _SUFFIX_PATTERN),
        }
    )
    host_counts = sum_counts(
        groups.dropna(subset="host"), ["host", "domain", "suffix"], "of_host"
    )
    for level in ("domain", "suffix"):
        host_counts = lookup(
            host_counts,
            sum_counts(groups.dropna(subset=level), [level], f"of_{level}"),
            [level],
        )
    # Small enough to broadcast: at most one row per model language.
    declared_counts = broadcast(
        sum_counts(groups.dropna(subset="claim"), ["claim"], "of_claim")
    )
    corpus_counts = [
        1 + (count or 0.0) for count in sum_counts(groups, [], "all").first()["all"]
    ]
    corpus_prior = lit([count / sum(corpus_counts) for count in corpus_counts])

    def initial_prior(language: Column) -> Column:
        def blend(candidate: Column, base_rate: Column) -> Column:
            return (1 - _INITIAL_RELIABILITY) * base_rate + _INITIAL_RELIABILITY * (
                candidate == language
            ).cast("double")

        is_supported = array_contains(languages, language)
        return when(is_supported, zip_with(languages, corpus_prior, blend)).otherwise(
            corpus_prior
        )

    def smooth(parent_prior: Column, counts_col: str) -> Column:
        leave_one_out = zip_with(
            counts_col, "own", lambda count, own: greatest(count - own, lit(0.0))
        )
        observed = coalesce(leave_one_out, lit([0.0] * len(model.languages)))
        return _normalise(
            zip_with(observed, parent_prior, lambda n, prob: n + smoothing * prob)
        )

    suffix_map = create_map(
        *(lit(code) for pair in suffix_languages.items() for code in pair)
    )
    prior = initial_prior(
        try_element_at(suffix_map.cast("map<string,string>"), col("suffix"))
    )
    for counts_col in ("of_suffix", "of_domain", "of_host"):
        prior = smooth(prior, counts_col)
    # P(declared | language) is proportional to P(language | declared) / P(language).
    declared_likelihood = zip_with(
        smooth(initial_prior(col("claim")), "of_claim"),
        corpus_prior,
        lambda a, b: a / b,
    )
    context_scores = zip_with(prior, declared_likelihood, lambda a, b: log(a * b))
    posterior = _softmax(zip_with("scores", context_scores, lambda a, b: a + b))

    def argmax_language(scores_col: str) -> Column:
        position = array_position(scores_col, array_max(scores_col)).cast("int")
        return when(has_letters, element_at(languages, position)).otherwise(
            UNDETERMINED
        )

    return (
        lookup(pages.join(declared_counts, "claim", "left"), host_counts, ["host"])
        .withColumn("posterior", posterior)
        .select(
            "key",
            argmax_language("posterior").alias("language"),
            when(has_letters, array_max("posterior"))
            .otherwise(0.0)
            .alias("probability"),
            argmax_language("scores").alias("text_language"),
            "declared",
            "host",
        )
    )


def filter_by_language(
    docs: DataFrame,
    model: TextModel,
    wanted: Collection[str] | None = None,
    min_probability: float = 0.9,
) -> DataFrame:
    """Keep documents in a `wanted` language with at least `min_probability`, with all columns.

    By default all known languages are accepted, so only texts that are in an unknown language,
    have no letters or are ambiguous are dropped. Edge cases are handled as in `identify_languages`,
    and duplicate rows are kept or dropped together.
    """

    def find_rejected_keys() -> DataFrame:
        predictions = identify_languages(
            extract_document_signals(docs, row_key("source")), model
        )
        is_wanted = col("language").isin(
            *(model.languages[1:] if wanted is None else wanted)
        )
        return predictions.where(
            ~is_wanted | (col("probability") < min_probability)
        ).select("key")

    rejected_keys = materialize_result(
        docs.sparkSession, lambda: find_rejected_keys().distinct(), "rejected"
    )
    return (
        wrap_rows(docs, key=row_key("source"))
        .join(rejected_keys, "key", "left_anti")
        .select("row.*")
    )


def _hash_trigrams(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each letter byte, and per-text offsets."""
    lower = pc.utf8_lower(texts.cast(pa.string()))
    data, offsets = from_arrow_binary(pc.binary_join_element_wise("", lower, "", " "))
    letters = (data * is_lower_letter(data)).astype(np.uint32)
    centres = np.flatnonzero(letters[1:-1] != 0)
    trigrams = (letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]).take(centres)
    buckets = (trigrams * np.uint32(0x9E3779B1)) >> (32 - _BUCKET_BITS)
    return buckets.astype(np.intp), np.searchsorted(centres, offsets)


def _extract_or_null(text: Column, pattern: str) -> Column:
    return nullif(regexp_extract(text, pattern, 1), lit(""))


def _normalise(values: Column) -> Column:
    def divide_by_sum(numbers: Column) -> Column:
        total = aggregate(numbers, lit(0.0), lambda acc, x: acc + x)
        return let(total, lambda divisor: transform(numbers, lambda x: x / divisor))

    return let(values, divide_by_sum)


def _softmax(values: Column) -> Column:
    def shifted_exp(logits: Column) -> Column:
        return let(
            array_max(logits),
            lambda max_logit: transform(logits, lambda x: exp(x - max_logit)),
        )

    return _normalise(let(values, shifted_exp))
