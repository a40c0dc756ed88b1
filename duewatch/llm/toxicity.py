"""Detect toxic sentences with a model trained only on document-level labels.

A logistic model over words and their stems assigns each sentence a probability. A document is toxic
if any sentence is, so its probability is their noisy-or, `1 - prod(1 - p)`. When fitted to document
labels, a single sentence can explain a toxic document, while every sentence in a clean document
must be non-toxic. A single insult is therefore not diluted in a very long text.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from duewatch.llm.arrays import (
    sizes_to_offsets,
    from_arrow_binary,
    parent_indices,
    run_offsets,
    segment_sums,
    to_arrow_binary,
    to_arrow_lists,
)
from duewatch.llm.sampling import sample_by_label
from duewatch.llm.tasks import sliced_udf
from duewatch.llm.words import Words, hash_bytes, is_lower_letter, is_space

_RESULT_SCHEMA = (
    "score double, offences array<struct<start:long,sentence:string,score:double>>"
)
_STEM_BYTES = (4, 5, 6, 7, 8)
# The log-odds of a sentence with no active features.
_BASELINE_LOGIT = -12.0

# A toxic document often has several insults, and the most frequent would explain away the others.
# To counter this, each step drops this fraction of its sentences, and an L2 penalty spreads weight
# across a word's stems.
_DROPOUT = 0.2
_L2_PENALTY = 8.0


class _Sentences(NamedTuple):
    """The sentences of each text, the distinct words of each sentence, and hashed word features."""

    texts: pa.Array
    per_text: np.ndarray
    words: np.ndarray
    per_sentence: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "_Sentences":
        """Split texts into sentences and extract word features.

        A sentence ends at a newline, or at the whitespace following `.`, `!` or `?`.
        """
        data, text_offsets = from_arrow_binary(texts)
        is_terminator = (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
        is_boundary = np.append(True, data == ord("\n"))
        is_boundary[2:] |= is_terminator[:-1] & is_space(data[1:])
        is_boundary[
            text_offsets[(text_offsets > 0) & (text_offsets < len(data))] + 1
        ] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        sentences = to_arrow_binary(data, boundaries).view(pa.large_string())

        lowercase, offsets = from_arrow_binary(pc.utf8_lower(sentences))
        is_digit = (lowercase >= ord("0")) & (lowercase <= ord("9"))
        words = Words.where(lowercase, offsets, is_lower_letter(lowercase) | is_digit)
        encoded = words.column.dictionary_encode()
        vocab_bytes, offsets = from_arrow_binary(encoded.dictionary)
        lengths = [
            np.diff(offsets),
            *(np.minimum(np.diff(offsets), size) for size in _STEM_BYTES),
        ]
        features = [
            hash_bytes(vocab_bytes, offsets[:-1], sizes) + np.uint64(feature_type)
            for feature_type, sizes in enumerate(lengths)
        ]
        sentence_word_keys = np.sort(
            parent_indices(words.bounds) << 32 | encoded.indices.to_numpy()
        )
        sentence_word_keys = sentence_word_keys[run_offsets(sentence_word_keys)[:-1]]
        sentence_offsets = np.searchsorted(boundaries, text_offsets)
        word_offsets = np.searchsorted(
            sentence_word_keys, np.arange(len(boundaries)) << 32
        )
        return cls(
            sentences,
            sentence_offsets,
            sentence_word_keys & 0xFFFFFFFF,
            word_offsets,
            np.stack(features),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence-level logistic model over hashed `features`, stored in ascending order.

    A sentence's log-odds are `bias` plus the weights of its words' features.
    """

    features: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        docs_per_label: int = 2000,
        bytes_per_label: int = 4 << 20,
        max_features: int = 1024,
        penalty: float = 12.0,
    ) -> "ToxicityModel":
        """Fit on a stratified random sample, capped by document count and bytes per label.

        With no toxic examples, the model scores all text as non-toxic.

        Args:
            labels: `doc_id` and `toxic`, which is 0, 1 or null for unknown.
            max_features: Maximum number of words and stems, ranked by association with the label.
            penalty: L1 regularization strength, scaled by each feature's uncertainty.
        """
        labels_df = labels.select("doc_id", col("toxic").cast("boolean").alias("label"))
        sample = sample_by_label(docs, labels_df, 2, docs_per_label, bytes_per_label)
        is_toxic = sample["label"].to_numpy()
        if not is_toxic.any():
            return cls(np.zeros(0, np.uint64), np.zeros(0), 3 * _BASELINE_LOGIT)
        sentences = _Sentences.of(sample["text"])
        features, penalty_factors = _select_features(sentences, is_toxic, max_features)
        weights = _fit_noisy_or(
            sentences, is_toxic, features, penalty * penalty_factors
        )
        return cls(features[weights > 0], weights[weights > 0], _BASELINE_LOGIT)

    def assess(self, texts: pa.Array) -> pa.StructArray:
        """Return the toxicity score and toxic sentences of each text."""
        sentences = _Sentences.of(texts)
        word_weights = np.append(self.weights, 0)[
            _feature_indices(sentences.features, self.features)
        ].sum(0)
        evidence = segment_sums(word_weights[sentences.words], sentences.per_sentence)
        hazards = _hazards(evidence, self.bias)
        scores = -np.expm1(
            -segment_sums(hazards, sentences.per_text) - np.logaddexp(0, self.bias)
        )

        toxic_indices = np.flatnonzero(hazards >= np.log(2))
        offence_offsets = np.searchsorted(toxic_indices, sentences.per_text)
        char_offsets = sizes_to_offsets(pc.utf8_length(sentences.texts).to_numpy())
        offences = pa.StructArray.from_arrays(
            [
                char_offsets[toxic_indices]
                - char_offsets[sentences.per_text[parent_indices(offence_offsets)]],
                pc.ascii_rtrim_whitespace(sentences.texts.take(toxic_indices)).cast(
                    pa.string()
                ),
                -np.expm1(-hazards[toxic_indices]),
            ],
            ["start", "sentence", "score"],
        )
        columns = [scores, to_arrow_lists(offences, offence_offsets)]
        return pa.StructArray.from_arrays(columns, ["score", "offences"])


def score_toxicity(
    spark: SparkSession, model: ToxicityModel, text: Column | str
) -> Column:
    """Return a struct column with the full text's `score`, from 0 to 1, and its `offences`.

    `offences` lists sentences with a probability of at least 0.5, each with its zero-based
    character offset `start`, the `sentence` and its `score`. Null or empty text has no offences and
    gets the minimum score. Rows are scored independently, so duplicate rows, extra columns and
    empty tables need no special handling.
    """
    return sliced_udf(spark, model.assess, _RESULT_SCHEMA)(text)


def _hazards(evidence: np.ndarray, bias: float) -> np.ndarray:
    """Compute `-log(1 - p)` per sentence, which turns the noisy-or into a sum.

    The baseline hazard of a sentence with no evidence is subtracted here and counted once per
    document as the noisy-or leak term. Otherwise any sufficiently long text would score as toxic.
    """
    return np.logaddexp(0, evidence + bias) - np.logaddexp(0, bias)


def _feature_indices(hashes: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return the index of each hash in the sorted `features`, or `len(features)` if not found."""
    indices = np.searchsorted(features, hashes)
    return np.where(
        np.append(features, np.uint64(0))[indices] == hashes, indices, len(features)
    )


def _select_features(
    sentences: _Sentences, is_toxic: np.ndarray, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features most significantly associated with toxicity, and their penalty factors.

    Features are ranked by their log-likelihood ratio (LLR) against independence from the label.
    The penalty factor is high if the LLR is low or the feature is also common in clean documents.
    """
    doc_indices = parent_indices(sentences.per_sentence[sentences.per_text])
    toxic_rate = is_toxic.sum() / (len(is_toxic) + 1)
    candidates = []
    for word_hashes in sentences.features:
        features, feature_ids = np.unique(word_hashes, return_inverse=True)
        pairs = np.sort(feature_ids[sentences.words] * len(is_toxic) + doc_indices)
        feature_ids, pair_doc_indices = np.divmod(
            pairs[run_offsets(pairs)[:-1]], len(is_toxic)
        )
        doc_freq, toxic_freq = np.bincount(feature_ids), np.bincount(
            feature_ids, is_toxic[pair_doc_indices]
        )
        outcomes = [
            (toxic_freq, toxic_rate * doc_freq),
            (doc_freq - toxic_freq, (1 - toxic_rate) * doc_freq),
        ]
        llr = sum(
            observed * np.log(np.maximum(observed, 1) / expected)
            for observed, expected in outcomes
        )
        is_candidate = (
            (toxic_freq >= 2) & (toxic_freq > toxic_rate * doc_freq) & (llr > 1)
        )
        candidates.append(
            [column[is_candidate] for column in (features, llr, doc_freq - toxic_freq)]
        )
    features, llr_scores, clean_freq = map(np.concatenate, zip(*candidates))
    top_indices = np.argsort(-llr_scores, kind="stable")[:max_features]
    top_indices = top_indices[np.argsort(features[top_indices])]
    return features[top_indices], 1 / llr_scores[top_indices] + 10 * clean_freq[
        top_indices
    ] / (1 + (~is_toxic).sum())


def _fit_noisy_or(
    sentences: _Sentences,
    is_toxic: np.ndarray,
    features: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Fit non-negative weights that minimize the regularized log-loss, using projected Adam.

    Weights are parameterized relative to the magnitude of the bias. The bias is annealed toward its
    final value, because starting there would make the gradients vanish. A leak term is fitted
    jointly to absorb toxic labels that no sentence explains.
    """
    sentence_ids, feature_ids = [], []
    for word_feature_ids in _feature_indices(sentences.features, features):
        word_positions = np.flatnonzero(
            word_feature_ids[sentences.words] < len(features)
        )
        sentence_ids.append(
            np.searchsorted(sentences.per_sentence, word_positions, side="right") - 1
        )
        feature_ids.append(word_feature_ids[sentences.words[word_positions]])
    active_sentences, sentence_ids = np.unique(
        np.concatenate(sentence_ids), return_inverse=True
    )
    feature_ids = np.concatenate(feature_ids)
    doc_indices = (
        np.searchsorted(sentences.per_text, active_sentences, side="right") - 1
    )
    rng = np.random.default_rng(0)

    def compute_gradient(
        scaled_weights: np.ndarray, log_leak: float, bias: float
    ) -> np.ndarray:
        evidence = -bias * np.bincount(
            sentence_ids, scaled_weights[feature_ids], len(active_sentences)
        )
        keep_mask = ~is_toxic[doc_indices] | (
            rng.random(len(active_sentences)) >= _DROPOUT
        )
        hazard = np.bincount(
            doc_indices, keep_mask * _hazards(evidence, bias), len(is_toxic)
        )
        hazard_grad = np.where(
            is_toxic, -1 / np.expm1(np.minimum(hazard + np.exp(log_leak), 50)), 1.0
        )
        sentence_grad = (
            -bias
            * keep_mask
            * hazard_grad[doc_indices]
            / (1 + np.exp(-evidence - bias))
        )
        weight_grad = np.bincount(
            feature_ids, sentence_grad[sentence_ids], len(features)
        )
        return np.append(
            weight_grad + penalties + _L2_PENALTY * scaled_weights,
            hazard_grad.sum() * np.exp(log_leak),
        )

    params = np.append(np.zeros(len(features)), _BASELINE_LOGIT / 3)
    lower_bounds = np.append(np.zeros(len(features)), _BASELINE_LOGIT)
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step, progress in enumerate(np.linspace(0, 1, 300, endpoint=False), start=1):
        grad = compute_gradient(
            params[:-1], params[-1], _BASELINE_LOGIT * min(1 / 3 + progress, 1)
        )
        first_moment = 0.8 * first_moment + 0.2 * grad
        second_moment = 0.9 * second_moment + 0.1 * grad**2
        update = (
            first_moment
            / (1 - 0.8**step)
            / (np.sqrt(second_moment / (1 - 0.9**step)) + 0.4)
        )
        params = np.maximum(params - 0.06 * (1 - progress) * update, lower_bounds)
    return -_BASELINE_LOGIT * params[:-1]
