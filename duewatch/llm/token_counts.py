"""Count unigram tokenizer tokens without materializing them.

A unigram tokenizer selects the segmentation that maximizes the sum of piece scores. Aho-Corasick
finds the pieces ending at each position, and the Viterbi recursion tracks the token count alongside
the best score, so no back-pointers or token ids are needed.

Behavior matches the `tokenizers` library's Unigram model with the Metaspace pre-tokenizer: scores
are summed in double precision within a word, ties go to the longest final piece, out-of-vocabulary
characters score ten below the minimum piece score, and consecutive unknown tokens are fused.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from sentencepiece import SentencePieceProcessor

from duewatch.llm.arrays import from_arrow_binary, segment_sums
from duewatch.llm.spans import SpanCache
from duewatch.llm.tasks import sliced_udf

_WORD_BOUNDARY_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class UnigramVocabulary:
    """A unigram vocabulary that maps pieces to scores.

    Args:
        unknown: The piece that represents out-of-vocabulary text.
        byte_fallback: Whether to count out-of-vocabulary text as one token per byte instead.
    """

    scores: dict[str, float]
    unknown: str = "<unk>"
    byte_fallback: bool = False

    @classmethod
    def from_sentencepiece(cls, model_path: str) -> "UnigramVocabulary":
        """Load pieces and scores from a SentencePiece model file of any model type."""
        model = SentencePieceProcessor(model_file=model_path)
        piece_ids = range(model.get_piece_size())
        return cls(
            {
                model.id_to_piece(piece_id): model.get_score(piece_id)
                for piece_id in piece_ids
            },
            model.id_to_piece(model.unk_id()),
            any(map(model.is_byte, piece_ids)),
        )

    def count(self, texts: pa.Array) -> pa.Int64Array:
        """Return the token count of each text."""
        data, text_offsets = from_arrow_binary(texts)
        counts, span_offsets = self._memo.results(data, text_offsets, data == ord(" "))
        return pa.array(segment_sums(counts.to_numpy(), span_offsets))

    @cached_property
    def _memo(self) -> SpanCache:
        return SpanCache(lambda spans: map(self._count_span, spans), pa.int64())

    @cached_property
    def _pieces(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, score in self.scores.items():
            automaton.add_word(piece, (len(piece), score, piece == self.unknown))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _letters(self) -> frozenset[str]:
        return frozenset(piece for piece in self.scores if len(piece) == 1)

    @cached_property
    def _unknown_letter(self) -> tuple[int, float, bool]:
        return 1, min(self.scores.values()) - _UNKNOWN_PENALTY, True

    def _count_span(self, span: str) -> int:
        words = (
            span.replace(" ", _WORD_BOUNDARY_MARKER)
            .removeprefix(_WORD_BOUNDARY_MARKER)
            .split(_WORD_BOUNDARY_MARKER)
        )
        return sum(self._count_word(_WORD_BOUNDARY_MARKER + word) for word in words)

    def _count_word(self, word: str) -> int:
        # Matches are ordered by end position, longest first. The extra last element of each
        # Viterbi array (index -1) represents the empty prefix.
        matches = self._pieces.iter(word)
        if not self._letters.issuperset(word):
            unknown_positions = (
                end for end, char in enumerate(word) if char not in self._letters
            )
            matches = [
                *matches,
                *((end, self._unknown_letter) for end in unknown_positions),
            ]
            matches.sort(key=lambda match: match[0])
        best_scores = [-math.inf] * len(word) + [0.0]
        counts = [0] * (len(word) + 1)
        # For prefixes ending in unknown text: the base count to use when fusing more unknown text.
        fused_counts = [None] * (len(word) + 1)
        for end, (length, score, is_unknown) in matches:
            prev_end = end - length
            if (total := best_scores[prev_end] + score) > best_scores[end]:
                best_scores[end], counts[end], fused_counts[end] = (
                    total,
                    counts[prev_end] + 1,
                    None,
                )
                if is_unknown:
                    counts[end], fused_counts[end] = self._add_unknown(
                        word[prev_end + 1 : end + 1],
                        counts[prev_end],
                        fused_counts[prev_end],
                    )
        return counts[-2]

    def _add_unknown(
        self, text: str, count: int, fused_count: int | None
    ) -> tuple[int, int]:
        """Return the count after appending unknown text, and the base count for further fusing."""
        num_bytes = len(text.encode()) if self.byte_fallback else 0
        if fused_count is not None:
            return fused_count + num_bytes, fused_count + num_bytes
        fallback_count = count + max(num_bytes, 1)
        return count + 1 if text == self.unknown else fallback_count, fallback_count


def token_count(
    spark: SparkSession, vocabulary: UnigramVocabulary, text: Column | str
) -> Column:
    """Return the token count of the full text as a long, or 0 for null or empty text.

    Rows are counted independently, without a shuffle, so duplicate rows, extra columns and empty
    tables need no special handling.
    """
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)
    return sliced_udf(spark, lambda texts: broadcast_vocab.value.count(texts), "long")(
        text
    )
