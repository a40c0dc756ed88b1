"""Word shingle sets, their bottom-k sketches, and pairwise comparison within a tile."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from duewatch.llm.arrays import (
    sizes_to_offsets,
    from_arrow_lists,
    parent_indices,
    concat_ranges,
    run_offsets,
    label_components,
    segment_sums,
    to_arrow_binary,
    to_arrow_lists,
)
from duewatch.llm.words import Words, hash_windows, mix64

_MATRIX_CELLS = 1 << 21


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch settings for near-duplicate detection.

    Args:
        percent: Minimum Jaccard similarity of two documents' shingle sets, as a percentage.
        shingle_words: Number of words per shingle. A shorter text forms a single shingle.
        sketch_size: Number of smallest hashes kept in each set's sketch.
        miss_chance: Maximum probability that the sketch filter rejects a true near-duplicate pair.
    """

    percent: int = 80
    shingle_words: int = 5
    sketch_size: int = 64
    miss_chance: float = 1e-7

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or min(self.shingle_words, self.sketch_size) < 1:
            raise ValueError(
                "percent is from 1 to 100, and shingles and sketches are not empty"
            )

    @property
    def estimate_percent(self) -> int:
        """Minimum estimated similarity for a pair to be verified, from the Chernoff bound."""
        if self.percent == 100:
            return 100
        for estimate in range(self.percent - 1, 0, -1):
            rates = [(estimate, self.percent), (100 - estimate, 100 - self.percent)]
            divergence = sum(
                observed / 100 * math.log(observed / expected)
                for observed, expected in rates
            )
            if math.exp(-self.sketch_size * divergence) <= self.miss_chance:
                return estimate
        raise ValueError(
            "the sketches are too small for this similarity and chance of a miss"
        )

    def shingles(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's sorted, distinct 63-bit shingle hashes, ignoring ASCII case."""
        words = Words.split(pc.ascii_lower(texts))
        width = self.shingle_words
        starts = words.bounds + (width - 1) * np.arange(len(words.bounds))
        padded = np.zeros(starts[-1], np.uint64)
        padded[concat_ranges(starts[:-1], words.counts)] = words.hashes
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        hashes = hash_windows(padded, width)[concat_ranges(starts[:-1], counts)]
        offsets = sizes_to_offsets(counts)
        for text_hashes in np.split(hashes, offsets[1:-1]):
            text_hashes.sort()
        distinct_indices = run_offsets(hashes, parent_indices(offsets))[:-1]
        return to_arrow_lists(
            hashes[distinct_indices], np.searchsorted(distinct_indices, offsets)
        )

    def sketches(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's `n_shingles`, 128-bit shingle set `fingerprint`, and `sketch`."""
        hashes, offsets = from_arrow_lists(self.shingles(texts))
        halves = np.column_stack(
            [
                segment_sums(hashes.view(np.uint64), offsets),
                segment_sums(mix64(hashes), offsets),
            ]
        )
        fingerprints = to_arrow_binary(
            halves.ravel(), 16 * np.arange(len(offsets))
        ).cast(pa.binary())
        return pa.StructArray.from_arrays(
            [
                np.diff(offsets),
                fingerprints,
                to_arrow_lists(*self._bottom(hashes, offsets)),
            ],
            ["n_shingles", "fingerprint", "sketch"],
        )

    def link(self, tile: pa.Table) -> pa.Table:
        """Match the tile's two sides and return edges that preserve the connected components.

        At most one edge is emitted per document, regardless of how many matches it has.
        """
        hashes, offsets = from_arrow_lists(tile["shingles"])
        left = np.flatnonzero(tile["is_left"])
        right = np.flatnonzero(tile["is_right"])
        is_candidate = self._likely(hashes, offsets, left, right) & (
            left[:, None] != right
        )
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        left = left[row_mask]
        right = right[column_mask]
        is_candidate = is_candidate[row_mask][:, column_mask]

        overlaps = _count_overlaps(hashes, offsets, left, right)
        sizes = np.diff(offsets)
        union_sizes = sizes[left, None] + sizes[right] - overlaps
        left_matches, right_matches = np.nonzero(
            is_candidate & (100 * overlaps >= self.percent * union_sizes)
        )

        doc_ids, nodes = np.unique(tile["doc_id"], return_inverse=True)
        roots = doc_ids[
            label_components(
                len(doc_ids), nodes[left[left_matches]], nodes[right[right_matches]]
            )
        ]
        return pa.table(
            {"node": doc_ids[roots != doc_ids], "neighbour": roots[roots != doc_ids]}
        )

    def _bottom(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.minimum(np.diff(offsets), self.sketch_size)
        return hashes[concat_ranges(offsets[:-1], sizes)], sizes_to_offsets(sizes)

    def _likely(
        self,
        hashes: np.ndarray,
        offsets: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the pairs whose estimated similarity reaches `estimate_percent`.

        Together, two sketches contain every value of the union up to the lower of their cutoffs.
        This is a uniform sample of the union with at least `sketch_size` values, and the fraction
        present in both sketches estimates the Jaccard similarity.
        """
        values, sketch_offsets = self._bottom(hashes, offsets)
        is_complete = np.diff(offsets) <= self.sketch_size
        cutoffs = np.where(
            is_complete, np.iinfo(np.int64).max, values[sketch_offsets[1:] - 1]
        )
        cutoff_ranks = np.empty((len(cutoffs), len(cutoffs)), np.int32)
        for row, sketch in enumerate(np.split(values, sketch_offsets[1:-1])):
            cutoff_ranks[row] = np.searchsorted(sketch, cutoffs, side="right")
        overlaps = _count_overlaps(values, sketch_offsets, left, right)
        sample_sizes = (
            cutoff_ranks[np.ix_(left, right)]
            + cutoff_ranks[np.ix_(right, left)].T
            - overlaps
        )
        return 100 * overlaps >= self.estimate_percent * sample_sizes


def _count_overlaps(
    values: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute left-by-right intersection sizes from posting lists; not valid for self-pairs."""
    set_ids = np.union1d(left, right)
    sizes = np.diff(offsets)[set_ids]
    values = values[concat_ranges(offsets[set_ids], sizes)]
    order = np.argsort(values)
    lengths = np.diff(run_offsets(values[order]))
    postings = np.repeat(set_ids, sizes)[order[np.repeat(lengths > 1, lengths)]]
    posting_offsets = sizes_to_offsets(lengths[lengths > 1])

    overlaps = np.zeros((len(left), len(right)), np.int64)
    chunk_size = 1 + _MATRIX_CELLS // len(offsets)
    for start in range(0, len(posting_offsets) - 1, chunk_size):
        chunk_offsets = posting_offsets[start : start + chunk_size + 1]
        incidence = np.zeros((len(offsets), len(chunk_offsets) - 1), np.float32)
        incidence[
            postings[chunk_offsets[0] : chunk_offsets[-1]],
            parent_indices(chunk_offsets),
        ] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlaps
