"""A compressed FM-index over phrases of word IDs, with vectorised search over batches of phrases.

See Ferragina and Manzini (FOCS 2000) for backward search, Ohlebusch, Gog and Kuegel (SPIRE 2010)
for computing matching statistics with it, and Claude, Navarro and Ordonez (Information Systems
2015) for the level-wise layout of the wavelet tree.
"""

import numpy as np

from duewatch.llm.arrays import sizes_to_offsets, parent_indices, run_offsets


class _RankBitVector:
    """A bit vector with a cumulative popcount per 64-bit word for rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.concatenate([bits, np.zeros(64 - len(bits) % 64, bool)])
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._ones_before = sizes_to_offsets(np.bitwise_count(self._words)).astype(
            np.int32
        )
        self._zeros = len(bits) - int(self._ones_before[-1])

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions to the next level, where symbols with a 0 bit come first."""
        word_idx = positions >> 6
        mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(1)
        ones = self._ones_before[word_idx] + np.bitwise_count(
            self._words[word_idx] & mask
        )
        return np.where(bits, self._zeros + ones, positions - ones)


class WaveletTree:
    """A wavelet tree for rank queries, which count a symbol in any prefix of a sequence.

    Frequent symbols get short codes, so the bits stored per symbol across all levels exceed the
    sequence's entropy by less than one.
    """

    def __init__(self, sequence: np.ndarray, alphabet_size: int) -> None:
        counts = np.maximum(np.bincount(sequence, minlength=alphabet_size), 1)
        self._depths = np.ceil(np.log2((counts.sum() + 1) / counts)).astype(np.int8)
        self._paths = np.zeros(alphabet_size, np.int64)
        nodes = np.zeros(1, np.int64)
        for level in range(int(self._depths.max())):
            # Use the last nodes of each level as leaves so the other nodes keep their positions.
            leaves = np.flatnonzero(self._depths == level + 1)
            nodes = np.concatenate([nodes, nodes | 1 << level])
            nodes, self._paths[leaves] = np.split(nodes, [len(nodes) - len(leaves)])

        self._levels = []
        for level in range(int(self._depths.max())):
            bits = (self._paths[sequence] >> level & 1).astype(bool)
            self._levels.append(_RankBitVector(bits))
            sequence = sequence[np.argsort(bits, kind="stable")]
            sequence = sequence[: np.count_nonzero(self._depths[sequence] > level + 1)]
        self._leaf_starts = self._descend(
            np.arange(alphabet_size), np.zeros((1, alphabet_size), np.int64)
        )[0]

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of `symbols[i]` before each of `positions[:, i]`."""
        return self._descend(symbols, positions) - self._leaf_starts[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        order = np.argsort(self._depths[symbols], kind="stable")
        depths = self._depths[symbols[order]]
        paths = self._paths[symbols[order]]
        mapped = positions.take(order, axis=1)
        for depth, level in enumerate(self._levels):
            start = np.searchsorted(depths, np.int8(depth), side="right")
            mapped[:, start:] = level.descend(
                mapped[:, start:], paths[start:] & 1 << depth != 0
            )
        result = np.empty_like(mapped)
        result[:, order] = mapped
        return result


class FMIndex:
    """An index for finding the longest matches in phrases older than the query phrase.

    Neither the phrases nor their suffix array are stored.

    Args:
        symbols: Concatenated word IDs of all phrases, in the range `[0, alphabet_size)`.
        offsets: Phrase boundaries in `symbols`. There must be at least one phrase.
        ages: A non-negative number for each phrase; smaller means older.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        ages: np.ndarray,
        alphabet_size: int,
    ) -> None:
        text = np.insert(symbols.astype(np.int64) + 1, offsets[1:], 0)
        suffix_array = _build_suffix_array(text)
        self._size = len(text)
        self._preceding = WaveletTree(text[suffix_array - 1], alphabet_size + 1)
        self._first_rows = sizes_to_offsets(
            np.bincount(text, minlength=alphabet_size + 1)
        )
        self._shared = _build_lcp_array(text, suffix_array)
        self._enclosing = _build_lcp_intervals(self._shared)

        # Minimum age in each aligned block of 1, 2, 4, ... rows, for range minimum queries.
        min_ages = np.repeat(
            ages.astype(np.min_scalar_type(ages.max())), np.diff(offsets) + 1
        )
        self._least_ages = [min_ages := min_ages[suffix_array]]
        while len(min_ages) > 1:
            self._least_ages.append(
                min_ages := np.minimum(min_ages[:-1:2], min_ages[1::2])
            )

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, ages: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match in an older phrase, starting at each query word.

        Each phrase is searched backwards. The match extends one word to the left if the suffix
        array interval of the extended match includes an older phrase. Otherwise it drops just
        enough words on the right to widen the interval, and retries.
        """
        statistics = np.zeros(len(symbols), np.int32)
        positions, starts = offsets[1:] - 1, offsets[:-1]
        lengths = np.zeros(len(positions), np.int64)
        intervals = np.stack([lengths, lengths + self._size])
        while len(active := np.flatnonzero(positions >= starts)):
            positions = positions[active]
            starts = starts[active]
            ages = ages[active]
            lengths = lengths[active]
            intervals = intervals.take(active, axis=1)

            words = symbols[positions] + 1
            extended = self._first_rows[words] + self._preceding.rank(words, intervals)
            can_extend = self._has_older(extended, ages)
            to_shrink = np.flatnonzero(~can_extend & (lengths > 0))
            intervals = np.where(can_extend, extended, intervals)
            lengths = lengths + can_extend
            statistics[positions] = lengths

            low, high = intervals[:, to_shrink]
            lcp_idx = np.where(self._shared[low] >= self._shared[high], low, high)
            intervals[:, to_shrink], lengths[to_shrink] = (
                self._enclosing[:, lcp_idx],
                self._shared[lcp_idx],
            )
            positions -= 1
            positions[to_shrink] += 1
        return statistics

    def _has_older(self, intervals: np.ndarray, ages: np.ndarray) -> np.ndarray:
        """Return whether each interval contains an age below the corresponding query age."""
        found = np.zeros(len(ages), bool)
        active = np.flatnonzero(intervals[0] < intervals[1])
        low, high = intervals.take(active, axis=1)
        for min_ages in self._least_ages:
            found[active] = has_older = (
                np.minimum(min_ages[low], min_ages[high - 1]) < ages[active]
            )
            low, high = (low + 1) >> 1, high >> 1
            unresolved = np.flatnonzero(~has_older & (low < high))
            if not len(unresolved):
                break
            active = active[unresolved]
            low = low[unresolved]
            high = high[unresolved]
        return found


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Zeros terminate phrases and sort by position."""
    terminator_ranks = np.cumsum(text == 0)
    keys = np.where(text == 0, terminator_ranks, text + terminator_ranks[-1])
    prefix_length = 1
    while True:
        next_keys = np.zeros_like(keys)
        next_keys[:-prefix_length] = keys[prefix_length:]
        keys = keys * (keys.max() + 1) + next_keys
        order = np.argsort(keys)
        group_offsets = run_offsets(keys[order])
        if len(group_offsets) > len(text):
            return order
        keys[order], prefix_length = parent_indices(group_offsets), 2 * prefix_length


def _build_lcp_array(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) lengths of adjacent suffixes, with 0 at both ends."""
    lcp = np.zeros(len(text) + 1, np.int32)
    rows = np.arange(1, len(text))
    previous = suffix_array[:-1]
    current = suffix_array[1:]
    while len(rows):
        matching = np.flatnonzero(
            (text[current] == text[previous]) & (text[current] != 0)
        )
        rows = rows[matching]
        previous = previous[matching] + 1
        current = current[matching] + 1
        lcp[rows] += 1
    return lcp.astype(np.min_scalar_type(lcp.max()))


def _build_lcp_intervals(lcp: np.ndarray) -> np.ndarray:
    """Return, for each pair of adjacent rows, the interval of all rows with their common prefix."""
    intervals = np.zeros((2, len(lcp)), np.min_scalar_type(len(lcp)))
    intervals[1] = len(lcp) - 1
    for length in np.unique(lcp[lcp > 0]):
        lcp_idx = np.flatnonzero(lcp == length)
        shorter_idx = np.flatnonzero(lcp < length)
        next_shorter = np.searchsorted(shorter_idx, lcp_idx)
        intervals[:, lcp_idx] = shorter_idx[next_shorter - 1], shorter_idx[next_shorter]
    return intervals
