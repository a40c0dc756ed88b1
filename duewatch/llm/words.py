"""Vectorized word splitting and 64-bit hashing that avoid creating a Python object per word."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from duewatch.llm.arrays import (
    sizes_to_offsets,
    from_arrow_binary,
    concat_ranges,
    segment_sums,
    to_arrow_binary,
    to_arrow_lists,
)

# The constants of the SplitMix64 generator.
_HASH_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX_ROUNDS = ((30, np.uint64(0xBF58476D1CE4E5B9)), (27, np.uint64(0x94D049BB133111EB)))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = values.astype(np.uint64)
    for shift, multiplier in _MIX_ROUNDS:
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


def hash_bytes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash each byte range of `data`, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])

    long_ranges = np.flatnonzero(sizes > 8)
    tail_counts = (sizes[long_ranges] - 1) // 8
    range_indices = np.repeat(long_ranges, tail_counts)
    offsets = 8 * concat_ranges(1, tail_counts)
    tail_chunks = (
        uint64_view[starts[range_indices] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(sizes[range_indices] - offsets, 8)]
    )
    hashes[long_ranges] += segment_sums(
        mix64(tail_chunks + mix64(offsets)), sizes_to_offsets(tail_counts)
    )
    return hashes + sizes.astype(np.uint64) * _HASH_STEP


def hash_windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return a non-negative int64 hash of the window of `length` hashes starting at each position.

    Windows that extend past the end are zero-padded.
    """
    combined = hashes.copy()
    for step in range(1, length):
        combined *= _HASH_STEP
        combined[:-step] += hashes[step:]
    return (mix64(combined) >> 1).view(np.int64)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def is_lower_letter(data: np.ndarray) -> np.ndarray:
    """Return an approximate mask of the bytes that belong to letters in lowercase UTF-8.

    All non-ASCII characters count as letters, except the symbols and spaces in U+0080 to U+00BF
    and U+2000 to U+2FFF.
    """
    is_letter = (data > 127) | ((data >= ord("a")) & (data <= ord("z")))
    for lead_byte, size in ((0xC2, 2), (0xE2, 3)):
        is_letter.put(
            np.flatnonzero(data == lead_byte)[:, None] + np.arange(size),
            False,
            mode="clip",
        )
    return is_letter


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as offsets into a shared byte buffer.

    Word `i` is `data[starts[i]:ends[i]]`, and text `j` contains words `bounds[j]:bounds[j + 1]`.
    """

    data: np.ndarray
    byte_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array | pa.ChunkedArray) -> "Words":
        """Split texts on ASCII whitespace. Null text produces no words."""
        data, byte_bounds = from_arrow_binary(texts)
        return cls.where(data, byte_bounds, ~is_space(data))

    @classmethod
    def where(
        cls, data: np.ndarray, byte_bounds: np.ndarray, word_mask: np.ndarray
    ) -> "Words":
        """Build words from maximal runs of True in `word_mask`, splitting at text boundaries."""
        is_continuation = np.zeros(len(data) + 1, bool)
        is_continuation[1:-1] = word_mask[1:] & word_mask[:-1]
        is_continuation[byte_bounds] = False
        starts = np.flatnonzero(word_mask & ~is_continuation[:-1])
        ends = np.flatnonzero(word_mask & ~is_continuation[1:]) + 1
        return cls(
            data, byte_bounds, starts, ends, np.searchsorted(starts, byte_bounds)
        )

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word."""
        return hash_bytes(self.data, self.starts, self.ends - self.starts)

    @cached_property
    def column(self) -> pa.LargeBinaryArray:
        """The words as an Arrow binary array."""
        offsets = np.concatenate(
            [[0], np.column_stack([self.starts, self.ends]).ravel()]
        )
        return to_arrow_binary(self.data, offsets).take(
            np.arange(1, len(offsets) - 1, 2)
        )

    def phrases(
        self, start_indices: np.ndarray, counts: np.ndarray
    ) -> pa.LargeBinaryArray:
        """Join each range of consecutive words into a phrase, separated by single spaces."""
        word_lists = to_arrow_lists(
            self.column.take(concat_ranges(start_indices, counts)),
            sizes_to_offsets(counts),
        )
        return pc.binary_join(word_lists, pa.scalar(b" ", pa.large_binary()))
