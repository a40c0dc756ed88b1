"""Static range ANS (Duda, 2013) with interleaved lanes (Giesen, 2014).

Token ids are encoded in blocks that share only a frequency table. Within a block, token `i` goes
to lane `i % LANES`; the lanes have their own 64-bit states and write to one stream of 32-bit words.
A block's checkpoint stores those states, so each block can be decoded independently. Each step is
vectorized with NumPy across all lanes of all input blocks.
"""

import zlib
from dataclasses import dataclass

import numpy as np

from duewatch.llm.arrays import sizes_to_offsets

LANES = 64
BLOCK_TOKENS = 1 << 16

CHECKPOINT = np.dtype(
    [("tokens", "<u4"), ("words", "<u4"), ("crc32", "<u4"), ("states", "<u8", LANES)]
)

_STATE_LOWER_BOUND = 1 << 31


class CorruptDataError(ValueError):
    """Raised when stored token ids are truncated or fail checksum validation."""


@dataclass(frozen=True)
class FrequencyTable:
    """Distinct token ids in ascending order, with frequencies that sum to a power of two."""

    ids: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def of(cls, tokens: np.ndarray) -> "FrequencyTable":
        """Build a frequency table from a non-empty array of tokens."""
        counts = np.bincount(tokens)
        ids = np.flatnonzero(counts)
        total = 1 << max(16, len(ids).bit_length() + 4)
        frequencies = 1 + counts[ids] * (total - len(ids)) // len(tokens)
        frequencies[frequencies.argmax()] += total - frequencies.sum()
        return cls(ids.astype("<u4"), frequencies.astype("<u4"))

    @property
    def bits(self) -> int:
        return int(self.frequencies.sum()).bit_length() - 1


def encode(tokens: np.ndarray, table: FrequencyTable) -> tuple[np.ndarray, np.ndarray]:
    """Encode tokens, returning the block checkpoints and the blocks' concatenated words."""
    n_blocks = -(-len(tokens) // BLOCK_TOKENS)
    n_steps = -(-min(len(tokens), BLOCK_TOKENS) // LANES)
    # Pad the last block with an id of probability one, which leaves the state unchanged.
    pad_id, bits = int(table.ids[-1]) + 1, table.bits
    freqs = np.full(pad_id + 1, 1 << bits, np.uint64)
    cum_freqs = np.zeros(pad_id + 1, np.uint64)
    freqs[table.ids], cum_freqs[table.ids] = (
        table.frequencies,
        sizes_to_offsets(table.frequencies)[:-1],
    )
    grid = np.full((n_blocks, n_steps, LANES), pad_id, "<u4")
    grid.reshape(-1)[: len(tokens)] = tokens

    checkpoints = np.zeros(n_blocks, CHECKPOINT)
    checkpoints["tokens"] = np.minimum(
        len(tokens) - BLOCK_TOKENS * np.arange(n_blocks), BLOCK_TOKENS
    )
    checkpoints["crc32"] = _compute_checksums(grid, checkpoints)

    states = np.full((n_blocks, LANES), _STATE_LOWER_BOUND, np.uint64)
    emitted = np.zeros(grid.shape, bool)
    for step in reversed(range(n_steps)):
        ids = grid[:, step].astype(np.intp)
        freq = freqs[ids]
        emitted[:, step] = needs_renorm = states >> (63 - bits) >= freq
        grid[:, step] = states
        quotients, remainders = np.divmod(states >> (needs_renorm * np.uint8(32)), freq)
        states = (quotients << bits) + remainders + cum_freqs[ids]
    checkpoints["states"], checkpoints["words"] = states, np.count_nonzero(
        emitted, axis=(1, 2)
    )
    return checkpoints, np.compress(emitted.ravel(), grid.ravel())


def decode(
    checkpoints: np.ndarray, words: np.ndarray, table: FrequencyTable
) -> np.ndarray:
    """Decode one or more consecutive blocks to ids; raise `CorruptDataError` if any is corrupt."""
    if len(words) != checkpoints["words"].sum():
        raise CorruptDataError("a block of token ids is cut short")
    bits = table.bits
    freqs = table.frequencies.astype(np.int64)
    cum_freqs = sizes_to_offsets(freqs)
    slot_to_symbol = np.repeat(np.arange(len(freqs), dtype=np.int32), freqs)
    words = np.append(words, np.uint32(0))
    cursors = sizes_to_offsets(checkpoints["words"])[:-1]
    states = checkpoints["states"].astype(np.int64).ravel()
    lane_offsets = LANES * np.arange(len(checkpoints) + 1)

    grid = np.empty(
        (len(checkpoints), -(-int(checkpoints["tokens"][0]) // LANES), LANES), "<u4"
    )
    for step in range(grid.shape[1]):
        slots = states & ((1 << bits) - 1)
        symbols = slot_to_symbol[slots].astype(np.intp)
        grid[:, step] = table.ids[symbols].reshape(-1, LANES)
        states = freqs[symbols] * (states >> bits) + slots - cum_freqs[symbols]

        renorm_lanes = np.flatnonzero(states < _STATE_LOWER_BOUND)
        block_offsets = np.searchsorted(renorm_lanes, lane_offsets)
        positions = (cursors - block_offsets[:-1])[renorm_lanes // LANES] + np.arange(
            len(renorm_lanes)
        )
        states[renorm_lanes] = states[renorm_lanes] << 32 | words.take(
            positions, mode="clip"
        )
        cursors += block_offsets[1:] - block_offsets[:-1]

    if not np.array_equal(_compute_checksums(grid, checkpoints), checkpoints["crc32"]):
        raise CorruptDataError("a block of token ids fails its checksum")
    return grid.reshape(-1)[: checkpoints["tokens"].sum()]


def _compute_checksums(grid: np.ndarray, checkpoints: np.ndarray) -> list[int]:
    return [
        zlib.crc32(ids.ravel()[:size]) for ids, size in zip(grid, checkpoints["tokens"])
    ]
