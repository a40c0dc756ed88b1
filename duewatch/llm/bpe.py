"""Byte-level BPE using dynamic programming over prefixes instead of applying merges in turn.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the BPE
encoding of its own text (Berglund and van der Merwe, NCMA 2023). The encoding of a prefix therefore
ends in the unique token that is a suffix of it and is compatible with the preceding token. An
Aho-Corasick automaton finds the tokens ending at each position, and backtracking by token length
recovers the encoding. This runs in linear time, even for a million-character word.

Encoding and decoding are column functions: they need no shuffle, and failed tasks can be retried.
"""

import math
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers.pre_tokenizers import ByteLevel

from duewatch.llm.arrays import sizes_to_offsets, from_arrow_binary, to_arrow_binary
from duewatch.llm.spans import ByteLevelEncoder, parse_byte_level_config
from duewatch.llm.tasks import cache_per_worker, sliced_udf

# A byte-level vocabulary maps these bytes to themselves and the rest to code points from U+0100 up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}))
}


class BytePairCodec:
    """Byte-level BPE column functions that match the output of the `tokenizers` library.

    Special tokens in the text are recognized but none are added, and there is no truncation or
    padding. Null texts and null ID lists are treated as empty. Each row is processed independently
    and in full, so duplicate rows, extra columns and empty tables need no special handling.

    Args:
        tokenizer_path: Path to a tokenizer JSON file. Only the driver needs to read it.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str) -> None:
        tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
        parse_byte_level_config(tokenizer_json)
        self._spark = spark
        self._vocabulary = cache_per_worker(spark, partial(Vocabulary, tokenizer_json))

    def encode(self, text: Column | str) -> Column:
        """Encode text as token IDs."""
        return self._applied(Vocabulary.encode, "array<int>")(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token IDs to text, skipping null and unknown IDs. Invalid UTF-8 becomes U+FFFD."""
        return self._applied(Vocabulary.decode, "string")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in a single UDF call, returning a struct of `ids` and `decoded`."""
        return self._applied(Vocabulary.round_trip, "ids array<int>, decoded string")(
            text
        )

    def _applied(
        self, method: Callable, return_type: str
    ) -> Callable[[Column | str], Column]:
        get_vocabulary = self._vocabulary
        return sliced_udf(
            self._spark, lambda values: method(get_vocabulary(), values), return_type
        )


class Vocabulary:
    """A BPE vocabulary with tokens ranked internally in creation order: bytes, then merges."""

    def __init__(self, tokenizer_json: str) -> None:
        config = parse_byte_level_config(tokenizer_json)
        token_to_id = config["model"]["vocab"]
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._find_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._splitter = ByteLevel(add_prefix_space=False)
        self._encoder = ByteLevelEncoder(self._encode_spans, self._added)

        self._halves: list[tuple[int, int] | None] = [None] * len(_CHAR_TO_BYTE)
        self._merged: dict[tuple[int, int], int] = {}
        ranks = self._learn_merges(config["model"]["merges"])
        self._fits = lru_cache(1 << 16)(self._compatible)
        self._suffixes = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self._suffixes.add_word(token, (rank, len(token), token_to_id[token]))
        self._suffixes.make_automaton()

        id_to_bytes = {
            token_id: bytes(map(_CHAR_TO_BYTE.get, token))
            for token, token_id in token_to_id.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._added.items()
        }
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 2)), pa.large_binary()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token IDs."""
        return self._encoder.encode(texts)

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        """Encode and decode each text, returning structs of `ids` and `decoded`."""
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])

    def decode(self, id_lists: pa.Array) -> pa.StringArray:
        """Decode each list of token IDs to text."""
        ids = pc.list_flatten(id_lists).fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        lookup_ids = np.where(ids < 0, unknown_id, np.minimum(ids, unknown_id))
        data, offsets = from_arrow_binary(self._spellings.take(lookup_ids))
        sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        texts = to_arrow_binary(data, offsets[sizes_to_offsets(sizes)])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()]
            )

    def _learn_merges(self, merges: list) -> dict[str, int]:
        """Build the merge tables and rank reachable tokens, skipping merges earlier ones preempt."""
        ranks = {char: rank for rank, char in enumerate(_CHAR_TO_BYTE)}
        missing_tokens = set()
        for merge in merges:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if left not in ranks or right not in ranks:
                missing_tokens |= {left, right} - ranks.keys()
            elif self._compatible(*(pair := (ranks[left], ranks[right]))):
                ranks[left + right] = self._merged[pair] = len(self._halves)
                self._halves.append(pair)
        if not missing_tokens.isdisjoint(ranks):
            raise ValueError(
                "a merge must come after the merges that make its two halves"
            )
        return ranks

    def _compatible(self, left: int, right: int) -> bool:
        """Check whether BPE encodes the concatenation of two tokens as those same two tokens.

        Merges adjacent to the token boundary are undone in reverse order. The pair is incompatible
        if, at any step, a merge across the boundary takes priority over the one just undone. Ties
        go to the leftmost merge.
        """
        rank_limit = math.inf
        while self._merged.get((left, right), math.inf) >= rank_limit:
            pair = self._halves[max(left, right)]
            if pair is None:
                return True
            if left > right:
                rank_limit, left = left, pair[1]
            else:
                rank_limit, right = right + 1, pair[0]
        return False

    def _encode_spans(self, spans: list[str]) -> Iterator[bytes]:
        for span in spans:
            ids = array("i")
            for part in self._find_added.split(span):
                if part in self._added:
                    ids.append(self._added[part])
                else:
                    for piece in self._pieces(part):
                        ids.extend(self._encode_piece(piece))
            yield ids.tobytes()

    def _pieces(self, text: str) -> list[str]:
        """Pre-tokenize text into pieces in the byte-level alphabet."""
        if text.isascii() and text.removeprefix(" ").isalpha():
            return [text.replace(" ", "Ġ")]
        return [piece for piece, _ in self._splitter.pre_tokenize_str(text)]

    def _encode_piece(self, piece: str) -> list[int]:
        last_tokens = [None] * len(piece)
        is_compatible = self._fits
        for end, token in self._suffixes.iter(piece):
            if last_tokens[end] is None:
                rank, length, _ = token
                if length > end or is_compatible(last_tokens[end - length][0], rank):
                    last_tokens[end] = token
        ids, end = [], len(piece) - 1
        while end >= 0:
            _, length, token_id = last_tokens[end]
            ids.append(token_id)
            end -= length
        return ids[::-1]
