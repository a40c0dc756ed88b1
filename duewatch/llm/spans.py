"""Cache tokenization so that each distinct word is tokenized once.

A tokenizer never merges across pre-tokenizer boundaries. Texts can therefore be split into *spans*
at guaranteed boundaries, and repeated spans can be served from a cache.
"""

import json
import os
import string
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa

from duewatch.llm.arrays import from_arrow_binary, to_arrow_binary, to_arrow_lists
from duewatch.llm.words import is_space

# UTF-8 lead bytes of all whitespace characters.
_WHITESPACE_LEAD_BYTES = (
    *range(0x09, 0x0E),
    *range(0x1C, 0x21),
    0xC2,
    0xE1,
    0xE2,
    0xE3,
)
# Longer spans rarely repeat, and caching them would make memory use depend on the input.
_MAX_CACHED_SPAN_LENGTH = 32
_ALPHANUMERIC = list((string.ascii_letters + string.digits).encode())
_PUNCTUATION = list(string.punctuation.encode())


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, falling back to $TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the folder of tokenizer files, or set TOKENIZER_DIR")
    return str(Path(folder, name))


def parse_byte_level_config(tokenizer_json: str) -> dict:
    """Parse a plain byte-level BPE tokenizer config; raise `ValueError` for any other kind."""
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_supported = (
        model.get("type") == "BPE"
        and not any(model.get(option) for option in unsupported_options)
        and not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and all(
            token["content"].split() == [token["content"]]
            and not (token["single_word"] or token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError("only plain byte-level BPE tokenizers are supported")
    return config


class SpanCache:
    """Caches the results of `compute` for up to `capacity` spans.

    On overflow the newer half is evicted, because frequent words tend to be seen early.
    """

    def __init__(
        self,
        compute: Callable[[list[str]], Iterable],
        result_type: pa.DataType,
        capacity: int = 500_000,
    ) -> None:
        self._compute = compute
        self._result_type = result_type
        self._capacity = capacity
        self._known: dict[bytes, object] = {}

    def results(
        self, data: np.ndarray, text_offsets: np.ndarray, split_before: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        """Return the result for every span, and each text's offsets into those results."""
        is_boundary = np.append(split_before, True)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = to_arrow_binary(data, boundaries).dictionary_encode()
        spans = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()

        values = list(map(self._known.get, spans))
        cache_misses = [index for index, result in enumerate(values) if result is None]
        computed = self._compute(
            [spans[index].decode(errors="replace") for index in cache_misses]
        )
        for index, result in zip(cache_misses, computed, strict=True):
            values[index] = result
            if len(spans[index]) <= _MAX_CACHED_SPAN_LENGTH:
                self._known[spans[index]] = result
        if len(self._known) > self._capacity:
            for _ in range(len(self._known) // 2):
                self._known.popitem()
        results = pa.array(values, self._result_type).take(encoded.indices)
        return results, np.searchsorted(boundaries, text_offsets)


class ByteLevelEncoder:
    """Encodes texts by splitting them into spans and caching each span's token ids.

    The byte-level pre-tokenizer always splits at the last whitespace character before a word, at
    the word itself if that character is not a space, and at punctuation after a letter or digit.
    Added tokens are extracted before pre-tokenization, so they are never split.

    Args:
        encode_spans: Returns the token ids of each span, packed as 32-bit integers.
    """

    def __init__(
        self,
        encode_spans: Callable[[list[str]], Iterable[bytes]],
        added_tokens: Iterable[str],
    ) -> None:
        self._memo = SpanCache(encode_spans, pa.large_binary())
        self._starts_word = np.ones(256, bool)
        self._starts_word[list(_WHITESPACE_LEAD_BYTES)] = False
        self._ends_word = np.zeros((256, 256), bool)
        self._ends_word[np.ix_(_ALPHANUMERIC, _PUNCTUATION)] = True
        for token in (list(token.encode()) for token in added_tokens):
            self._starts_word[token[0]] = self._ends_word[token[:-1], token[1:]] = False

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text; a null text yields an empty list."""
        data, text_offsets = from_arrow_binary(texts)
        is_last_space = is_space(data)
        is_last_space[text_offsets[text_offsets > 0] - 1] = False
        spaces = np.flatnonzero(is_last_space)
        spaces = spaces[self._starts_word[data[spaces + 1]]]

        split_before = np.zeros(len(data), bool)
        split_before[1:] = self._ends_word.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        split_before[spaces] = split_before[spaces[data[spaces] != ord(" ")] + 1] = True
        packed, span_offsets = self._memo.results(data, text_offsets, split_before)
        ids, byte_offsets = from_arrow_binary(packed)
        return to_arrow_lists(ids.view(np.int32), byte_offsets[span_offsets] // 4)
