"""Prefilter join inputs to drop rows that cannot match before the shuffle."""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    equal_null,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from duewatch.functions.logic import all_of
from duewatch.operators.sizing import materialize_with_count
from duewatch.storage.scratch import materialize

# Maximum number of keys to broadcast directly.
LISTED_KEYS = 10_000
# Larger key sets use a Bloom filter of at most 32 MB. Each key sets one bit per word of one block.
MAX_BLOCKS = 2**20
_WORDS = [f"_word_{number}" for number in range(4)]
_KEYS_PER_BLOCK = 24
_MAX_KEYS_PER_BLOCK = 80

# A no-op filter returns the same DataFrame object it was given.
RowFilter = Callable[[DataFrame], DataFrame]
# Builds a filter from the wanted rows, their key column and their row count, if known.
RowFilterFactory = Callable[[DataFrame, str, int | None], RowFilter]


class KeyPrefilter:
    """Shuffle-free filter that keeps all rows whose `key` is in `wanted`, plus false positives.

    Matching is null-safe, and the key must have the same type in all inputs. The false positive
    rate is about 1% and rises once the filter reaches its maximum size. If there are too many keys
    or broadcasts are disabled in the session, `is_open` is true and all rows pass through.

    If `count` is omitted, `wanted` is counted eagerly and then read again, so it should be cheap to
    compute.
    """

    def __init__(self, wanted: DataFrame, key: str, count: int | None = None) -> None:
        can_broadcast = is_broadcast_enabled(wanted.sparkSession)
        if can_broadcast and count is None:
            count = wanted.count()
        self.is_open = not can_broadcast or count > MAX_BLOCKS * _MAX_KEYS_PER_BLOCK
        if self.is_open:
            return
        if count <= LISTED_KEYS:
            self._table = wanted.select(col(key).alias("_wanted"))
            self._passes = equal_null(key, "_wanted")
        else:
            blocks = min(count // _KEYS_PER_BLOCK + 1, MAX_BLOCKS)
            self._table, self._passes = _build_bloom_filter(wanted, key, blocks)

    def passing(self, df: DataFrame) -> DataFrame:
        """Return rows whose key may be in `wanted`."""
        return df if self.is_open else self._join(df, "left_semi")

    def held_back(self, df: DataFrame) -> DataFrame:
        """Return the filtered-out rows, whose keys are guaranteed not to be in `wanted`."""
        return df.where(lit(False)) if self.is_open else self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: Literal["left_semi", "left_anti"]) -> DataFrame:
        return df.join(broadcast(self._table), self._passes, how)


def is_broadcast_enabled(spark: SparkSession) -> bool:
    """Return whether the session allows the broadcast joins that prefilters require."""
    return not spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")


def sieved(wanted: DataFrame, key: str, count: int | None = None) -> RowFilter:
    """Build a key prefilter. Use this `RowFilterFactory` when few of a table's keys are needed."""
    return KeyPrefilter(wanted, key, count).passing


def whole(wanted: DataFrame, key: str, count: int | None = None) -> RowFilter:
    """Build a no-op filter. Use this `RowFilterFactory` when a prefilter would drop few keys."""
    return lambda df: df


def materialize_filtered(
    df: DataFrame, row_filter: RowFilter, label: str
) -> tuple[DataFrame, int | None]:
    """Materialize the filtered rows and return them with their count, scanning the input once.

    If the filter is a no-op, return `(df, None)` without materializing or counting.
    """
    filtered = row_filter(df)
    return (df, None) if filtered is df else materialize_with_count(filtered, label)


def _build_bloom_filter(
    wanted: DataFrame, key: str, blocks: int
) -> tuple[DataFrame, Column]:
    """Return the Bloom filter table, one row per block, and its membership join condition."""
    key_hash = xxhash64(key)
    block_id = pmod(shiftright(key_hash, 6 * len(_WORDS)), lit(blocks))
    bit_positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63) for i in range(len(_WORDS))
    )
    bit_masks = {
        word: call_function("shiftleft", lit(1).cast("long"), position.cast("int"))
        for word, position in zip(_WORDS, bit_positions)
    }
    table = wanted.groupBy(block_id.alias("_block")).agg(
        *(bit_or(mask).alias(word) for word, mask in bit_masks.items())
    )
    all_bits_set = all_of(
        col(word).bitwiseAND(mask) != 0 for word, mask in bit_masks.items()
    )
    return materialize(table, "sieve"), (block_id == col("_block")) & all_bits_set
