"""Column expressions and join helpers shared by the operators. All run in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    isnull,
    lit,
    regexp_replace,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null input returns an empty array."""
    return array_remove(split(coalesce(text, lit("")), WHITESPACE_PATTERN), "")


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse ASCII whitespace to single spaces and trim the result. Null becomes ''."""
    spaced = regexp_replace(coalesce(text, lit("")), r"[\x09-\x0D]", " ")
    return trim(regexp_replace(spaced, "  +", " "))


def row_key(*extra_columns: str) -> Column:
    """Build a struct of `doc_id` and a `hash` that distinguishes rows with null or duplicate IDs.

    The hash alone is not enough: 64-bit collisions are expected at ten billion rows.
    """
    doc_id = col("doc_id").cast("long")
    # xxhash64 skips nulls, so without a marker the next column could be mistaken for the text.
    null_text_marker = when(isnull("text"), True)
    row_hash = xxhash64(doc_id, "text", null_text_marker, *extra_columns)
    return struct(doc_id.alias("doc_id"), row_hash.alias("hash"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it in a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def wrap_rows(df: DataFrame, **keys: Column) -> DataFrame:
    """Select the keys and nest the original columns in a `row` struct to avoid name collisions."""
    return df.select(
        *(key.alias(name) for name, key in keys.items()), struct("*").alias("row")
    )
