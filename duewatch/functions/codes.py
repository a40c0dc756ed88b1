"""Normalize and compare codes such as statuses, results, categories and owners.

Codes are entered manually and padded by fixed-width systems, so comparisons ignore case and
trailing spaces. IDs, file names, check numbers and carriers are not codes and must match exactly.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, equal_null, lit, lower, rtrim, upper, when

from duewatch.functions.logic import any_of


def normalize_code(column: Column | str) -> Column:
    """Lowercase a code and strip trailing spaces for comparison and grouping."""
    return lower(rtrim(column))


def is_code(column: Column | str, code: str) -> Column:
    """Check whether the column matches the code. Null input returns false."""
    return equal_null(normalize_code(column), lit(code.rstrip(" ").lower()))


def is_any_code(column: Column | str, codes: Iterable[str]) -> Column:
    """Check whether the column matches any of the codes. Null input returns false."""
    return any_of(is_code(column, code) for code in codes)


def standardize_spelling(column: Column, canonical_codes: Iterable[str]) -> Column:
    """Map known codes to their canonical spelling and leave other values unchanged."""
    return coalesce(
        *(when(is_code(column, code), code) for code in canonical_codes), column
    )


def starts_with_any(column: Column | str, prefixes: Iterable[str]) -> Column:
    """Check whether the column starts with any of the prefixes, ignoring case."""
    return any_of(lower(column).startswith(prefix.lower()) for prefix in prefixes)


def normalize_currency(column: Column | str) -> Column:
    """Uppercase a currency code and strip trailing spaces."""
    return upper(rtrim(column))
