"""String formatting and parsing helpers for reports."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_replace,
    split,
    trim,
    when,
)

# Prefix that the customer's ledger adds to the document number of an accepted line.
BOOKING_MARKER = "Accept|"


def file_description(file_name: Column | str, isa: Column | str) -> Column:
    """Format a message's file name and ISA control number, or return null if either is null."""
    return concat(lit("Filename: "), file_name, lit(" - ISA: "), isa)


def extract_booking_key(booking_tag: str) -> Column:
    """Remove all booking markers from the tag, ignoring case. Return '' if it has no marker."""
    marker_pattern = "(?i)" + re.escape(BOOKING_MARKER)
    tag = col(booking_tag)
    return when(
        tag.rlike(marker_pattern), regexp_replace(tag, marker_pattern, "")
    ).otherwise("")


def normalize_message(message: str) -> Column:
    """Lowercase a message, normalize whitespace and mask numbers with '#'. Null becomes ''."""
    return trim(regexp_replace(_mask_numbers(message), r"[ \t\r\n]+", " "))


def normalize_message_lines(message: str) -> Column:
    """Return a message's distinct non-empty lines, each normalized as in `normalize_message`."""
    normalized = trim(regexp_replace(_mask_numbers(message), r"[ \t]+", " "))
    return array_remove(array_distinct(split(normalized, r" ?[\r\n][ \r\n]*")), "")


def null_to_empty(column: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(column, lit(""))


def _mask_numbers(message: str) -> Column:
    return regexp_replace(lower(null_to_empty(message)), "[0-9]+", "#")
