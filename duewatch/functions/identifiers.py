"""Parse and normalize invoice IDs, invoice numbers and control numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import col, regexp_replace, substring, trim, upper, when

# An invoice ID is a 7-character prefix followed by the 16 characters forwarded to the customer.
_PREFIX_LENGTH = 7
_FORWARDED_LENGTH = 16


def forwarded_id(inv_id: Column | str) -> Column:
    """Extract the ID used in payment requests, or '' if nothing follows the prefix."""
    return substring(inv_id, _PREFIX_LENGTH + 1, _FORWARDED_LENGTH)


def normalize_id(inv_id: Column | str) -> Column:
    """Trim and uppercase an ID, since padding and case can change between systems."""
    return upper(trim(inv_id))


def normalize_invoice_key(inv_key: Column | str) -> Column:
    """Uppercase a carrier's invoice number, keeping only ASCII letters and digits."""
    return upper(regexp_replace(inv_key, r"\P{Alnum}+", ""))


def parse_control_number(isa: str) -> Column:
    """Parse an ISA control number as an integer, or return null if it is not 1-9 ASCII digits."""
    return when(col(isa).rlike(r"\A[0-9]{1,9}\z"), col(isa).try_cast("bigint"))
