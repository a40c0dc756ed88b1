"""Exact arithmetic on monetary amounts, which always have four decimal places."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide

MONEY_TYPE = "decimal(19,4)"
_SCALE_FACTOR = 10_000


def total(amount: Column | str) -> Column:
    """Sum the amounts in a group, returning null if all are null."""
    return F.sum(amount).cast(MONEY_TYPE)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the amounts in a group, returning 0 if all are null."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TYPE)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns as doubles, returning null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def prorate(amount: Column, weight: Column, total_weight: Column) -> Column:
    """Compute `amount * weight / total_weight`, truncated toward zero to four decimal places.

    Decimal division rounds, so the remainder is subtracted first to make the division exact.
    """
    weighted_units = (amount * _SCALE_FACTOR).cast("decimal(19,0)") * weight.cast(
        "decimal(18,0)"
    )
    prorated_units = (
        (weighted_units - weighted_units % total_weight) / total_weight
    ).cast("decimal(19,0)")
    return (prorated_units * lit(Decimal(1) / _SCALE_FACTOR)).cast(MONEY_TYPE)
