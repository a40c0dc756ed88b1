"""Helpers for building and combining boolean column expressions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import equal_null, isnotnull, lit


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND. Empty input returns true."""
    return reduce(operator.and_, list(conditions) or [lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. Empty input returns false."""
    return reduce(operator.or_, list(conditions) or [lit(False)])


def is_true(condition: Column | str) -> Column:
    """Treat a null condition as false so that it can be negated safely."""
    return equal_null(condition, lit(True))


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, this supports predicate pushdown."""
    return all_of(map(isnotnull, columns))
