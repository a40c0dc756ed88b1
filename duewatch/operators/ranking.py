"""The first rows of each group.

A filter on a rank is planned as a group limit that also runs before the shuffle. Every input task
therefore sends on only its own best rows of a key, and a hot key arrives already cut down. Rows
that tie all travel, so remove exact copies before asking for ties.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, row_number

_RANK = "_rank"


def first_per_key(
    rows: DataFrame,
    keys: Sequence[Column | str],
    order: Sequence[Column | str],
    *,
    ties: bool = False,
) -> DataFrame:
    """The row that sorts first within each key or, with `ties`, all rows that sort first."""
    rank = F.rank() if ties else row_number()
    ranked = rows.withColumn(
        _RANK, rank.over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.where(col(_RANK) == 1).drop(_RANK)


def latest_per_key(
    rows: DataFrame, keys: Sequence[Column | str], order_by: str, *, ties: bool = True
) -> DataFrame:
    """The rows with the greatest `order_by` within each key; a null is older than any value."""
    return first_per_key(rows, keys, [desc_nulls_last(order_by)], ties=ties)


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """The first `count` rows of each key, numbered from 1 in `position`."""
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("position", position).where(col("position") <= count)
