"""Distinct counts over groups shared by many owners."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from duewatch.operators.joins import lookup
from duewatch.operators.ranking import first_per_key
from duewatch.storage.scratch import materialize


def count_members(
    links: DataFrame,
    members: DataFrame,
    owner_col: str,
    group_col: str,
    by: Sequence[str],
) -> DataFrame:
    """Return the `count` of distinct members across an owner's groups, per `owner_col` and `by`.

    A plain join would duplicate a large group's members for each owner. To avoid this fan-out, each
    owner reuses the pre-aggregated counts of its largest shared group, and only the members of its
    remaining groups are joined at row level. Both inputs are read more than once.

    Args:
        links: Distinct pairs of `owner_col` and `group_col`.
        members: `group_col` and the columns that identify a member, including those in `by`.
    """
    member_cols = [name for name in members.columns if name != group_col]
    shared_groups = materialize(
        links.groupBy(group_col).count().where(col("count") > 1), "shared-groups"
    )
    shared_members = materialize(
        lookup(members, shared_groups, [group_col], "left_semi").distinct(),
        "shared-members",
    )
    links_with_size = lookup(
        links, shared_members.groupBy(group_col).count(), [group_col], "inner"
    )
    largest_groups = first_per_key(
        links_with_size, [owner_col], [desc("count"), group_col]
    ).select(owner_col, group_col)

    precomputed_counts = lookup(
        largest_groups,
        shared_members.groupBy(group_col, *by).count(),
        [group_col],
        "inner",
    )
    remaining_members = (
        lookup(links, largest_groups.toDF(owner_col, "_largest"), [owner_col])
        .where(~col(group_col).eqNullSafe(col("_largest")))
        .join(members, group_col)
        .select(owner_col, col("_largest").alias(group_col), *member_cols)
        .transform(lookup, shared_members, [group_col, *member_cols], "left_anti")
        .distinct()
    )
    return (
        precomputed_counts.select(owner_col, *by, "count")
        .union(remaining_members.select(owner_col, *by, lit(1)))
        .groupBy(owner_col, *by)
        .agg(F.sum("count").alias("count"))
    )
