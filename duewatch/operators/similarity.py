"""String and set similarity joins that avoid all-pairs comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    least,
    length,
    levenshtein,
    lit,
    map_from_entries,
    map_values,
    pmod,
    sequence,
    struct,
    substr,
    transform_values,
    when,
    xxhash64,
    zeroifnull,
)

from duewatch.operators.joins import lookup
from duewatch.storage.scratch import materialize


def find_single_edit_pairs(
    df: DataFrame, keys: Sequence[str], text_col: str
) -> DataFrame:
    """Return all string pairs (`one` < `other`) per key with an edit distance of exactly 1.

    Deleting the differing character makes two such strings equal, so only strings that share a
    deletion variant are compared. Each variant and position has at most alphabet size + 1
    candidates, so the cost is linear regardless of how many strings share a key. Keys must not be
    null.
    """
    duplicate_keys = df.groupBy(*keys).count().where(col("count") > 1)
    texts = lookup(
        df.select(*keys, text_col), duplicate_keys, keys, "left_semi"
    ).distinct()

    # Deleting past the end leaves the string intact, so it can match as the shorter one of a pair.
    position = col("_place")
    end_position = length(text_col) + 1
    deletion_variant = concat(
        substr(text_col, lit(1), position - 1), substr(text_col, position + 1)
    )
    shared_variants = (
        texts.withColumn("_place", explode(sequence(lit(1), end_position)))
        .withColumn("_remainder", xxhash64(*keys, deletion_variant))
        .withColumn("_count", count("*").over(Window.partitionBy("_remainder")))
        .where(col("_count") > 1)
    )
    edit_positions = when(
        position == end_position, sequence(lit(1), end_position)
    ).otherwise(array(position))
    candidates = materialize(
        shared_variants.select(
            *keys, text_col, "_remainder", explode(edit_positions).alias("_place")
        ),
        "remainders",
    )
    return (
        candidates.withColumnRenamed(text_col, "one")
        .join(
            candidates.withColumnRenamed(text_col, "other"),
            ["_remainder", "_place", *keys],
        )
        .where((col("one") < col("other")) & (levenshtein("one", "other", 1) == 1))
        .select(*keys, "one", "other")
        .distinct()
    )


def build_similarity_edges(
    members: DataFrame, min_similarity: float, block_size: int = 1000
) -> DataFrame:
    """Build edges (`node`, `neighbour`) with the same components as the full similarity graph.

    Similarity is weighted Jaccard: the sum of per-item minimum weights divided by the sum of
    maximum weights. Similar sets always share one of their rarest items, so only those that do are
    compared (prefix filtering). Each set is first compared with one hub per item. Sets linked to
    the same hub are not compared with each other, so the cost is linear for many similar sets.

    Args:
        members: Distinct pairs of `node` and `item`, with a positive integer `weight`.
        block_size: Approximate number of sets per block when splitting a high-frequency item.
    """
    frequencies = members.groupBy("item").count()
    frequency_window = Window.partitionBy("node").orderBy("count", "item")
    members_with_totals = lookup(members, frequencies, ["item"], "inner").withColumns(
        {
            "rest": F.sum("weight").over(
                frequency_window.rowsBetween(0, Window.unboundedFollowing)
            ),
            "total": F.sum("weight").over(Window.partitionBy("node")),
        }
    )
    members_with_totals = materialize(members_with_totals, "members")
    is_shared_prefix_item = (col("rest") / col("total") >= min_similarity) & (
        col("count") > 1
    )
    postings = members_with_totals.where(is_shared_prefix_item).select("item", "node")
    weighted_sets = members_with_totals.groupBy("node", "total").agg(
        map_from_entries(collect_list(struct("item", "weight")))
    )

    def filter_similar_pairs(pairs: DataFrame) -> DataFrame:
        pairs = pairs.select("node", "neighbour").distinct()
        for side in ("node", "neighbour"):
            pairs = lookup(
                pairs,
                weighted_sets.toDF(side, f"{side}_total", f"{side}_set"),
                [side],
                "inner",
            )
        min_weights = transform_values(
            "node_set",
            lambda item, weight: least(weight, zeroifnull(col("neighbour_set")[item])),
        )
        intersection_weight = aggregate(
            map_values(min_weights), lit(0.0), lambda acc, weight: acc + weight
        )
        union_weight = col("node_total") + col("neighbour_total") - intersection_weight
        return pairs.where(intersection_weight / union_weight >= min_similarity).select(
            "node", "neighbour"
        )

    hubs = postings.groupBy("item").agg(F.min("node").alias("neighbour"))
    hub_edges = materialize(
        filter_similar_pairs(lookup(postings, hubs, ["item"], "inner")), "spokes"
    )
    hub_assignments = hub_edges.groupBy("node").agg(F.min("neighbour").alias("hub"))
    grouped_postings = postings.join(hub_assignments, "node", "left").select(
        "item", "node", coalesce("hub", "node").alias("family")
    )
    cross_group_edges = filter_similar_pairs(
        _cross_group_candidate_pairs(
            materialize(grouped_postings, "postings"), block_size
        )
    )
    return hub_edges.where(col("node") != col("neighbour")).unionByName(
        cross_group_edges
    )


def _cross_group_candidate_pairs(postings: DataFrame, block_size: int) -> DataFrame:
    """Return (`node`, `neighbour`) pairs that share an item but are in different `family` groups."""
    groups = postings.select("item", "family").distinct()
    block_counts = groups.groupBy("item").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    groups_with_counts = lookup(groups, block_counts, ["item"], "inner")
    salted_groups = groups_with_counts.select(
        "item", "family", pmod(xxhash64("family"), "blocks").alias("block")
    )
    all_block_ids = explode(sequence(lit(0), col("blocks") - 1))
    replicated_groups = groups_with_counts.select(
        "item", col("family").alias("other"), all_block_ids.alias("block")
    )
    return (
        salted_groups.join(replicated_groups, ["item", "block"])
        .where(col("family") < col("other"))
        .join(postings, ["item", "family"])
        .join(postings.toDF("item", "neighbour", "other"), ["item", "other"])
    )
