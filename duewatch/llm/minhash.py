"""Near-duplicate detection using bottom-k MinHash sketches with a single hash function.

1. Sketch each text as its smallest shingle hashes, and deduplicate identical shingle sets.
2. Apply prefix filtering: two sketches that pass the similarity estimate must share one of their
   rarest values. Only those values are indexed, so boilerplate does not create long posting lists.
   Candidates with too many unique shingles, such as filled-in templates, are pruned.
3. Compare documents that share a posting list in tiles. Each tile counts sketch overlaps, filters
   by the union-sketch estimate, verifies against the full sets, and emits at most one edge per
   document. Candidate pairs are never materialized as rows.
4. Compute connected components from the edges.

To handle skew, a posting list that is too large for one tile is first compared with its most
representative member, the hub. Members that match the hub are already connected and need no
pairwise comparison, so a large cluster of near-duplicates takes linear work. The rest are split
across as many tiles as needed to compare them with every member.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from duewatch.llm.columns import row_key, wrap_rows
from duewatch.llm.shingles import SimilarityConfig
from duewatch.llm.tasks import sliced_udf
from duewatch.operators.graphs import connected_components
from duewatch.operators.joins import lookup
from duewatch.operators.ranking import first_per_key
from duewatch.session import settings_changed
from duewatch.storage.scratch import materialize, materialize_result

_SKETCH_SCHEMA = "n_shingles long, fingerprint binary, sketch array<long>"

# Per-document overhead in a tile's load, in shingles. This also bounds the documents per tile.
_DOCUMENT_LOAD = 500

# Delete a step's shuffle files once its table is written, without waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def find_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    tile_load: int = 500_000,
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` per row.

    Documents share an edge if their shingle sets meet the similarity threshold in `config`. Each
    component is identified by its smallest ID, and that document is kept. Null or blank text has no
    shingles and no edges. A row with a null ID has no edges and is kept with a null component. Rows
    that share an ID, including duplicates, are treated as one document with all of their edges.
    Other columns are ignored, and empty input produces empty output.

    Args:
        tile_load: Approximate number of shingles per side of a tile. Does not affect the result.
    """
    spark = docs.sparkSession
    texts = docs.select(row_key().alias("row"), col("doc_id").cast("long"), "text")

    def build() -> DataFrame:
        sketch_udf = sliced_udf(spark, config.sketches, _SKETCH_SCHEMA)
        sketched = texts.withColumn("found", sketch_udf("text")).select(
            "row", "doc_id", "found.*"
        )
        # Keys are negative so that hub keys and sketch values never collide as group IDs.
        key = bitwise_not(monotonically_increasing_id())
        sketches = materialize(sketched.withColumn("key", key), "sketches")
        eligible = sketches.where(col("doc_id").isNotNull() & (col("n_shingles") > 0))

        min_ids = eligible.groupBy("fingerprint").agg(
            F.min("doc_id").alias("neighbour")
        )
        exact_edges = lookup(eligible, min_ids, ["fingerprint"], "inner").select(
            "doc_id", "neighbour"
        )
        distinct_sets = first_per_key(eligible, ["fingerprint"], ["key"])
        candidate_keys = _find_candidates(
            materialize(_build_postings(distinct_sets, config), "postings")
        )
        shingles_udf = sliced_udf(spark, config.shingles, "array<long>")
        candidate_texts = texts.join(
            candidate_keys.join(sketches.select("key", "row"), "key"), "row"
        )
        # Deduplicate so that repeated rows count towards a tile's load only once.
        deduplicated = first_per_key(candidate_texts, ["row"], ["key"])
        candidates = deduplicated.withColumn("shingles", shingles_udf("text")).drop(
            "row", "text"
        )
        edges = _build_similarity_edges(
            materialize(candidates, "candidates"), config, tile_load
        )

        components = connected_components(edges.union(exact_edges)).withColumnRenamed(
            "node", "doc_id"
        )
        component = coalesce("component", "doc_id")
        return lookup(sketches, components, ["doc_id"]).select(
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            component.eqNullSafe(col("doc_id")).alias("kept"),
        )

    with settings_changed(spark, _SHUFFLE_CLEANUP_CONF):
        return materialize_result(spark, build, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per component and every row with a null ID, preserving all columns."""
    kept_ids = find_near_duplicates(docs, config).where("kept").select("doc_id")
    rows = wrap_rows(docs, doc_id=col("doc_id").cast("long"), key=row_key())
    deduplicated = first_per_key(
        rows.join(kept_ids, "doc_id", "left_semi"), ["doc_id"], ["key"]
    )
    return deduplicated.select("row.*").union(docs.where(col("doc_id").isNull()))


def _build_postings(sketches: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Build the inverted index: `value`, `key`, `load` and `n_common` (count of shared values).

    Prefix filtering lets a sketch that must share `min_overlap` values omit any `min_overlap - 1`
    of them. The most frequent values are omitted, along with those found in no other sketch.
    """
    sketch_values = sketches.select(
        "key", "n_shingles", explode("sketch").alias("value")
    )
    frequencies = sketch_values.groupBy("value").count().where(col("count") > 1)
    rarest_first = sort_array(collect_list(struct("count", "value")))["value"]
    shared_values = (
        lookup(sketch_values, frequencies, ["value"], "inner")
        .groupBy("key", "n_shingles")
        .agg(rarest_first.alias("values"))
    )
    # A very small set and all its matches fit entirely in their sketches, so no margin is needed.
    is_small = 100 * col("n_shingles") <= config.percent * config.sketch_size
    percent = when(is_small, config.percent).otherwise(config.estimate_percent)
    min_overlap = ceil(
        percent * least("n_shingles", lit(config.sketch_size)) / 100
    ).cast("int")
    prefix = F.slice("values", 1, greatest(size("values") - min_overlap + 1, lit(0)))
    return shared_values.select(
        explode(prefix).alias("value"),
        "key",
        (col("n_shingles") + _DOCUMENT_LOAD).alias("load"),
        size("values").alias("n_common"),
    )


def _find_candidates(postings: DataFrame) -> DataFrame:
    """Return each `key` that shares a posting list, with its `values` and assigned list (`home`).

    Each candidate looks up the hub of its longest list and is assigned that hub's longest list.
    Members of a cluster therefore usually get the same list and are compared in few tiles.
    """
    list_stats = (
        postings.groupBy("value")
        .agg(
            count("*").alias("members"),
            F.sum("load").alias("list_load"),
            F.max(struct("n_common", "key"))["key"].alias("hub"),
        )
        .where(col("members") > 1)
    )
    candidates = (
        lookup(postings, list_stats, ["value"], "inner")
        .groupBy("key", "load")
        .agg(
            collect_list("value").alias("values"),
            F.max(struct("members", "value", "list_load", "hub")).alias("longest"),
        )
    )
    candidates = materialize(candidates, "listed")
    hub_lists = candidates.select("key", "longest").toDF("hub", "home")
    return lookup(
        candidates.select("key", "load", "values", "longest.hub"), hub_lists, ["hub"]
    ).drop("hub")


def _build_similarity_edges(
    candidates: DataFrame, config: SimilarityConfig, tile_load: int
) -> DataFrame:
    """Build verified edges that connect all matching candidates."""
    assignments = materialize(
        _assign_candidate_groups(candidates, config, tile_load), "families"
    )
    partition_counts = assignments.groupBy("family").agg(
        ceil(F.sum("load") / tile_load).alias("parts")
    )
    postings = lookup(assignments, partition_counts, ["family"], "inner").withColumn(
        "value", explode("values")
    )
    groups_by_value = postings.select("value", "family", "parts").toDF(
        "value", "other", "other_parts"
    )

    own_partition = _partition_key("family", pmod(xxhash64("key"), "parts"))
    other_partition = _partition_key("other", col("other_part"))
    tile_assignments = (
        lookup(postings, groups_by_value.distinct(), ["value"], "inner")
        .where(col("hub_id").isNull() | (col("family") != col("other")))
        .select("key", "family", "parts", "other", "other_parts")
        .distinct()
        .withColumn("other_part", explode(sequence(lit(0), col("other_parts") - 1)))
        .select(
            "key",
            xxhash64(
                least(own_partition, other_partition),
                greatest(own_partition, other_partition),
            ).alias("tile"),
            (own_partition <= other_partition).alias("is_left"),
            (own_partition >= other_partition).alias("is_right"),
        )
    )
    tiles = tile_assignments.join(
        candidates.select("key", "doc_id", "shingles"), "key"
    ).groupBy("tile")
    edges = tiles.applyInArrow(
        lambda tile: config.link(tile), "node long, neighbour long"
    )
    return edges.union(assignments.select("doc_id", "hub_id").dropna())


def _assign_candidate_groups(
    candidates: DataFrame, config: SimilarityConfig, tile_load: int
) -> DataFrame:
    """Assign each viable candidate to a group (`family`) used for partitioning.

    The group defaults to the candidate's `home` posting list. If that list is oversized and the
    candidate matches its hub, the group is the hub instead and `hub_id` holds the hub's ID.
    """
    oversized = candidates.where(col("home.list_load") > tile_load)
    hubs = candidates.select("key", "doc_id", "shingles").toDF(
        "hub", "hub_id", "hub_shingles"
    )
    overlap = size(array_intersect("shingles", "hub_shingles")).cast("long")
    total_size = size("shingles").cast("long") + size("hub_shingles")
    hub_matches = (
        lookup(oversized.select("key", "home.hub", "shingles"), hubs, ["hub"], "inner")
        .where((100 + config.percent) * overlap >= config.percent * total_size)
        .select("key", "hub", "hub_id")
    )
    viable = candidates.join(
        _find_low_overlap_candidates(candidates, config), "key", "left_anti"
    )
    return viable.join(hub_matches, "key", "left").select(
        "key",
        "doc_id",
        "load",
        "values",
        "hub_id",
        coalesce("hub", "home.value").alias("family"),
    )


def _find_low_overlap_candidates(
    candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the `key` of each candidate with too many unique shingles to match any other.

    There may be very many of these, and sketches need too wide an error margin to rule them out.
    """
    unique_shingles = (
        candidates.select("key", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.max("key").alias("key"), count("*").alias("holders"))
        .where(col("holders") == 1)
    )
    n_shingles = col("load") - _DOCUMENT_LOAD
    return (
        candidates.join(unique_shingles.groupBy("key").count(), "key")
        .where(100 * col("count") > (100 - config.percent) * n_shingles)
        .select("key")
    )


def _partition_key(group_col: str, partition_index: Column) -> Column:
    return struct(col(group_col).alias("family"), partition_index.alias("number"))
