"""Cluster near-duplicate vectors using int8 candidate search and double-precision verification.

A unit vector `x` is quantized as `scale * code + residual`. With `e` the residual norm, the dot
product of two scaled codes is within `e_x + e_y + e_x * e_y` of the cosine similarity, by the
Cauchy-Schwarz inequality. Only pairs that miss the threshold by more than this bound are pruned, so
there are no false negatives.

Vectors are deduplicated first, then hash-partitioned into tiles. Each tile pair is compared once,
using only the quantized codes, to find candidates. Only candidates are shuffled to the verification
step in full precision, which emits one row per vector rather than per vector pair. The number of
dot products is quadratic in the number of distinct vectors, but memory per task stays bounded.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from duewatch.functions.logic import is_true
from duewatch.llm.arrays import from_arrow_binary, from_arrow_lists, label_components
from duewatch.llm.tasks import ship_library
from duewatch.operators.graphs import connected_components
from duewatch.operators.joins import lookup
from duewatch.storage.scratch import materialize, materialize_result

_TILE_SCHEMA = """dims int, tile long, tiles long, keys array<long>, codes binary, scales array<double>,
    errors array<double>"""
_TILE_PAIR_KEYS = ["dims", "low", "high"]
_CANDIDATE_SCHEMA = "dims int, low long, high long, tile long, key long"
_EDGE_SCHEMA = "key long, n_links long, node long, neighbour long"

_MAX_CELLS_PER_BATCH = 1 << 19


def find_near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.95, tile_bytes: int = 1 << 21
) -> DataFrame:
    """Cluster near-duplicates, returning `vec_id`, `n_links`, `component_id` and `kept` per row.

    Rows are linked if the cosine similarity of their `embedding` is at least `threshold`. Each
    connected component is labeled with its smallest ID, and that vector is kept. Null, empty and
    zero vectors, and those containing a null or non-finite value, have no links. Vectors with
    different dimensions are never linked. A row with a null ID has no links and is kept with a null
    component. Duplicate rows are linked to each other, and rows with the same ID share a component.
    Other columns are ignored, and empty input returns an empty result.

    Args:
        tile_bytes: Size limit for a tile's quantized codes. Larger tiles are replicated less often;
            smaller ones are used if cores would otherwise be idle. Does not affect the result.
    """
    spark = vectors.sparkSession
    ship_library(spark)
    is_valid = (
        col("vec_id").isNotNull()
        & forall("embedding", lambda x: is_true(F.abs(x) < float("inf")))
        & exists("embedding", lambda x: x != 0)
    )
    cleaned_df = vectors.select(
        col("vec_id").cast("long"), when(is_valid, col("embedding")).alias("embedding")
    )

    def build_result() -> DataFrame:
        deduplicated = (
            cleaned_df.dropna()
            .groupBy("embedding")
            .agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
        )
        distinct_df = materialize(
            deduplicated.withColumn("key", monotonically_increasing_id()), "vectors"
        )
        links = materialize(
            _build_similarity_edges(distinct_df, threshold, tile_bytes), "links"
        )
        embedding_stats = (
            distinct_df.join(
                links.groupBy("key").agg(F.sum("n_links").alias("others")),
                "key",
                "left",
            )
            .fillna({"others": 0})
            .select(
                "embedding",
                "node",
                (col("others") + col("copies") - 1).alias("n_links"),
            )
        )
        link_counts = materialize(
            lookup(cleaned_df, embedding_stats, ["embedding"]).drop("embedding"),
            "link-counts",
        )
        edges = links.select("node", "neighbour").union(
            link_counts.select("node", "vec_id").dropna()
        )
        components = connected_components(edges).withColumnRenamed("node", "vec_id")
        component = coalesce("component", "vec_id")
        return lookup(link_counts, components, ["vec_id"]).select(
            "vec_id",
            coalesce("n_links", lit(0)).alias("n_links"),
            component.alias("component_id"),
            component.eqNullSafe(col("vec_id")).alias("kept"),
        )

    return materialize_result(spark, build_result, "near-duplicate-vectors")


class Codes(NamedTuple):
    """Unit vectors quantized as `scales * codes`, with their residual norms in `errors`."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Codes":
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        scales = np.abs(unit_vectors).max(axis=1) / 127
        codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
        return cls(
            codes,
            scales,
            np.linalg.norm(unit_vectors - scales[:, None] * codes, axis=1),
        )

    def possible_pairs(
        self, other: "Codes", threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of row indices for pairs whose cosine similarity may reach the threshold.

        The upper bound `s t (p . q) + e (1 + f) + f` is a dot product of two augmented vectors, so
        it needs one float32 matrix multiplication. The tolerance exceeds its rounding error.
        """
        ones = np.ones_like(self.errors)
        left = np.column_stack([self.scales[:, None] * self.codes, self.errors, ones])
        right = np.vstack(
            [other.scales * other.codes.T, 1 + other.errors, other.errors]
        )
        left = left.astype(np.float32)
        right = right.astype(np.float32)
        cutoff = threshold - 4 * len(right) * np.finfo(np.float32).eps
        batch_size = 1 + _MAX_CELLS_PER_BATCH // len(other.codes)
        for start in range(0, len(left), batch_size):
            flat_idx = np.flatnonzero(
                left[start : start + batch_size] @ right >= cutoff
            )
            for chunk in np.array_split(
                flat_idx, 1 + len(flat_idx) * len(right) // _MAX_CELLS_PER_BATCH
            ):
                yield start + chunk // len(other.codes), chunk % len(other.codes)


def _build_similarity_edges(
    distinct_df: DataFrame, threshold: float, tile_bytes: int
) -> DataFrame:
    """Return a link count and one edge for each linked vector in each tile pair."""
    with_dims = distinct_df.select("key", "embedding", size("embedding").alias("dims"))
    min_tiles = math.isqrt(8 * distinct_df.sparkSession.sparkContext.defaultParallelism)
    num_tiles = greatest(ceil(F.sum("dims") / tile_bytes), lit(min_tiles))
    tile_counts = with_dims.groupBy("dims").agg(num_tiles.alias("tiles"))
    return (
        lookup(with_dims, tile_counts, ["dims"], "inner")
        .withColumn("tile", pmod(xxhash64("key"), "tiles"))
        .groupBy("dims", "tile")
        .applyInArrow(_quantise_tile, _TILE_SCHEMA)
        .withColumn("other", explode(sequence(lit(0), col("tiles") - 1)))
        .withColumns({"low": least("tile", "other"), "high": greatest("tile", "other")})
        .groupBy(*_TILE_PAIR_KEYS)
        .applyInArrow(
            lambda tiles: _find_candidates(tiles, threshold), _CANDIDATE_SCHEMA
        )
        .join(distinct_df, "key")
        .groupBy(*_TILE_PAIR_KEYS)
        .applyInArrow(
            lambda candidates: _verify_candidates(candidates, threshold), _EDGE_SCHEMA
        )
    )


def _to_scaled_matrix(rows: pa.Table) -> np.ndarray:
    """Convert embeddings to float64, scaling each by a power of two so squaring cannot overflow."""
    vectors = (
        from_arrow_lists(rows["embedding"])[0].astype(np.float64).reshape(len(rows), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _quantise_tile(rows: pa.Table) -> pa.Table:
    codes, scales, errors = Codes.of(_to_scaled_matrix(rows))
    quantized = {"codes": [codes.tobytes()], "scales": [scales], "errors": [errors]}
    tile_metadata = {name: rows[name][:1] for name in ("dims", "tile", "tiles")}
    return pa.table({**tile_metadata, "keys": [rows["key"].to_numpy()], **quantized})


def _find_candidates(tiles: pa.Table, threshold: float) -> pa.Table:
    """Find vectors with a possible match in a tile pair. A tile may be paired with itself."""
    keys, offsets = from_arrow_lists(tiles["keys"])
    columns = (
        from_arrow_binary(tiles["codes"])[0].view(np.int8).reshape(len(keys), -1),
        from_arrow_lists(tiles["scales"])[0],
        from_arrow_lists(tiles["errors"])[0],
    )
    left_codes = Codes(*(column[: offsets[1]] for column in columns))
    right_codes = Codes(*(column[offsets[-2] :] for column in columns))
    is_candidate = np.zeros(len(keys), bool)
    for left_idx, right_idx in left_codes.possible_pairs(right_codes, threshold):
        pairs = np.stack([left_idx, right_idx + offsets[-2]])
        is_candidate[pairs[:, pairs[0] != pairs[1]]] = True
    tile_idx = (np.flatnonzero(is_candidate) >= offsets[1]).astype(np.int64)
    tile_metadata = tiles.select([*_TILE_PAIR_KEYS, "tile"]).take(tile_idx)
    return tile_metadata.append_column("key", pa.array(keys[is_candidate]))


def _verify_candidates(candidates: pa.Table, threshold: float) -> pa.Table:
    """Verify a tile pair's candidates in double precision and aggregate the links per vector."""
    vectors = _to_scaled_matrix(candidates)
    copies = candidates["copies"].to_numpy()
    tile, low, high = (candidates[name].to_numpy() for name in ("tile", "low", "high"))
    left = np.flatnonzero(tile == low)
    right = np.flatnonzero(tile == high)
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    vec_ids, nodes = np.unique(candidates["node"], return_inverse=True)

    n_links = np.zeros(len(vectors), np.int64)
    roots = np.arange(len(vec_ids))
    candidate_pairs = Codes.of(vectors[left]).possible_pairs(
        Codes.of(vectors[right]), threshold
    )
    for left_idx, right_idx in candidate_pairs:
        is_unique_pair = (left_idx < right_idx) | (low[0] != high[0])
        src = left[left_idx[is_unique_pair]]
        dst = right[right_idx[is_unique_pair]]
        dot_products = np.einsum("ij,ij->i", vectors[src], vectors[dst])
        is_match = (
            dot_products / np.sqrt(squared_norms[src] * squared_norms[dst]) >= threshold
        )
        src, dst = src[is_match], dst[is_match]
        np.add.at(n_links, src, copies[dst])
        np.add.at(n_links, dst, copies[src])
        roots = label_components(len(roots), roots[nodes[src]], roots[nodes[dst]])[
            roots
        ]
    edges = {"node": candidates["node"], "neighbour": vec_ids[roots[nodes]]}
    return pa.table({"key": candidates["key"], "n_links": n_links, **edges}).filter(
        n_links > 0
    )
