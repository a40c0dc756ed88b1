"""Graph reachability and connected components using iterative joins.

Both run to convergence with no iteration limit. Each iteration is materialized to scratch storage
to truncate lineage, so losing an executor costs only part of one iteration. Only the final result
is retained.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from duewatch.operators.joins import lookup, filter_by_keys
from duewatch.storage.scratch import (
    materialize,
    materialize_result,
    create_scratch_folder,
)


def find_descendants(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each `node` reachable from each `root`, excluding itself, with the minimum `hops`.

    Args:
        roots: Node IDs in a `root` column.
        edges: `parent` and `child` pairs; duplicates, self-loops and cycles are allowed.
    """
    return materialize_result(
        roots.sparkSession, lambda: _find_descendants(roots, edges), "descendants"
    )


def _find_descendants(roots: DataFrame, edges: DataFrame) -> DataFrame:
    edges = materialize(edges.where(col("parent") != col("child")).distinct(), "links")
    start_nodes = roots.select(
        "root", col("root").alias("parent"), lit(0).alias("hops")
    )
    # Most nodes are leaves, so traverse only internal nodes and add the last hop in a single join.
    parents = edges.select(col("parent").alias("child"))
    internal_edges = materialize(
        filter_by_keys(edges, parents, ["child"]), "onward-links"
    )
    return (
        start_nodes.unionByName(_breadth_first_search(start_nodes, internal_edges))
        .join(edges, "parent")
        .where(col("child") != col("root"))
        .groupBy("root", col("child").alias("node"))
        .agg((F.min("hops") + 1).alias("hops"))
    )


def _breadth_first_search(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the distinct nodes reachable from each root, as `parent`, with their hop counts."""
    spark = start_nodes.sparkSession
    folder = create_scratch_folder(spark, "reached")
    reader = spark.read.schema(start_nodes.schema).option("recursiveFileLookup", "true")
    frontier, hops = start_nodes, 0
    while hops == 0 or not frontier.isEmpty():
        hops += 1
        next_nodes = frontier.join(edges, "parent").select(
            "root", col("child").alias("parent")
        )
        unvisited = (
            next_nodes.where(col("parent") != col("root"))
            .distinct()
            .join(reader.parquet(folder), ["root", "parent"], "left_anti")
        )
        unvisited.withColumn("hops", lit(hops)).write.parquet(f"{folder}/{hops}")
        frontier = reader.parquet(f"{folder}/{hops}")
    return reader.parquet(folder)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` connected to another node with the smallest node ID in its `component`.

    Uses randomized contraction: each iteration merges every node into the node with the lowest hash
    among itself and its neighbours. This shrinks the graph by a constant factor, so even a long
    chain takes a logarithmic number of iterations, and the edge count never grows (Boegeholz, Brand
    and Todor, ICDE 2020).

    Args:
        edges: Undirected edges in the columns `node` and `neighbour`.
    """
    return materialize_result(
        edges.sparkSession, lambda: _contract_graph(edges), "components"
    )


def _contract_graph(edges: DataFrame) -> DataFrame:
    reversed_edge = struct(
        col("neighbour").alias("node"), col("node").alias("neighbour")
    )
    graph = _drop_self_loops(
        edges.select(inline(array(struct("node", "neighbour"), reversed_edge)))
    )
    leader_mappings = []
    for seed in count():
        leader = least(_priority("node", seed), F.min(_priority("neighbour", seed)))[
            "id"
        ]
        leaders = materialize(
            graph.groupBy("node").agg(leader.alias("leader")), "leaders"
        )
        leader_mappings.append(leaders)
        graph = _drop_self_loops(
            _relabel_nodes(_relabel_nodes(graph, "node", leaders), "neighbour", leaders)
        )
        if graph.isEmpty():
            break

    # Compose the mappings in reverse order, since later ones are smaller.
    final_leaders = leader_mappings.pop()
    while leader_mappings:
        final_leaders = _relabel_nodes(leader_mappings.pop(), "leader", final_leaders)
    final_leaders = materialize(final_leaders, "merged")
    component_ids = final_leaders.groupBy("leader").agg(
        F.min("node").alias("component")
    )
    return lookup(final_leaders, component_ids, ["leader"], "inner").drop("leader")


def _priority(node_col: str, seed: int) -> Column:
    """Build the leader sort key. Seed 0 uses IDs to contract a star around its lowest ID at once."""
    rank = xxhash64(node_col, lit(seed)) if seed else lit(0)
    return struct(rank.alias("rank"), col(node_col).alias("id"))


def _relabel_nodes(df: DataFrame, node_col: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in `node_col` with its leader, if it has one."""
    joined = lookup(df, leaders.toDF(node_col, "_next"), [node_col])
    return joined.withColumn(node_col, coalesce("_next", node_col)).drop("_next")


def _drop_self_loops(graph: DataFrame) -> DataFrame:
    return materialize(graph.where(col("node") != col("neighbour")).distinct(), "edges")
