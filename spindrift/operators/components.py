"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration assigns every node a leader, the node with the lowest hash in its neighbourhood, and
rewrites the edges to connect leaders. The graph shrinks by a constant factor per iteration for any
topology, so even a chain of a million nodes converges in about twenty iterations. An iteration is
one aggregation and two joins; no component or neighbourhood is ever collected into a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from spindrift.operators.joins import with_join_hint
from spindrift.session import checkpoint


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a `component` column to `nodes` with the id of each component's representative node.

    `nodes` has a unique bigint column `node`. `edges` is undirected, with endpoints `a` and `b`.
    """
    leader_mappings: list[tuple[DataFrame, int]] = []
    edges = checkpoint(_deduplicate_edges(edges))
    while edge_count := edges.count():
        leaders = checkpoint(_choose_leaders(edges, seed=len(leader_mappings)))
        max_nodes = 2 * edge_count
        leader_mappings.append((leaders, max_nodes))
        for endpoint in ("a", "b"):
            edges = _map_to_leaders(edges, endpoint, leaders, max_nodes)
        edges = checkpoint(_deduplicate_edges(edges))

    labelled_df = nodes.withColumn("component", col("node"))
    if not leader_mappings:
        return labelled_df
    # Compose the mappings in reverse, smallest first, to keep total work linear in the node count.
    final_mapping = leader_mappings.pop()
    for leaders, max_nodes in reversed(leader_mappings):
        final_mapping = _map_to_leaders(leaders, "leader", *final_mapping), max_nodes
    return _map_to_leaders(labelled_df, "component", *final_mapping)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    normalised_df = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return normalised_df.filter(col("a") != col("b")).distinct()


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col)

    min_hash_endpoint = when(hash_node("a") < hash_node("b"), col("a")).otherwise(
        col("b")
    )
    candidates_df = edges.select(
        explode(array("a", "b")).alias("node"), min_hash_endpoint.alias("offer")
    )
    return candidates_df.groupBy("node").agg(
        min_by("offer", hash_node("offer")).alias("leader")
    )


def _map_to_leaders(
    df: DataFrame, column: str, leaders: DataFrame, max_nodes: int
) -> DataFrame:
    """Replace each node id in `column` with its leader, leaving unmapped ids unchanged."""
    mapping_df = leaders.select(
        col("node").alias(column), col("leader").alias("_moved")
    )
    joined_df = df.join(with_join_hint(mapping_df, max_nodes), column, "left")
    return joined_df.withColumn(column, coalesce("_moved", column)).select(*df.columns)
