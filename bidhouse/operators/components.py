"""Connected components by randomized contraction (Bögeholz, Brand and Todor, 2020).

Each step ranks the nodes pseudo-randomly, maps every node to the minimum of itself and its
neighbors, and rewrites the edges between the merged nodes. The graph shrinks by a constant factor
per step, so even a long chain takes a logarithmic number of progressively cheaper steps. No step
collects a node's neighbors or a component's members into a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidhouse.operators.joins import skew_join
from bidhouse.sources.scratch import materialize, release, replace_materialized

EDGES_PER_TASK = 50_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one row per `node` with its `component`, given undirected edges (`a`, `b`).

    A component is identified by one of its nodes. The result is materialized, and the caller may
    `release` it.
    """
    merge_maps = []
    edges = materialize(edges.select("a", "b"))
    while (edge_count := edges.count()) or not merge_maps:
        # Scale the partition count down with the graph to avoid small files in the last steps.
        num_partitions = edge_count // EDGES_PER_TASK + 1
        merge_maps.append(
            materialize(
                _merge_targets(edges, step=len(merge_maps)).coalesce(num_partitions)
            )
        )
        edges = replace_materialized(
            edges, _contract_edges(edges, merge_maps[-1]).coalesce(num_partitions)
        )
    release(edges)

    # Propagate labels from the last, smallest graph back to the first. Materialize each step so
    # that the next join has size statistics and shuffles only if its input is large.
    labels = merge_maps.pop()
    for merge_map in reversed(merge_maps):
        final_labels = labels.select(
            F.col("node").alias("component"), F.col("component").alias("_final")
        )
        relabeled = skew_join(merge_map, final_labels, ["component"], "left").select(
            "node", F.coalesce("_final", "component").alias("component")
        )
        labels = replace_materialized(labels, relabeled)
        release(merge_map)
    return labels


def _merge_targets(edges: DataFrame, step: int) -> DataFrame:
    """Map each node to the node it merges into.

    The first step uses natural node order, which collapses a star centered on its smallest node.
    """

    def sort_key(node_col: str) -> Column:
        rank = F.xxhash64(F.lit(step), node_col) if step else F.lit(0)
        return F.struct(rank.alias("rank"), F.col(node_col).alias("node"))

    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(sort_key("a"), sort_key("b")).alias("first"),
    )
    return endpoints.groupBy("node").agg(F.min("first")["node"].alias("component"))


def _contract_edges(edges: DataFrame, merge_map: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = skew_join(
            edges.withColumnRenamed(endpoint, "node"), merge_map, ["node"]
        )
        edges = edges.drop("node").withColumnRenamed("component", endpoint)
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()
