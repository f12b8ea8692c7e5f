"""Weighted PageRank.

A node's score is a *base* score common to all nodes, plus contributions from its incoming edges.
In a marketplace most nodes only buy, so they have no incoming edges and their score is the base.
Their edge weights are therefore pre-aggregated per target, and only edges between nodes with
incoming edges are iterated. The base is modeled as a virtual node with a null ID, so each
iteration is one join and one aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidhouse.operators.joins import skew_join
from bidhouse.sources.scratch import materialize, replace_materialized

# Iterations between checkpoints. Limits recomputation after executor loss.
CHECKPOINT_INTERVAL = 5


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute a `score` per `node` from edges (`source`, `target`, positive `weight`; no nulls).

    Scores start uniform and sum to 1. The score of a dangling node (one with no outgoing edges)
    is redistributed evenly across all nodes.
    """
    edges = materialize(edges.select("source", "target", "weight"))
    nodes = materialize(_build_nodes(edges))
    uniform_score = 1 / (nodes.count() or 1)
    transitions = replace_materialized(
        edges, _transition_weights(edges, nodes, uniform_score)
    )

    is_base = F.col("node").isNull()
    base_node = F.lit(None).cast(nodes.schema["node"].dataType).alias("node")
    state = nodes.limit(1).select(base_node, F.lit(uniform_score).alias("value"))
    checkpoint = None
    for iteration in range(1, iterations + 1):
        contributions = skew_join(
            transitions,
            state.withColumnRenamed("node", "source"),
            ["source"],
            nulls_match=True,
        )
        damped_sum = damping * F.sum(F.col("share") * F.col("value"))
        state = contributions.groupBy("node").agg(
            (damped_sum + F.when(is_base, uniform_score).otherwise(0.0)).alias("value")
        )
        if iteration % CHECKPOINT_INTERVAL == 0 or iteration == iterations:
            state = checkpoint = (
                materialize(state)
                if checkpoint is None
                else replace_materialized(checkpoint, state)
            )

    base_score = state.filter(is_base).select("value").scalar()
    scored = nodes.join(state.withColumnRenamed("value", "inflow"), "node", "left")
    return scored.select("node", (F.zeroifnull("inflow") + base_score).alias("score"))


def _build_nodes(edges: DataFrame) -> DataFrame:
    endpoints = edges.unpivot("weight", ["source", "target"], "end", "node")
    is_outgoing = F.col("end") == "source"
    return endpoints.groupBy("node").agg(
        F.sum(F.when(is_outgoing, F.col("weight"))).alias("out_weight"),
        F.bool_or(~is_outgoing).alias("receives"),
    )


def _transition_weights(
    edges: DataFrame, nodes: DataFrame, uniform_score: float
) -> DataFrame:
    """Compute the `share` of each `source`'s value that is propagated to each `node`.

    An edge propagates the base score plus any incoming contributions of its source. Since scores
    sum to 1, its contribution to the target is subtracted evenly from the base score of all nodes.
    """
    base_node = F.lit(None)
    source_nodes = F.when(F.col("receives"), F.array("source", base_node)).otherwise(
        F.array(base_node)
    )
    coefficient = F.when(F.col("node").isNull(), -uniform_score).otherwise(1.0)
    return (
        skew_join(edges, nodes.withColumnRenamed("node", "source"), ["source"])
        .withColumn("source", F.explode(source_nodes))
        .withColumn("node", F.explode(F.array("target", base_node)))
        .groupBy("source", "node")
        .agg(F.sum(coefficient * F.col("weight") / F.col("out_weight")).alias("share"))
    )
