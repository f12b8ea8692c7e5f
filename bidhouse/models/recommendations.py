"""Recommend items that a buyer has not made an offer for.

Scoring every item for every buyer would require a cross join. Instead, buyers are grouped into a
few taste clusters, and items are ranked by popularity within each cluster. For a buyer who has made
offers on n items, the cluster's top n + k contain at least k unseen items, so only those are
considered as candidates.

Embeddings come from reflective random indexing (Cohen, Schvaneveldt and Widdows, 2010): item
vectors are initialized randomly, then buyer and item vectors are alternately updated by averaging
each other. Each step aggregates by the natural key, so map-side partial aggregation combines hot
buyer and item keys before the shuffle.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidhouse.models.clustering import with_cluster
from bidhouse.operators.frames import top_per_group
from bidhouse.operators.joins import skew_join
from bidhouse.operators.running import sum_before, with_running_aggregates
from bidhouse.sources.scratch import materialize, replace_materialized

NUM_TASTE_CLUSTERS = 24
EMBEDDING_DIM = 16
PROPAGATION_ROUNDS = 2
# Weight of in-cluster popularity relative to global popularity, which orders a cluster's long tail.
MEMBER_WEIGHT = 2 * NUM_TASTE_CLUSTERS
RANKS_PER_TASK = 10_000


def recommend_items(
    transactions: DataFrame, cutoff: date, top_k: int = 10, seed: int = 0
) -> DataFrame:
    """Return the `top_k` unseen items for each buyer active before `cutoff`."""
    history = transactions.filter(
        F.col("item_id").isNotNull() & (F.col("date_transaction") < cutoff)
    )
    interactions = materialize(history.select("transactioner", "item_id").distinct())
    if interactions.isEmpty():
        return interactions.select("transactioner", F.lit(1).alias("place"), "item_id")
    items = interactions.groupBy("item_id").agg(F.count("*").alias("all_buyers"))
    buyers = _cluster_buyers(interactions, seed)

    num_candidates = F.col("known_items") + top_k
    last_rank = F.least(F.col("first_rank") + RANKS_PER_TASK, num_candidates) - 1
    candidate_ranks = (
        buyers.withColumn(
            "first_rank",
            F.explode(_rank_sequence(F.lit(0), num_candidates - 1, RANKS_PER_TASK)),
        )
        .repartition("transactioner", "first_rank")
        .select(
            "transactioner",
            "taste",
            F.explode(_rank_sequence("first_rank", last_rank)).alias("rank"),
        )
    )
    # Prevent a broadcast of `candidate_ranks`: Spark's size estimate ignores the explodes.
    candidates = skew_join(
        candidate_ranks.hint("merge"),
        _rank_items_per_cluster(buyers, items, interactions),
        ["taste", "rank"],
    )
    unseen_items = candidates.join(
        interactions, ["transactioner", "item_id"], "left_anti"
    )
    top_items = top_per_group(
        unseen_items,
        ["transactioner"],
        [F.col("rank"), F.col("item_id")],
        top_k,
        "place",
    )
    return top_items.select("transactioner", "place", "item_id")


def _rank_sequence(first: Column | str, last: Column, step: int = 1) -> Column:
    return F.sequence(first, last, F.lit(step))


def _cluster_buyers(interactions: DataFrame, seed: int) -> DataFrame:
    """Return each buyer's `known_items` count and `taste` cluster."""
    dim_cols = [f"axis_{i}" for i in range(EMBEDDING_DIM)]
    random_init = {
        dim: F.xxhash64("item_id", F.lit(dim), F.lit(seed)) / 2.0**63
        for dim in dim_cols
    }
    buyers = materialize(
        _compute_buyer_embeddings(interactions.withColumns(random_init), dim_cols)
    )
    for _ in range(PROPAGATION_ROUNDS):
        # Subtract the global mean, or the embeddings would collapse onto their common component.
        weight = F.col("known_items")
        global_mean = buyers.agg(
            *(F.sum(weight * F.col(dim)) / F.sum(weight) for dim in dim_cols)
        ).first()
        centred = (
            (F.avg(dim) - mean).alias(dim) for dim, mean in zip(dim_cols, global_mean)
        )
        items = (
            skew_join(interactions, buyers, ["transactioner"])
            .groupBy("item_id")
            .agg(*centred)
        )
        buyers = replace_materialized(
            buyers,
            _compute_buyer_embeddings(
                skew_join(interactions, items, ["item_id"]), dim_cols
            ),
        )

    features_df = buyers.withColumn(
        "features", array_to_vector(F.array(*dim_cols))
    ).drop(*dim_cols)
    clustered_df = with_cluster(
        features_df, "taste", NUM_TASTE_CLUSTERS, seed, steps=10, tolerance=0.02
    )
    return replace_materialized(buyers, clustered_df)


def _compute_buyer_embeddings(
    interactions: DataFrame, dim_cols: list[str]
) -> DataFrame:
    """Sum each buyer's item vectors and L2-normalize, since magnitude only reflects activity."""
    sums = interactions.groupBy("transactioner").agg(
        F.count("*").alias("known_items"), *(F.sum(dim).alias(dim) for dim in dim_cols)
    )
    norm = F.greatest(
        F.sqrt(sum(F.col(dim) * F.col(dim) for dim in dim_cols)), F.lit(1e-12)
    )
    normalized = {dim: F.col(dim) / F.col("length") for dim in dim_cols}
    return sums.withColumn("length", norm).withColumns(normalized).drop("length")


def _rank_items_per_cluster(
    buyers: DataFrame, items: DataFrame, interactions: DataFrame
) -> DataFrame:
    """Compute each item's zero-based `rank` per taste cluster: the count of higher-scoring items.

    A hash breaks ties, so few items share a rank even when many are equally popular.
    """
    popularity = (
        skew_join(interactions, buyers, ["transactioner"])
        .groupBy("taste", "item_id")
        .count()
    )
    tie_breaker = F.hash("item_id") / 2**32
    score = MEMBER_WEIGHT * F.zeroifnull("count") + F.col("all_buyers") + tie_breaker
    scores = materialize(
        items.withColumn("taste", F.explode(F.lit(list(range(NUM_TASTE_CLUSTERS)))))
        .join(popularity, ["taste", "item_id"], "left")
        .select("taste", "item_id", score.alias("score"))
    )
    return with_running_aggregates(
        scores, "taste", -F.col("score"), rank=sum_before(F.lit(1))
    ).drop("score")
