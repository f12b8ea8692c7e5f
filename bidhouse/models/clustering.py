"""Assign rows to k-means clusters."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame

NUM_ATTEMPTS = 3


def with_cluster(
    df: DataFrame,
    prediction_col: str,
    num_clusters: int,
    seed: int,
    steps: int,
    tolerance: float,
) -> DataFrame:
    """Fit k-means and replace the `features` vector column with a cluster id in `prediction_col`.

    Training stops after `steps` iterations, or once no centroid moves more than `tolerance`. If any
    cluster is empty, it is retried with a new seed, up to `NUM_ATTEMPTS` attempts in total.
    """
    # Spark's block solver fails if there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=num_clusters,
        maxIter=steps,
        tol=tolerance,
        predictionCol=prediction_col,
        solver="row",
    )
    for attempt in range(NUM_ATTEMPTS):
        model = kmeans.setSeed(seed + attempt).fit(df)
        if all(model.summary.clusterSizes):
            break
    return model.transform(df).drop("features")
