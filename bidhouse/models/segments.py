"""Segment buyers by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidhouse.functions.amounts import is_finite
from bidhouse.models.clustering import with_cluster
from bidhouse.sources.scratch import materialize

RFM_COLUMNS = ("recency_days", "offer_count", "mean_amount")
# A standard deviation below this is floating-point noise, so the feature is treated as constant.
SPREAD_EPSILON = 1e-12


def segment_buyers(
    transactions: DataFrame, as_of: date, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Compute each buyer's RFM metrics from offers before `as_of` and assign a k-means `segment`.

    The metrics are heavy-tailed, so they are log-transformed and standardised before clustering.
    """
    is_valid_amount = is_finite("transaction") & (F.col("transaction") > 0)
    buyers = materialize(
        transactions.filter(is_valid_amount & (F.col("date_transaction") < as_of))
        .groupBy("transactioner")
        .agg(
            F.date_diff(F.lit(as_of), F.max("date_transaction")).alias("recency_days"),
            F.count("*").alias("offer_count"),
            F.avg("transaction").alias("mean_amount"),
        )
    )
    feature_cols = _standardised_log_features(buyers)
    if not feature_cols:
        return buyers.withColumn("segment", F.lit(0))
    features_df = buyers.withColumn("features", array_to_vector(F.array(*feature_cols)))
    return with_cluster(
        features_df, "segment", num_segments, seed, steps=100, tolerance=0.01
    )


def _standardised_log_features(buyers: DataFrame) -> list[Column]:
    """Return the log RFM metrics scaled to zero mean and unit variance, dropping constant ones."""
    log_cols = [F.log(col_name) for col_name in RFM_COLUMNS]
    moments = buyers.agg(
        *(F.array(F.avg(log_col), F.stddev_pop(log_col)) for log_col in log_cols)
    ).first()
    return [
        (log_col - mean) / stddev
        for log_col, (mean, stddev) in zip(log_cols, moments)
        if stddev is not None and stddev > SPREAD_EPSILON
    ]
