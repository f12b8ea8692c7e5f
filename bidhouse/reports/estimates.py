"""Approximate aggregates that scan the data once and shuffle only mergeable sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidhouse.functions.amounts import is_finite
from bidhouse.functions.times import month_start

# 2^14 registers give a standard error of about 0.8%.
HLL_PRECISION = 14
# Bounds a quantile's relative rank error at 1/2000.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# This many counters keeps a frequent value's count error below 0.05% of the total row count.
TRACKED_VALUES = 6000
# Number of per-task sketches combined in each intermediate merge, before the final merge.
MERGE_FAN_IN = 512
# A single task merges all of a month's sketches, so cap the number of tasks that produce them.
MAX_SKETCHING_TASKS = 16_384


def monthly_buyer_sketches(transactions: DataFrame) -> DataFrame:
    """Return each month's exact transaction count and a HyperLogLog sketch of its buyers."""
    return (
        _by_month(transactions)
        .groupBy("month_start")
        .agg(
            F.count("*").alias("transaction_count"),
            F.hll_sketch_agg("transactioner", HLL_PRECISION).alias("buyers"),
        )
    )


def distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per month, per year and overall from the monthly sketches."""
    periods = F.array(
        F.date_format("month_start", "yyyy-MM"),
        F.date_format("month_start", "yyyy"),
        F.lit("all"),
    )
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("transaction_count").alias("transaction_count"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyer_estimate"),
        )
    )


def amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate the monthly median and upper quantiles of finite offer amounts."""
    estimates = F.percentile_approx(
        "transaction", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        _by_month(transactions.filter(is_finite("transaction")))
        .groupBy("month_start")
        .agg(
            F.count("*").alias("value_count"),
            *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.0045
) -> DataFrame:
    """Return each column's values whose estimated fraction of rows is at least `min_support`."""
    string_cols = [F.col(column).cast("string") for column in columns]
    unpivoted_df = df.select(string_cols).unpivot(
        [], list(columns), "column_name", "value"
    )
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("value"), F.lit(TRACKED_VALUES)
    )
    partial_sketches_df = (
        unpivoted_df.withColumn("lane", F.floor(F.spark_partition_id() / MERGE_FAN_IN))
        .groupBy("column_name", "lane")
        .agg(sketch.alias("sketch"), F.count("*").alias("total"))
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(TRACKED_VALUES)
    )
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(math.ceil(2 / min_support))
    )
    return (
        partial_sketches_df.groupBy("column_name")
        .agg(merged_sketch.alias("sketch"), F.sum("total").alias("total"))
        .select(
            "column_name", "total", F.inline(top_k).alias("key_value", "row_estimate")
        )
        .filter(
            F.col("key_value").isNotNull()
            & (F.col("row_estimate") >= min_support * F.col("total"))
        )
        .drop("total")
    )


def _by_month(transactions: DataFrame) -> DataFrame:
    dated_df = transactions.filter(F.col("date_transaction").isNotNull())
    with_month_df = dated_df.withColumn("month_start", month_start("date_transaction"))
    return with_month_df.coalesce(MAX_SKETCHING_TASKS)
