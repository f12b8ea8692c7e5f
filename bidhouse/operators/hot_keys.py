"""Detect keys that are too large for one task and split their rows into ordered slices.

As in range partitioning, slice boundaries are estimated from a sample, which costs a count and one
extra scan. The sample only affects how work is distributed across tasks, never the results.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidhouse.functions.hints import pushdown_barrier
from bidhouse.session import shuffle_partitions
from bidhouse.sources.scratch import materialize

SAMPLES_PER_SLICE = 32
# Caps the sample size and the number of boundaries and hot keys, regardless of input size.
MIN_SLICES, MAX_SLICES = 32, 16_384
ROWS_PER_TASK = 500_000


def hot_keys(
    df: DataFrame,
    key: str,
    order_by: Column,
    num_partitions: int = 0,
    row_count: int | None = None,
) -> DataFrame:
    """Return the keys that span more than one slice, with their sorted boundaries in `_cuts`.

    The result is materialized so that all consumers and task retries see the same boundaries.
    Pass `num_partitions` if the target partition count exceeds the session's shuffle partitions.
    Pass `row_count` to skip counting the rows; an estimate is sufficient.
    """
    row_count = df.count() if row_count is None else row_count
    fraction = min(
        1.0, _slice_count(df, num_partitions) * SAMPLES_PER_SLICE / max(row_count, 1)
    )
    sample_index = F.row_number().over(Window.partitionBy(key).orderBy("_position")) - 1
    boundaries = (
        df.select(key, order_by.alias("_position"))
        .sample(fraction, seed=1)
        .withColumn(
            "_is_cut", (sample_index > 0) & (sample_index % SAMPLES_PER_SLICE == 0)
        )
        .filter("_is_cut")
        .groupBy(key)
        .agg(F.sort_array(F.collect_set("_position")).alias("_cuts"))
    )
    return F.broadcast(materialize(boundaries))


def repartition_non_hot_keys(
    df: DataFrame, key: str, row_count: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of non-hot keys, repartitioned by `key`, and the excluded `hot_keys`.

    The partition count scales with the row count to keep task size bounded. Adaptive execution
    would size partitions by compressed bytes, but sorting or aggregating narrow rows takes dozens
    of times that much memory.

    The key must not be null. `df` is scanned several times; passing `row_count` saves one scan.
    """
    row_count = df.count() if row_count is None else row_count
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(ceil(row_count / ROWS_PER_TASK), cores)
    hot_keys_df = hot_keys(df, key, F.lit(0), num_partitions, row_count)
    return (
        df.join(hot_keys_df, key, "left_anti").repartition(num_partitions, key),
        hot_keys_df,
    )


def with_slice(df: DataFrame, key: str, order_by: Column) -> DataFrame:
    """Add a `_slice` index that increases with `order_by` for hot keys and is null otherwise.

    The index is 2n between the key's boundaries n - 1 and n, and 2n + 1 exactly on boundary n.
    """
    boundaries = F.col("_cuts")

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(boundaries, index + step - 1) < order_by, index + step
        ).otherwise(index)

    def to_slice_index(index: Column) -> Column:
        return 2 * index + F.get(boundaries, index).eqNullSafe(order_by).cast("int")

    # Binary search in a single expression. A column per step would make planning time exponential.
    step_sizes = [2**power for power in reversed(range(_slice_count(df).bit_length()))]
    slice_index = F.when(
        boundaries.isNotNull(),
        F.aggregate(F.lit(step_sizes), F.lit(0), advance, to_slice_index),
    )
    hot_keys_df = hot_keys(df, key, order_by).withColumnRenamed(key, "_hot_key")
    with_boundaries = df.join(
        hot_keys_df, F.col(key).eqNullSafe(F.col("_hot_key")), "left"
    )
    return with_boundaries.select(
        *df.columns, pushdown_barrier(slice_index).alias("_slice")
    )


def _slice_count(df: DataFrame, num_partitions: int = 0) -> int:
    """Return the target number of equal-sized slices: four per partition, clamped to the limits."""
    return min(
        max(4 * shuffle_partitions(df.sparkSession), 4 * num_partitions, MIN_SLICES),
        MAX_SLICES,
    )
