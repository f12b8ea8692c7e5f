"""Deterministic fixed-size random sampling that depends only on row content and a seed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidhouse.operators.frames import top_per_group


def sample_per_group(
    df: DataFrame, group_col: str, sample_size: int, seed: int
) -> DataFrame:
    """Sample `sample_size` rows per group without replacement, numbered from 1 in `draw`.

    Each row's content is hashed to a pseudo-random sort key and the smallest keys are selected, so
    the sample is independent of row order and partitioning. Exact duplicates each need their own
    key. The smallest order statistics of n duplicates are generated directly as cumulative sums of
    exponential spacings (Renyi, 1953), so even a billion duplicates need only `sample_size` keys.
    """
    row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    copy_indices = F.sequence(
        F.lit(0), F.least("_copies", F.lit(sample_size)).cast("int") - 1
    )
    row_json = F.to_json(F.struct(*df.columns))
    spacing = -F.log(_uniform(F.lit(seed), row_json, F.col("_turn")))
    remaining_copies = F.col("_copies") - F.col("_turn")
    sort_key = F.sum(spacing / remaining_copies).over(
        Window.partitionBy(*df.columns).orderBy("_turn")
    )
    candidates = row_counts.withColumn("_turn", F.explode(copy_indices)).withColumn(
        "_wait", sort_key
    )
    sampled = top_per_group(
        candidates, [group_col], [F.col("_wait")], sample_size, "draw"
    )
    return sampled.select(
        group_col, "draw", *(column for column in df.columns if column != group_col)
    )


def _uniform(*values: Column) -> Column:
    """Hash the values to a deterministic, uniformly distributed number in (0, 1]."""
    return (F.shiftrightunsigned(F.xxhash64(*values), 11) + 1) / float(2**53)
