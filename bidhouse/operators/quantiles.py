"""Exact quantiles per key, for groups of any size.

Spark's built-in `percentile` holds all distinct values of a key in one task's memory. This module
instead ranks the values with a running count and selects those at the target ranks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidhouse.operators.running import sum_before, sum_overall, with_running_aggregates


def with_ranks(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Add the rank and group size columns required by `quantile`.

    Values in `value_col` must be finite. `df` is scanned several times.
    """
    one = F.lit(1)
    return with_running_aggregates(
        df, key, F.col(value_col), _smaller=sum_before(one), _size=sum_overall(one)
    )


def quantile(value_col: str, probability: float) -> Column:
    """Build a quantile aggregate for the output of `with_ranks`, grouped by the same key.

    The result is the value at zero-based position probability * (n - 1) in ascending order,
    linearly interpolated between adjacent values.
    """
    position = probability * (F.col("_size") - 1)
    lower = F.max(F.when(F.col("_smaller") <= F.floor(position), F.col(value_col)))
    upper = F.max(F.when(F.col("_smaller") <= F.ceil(position), F.col(value_col)))
    return lower + F.max(position - F.floor(position)) * (upper - lower)
