"""DataFrame helpers shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def union_labelled(
    label_col: str, dfs_by_label: Mapping[str | int, DataFrame]
) -> DataFrame:
    """Union the DataFrames, prepending each one's label as `label_col`."""
    return union_all(
        df.select(F.lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key by the `order_by` columns, with nulls sorting lowest.

    The remaining columns break ties, so the result does not depend on partitioning. Using an
    aggregate instead of a window lets Spark partially aggregate hot keys before the shuffle.
    """
    tiebreak_cols = [
        column for column in df.columns if column not in (*keys, *order_by)
    ]
    max_rows = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *tiebreak_cols)).alias("_row")
    )
    return max_rows.select(*keys, "_row.*").select(df.columns)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `rank_col`.

    Spark applies limits of up to 1,000 in each task before the shuffle, so a large group is not
    sent to a single task in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)
