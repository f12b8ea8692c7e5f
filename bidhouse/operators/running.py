"""Skew-tolerant running sums and maxima per key.

A standard window sorts each key in a single task. This module splits the rows of a hot key into
ordered slices, runs the window within each slice, and joins a small offset table with the totals
of the preceding slices. The rows are still shuffled only once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType
from pyspark.sql.window import WindowSpec

from bidhouse.operators.hot_keys import with_slice


@dataclass(frozen=True)
class RunningAggregate:
    """A per-key aggregate and the function that combines two of its partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    whole_key: bool = False

    def over(self, value: Column, window: WindowSpec) -> Column:
        end = Window.unboundedFollowing if self.whole_key else -1
        return self.aggregate(value).over(
            window.rangeBetween(Window.unboundedPreceding, end)
        )

    def total(self, partial: Column, offset: Column) -> Column:
        """Merge a slice's partial result and offset. A whole-key offset already includes the slice."""
        return (
            F.coalesce(offset, partial)
            if self.whole_key
            else self.combine(partial, offset)
        )


def sum_before(value: Column) -> RunningAggregate:
    """Define a sum over the key's strictly preceding rows; 0 if there are none."""
    return RunningAggregate(value, F.sum, _add)


def max_before(value: Column) -> RunningAggregate:
    """Define a maximum over the key's strictly preceding rows; null if there are none."""
    return RunningAggregate(value, F.max, F.greatest)


def sum_overall(value: Column) -> RunningAggregate:
    """Define a sum over all of the key's rows."""
    return RunningAggregate(value, F.sum, _add, whole_key=True)


def with_running_aggregates(
    rows: DataFrame, key: str, order_by: Column, **aggregates: RunningAggregate
) -> DataFrame:
    """Add one column per aggregate. Rows tied on `order_by` do not count as preceding each other.

    Null keys form their own group. `order_by` must be numeric and non-null. `rows` is scanned
    several times, so materialize it first if it is expensive to compute.
    """
    sliced = with_slice(rows, key, order_by)

    # Rows in an odd slice all tie on `order_by` and are independent, so the slice can be salted.
    salt = F.when(F.col("_slice").bitwiseAND(1) == 1, F.spark_partition_id())
    slice_window = Window.partitionBy(key, "_slice", "_lane")
    # A range frame that ends at -1 needs an integer sort key.
    is_integral = isinstance(rows.select(order_by).schema[0].dataType, IntegralType)
    rank = (
        order_by if is_integral else F.dense_rank().over(slice_window.orderBy(order_by))
    )
    ranked = sliced.withColumn("_lane", salt).withColumn("_rank", rank)
    rank_window = slice_window.orderBy("_rank")
    partials = ranked.withColumns(
        {name: agg.over(agg.value, rank_window) for name, agg in aggregates.items()}
    )

    # Safe to broadcast: at most three rows per boundary, and at most MAX_SLICES boundaries.
    offsets = F.broadcast(
        _slice_offsets(sliced.dropna(subset="_slice"), key, aggregates)
    )
    same_slice = F.col(key).eqNullSafe(F.col("_key")) & (
        F.col("_slice") == F.col("_into")
    )
    totals = [
        agg.total(F.col(name), F.col("_carried")[name]).alias(name)
        for name, agg in aggregates.items()
    ]
    return partials.join(offsets, same_slice, "left").select(*rows.columns, *totals)


def _slice_offsets(
    hot_rows: DataFrame, key: str, aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """For each hot key slice, aggregate the preceding slices, or all slices if `whole_key`."""
    slice_totals = hot_rows.groupBy(key, "_slice").agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    key_window = Window.partitionBy(key).orderBy("_slice")
    offsets = [
        agg.over(F.col(name), key_window).alias(name)
        for name, agg in aggregates.items()
    ]
    return slice_totals.select(
        F.col(key).alias("_key"),
        F.col("_slice").alias("_into"),
        F.struct(*offsets).alias("_carried"),
    )


def _add(left: Column, right: Column) -> Column:
    return F.zeroifnull(left) + F.zeroifnull(right)
