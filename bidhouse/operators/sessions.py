"""Per-key sessionization based on an inactivity gap."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidhouse.functions.times import to_microseconds, period_index
from bidhouse.operators.hot_keys import repartition_non_hot_keys
from bidhouse.operators.joins import skew_join


def sessionize(
    df: DataFrame, key: str, time_col: str, gap: timedelta, aggregates: Sequence[Column]
) -> DataFrame:
    """Return one row per session with `key`, `started_at`, `ended_at` and the `aggregates`.

    A session continues while the key's next row occurs within `gap` (inclusive).
    `key` and `time_col` must not contain nulls. `df` is scanned several times.
    """
    non_hot_rows, hot_keys_df = repartition_non_hot_keys(df, key)
    non_hot_labeled = _with_session_start(non_hot_rows, key, time_col, time_col, gap)
    hot_labeled = _with_session_start_by_period(
        df.join(hot_keys_df, key, "left_semi"), key, time_col, gap
    )

    # Aggregate before the union so that non-hot keys reuse the shuffle from their window.
    def aggregate_sessions(labeled: DataFrame) -> DataFrame:
        return labeled.groupBy(key, "started_at").agg(
            F.max(time_col).alias("ended_at"), *aggregates
        )

    return aggregate_sessions(non_hot_labeled).unionByName(
        aggregate_sessions(hot_labeled)
    )


def _with_session_start(
    intervals: DataFrame, key: str, start_col: str, end_col: str, gap: timedelta
) -> DataFrame:
    """Label non-overlapping time intervals with their session's start time."""
    window = Window.partitionBy(key).orderBy(start_col)
    idle_micros = F.unix_micros(start_col) - F.unix_micros(F.lag(end_col).over(window))
    session_start = F.when(
        idle_micros.isNull() | (idle_micros > to_microseconds(gap)), F.col(start_col)
    )
    with_starts = intervals.withColumn("started_at", session_start)
    return with_starts.withColumn("started_at", F.max("started_at").over(window))


def _with_session_start_by_period(
    df: DataFrame, key: str, time_col: str, gap: timedelta
) -> DataFrame:
    """Label rows with their session's start time without sorting a key's rows in one task.

    Rows in the same time bucket of length `gap` always share a session. Only one interval per
    bucket is sorted, so the sort size depends on the time range rather than the row count.
    """
    df = df.withColumn("_period", period_index(time_col, gap))
    intervals = df.groupBy(key, "_period").agg(
        F.min(time_col).alias("_from"), F.max(time_col).alias("_to")
    )
    session_starts = _with_session_start(intervals, key, "_from", "_to", gap).select(
        key, "_period", "started_at"
    )
    return skew_join(df, session_starts, [key, "_period"])
