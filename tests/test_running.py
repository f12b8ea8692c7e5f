"""Compare window operators with brute-force results when a hot key is split into slices."""

from collections import defaultdict
from datetime import date, datetime, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from bidhouse.operators.days import with_trailing_sums
from bidhouse.operators.hot_keys import MAX_SLICES, MIN_SLICES, hot_keys, with_slice
from bidhouse.operators.quantiles import quantile, with_ranks
from bidhouse.operators.running import max_before, sum_before, with_running_aggregates
from bidhouse.operators.sessions import sessionize
from tests.support import assert_rows, make_df, settings

QUANTILE_PROBABILITIES = (0.0, 0.25, 0.5, 0.75, 1.0)


def make_skewed_rows(hot_key, size=1500):
    """Generate rows where about half share the hot key and about half of those tie on `at`."""
    rng = Random(0)

    def sample_position():
        return 40 if rng.random() < 0.5 else rng.randint(-50, 150)

    keys = [hot_key if rng.random() < 0.5 else rng.randint(0, 200) for _ in range(size)]
    return [(key, sample_position(), rng.uniform(-9, 9)) for key in keys]


def make_partitioned_df(spark, rows):
    return make_df(spark, "key bigint, at bigint, value double", rows).repartition(5)


@pytest.mark.parametrize("hot_key", [7, None])
def test_only_hot_key_is_split_into_slices(spark, hot_key):
    df = make_partitioned_df(spark, make_skewed_rows(hot_key))
    sliced_rows = (
        with_slice(df, "key", F.col("at"))
        .dropna(subset="_slice")
        .orderBy("at")
        .collect()
    )
    slice_ids = [row["_slice"] for row in sliced_rows]

    assert_rows(hot_keys(df, "key", F.col("at")).select("key"), [[hot_key]])
    assert [row.key for row in sliced_rows] == [
        row[0] for row in make_skewed_rows(hot_key) if row[0] == hot_key
    ]
    assert slice_ids == sorted(slice_ids)
    assert len({slice_id for slice_id in slice_ids if slice_id % 2}) > 4


@pytest.mark.parametrize("hot_key", [7, None])
def test_quantiles_are_exact_when_ties_span_partitions(spark, hot_key):
    rows = make_skewed_rows(hot_key)
    prices_df = make_partitioned_df(spark, rows).select(
        "key", (F.col("at") / 7).alias("price")
    )
    ranked_df = with_ranks(prices_df, "key", "price")
    result_df = ranked_df.groupBy("key").agg(
        *(quantile("price", p) for p in QUANTILE_PROBABILITIES)
    )

    prices_by_key = defaultdict(list)
    for key, position, _ in rows:
        prices_by_key[key].append(position / 7)
    assert_rows(
        result_df,
        [
            (key, *np.quantile(prices, QUANTILE_PROBABILITIES))
            for key, prices in prices_by_key.items()
        ],
    )


@pytest.mark.parametrize("hot_key", [7, None])
@pytest.mark.parametrize("slices", [MIN_SLICES, MAX_SLICES])
def test_running_aggregates_cover_strictly_preceding_rows(
    spark, monkeypatch, hot_key, slices
):
    monkeypatch.setattr("bidhouse.operators.hot_keys.MIN_SLICES", slices)
    rows = make_skewed_rows(hot_key)
    aggregates = {"earlier": sum_before(F.lit(1)), "best": max_before(F.col("value"))}

    def compute_expected_row(key, position, value):
        preceding_values = [
            row[2] for row in rows if row[0] == key and row[1] < position
        ]
        return (
            key,
            position,
            value,
            len(preceding_values),
            max(preceding_values, default=None),
        )

    result_df = with_running_aggregates(
        make_partitioned_df(spark, rows), "key", F.col("at"), **aggregates
    )
    assert_rows(result_df, [compute_expected_row(*row) for row in rows])


def test_running_aggregates_split_hot_key_across_partitions(spark):
    rows = make_skewed_rows(7, size=6000)
    partition_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, partition_conf):
        result_df = with_running_aggregates(
            make_partitioned_df(spark, rows),
            "key",
            F.col("at"),
            earlier=sum_before(F.lit(1)),
        )
        partition_ids = result_df.withColumn("task", F.spark_partition_id()).toPandas()[
            "task"
        ]
    assert partition_ids.value_counts().max() < len(rows) / 5


def test_sessions_end_only_when_gap_is_exceeded_for_hot_and_regular_keys(spark):
    rng = Random(0)
    gap = timedelta(minutes=30)
    epsilon = timedelta(microseconds=1)
    rows, expected = [], []
    for key, size in [("hot", 900), *((f"user{user_id}", 9) for user_id in range(100))]:
        event_time = datetime(1969, 12, 31, 22)
        for i in range(size):
            idle_time = rng.choice([timedelta(0), gap / 7, gap, gap + epsilon, 9 * gap])
            event_time += idle_time
            rows.append((key, event_time))
            if i == 0 or idle_time > gap:
                expected.append([key, event_time, event_time, 0])
            expected[-1][2:] = event_time, expected[-1][3] + 1

    events_df = make_df(spark, "key string, at timestamp", rows).repartition(5)
    assert_rows(sessionize(events_df, "key", "at", gap, [F.count("*")]), expected)


def test_sessionize_scales_partition_count_with_input_size(spark, monkeypatch):
    monkeypatch.setattr("bidhouse.operators.hot_keys.ROWS_PER_TASK", 500)
    events_df = spark.range(20_000).selectExpr(
        "id % 5000 AS key", "timestamp_seconds(id) AS at"
    )
    result_df = sessionize(
        events_df, "key", "at", timedelta(minutes=30), [F.count("*")]
    )
    partition_ids = result_df.withColumn("task", F.spark_partition_id()).toPandas()[
        "task"
    ]

    assert len(partition_ids) == 20_000
    assert partition_ids.value_counts().max() < 1000


def test_trailing_sums_use_calendar_days_across_year_boundary(spark):
    rows = [
        (date(2023, 12, 29), 1),
        (date(2023, 12, 31), 2),
        (date(2024, 1, 2), 4),
        (None, 8),
    ]
    result_df = with_trailing_sums(
        make_df(spark, "day date, n int", rows), "day", 3, 1, before="n"
    )
    assert_rows(result_df.drop("day"), [(1, None), (2, 1), (4, 2), (8, None)])
