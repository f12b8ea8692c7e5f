"""Check that skew_join returns the same rows as a plain join and splits hot keys across tasks."""

import pytest
from pyspark.sql import functions as F

from bidhouse.operators.joins import skew_join
from bidhouse.session import EXACTLY_SIZED_PARTITIONS
from tests.support import assert_rows, final_plan, make_df, rows_of, settings

# Lower the size thresholds so Spark plans a few thousand rows as it would billions.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(spark, how):
    df = make_df(
        spark, "key int, a string", [(1, "x"), (1, "x"), (2, "y"), (None, "z")]
    )
    lookup_df = make_df(
        spark, "key int, b string", [(1, "p"), (1, None), (3, "q"), (None, "r")]
    )
    assert_rows(
        skew_join(df, lookup_df, ["key"], how), rows_of(df.join(lookup_df, "key", how))
    )


def test_skew_join_supports_null_safe_equality(spark):
    df = make_df(spark, "key int", [[None], [1]])
    lookup_df = make_df(spark, "key int, b string", [(None, "r")])
    assert_rows(skew_join(df, lookup_df, ["key"], nulls_match=True), [(None, "r")])


def get_skewed_join_plan(spark, join_fn):
    """Return the final plan of a join with a third of the rows on one key.

    Both the lookup table and the join result are aggregated by the join key.
    """
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    skewed_df = spark.range(30_000, numPartitions=4).select(
        key, F.xxhash64("id").alias("payload")
    )
    lookup_df = spark.range(1000).groupBy((F.col("id") % 500).alias("key")).count()
    joined_df = join_fn(skewed_df, lookup_df, ["key"])
    return final_plan(joined_df.groupBy("key").agg(F.max("payload"), F.sum("count")))


def test_skew_join_splits_hot_key_when_plain_join_does_not(spark):
    with settings(spark, LARGE_DATA_SETTINGS):
        assert "skew=true" not in get_skewed_join_plan(
            spark, lambda df, *args: df.join(*args)
        )
        assert "skew=true" in get_skewed_join_plan(spark, skew_join)


def test_skew_join_splits_hot_key_with_thousands_of_partitions(spark):
    partition_conf = {"spark.sql.shuffle.partitions": str(EXACTLY_SIZED_PARTITIONS + 1)}
    with settings(spark, LARGE_DATA_SETTINGS | partition_conf):
        assert "skew=true" in get_skewed_join_plan(spark, skew_join)


def test_skew_join_warns_when_aqe_is_disabled(spark):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}), pytest.warns(
        match="hot key"
    ):
        skew_join(spark.range(1), spark.range(1), ["id"])
