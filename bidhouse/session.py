"""Spark session setup and concurrent execution of independent Spark jobs."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Above this many shuffle partitions, a task reports only its average block size. That hides skew
# from adaptive query execution (AQE), unless the setting below reports skewed blocks accurately.
EXACTLY_SIZED_PARTITIONS = 2000
SKEWED_BLOCK_SETTING = "spark.shuffle.accurateBlockSkewedFactor"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    SKEWED_BLOCK_SETTING: "5",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Unlike the INT96 default, this type has the min/max statistics needed for data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column expression takes several calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. If `master` is omitted, spark-submit sets it.

    Local sessions default to one shuffle partition per core instead of 200, because each
    streaming state store partition commits its own files in every micro-batch.
    """
    builder = SparkSession.builder.appName("bidhouse").config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local(spark) and spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local (single-process) mode."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces them."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def is_skew_join_enabled(spark: SparkSession) -> bool:
    """Return whether the session's settings let AQE detect and split skewed join partitions."""
    conf_keys = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")
    return all(spark.conf.get(key).lower() == "true" for key in conf_keys) and (
        shuffle_partitions(spark) <= EXACTLY_SIZED_PARTITIONS
        or float(spark.conf.get(SKEWED_BLOCK_SETTING, "0")) > 0
    )


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent jobs concurrently, so small jobs can use cores a large one leaves idle.

    All jobs run to completion even if one fails; the first failure is then raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
