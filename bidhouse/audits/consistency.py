"""Duplicate and consistency checks for silver transactions and their sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidhouse.functions.amounts import finite_or_null
from bidhouse.operators.joins import skew_join
from bidhouse.sources.scratch import materialize


def find_duplicate_rows(transactions: DataFrame) -> DataFrame:
    """Return each duplicated row with its occurrence count in `copies`.

    Row hashes are counted first so that tasks do not hold every full row in memory. Only rows
    that share a hash are then compared on all columns. `transactions` is scanned twice.
    """
    hashed = transactions.withColumn("_hash", F.xxhash64(*transactions.columns))
    duplicate_hashes = (
        hashed.groupBy("_hash").count().filter(F.col("count") > 1).select("_hash")
    )
    candidates = skew_join(
        hashed, materialize(duplicate_hashes), ["_hash"], "left_semi"
    )
    row_counts = candidates.groupBy(*transactions.columns).agg(
        F.count("*").alias("copies")
    )
    return row_counts.filter(F.col("copies") > 1)


def find_inconsistent_sales(transactions: DataFrame) -> DataFrame:
    """Return sales whose transactions have conflicting items, opening amounts or closing prices."""
    # These values rarely vary within a sale, so pre-aggregating keeps the distinct counts cheap.
    attribute_counts = (
        transactions.filter(F.col("sales_id").isNotNull())
        .groupBy(
            "sales_id",
            "item_id",
            finite_or_null("open_transaction").alias("opening"),
            finite_or_null("price").alias("price"),
        )
        .count()
    )
    per_sale = attribute_counts.groupBy("sales_id").agg(
        F.sum("count").alias("transaction_count"),
        F.count_distinct("item_id").alias("item_count"),
        F.count_distinct("opening").alias("opening_count"),
        F.count_distinct("price").alias("price_count"),
    )
    return per_sale.filter(F.greatest("item_count", "opening_count", "price_count") > 1)


def find_overrun_sales(transactions: DataFrame, sales: DataFrame) -> DataFrame:
    """Return sales whose offers span more days than their longest listed sale type allows."""
    date_ranges = transactions.groupBy("sales_id").agg(
        F.min("date_transaction").alias("first_date"),
        F.max("date_transaction").alias("last_date"),
    )
    durations = sales.groupBy("sales_id").agg(F.max("sales_days").alias("sales_days"))
    overrun = F.date_diff("last_date", "first_date") - F.col("sales_days")
    return (
        durations.join(date_ranges, "sales_id")
        .withColumn("overrun_days", overrun)
        .filter(overrun > 0)
    )
