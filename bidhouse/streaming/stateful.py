"""Stateful streaming transformations of silver transactions, backed by Spark's state store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidhouse.functions.amounts import finite_or_null, finite_sum
from bidhouse.functions.fingerprints import row_hash
from bidhouse.functions.times import utc_hour_start
from bidhouse.reports.sales import best_offer, offers


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Drop duplicate rows, no matter how late they arrive.

    The state holds a SHA-256 fingerprint per row instead of its values. Spark does not combine
    duplicates before the shuffle, so they are first dropped per input partition. This limits skew:
    a row that dominates a micro-batch reaches the final deduplication task only a few times.
    """
    hashed_df = df.withColumns(
        {"_fingerprint": row_hash(df), "_lane": F.spark_partition_id()}
    )
    partition_deduped_df = hashed_df.dropDuplicates(["_fingerprint", "_lane"])
    return partition_deduped_df.dropDuplicates(["_fingerprint"]).select(df.columns)


def hourly_totals(transactions: DataFrame) -> DataFrame:
    """Compute the count, total and maximum amount per UTC hour. The state is one row per hour."""
    return (
        transactions.filter(F.col("datetime").isNotNull())
        .groupBy(utc_hour_start("datetime").alias("hour_start"))
        .agg(
            F.count("*").alias("transaction_count"),
            finite_sum("transaction").alias("amount"),
            F.max(finite_or_null("transaction")).alias("max_amount"),
        )
    )


def sale_leaders(transactions: DataFrame) -> DataFrame:
    """Compute each sale's leading offer and offer count. The state is one row per sale."""
    return (
        offers(transactions)
        .groupBy("sales_id")
        .agg(
            best_offer()["transactioner"].alias("leader"),
            F.max("transaction").alias("leading_amount"),
            best_offer()["datetime"].alias("leading_at"),
            F.count("*").alias("offer_count"),
        )
    )
