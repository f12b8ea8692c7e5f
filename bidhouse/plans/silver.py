"""Silver layer: rename, cast and validate bronze rows.

Each function takes one feed's rows as raw strings. The transaction and buyer transformations are
stateless, so they also work on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidhouse.functions.conversions import (
    extract_first_integer,
    to_amount,
    to_int,
    to_long,
    to_moment,
)
from bidhouse.functions.hints import pushdown_barrier
from bidhouse.functions.times import utc_date
from bidhouse.plans.quality import BUYER_RULES, SALE_RULES, TRANSACTION_RULES

SELLER_DETAILS = ("name", "email", "username")


def buyers(raw: DataFrame) -> DataFrame:
    """Return the buyers that pass all rules, with their columns unchanged."""
    return BUYER_RULES.passing(raw)


def cast_transactions(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cast transactions to the silver schema, preceded by the passthrough columns in `keep`."""
    typed_df = raw.select(
        *keep,
        to_long(F.col("salesid")).alias("sales_id"),
        pushdown_barrier(to_amount(F.col("transaction"))).alias("transaction"),
        "transactioner",
        to_amount(F.col("opentransaction")).alias("open_transaction"),
        to_long(F.col("itemid")).alias("item_id"),
        "item",
        F.trim("item_description").alias("item_description"),
        to_amount(F.col("price")).alias("price"),
        to_moment(F.col("datetime")).alias("datetime"),
    )
    return typed_df.withColumn("date_transaction", utc_date("datetime"))


def transactions(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return typed transactions that have a valid amount and a buyer, preserving duplicates.

    The rules are applied twice: at the scan, to avoid parsing rows that are quarantined anyway,
    and after casting, to drop non-numeric amounts that have become null.
    """
    return TRANSACTION_RULES.passing(
        cast_transactions(TRANSACTION_RULES.passing(raw), keep)
    )


def sale_texts(raw: DataFrame) -> DataFrame:
    """Deduplicate sales on their raw strings, so the ids '1' and '01' remain distinct."""
    return raw.select("salesid", "sales_type").distinct()


def cast_sales(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cast each sale's id to a long and extract its duration in days from `sales_type`."""
    return raw.select(
        *keep,
        to_long(F.col("salesid")).alias("sales_id"),
        "sales_type",
        extract_first_integer(F.col("sales_type")).alias("sales_days"),
    )


def sales(raw: DataFrame) -> DataFrame:
    """Deduplicate and cast sales. Raise `RuleViolationError` if any lacks a valid id or a type."""
    SALE_RULES.require(cast_sales(raw))
    return cast_sales(sale_texts(raw))


def cast_listings(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cast each record's seller and sale ids and select the seller details, without validation."""
    return raw.select(
        *keep,
        pushdown_barrier(to_int(F.col("seller_id"))).alias("seller_id"),
        pushdown_barrier(to_long(F.col("salesid"))).alias("sales_id"),
        *SELLER_DETAILS,
    )


def sales_sellers(raw: DataFrame) -> DataFrame:
    """Build the bridge table of distinct seller and sale id pairs after casting, keeping nulls."""
    return cast_listings(raw).select("seller_id", "sales_id").distinct()


def sellers(raw: DataFrame) -> DataFrame:
    """Return the distinct seller records. A seller whose details vary has one row per variant."""
    return cast_listings(raw).select("seller_id", *SELLER_DETAILS).distinct()
