"""Audits of row loss and join fan-out between raw transactions and the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidhouse.functions.amounts import finite_sum
from bidhouse.functions.conversions import to_amount, to_long
from bidhouse.plans import gold
from bidhouse.plans.quality import TRANSACTION_RULES


def find_unparseable_amounts(raw_df: DataFrame) -> DataFrame:
    """Return raw transactions missing from silver and quarantine due to a non-numeric amount."""
    return TRANSACTION_RULES.passing(raw_df).filter(
        to_amount(F.col("transaction")).isNull()
    )


def find_orphan_transactions(transactions: DataFrame, bridge: DataFrame) -> DataFrame:
    """Return silver transactions missing from the fact table.

    `reason` indicates whether the sale ID is null or unknown.
    """
    reason = F.when(F.col("sales_id").isNull(), "no_id").otherwise("unknown_sale")
    return gold.get_unmatched_transactions(transactions, bridge).select(
        "sales_id",
        "item_id",
        "transactioner",
        "transaction",
        "datetime",
        reason.alias("reason"),
    )


def reconcile_row_counts(raw_df: DataFrame, bridge: DataFrame) -> DataFrame:
    """Return a single row reconciling transaction counts from bronze to the fact table.

    Rows are counted per sale in one scan, and only those counts are joined to the bridge table.
    """
    is_quarantined = TRANSACTION_RULES.any_broken()
    per_sale = raw_df.groupBy(to_long(F.col("salesid")).alias("sales_id")).agg(
        F.count("*").alias("received"),
        F.count_if(is_quarantined).alias("quarantined"),
        F.count_if(~is_quarantined & to_amount(F.col("transaction")).isNotNull()).alias(
            "kept"
        ),
    )
    valid_count = F.col("kept")
    seller_count = F.col("seller_count")
    count_exprs = {
        "bronze_rows": F.col("received"),
        "quarantined_rows": F.col("quarantined"),
        "lost_rows": F.col("received") - F.col("quarantined") - valid_count,
        "silver_rows": valid_count,
        "orphan_rows": F.when(seller_count.isNull(), valid_count),
        "fan_out_rows": valid_count * (seller_count - 1),
        "gold_rows": valid_count * seller_count,
    }
    return per_sale.join(_count_sellers_per_sale(bridge), "sales_id", "left").agg(
        *(F.zeroifnull(F.sum(expr)).alias(name) for name, expr in count_exprs.items())
    )


def measure_fan_out(transactions: DataFrame, bridge: DataFrame) -> DataFrame:
    """Return the extra fact rows and amount caused by join fan-out for each multi-seller sale."""
    multi_seller_sales = _count_sellers_per_sale(bridge).filter(
        F.col("seller_count") > 1
    )
    per_sale = transactions.groupBy("sales_id").agg(
        F.count("*").alias("transaction_count"),
        finite_sum("transaction").alias("amount"),
    )
    extra_sellers = F.col("seller_count") - 1
    return multi_seller_sales.join(per_sale, "sales_id").select(
        "sales_id",
        "seller_count",
        "transaction_count",
        (F.col("transaction_count") * extra_sellers).alias("extra_rows"),
        (F.col("amount") * extra_sellers).alias("extra_amount"),
    )


def _count_sellers_per_sale(bridge: DataFrame) -> DataFrame:
    return bridge.groupBy("sales_id").agg(F.count("*").alias("seller_count"))
