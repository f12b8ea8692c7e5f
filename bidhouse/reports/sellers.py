"""Seller performance reports. A sale with multiple sellers is attributed in full to each."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidhouse.functions.times import month_index, month_start, utc_date
from bidhouse.operators.joins import skew_join


def monthly_revenue(sale_outcomes: DataFrame, bridge: DataFrame) -> DataFrame:
    """Sum winning amounts by seller and month of last offer, and add the previous month's total."""
    closed_sales_df = sale_outcomes.filter(F.col("last_at").isNotNull()).select(
        "sales_id",
        month_start(utc_date("last_at")).alias("month_start"),
        "winning_amount",
    )
    monthly_df = (
        skew_join(bridge.dropna(), closed_sales_df, ["sales_id"])
        .groupBy("seller_id", "month_start")
        .agg(F.count("*").alias("sale_count"), F.sum("winning_amount").alias("revenue"))
    )
    seller_window = Window.partitionBy("seller_id").orderBy(month_index("month_start"))
    prev_month_window = seller_window.rangeBetween(-1, -1)
    return monthly_df.withColumn(
        "previous_revenue", F.first("revenue").over(prev_month_window)
    )


def sell_through(transactions: DataFrame, bridge: DataFrame) -> DataFrame:
    """Compute sell-through per seller, counting a listed sale as sold if it has any transaction."""
    sold_df = transactions.select("sales_id").distinct().withColumn("sold", F.lit(True))
    listed_count = F.count("*")
    sold_count = F.count("sold")
    return (
        skew_join(bridge.dropna(), sold_df, ["sales_id"], "left")
        .groupBy("seller_id")
        .agg(
            listed_count.alias("listed_sales"),
            sold_count.alias("sold_sales"),
            (listed_count - sold_count).alias("unsold_sales"),
            (sold_count / listed_count).alias("sell_through"),
        )
    )
