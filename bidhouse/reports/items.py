"""Item reports: demand rankings and closing price statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidhouse.functions.amounts import is_finite
from bidhouse.operators.frames import top_per_group
from bidhouse.operators.quantiles import quantile, with_ranks
from bidhouse.plans.calendar import with_calendar
from bidhouse.reports.labels import with_label
from bidhouse.sources.scratch import materialize

QUARTER = ("calendar_year", "quarter_of_year")


def top_per_quarter(
    fact: DataFrame, items: DataFrame, calendar: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top `n` items per quarter by distinct buyers, breaking ties by smallest id."""
    demand_df = (
        with_calendar(fact.filter(F.col("item_id").isNotNull()), calendar, *QUARTER)
        .groupBy(*QUARTER, "item_id")
        .agg(
            F.count_distinct("transactioner").alias("buyer_count"),
            F.count_distinct("sales_id").alias("sale_count"),
        )
    )
    top_df = top_per_group(
        demand_df, QUARTER, [F.desc("buyer_count"), F.asc("item_id")], n, "place"
    )
    labelled_df = with_label(top_df, items, "item_id", "item")
    return labelled_df.select(
        *QUARTER, "place", "item_id", "item", "buyer_count", "sale_count"
    )


def price_statistics(transactions: DataFrame) -> DataFrame:
    """Compute each item's closing price range, exact quartiles and mean from one price per sale."""
    valid_df = transactions.dropna(subset=["item_id", "sales_id"]).filter(
        is_finite("price")
    )
    prices_df = valid_df.groupBy("item_id", "sales_id").agg(
        F.max("price").alias("price")
    )
    return (
        with_ranks(materialize(prices_df.drop("sales_id")), "item_id", "price")
        .groupBy("item_id")
        .agg(
            F.count("*").alias("sale_count"),
            F.min("price").alias("min_price"),
            quantile("price", 0.25).alias("lower_quartile"),
            quantile("price", 0.5).alias("median_price"),
            quantile("price", 0.75).alias("upper_quartile"),
            F.max("price").alias("max_price"),
            F.avg("price").alias("mean_price"),
        )
    )
