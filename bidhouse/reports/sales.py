"""Sale reports: outcomes, price progression and performance by duration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidhouse.functions.amounts import is_finite
from bidhouse.operators.joins import skew_join
from bidhouse.operators.quantiles import quantile, with_ranks
from bidhouse.operators.running import max_before, sum_before, with_running_aggregates
from bidhouse.sources.scratch import materialize


def offers(transactions: DataFrame) -> DataFrame:
    """Return the silver transactions eligible to win: those with a sale id and a finite amount."""
    return transactions.filter(F.col("sales_id").isNotNull() & is_finite("transaction"))


def best_offer() -> Column:
    """Return an aggregate expression for the `datetime` and `transactioner` of the highest offer.

    Ties are broken by earliest timestamp (nulls last), then by bidder name ascending.
    """
    is_undated = F.col("datetime").isNull().alias("undated")
    sort_key = F.struct(
        F.negate("transaction").alias("rank"), is_undated, "datetime", "transactioner"
    )
    return F.min(sort_key)


def bids(transactions: DataFrame) -> DataFrame:
    """Materialize `offer_count`, first `datetime` and `last_at` per sale, bidder and amount."""
    return materialize(
        transactions.groupBy("sales_id", "transactioner", "transaction").agg(
            F.count("*").alias("offer_count"),
            F.min("datetime").alias("datetime"),
            F.max("datetime").alias("last_at"),
        )
    )


def outcomes(all_bids: DataFrame) -> DataFrame:
    """Summarise each sale that has offers: offer and bidder counts, winning bid and time range.

    Metrics are hash aggregates over the output of `bids`. Only a sale's highest bids are sorted.
    """
    offers_by_sale = offers(all_bids).groupBy("sales_id")
    metrics_df = offers_by_sale.agg(
        F.sum("offer_count").alias("offer_count"),
        F.count_distinct("transactioner").alias("bidder_count"),
        F.max("transaction").alias("winning_amount"),
        F.min("datetime").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )
    amount = F.col("transaction").alias("winning_amount")
    candidates_df = all_bids.select(
        "sales_id", amount, "transactioner", "transaction", "datetime"
    )
    top_bids_df = skew_join(
        candidates_df, metrics_df.hint("shuffle_hash"), ["sales_id", "winning_amount"]
    )
    winners_df = top_bids_df.groupBy(metrics_df.columns).agg(
        best_offer()["transactioner"].alias("winner")
    )
    return winners_df.select(*metrics_df.columns[:3], "winner", *metrics_df.columns[3:])


def price_progression(transactions: DataFrame) -> DataFrame:
    """Return timestamped offers with the maximum and count of strictly earlier offers per sale."""
    timestamped_df = offers(transactions).filter(F.col("datetime").isNotNull())
    progression_df = with_running_aggregates(
        materialize(
            timestamped_df.select(
                "sales_id", "datetime", "transactioner", "transaction"
            )
        ),
        "sales_id",
        F.unix_micros("datetime"),
        best_before=max_before(F.col("transaction")),
        earlier_offers=sum_before(F.lit(1)),
    )
    is_new_max = F.col("transaction") > F.col("best_before")
    return progression_df.withColumn("takes_lead", F.coalesce(is_new_max, F.lit(True)))


def performance_by_length(sales: DataFrame, sale_outcomes: DataFrame) -> DataFrame:
    """Compute listed and sold counts, mean offers and median winning amount by duration in days."""
    durations_df = sales.select("sales_id", "sales_days").distinct()
    listings_df = durations_df.join(sale_outcomes, "sales_id", "left")
    results_df = materialize(
        listings_df.select("sales_days", "offer_count", "winning_amount")
    )
    is_sold = F.col("winning_amount").isNotNull()
    ranked_df = with_ranks(results_df.filter(is_sold), "sales_days", "winning_amount")
    return (
        ranked_df.unionByName(results_df.filter(~is_sold), allowMissingColumns=True)
        .groupBy("sales_days")
        .agg(
            F.count("*").alias("sale_count"),
            F.count_if(is_sold).alias("sold_count"),
            F.avg(F.zeroifnull("offer_count")).alias("mean_offers"),
            quantile("winning_amount", 0.5).alias("median_winning_amount"),
        )
    )
