"""Anomaly scoring for buyers' bidding behavior.

Three signals compare a buyer with the market. Each is measured in standard deviations from the
expected value for that number of sales, so a buyer with few sales cannot score high by chance.

- `scatter`: makes a single offer in more of their sales than others do, as automatic bidders do.
- `seller_focus`: bids on one seller's sales far more than that seller's market share predicts.
- `losing`: wins less often than a randomly chosen bidder in the same sales would.

The last two indicate shill bidding (`price_pusher`): bidding up one seller's sales with no
intention of buying.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidhouse.functions.identifiers import matchable_name
from bidhouse.operators.joins import skew_join
from bidhouse.reports.sales import offers
from bidhouse.sources.scratch import materialize

# Buyers scoring below this threshold are classified as "ordinary".
REVIEW_SCORE = 5.0


def score_buyers(
    transactions: DataFrame, bridge: DataFrame, buyers: DataFrame
) -> DataFrame:
    """Return the signals, combined `score` and `pattern` for each lowercased bidder name."""
    normalized_offers = offers(transactions).withColumn(
        "transactioner", matchable_name("transactioner")
    )
    # Compare amounts instead of counting rows so that duplicate records count as a single offer.
    bidder_sales = materialize(
        normalized_offers.dropna(subset="transactioner")
        .groupBy("transactioner", "sales_id")
        .agg(
            F.max("transaction").alias("highest"),
            (F.max("transaction") == F.min("transaction")).alias("single"),
        )
    )
    bidder_sale_count, single_offer_rate = bidder_sales.agg(
        F.count("*"), F.avg(F.col("single").cast("int"))
    ).first()
    accounts = buyers.select(
        matchable_name("username").alias("transactioner")
    ).distinct()

    shill_score = F.hypot("seller_focus", "losing")
    score = F.hypot("scatter", shill_score)
    pattern = (
        F.when(score < REVIEW_SCORE, "ordinary")
        .when(F.col("scatter") > shill_score, "automatic_bidder")
        .otherwise("price_pusher")
    )
    return (
        _bidding_behavior_signals(bidder_sales, single_offer_rate or 0.0)
        .join(
            _seller_concentration(bidder_sales, bridge, bidder_sale_count),
            "transactioner",
            "left",
        )
        .join(accounts.withColumn("registered", F.lit(True)), "transactioner", "left")
        .fillna({"seller_focus": 0.0, "registered": False})
        .withColumns({"score": score, "pattern": pattern})
    )


def _bidding_behavior_signals(
    bidder_sales: DataFrame, single_offer_rate: float
) -> DataFrame:
    sale_stats = bidder_sales.groupBy("sales_id").agg(
        F.max("highest").alias("best"), (1 / F.count("*")).alias("chance")
    )
    sale_count = F.count("*")
    win_count = F.count_if(F.col("highest") == F.col("best"))
    win_prob = F.col("chance")
    excess_single_offers = F.count_if("single") - sale_count * single_offer_rate
    return (
        skew_join(bidder_sales, sale_stats, ["sales_id"])
        .groupBy("transactioner")
        .agg(
            sale_count.alias("sales_entered"),
            win_count.alias("sales_won"),
            _excess_z_score(
                excess_single_offers,
                sale_count * single_offer_rate * (1 - single_offer_rate),
            ).alias("scatter"),
            _excess_z_score(
                F.sum(win_prob) - win_count, F.sum(win_prob * (1 - win_prob))
            ).alias("losing"),
        )
    )


def _excess_z_score(excess: Column, variance: Column) -> Column:
    """Return the z-score of `excess`, floored at 0. Adding 1 to the variance damps small counts."""
    return F.greatest(excess, F.lit(0)) / F.sqrt(variance + 1)


def _seller_concentration(
    bidder_sales: DataFrame, bridge: DataFrame, bidder_sale_count: int
) -> DataFrame:
    """Find each bidder's most overrepresented seller by the Poisson deviance of repeat visits."""
    visits = materialize(
        skew_join(bidder_sales, bridge.dropna(), ["sales_id"])
        .groupBy("transactioner", "seller_id")
        .agg(F.count("*").alias("visits"))
    )
    buyer_totals = visits.groupBy("transactioner").agg(
        F.sum("visits").alias("of_buyer")
    )
    seller_totals = visits.groupBy("seller_id").agg(F.sum("visits").alias("of_seller"))
    # Any first visit is improbable in a large market, so only repeat visits count as evidence.
    repeat_pairs = visits.filter(F.col("visits") > 1)
    observed = F.col("visits") - 1
    expected = F.col("of_buyer") / bidder_sale_count * F.col("of_seller")
    deviance = 2 * (observed * F.log(observed / expected) - (observed - expected))
    seller_score = F.struct(
        F.sqrt(F.abs(deviance)).alias("seller_focus"),
        F.col("seller_id").alias("focus_seller_id"),
    )
    return (
        skew_join(
            skew_join(repeat_pairs, buyer_totals, ["transactioner"]),
            seller_totals,
            ["seller_id"],
        )
        .filter(observed > expected)
        .groupBy("transactioner")
        .agg(F.max(seller_score).alias("strongest"))
        .select("transactioner", "strongest.*")
    )
