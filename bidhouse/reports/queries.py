"""Entry points that run one report on a directory of feed exports or on a refreshed warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bidhouse.plans import gold
from bidhouse.plans.calendar import publish_calendar
from bidhouse.plans.datasets import Datasets
from bidhouse.reports import buyers, estimates, items, labels, sales, sellers, traders
from bidhouse.sources.feeds import EXPORT_DATE
from bidhouse.sources.warehouse import Warehouse


def fact_wide_table(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish a denormalized fact table with labels from all five dimensions.

    There is one row per fact row: if a key has multiple labels, the minimum is used. If the fact
    table is not stored yet, it is built from the labelled bridge to avoid joining the bridge twice.
    """
    datasets = Datasets(spark, data_dir)
    bridge_df = labels.labelled_bridge(
        datasets["silver_sales_sellers"],
        datasets.or_empty("gold_sales"),
        datasets["gold_sellers"],
    )
    if datasets.is_stored("gold_transactions"):
        large_lookups, small_lookups = labels.build_offer_lookups(
            datasets["gold_items"], datasets["gold_buyers"]
        )
        fact_df = labels.with_pair_labels(
            labels.with_labels(datasets["gold_transactions"], large_lookups), bridge_df
        )
    else:
        transactions_df = datasets.transactions_once(*gold.TRANSACTION_COLUMNS, "item")
        large_lookups, small_lookups = labels.build_offer_lookups(
            transactions_df, datasets["gold_buyers"]
        )
        offers_df = labels.with_labels(transactions_df.drop("item"), large_lookups)
        fact_df = gold.fact(
            offers_df, bridge_df, keep=(*large_lookups, *labels.PAIR_LABELS)
        )
    wide_df = labels.wide_fact(
        labels.with_labels(fact_df, small_lookups), datasets["dim_calendar"]
    )
    table = Warehouse(spark, root).table(
        "gold_transactions_wide", "The fact with its labels"
    )
    return table.replace(wide_df)


def sale_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each sale: its offers, bidders, winner and winning amount.

    The highest finite offer wins, with ties going to the earliest. Revenue reports build on this.
    """
    return sales.outcomes(sales.bids(Datasets(spark, data_dir)["silver_transactions"]))


def sale_price_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer with the highest preceding amount and whether it took the lead.

    Offers with the same timestamp do not count as preceding each other.
    """
    return sales.price_progression(Datasets(spark, data_dir)["silver_transactions"])


def sale_length_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sales by their duration in days.

    Reports the sold count, mean offer count and exact median winning amount for each duration.
    """
    datasets = Datasets(spark, data_dir)
    outcomes_df = sales.outcomes(sales.bids(datasets["silver_transactions"]))
    return sales.performance_by_length(datasets.or_empty("gold_sales"), outcomes_df)


def seller_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each seller's monthly revenue alongside the previous month's.

    A sale's winning amount is attributed in full to each seller, in the month of its last offer.
    """
    datasets = Datasets(spark, data_dir)
    outcomes_df = sales.outcomes(sales.bids(datasets["silver_transactions"]))
    return sellers.monthly_revenue(outcomes_df, datasets["silver_sales_sellers"])


def seller_sell_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each seller's listed sales had at least one transaction.

    Sales without transactions are absent from the fact table, so they are counted from the bridge.
    """
    datasets = Datasets(spark, data_dir)
    return sellers.sell_through(
        datasets["silver_transactions"], datasets["silver_sales_sellers"]
    )


def top_items_per_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten items in each quarter by buyer count.

    Counting distinct buyers rather than offers stops a single bidder from inflating an item's rank.
    """
    datasets = Datasets(spark, data_dir)
    if datasets.is_stored("gold_items"):
        items_df = datasets["gold_items"]
    else:
        items_df = datasets.transactions_once(*gold.TRANSACTION_COLUMNS, "item")
    return items.top_per_quarter(
        datasets["gold_transactions"], items_df, datasets["dim_calendar"]
    )


def item_price_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range and quartiles of each item's closing prices.

    Each sale counts once, at its maximum price, regardless of offer count. Quartiles are exact.
    """
    return items.price_statistics(Datasets(spark, data_dir)["silver_transactions"])


def buyer_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each registered buyer's offers, wins and spending.

    One row per username in the buyer dimension, with zeros for buyers who never made an offer.
    """
    datasets = Datasets(spark, data_dir)
    return buyers.value_summary(
        datasets["gold_buyers"], datasets["silver_transactions"]
    )


def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each monthly buyer cohort that is active in later months.

    A buyer's cohort is the month of their first fact row. Unregistered buyers are included.
    """
    datasets = Datasets(spark, data_dir)
    return buyers.cohort_retention(
        datasets["gold_transactions"], datasets["dim_calendar"]
    )


def buyer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each buyer's offers. More than 30 minutes of inactivity ends a session.

    One row per session, with its start and end times and its offer and sale counts.
    """
    return buyers.activity_sessions(Datasets(spark, data_dir)["silver_transactions"])


def seller_self_dealing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sellers who bid in their own sales.

    Shill bidding can inflate prices. A bidder matches on the seller's username or on an account
    with the seller's email, ignoring case and leading or trailing spaces.
    """
    datasets = Datasets(spark, data_dir)
    fact_df = datasets["gold_transactions"]
    return traders.self_dealing(
        fact_df, datasets["gold_sellers"], datasets["gold_buyers"]
    )


def account_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the buyer and seller accounts that belong to the same person.

    Groups are connected components of accounts linked by a shared email or username. One row per
    account, with the smallest account in its group as `group_id`.
    """
    datasets = Datasets(spark, data_dir)
    return traders.identity_groups(datasets["gold_buyers"], datasets["gold_sellers"])


def trader_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score traders by the demand they receive, directly or through buyers who also sell.

    Runs 20 PageRank iterations, with each offer as an edge to the seller. Scores sum to 1.
    """
    datasets = Datasets(spark, data_dir)
    return traders.influence(datasets["gold_transactions"], datasets["gold_sellers"])


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store monthly buyer sketches and estimate distinct buyers per month, per year and overall.

    The sketches roll up to any longer period without rescanning transactions, with about 1% error.
    """
    sketches_df = estimates.monthly_buyer_sketches(
        Datasets(spark, data_dir)["silver_transactions"]
    )
    table = Warehouse(spark, root).table(
        "gold_buyer_sketches", "A sketch of each month's buyers"
    )
    return estimates.distinct_buyers(table.replace(sketches_df))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly median and upper quantiles of offer amounts.

    Useful for detecting drift and setting outlier thresholds. Each estimate is an observed amount.
    """
    return estimates.amount_quantiles(Datasets(spark, data_dir)["silver_transactions"])


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sales, items and buyers with about 0.5% or more of all transactions.

    These hot keys cause data skew in a regular join or window. Counts are approximate.
    """
    transactions_df = Datasets(spark, data_dir)["silver_transactions"]
    return estimates.frequent_values(
        transactions_df, ["sales_id", "item_id", "transactioner"]
    )
