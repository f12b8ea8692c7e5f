"""Match streaming transactions with sales, regardless of arrival order.

A stream-stream join would keep all transactions of a hot sale in one task's state, and its
watermark would drop out-of-order deliveries. Instead, both sides are persisted as tables, and
each micro-batch is joined with the few weeks of the other side that it can match.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidhouse.operators.joins import skew_join
from bidhouse.plans import silver
from bidhouse.session import run_concurrently
from bidhouse.sources.feeds import ARRIVAL_COLUMNS
from bidhouse.sources.warehouse import Warehouse
from bidhouse.streaming.runner import StreamJob

OFFER_COLUMNS = ["sales_id", "transactioner", "transaction", "datetime"]
LISTING_COLUMNS = ["sales_id", "seller_id", "delivered_on"]


class FeedMatcher:
    """Build one fact row per transaction and seller whose sale was delivered within `days` of it."""

    def __init__(self, warehouse: Warehouse, days: int = 28) -> None:
        self.warehouse = warehouse
        self.days = days
        self.offers = warehouse.table(
            "silver_arrived_offers", "Transactions by day of delivery"
        )
        self.listings = warehouse.table(
            "silver_arrived_listings", "Sellers by day of delivery"
        )
        self.fact = warehouse.table(
            "gold_transactions_matched",
            "Transactions with the sellers delivered around them",
        )

    def job(self, transactions: DataFrame, sales: DataFrame) -> StreamJob:
        """Build the job that matches the two raw delivery streams."""
        offers = silver.transactions(transactions, keep=ARRIVAL_COLUMNS)
        listings = silver.cast_listings(sales, keep=["delivered_on"])
        arrivals = offers.select(*ARRIVAL_COLUMNS, *OFFER_COLUMNS).unionByName(
            listings.select(LISTING_COLUMNS), allowMissingColumns=True
        )
        return StreamJob(
            arrivals.dropna(subset="sales_id"), self.store, self.fact, self.warehouse
        )

    def store(self, batch_df: DataFrame, label: str) -> None:
        """Write one micro-batch of both feeds and append its new matches to the fact table."""
        is_offer = F.col("record_id").isNotNull()
        offers = batch_df.filter(is_offer).drop("seller_id")
        listings = batch_df.filter(~is_offer).select(LISTING_COLUMNS).distinct()
        writes = [
            partial(self.offers.append, offers, label),
            partial(self.listings.append, listings, label),
        ]
        run_concurrently(batch_df.sparkSession, writes)
        matches = self._matches(label).select("record_id", "seller_id", *OFFER_COLUMNS)
        self.fact.append(matches, label)

    def _matches(self, label: str) -> DataFrame:
        new_offers = self.offers.read_load(label)
        new_listings = self.listings.read_load(label)
        dates = new_offers.select("delivered_on").union(
            new_listings.select("delivered_on")
        )
        min_date, max_date = dates.agg(
            F.min("delivered_on"), F.max("delivered_on")
        ).first()

        def within_days_of_batch(days: int) -> Column:
            earliest = F.date_sub(F.lit(min_date), days)
            latest = F.date_add(F.lit(max_date), days)
            return F.col("delivered_on").between(earliest, latest)

        old_offers = self.offers.read_without(label).filter(
            within_days_of_batch(self.days)
        )
        old_listings = self.listings.read_without(label).filter(
            within_days_of_batch(2 * self.days)
        )
        in_range = F.col("delivered_on").between(
            F.col("covered_from"), F.col("covered_to")
        )

        def join_listings(offers: DataFrame, listings: DataFrame) -> DataFrame:
            joined_df = skew_join(
                offers, self._cover(listings), ["sales_id"], "inner", in_range
            )
            return joined_df.drop("covered_from", "covered_to")

        late_matches = skew_join(
            join_listings(old_offers, new_listings),
            self._cover(old_listings),
            ["sales_id", "seller_id"],
            "left_anti",
            in_range,
            nulls_match=True,
        )
        return join_listings(new_offers, old_listings.union(new_listings)).unionByName(
            late_matches
        )

    def _cover(self, listings: DataFrame) -> DataFrame:
        """Return the non-overlapping date ranges in which each (sale, seller) pair matches.

        An offer therefore joins to a pair at most once, even if the sale was redelivered.
        """
        window = Window.partitionBy("sales_id", "seller_id").orderBy("delivered_on")
        min_start = F.date_add(F.lag("delivered_on").over(window), self.days + 1)
        return listings.select(
            "sales_id",
            "seller_id",
            F.greatest(F.date_sub("delivered_on", self.days), min_start).alias(
                "covered_from"
            ),
            F.date_add("delivered_on", self.days).alias("covered_to"),
        )
