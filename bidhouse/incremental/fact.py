"""Incremental loading of the fact table."""

from __future__ import annotations

from datetime import date
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidhouse.incremental.merging import (
    EXPORT_LABEL,
    delivered_on,
    get_delivery_markers,
)
from bidhouse.operators.joins import fits_broadcast, skew_join
from bidhouse.plans import gold, silver
from bidhouse.plans.datasets import DATASETS
from bidhouse.plans.gold import TRANSACTION_COLUMNS
from bidhouse.plans.layout import around, by_sale
from bidhouse.plans.quality import TRANSACTION_RULES
from bidhouse.session import run_concurrently
from bidhouse.sources.feeds import ARRIVAL_COLUMNS, SALES, TRANSACTIONS, Feed
from bidhouse.sources.scratch import materialize, release
from bidhouse.sources.warehouse import Warehouse

BRIDGE_KEY = ["seller_id", "sales_id"]


class FactLoader:
    """Maintains an append-only fact table that always matches a rebuild from all received data.

    A delivery appends its transactions for all sellers known at that point, and backfills a sale's
    earlier transactions for each new seller. A transaction stays pending until its sale arrives.

    Deliveries are applied in steps. Each step copies its new records to a ledger first and writes
    the fact table last, all under one label. It reads the tables as they were before that label, so
    an interrupted step can be rerun. The fact, bridge and pending transaction tables are clustered
    by `sales_id`, so a step can prune its reads to the ranges containing the affected sales.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.spark = warehouse.spark
        self.fact = DATASETS["gold_transactions"].table(warehouse)
        self.bridge = DATASETS["silver_sales_sellers"].table(warehouse)
        self.early = warehouse.table(
            "silver_transactions_early", "Transactions that arrived before their sale"
        )
        self.quarantine = warehouse.table(
            "quarantine_transaction_deliveries",
            "Delivered transactions that break a rule",
        )
        self.ledger = warehouse.table(
            "bronze_fact_deliveries", "The records in the fact"
        )

    def start(self, transactions: DataFrame, bridge: DataFrame) -> None:
        """Initialize or reset the tables from a full export's silver transactions and bridge."""
        for table in (self.ledger, self.quarantine):
            if table.exists():
                table.replace(table.read().limit(0), EXPORT_LABEL)
        bridge = self.bridge.replace(by_sale(bridge), EXPORT_LABEL)
        # Materialize to avoid repeating the parsing, and the joins too if they need a shuffle.
        if fits_broadcast(bridge.select("sales_id")):
            materialized = materialize(transactions.select(TRANSACTION_COLUMNS))
            rows = _build_fact_with_pending(materialized, bridge)
        else:
            rows = materialized = materialize(
                _build_fact_with_pending(transactions, bridge)
            )
        self.early.replace(
            by_sale(rows.filter("waits").select(TRANSACTION_COLUMNS)), EXPORT_LABEL
        )
        loaded_on = F.lit(None).cast("date").alias("loaded_on")
        matched = rows.filter("NOT waits").select(*gold.FACT_COLUMNS, loaded_on)
        self.fact.replace(by_sale(matched), EXPORT_LABEL)
        release(materialized)

    def catch_up(
        self, transactions: DataFrame, sales: DataFrame, days_per_step: int = 4
    ) -> None:
        """Load unprocessed records from both raw feeds in delivery order.

        A backlog is processed in batches of up to `days_per_step` delivery dates.
        """
        feeds = {TRANSACTIONS: transactions, SALES: sales}
        if self.ledger.exists():
            self._finish_step()
        ingested_markers = {feed: self._entered(feed) for feed in feeds}
        pending_dates = {
            feed: self._pending_days(feeds[feed], ingested_markers[feed])
            for feed in feeds
        }
        for step_dates in batched(
            sorted(set().union(*pending_dates.values())), days_per_step
        ):
            new_transactions, new_sales = (
                self._unseen(
                    feed,
                    records,
                    pending_dates[feed].intersection(step_dates),
                    ingested_markers[feed],
                )
                for feed, records in feeds.items()
            )
            self.ledger.append(
                new_transactions.unionByName(new_sales, allowMissingColumns=True)
            )
            self._finish_step()

    def read(self) -> DataFrame:
        """Return the fact table. `loaded_on` is the delivery date that completed a row (null for the export)."""
        return self.fact.read()

    def waiting(self) -> DataFrame:
        """Return the pending transactions whose sale has not arrived yet."""
        return gold.get_unmatched_transactions(self.early.read(), self.bridge.read())

    def _entered(self, feed: Feed) -> dict[date, str]:
        return (
            get_delivery_markers(_select_feed(self.ledger.read(), feed))
            if self.ledger.exists()
            else {}
        )

    def _pending_days(
        self, records: DataFrame, ingested_markers: dict[date, str]
    ) -> set[date]:
        return {
            day
            for day, _ in get_delivery_markers(records).items()
            - ingested_markers.items()
        }

    def _unseen(
        self,
        feed: Feed,
        records: DataFrame,
        dates: set[date],
        ingested_markers: dict[date, str],
    ) -> DataFrame:
        records = delivered_on(records, *dates)
        if partially_ingested_dates := dates.intersection(ingested_markers):
            ingested = delivered_on(
                _select_feed(self.ledger.read(), feed), *partially_ingested_dates
            )
            records = records.join(ingested, "record_id", "left_anti")
        return records.withColumn("feed", F.lit(feed.name))

    def _finish_step(self) -> None:
        label = self.ledger.loads()[-1].label
        if not self.fact.has(label):
            ingested = self.ledger.read_load(label)
            self._apply(
                _select_feed(ingested, TRANSACTIONS),
                _select_feed(ingested, SALES),
                label,
            )

    def _apply(self, transactions: DataFrame, sales: DataFrame, label: str) -> None:
        new_transactions = silver.transactions(transactions, keep=["delivered_on"])
        listings = silver.cast_listings(sales, keep=["delivered_on"])
        pairs = materialize(
            self._pairs_of_named_sales(new_transactions, listings, label)
        )
        new_pairs = pairs.filter(F.col("paired_on").isNotNull())

        def build_fact_rows() -> DataFrame:
            backfilled = gold.fact(
                self._earlier_transactions(pairs, label), new_pairs, ["paired_on"]
            )
            incoming = gold.fact(new_transactions, pairs, ["paired_on", "delivered_on"])
            loaded_on = F.greatest("paired_on", "delivered_on").alias("loaded_on")
            rows = incoming.unionByName(backfilled, allowMissingColumns=True)
            # Materialize because clustering samples its input, which would repeat these scans and joins.
            return materialize(rows.select(*gold.FACT_COLUMNS, loaded_on))

        jobs = [
            build_fact_rows,
            partial(
                self.quarantine.append, TRANSACTION_RULES.failing(transactions), label
            ),
            partial(self.bridge.append, by_sale(new_pairs.select(BRIDGE_KEY)), label),
            partial(
                self.early.append,
                _find_unmatched_transactions(new_transactions, pairs),
                label,
            ),
        ]
        new_fact_rows = run_concurrently(self.spark, jobs)[0]
        self.fact.append(by_sale(new_fact_rows), label)
        release(new_fact_rows)

    def _pairs_of_named_sales(
        self, transactions: DataFrame, listings: DataFrame, label: str
    ) -> DataFrame:
        """Return all seller-sale pairs for a step's sales. `paired_on` is null for existing pairs."""
        sales_ids = materialize(
            transactions.select("sales_id")
            .union(listings.select("sales_id"))
            .distinct()
        )
        pruned_bridge = around(self.bridge.read_without(label), "sales_id", sales_ids)
        existing_pairs = skew_join(
            pruned_bridge, sales_ids, ["sales_id"], "left_semi", nulls_match=True
        )
        is_new = F.count("delivered_on") == F.count("*")
        return (
            existing_pairs.unionByName(
                listings.select(*BRIDGE_KEY, "delivered_on"), allowMissingColumns=True
            )
            .groupBy(BRIDGE_KEY)
            .agg(F.when(is_new, F.min("delivered_on")).alias("paired_on"))
        )

    def _earlier_transactions(self, pairs: DataFrame, label: str) -> DataFrame:
        """Return one row per stored transaction for the sales that have a new seller.

        For a new sale, these are its pending transactions. For an existing sale, the fact table has
        one copy per seller, so any one seller's rows suffice. The fact table is read only in that case.
        """
        is_existing = F.col("paired_on").isNull()
        sales_to_backfill = (
            pairs.groupBy("sales_id")
            .agg(
                F.bool_or(~is_existing).alias("gains"),
                F.bool_or(is_existing).alias("known"),
                F.min(F.when(is_existing, F.col("seller_id"))).alias("old_seller"),
            )
            .filter("gains")
        )
        new_sales = sales_to_backfill.filter("NOT known")
        existing_sales = materialize(sales_to_backfill.filter("known"))
        pruned_pending = around(self.early.read_without(label), "sales_id", new_sales)
        pending = skew_join(pruned_pending, new_sales, ["sales_id"], "left_semi")
        if existing_sales.isEmpty():
            return pending
        is_selected_seller = F.col("seller_id").eqNullSafe(F.col("old_seller"))
        pruned_fact = around(self.fact.read(), "sales_id", existing_sales)
        loaded = skew_join(
            pruned_fact, existing_sales, ["sales_id"], "left_semi", is_selected_seller
        )
        return pending.unionByName(loaded.select(TRANSACTION_COLUMNS))


def _select_feed(ledger: DataFrame, feed: Feed) -> DataFrame:
    return ledger.filter(F.col("feed") == feed.name).select(
        *ARRIVAL_COLUMNS, *feed.columns
    )


def _find_unmatched_transactions(
    transactions: DataFrame, bridge: DataFrame
) -> DataFrame:
    with_sales_id = transactions.filter(F.col("sales_id").isNotNull()).select(
        TRANSACTION_COLUMNS
    )
    return gold.get_unmatched_transactions(with_sales_id, bridge)


def _build_fact_with_pending(transactions: DataFrame, bridge: DataFrame) -> DataFrame:
    """Union fact rows with pending transactions (flagged by `waits`) so both joins share a shuffle."""
    matched = gold.fact(transactions, bridge).withColumn("waits", F.lit(False))
    pending = _find_unmatched_transactions(transactions, bridge).withColumn(
        "waits", F.lit(True)
    )
    return matched.unionByName(pending, allowMissingColumns=True)
