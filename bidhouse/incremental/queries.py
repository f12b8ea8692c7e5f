"""Entry points that incrementally update a table from a directory of feed exports and deliveries.

Each initializes its table from the full export if it is not yet under `root`, applies pending
deliveries and returns the stored table. If `root` is omitted, a scratch warehouse is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidhouse.incremental import sellers
from bidhouse.incremental.buyers import BuyerQuarantine, CurrentBuyers
from bidhouse.incremental.fact import FactLoader
from bidhouse.incremental.items import CurrentItems
from bidhouse.incremental.merging import EXPORT_LABEL, iter_pending_deliveries
from bidhouse.incremental.sales import SalesTables
from bidhouse.incremental.totals import DailyTotals
from bidhouse.plans import gold, silver
from bidhouse.plans.datasets import Datasets
from bidhouse.sources.feeds import BUYERS, SALES, TRANSACTIONS, read_deliveries
from bidhouse.sources.warehouse import Warehouse


def sales_refresh_keeps_last_good(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Refresh the sales tables batch by batch, rejecting an entire batch if it violates a rule.

    The export is processed first, then each delivery. Rejections are logged with the violated rule,
    and readers continue to see the last known good tables. Returns `gold_sales`.
    """
    datasets = Datasets(spark, data_dir)
    tables = SalesTables(Warehouse(spark, root))
    tables.catch_up(datasets["bronze_sales"], read_deliveries(spark, data_dir, SALES))
    return tables.gold.read() if tables.gold.exists() else datasets.no_sales()


def buyers_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert deliveries to maintain one current row per buyer.

    The most recently delivered valid record is kept, with its delivery date in `updated_on`.
    Invalid records are quarantined and do not affect the current rows.
    """
    buyers = CurrentBuyers(Warehouse(spark, root))
    if not buyers.table.has(EXPORT_LABEL):
        buyers.start(Datasets(spark, data_dir)["silver_buyers"])
    deliveries = read_deliveries(spark, data_dir, BUYERS)
    for batch, label in iter_pending_deliveries(
        deliveries, buyers.table, buyers.quarantine
    ):
        buyers.merge(batch, label)
    return buyers.read()


def quarantine_buyers_release(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Release the quarantined buyers for which a valid version has been delivered.

    Only unresolved rows remain in quarantine. Returns every row ever quarantined, with a status of
    'released', 'waiting' or, if it can never be matched, 'no_id'.
    """
    quarantine = BuyerQuarantine(Warehouse(spark, root))
    if not quarantine.held.has(EXPORT_LABEL):
        quarantine.start(Datasets(spark, data_dir)["quarantine_buyers"])
    deliveries = read_deliveries(spark, data_dir, BUYERS)
    for batch, label in iter_pending_deliveries(deliveries, quarantine.mendings):
        quarantine.release(batch, label)
    return quarantine.read()


def sellers_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain the SCD Type 2 history of each seller's delivered details.

    A version is valid from its delivery date (inclusive) until the next change (exclusive).
    """
    history = sellers.SellerHistory(Warehouse(spark, root))
    for batch, label in iter_pending_deliveries(
        read_deliveries(spark, data_dir, SALES), history.table
    ):
        history.merge(batch, label)
    return history.read()


def items_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert the current name and description of each item.

    Values come from the item's latest transaction, so a late delivery cannot overwrite newer ones.
    """
    items = CurrentItems(Warehouse(spark, root))
    if not items.table.has(EXPORT_LABEL):
        items.start(Datasets(spark, data_dir)["silver_transactions"])
    deliveries = read_deliveries(spark, data_dir, TRANSACTIONS)
    for batch, label in iter_pending_deliveries(deliveries, items.table):
        items.merge(silver.transactions(batch), label)
    return items.read()


def fact_incremental_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Incrementally load transaction and sales deliveries into the fact table.

    The result matches a full rebuild, but only new rows are written. Transactions stay pending
    until their sale arrives, and a sale's earlier transactions are backfilled for each new seller.
    """
    loader = FactLoader(Warehouse(spark, root))
    if not loader.fact.has(EXPORT_LABEL):
        datasets = Datasets(spark, data_dir)
        loader.start(datasets["silver_transactions"], datasets["silver_sales_sellers"])
    loader.catch_up(
        read_deliveries(spark, data_dir, TRANSACTIONS),
        read_deliveries(spark, data_dir, SALES),
    )
    return loader.read()


def daily_totals_restatement(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Update the daily totals, restating only the dates affected by a delivery.

    There is no cutoff for late data. Each date includes its revision count and last revision date.
    """
    totals = DailyTotals(Warehouse(spark, root))
    if not totals.table.has(EXPORT_LABEL):
        totals.start(Datasets(spark, data_dir)["silver_transactions"])
    deliveries = read_deliveries(spark, data_dir, TRANSACTIONS)
    for batch, label in iter_pending_deliveries(deliveries, totals.table):
        totals.restate(silver.transactions(batch, keep=["delivered_on"]), label)
    return totals.read()


def fact_seller_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each delivered transaction to its sellers' details as of the transaction date.

    Returns one row per transaction record and seller. The details are null if the transaction
    predates the seller's first version or has no date.
    """
    sales = read_deliveries(spark, data_dir, SALES)
    all_sales = Datasets(spark, data_dir)["bronze_sales"].union(
        sales.select(*SALES.columns)
    )
    transactions = silver.transactions(
        read_deliveries(spark, data_dir, TRANSACTIONS), ["record_id"]
    )
    fact = gold.fact(
        transactions, silver.sales_sellers(all_sales).dropna(), ["record_id"]
    )
    history = sellers.build_scd2_history(sellers.get_latest_daily_details(sales))
    return sellers.with_seller_as_of(fact, history).select(
        "record_id",
        "seller_id",
        "sales_id",
        "date_transaction",
        "valid_from",
        "seller_name",
        "seller_email",
    )
