"""Entry points that publish one warehouse table from a directory of feed exports.

Each returns the stored table. `root` is the target warehouse; if omitted, the table is written
to a temporary warehouse that lasts for the lifetime of the application.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidhouse.operators.frames import union_labelled
from bidhouse.operators.rules import RuleViolationError, RuleSet
from bidhouse.plans import cleansing, silver
from bidhouse.plans.datasets import DATASETS, Datasets, publish
from bidhouse.plans.screening import (
    offer_rules,
    publish_validated,
    validate_and_quarantine,
)
from bidhouse.sources.feeds import TRANSACTIONS, read_deliveries
from bidhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def quarantine_buyers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Quarantine buyer rows that fail a data quality rule.

    Rows are stored unchanged so they can be reported upstream for correction. Every input row
    is in exactly one of this table and `silver_buyers`.
    """
    return publish(Warehouse(spark, root), data_dir, "quarantine_buyers")


def quarantine_transactions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Quarantine raw transactions with a missing amount or buyer.

    Rules are evaluated on the raw strings, so an amount such as 'n/a' counts as present.
    """
    return publish(Warehouse(spark, root), data_dir, "quarantine_transactions")


def silver_buyers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the buyer rows that pass all data quality rules.

    All columns remain strings. Duplicate rows and duplicate ids are preserved.
    """
    return publish(Warehouse(spark, root), data_dir, "silver_buyers")


def silver_sales(
    spark: SparkSession, data_dir: str, root: str | None = None, strict: bool = False
) -> DataFrame:
    """Deduplicate and cast sales. If any fails validation, skip the write and return no rows.

    `sales_days` is the first integer in `sales_type`. A sale without a valid id or a type indicates
    a corrupt export, so the last valid table is kept and the violation is logged. With
    `strict`, `RuleViolationError` is raised instead.
    """
    return _publish_sales(Warehouse(spark, root), data_dir, "silver_sales", strict)


def silver_transactions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Cast transactions and publish those with a valid amount and a buyer.

    Other values that fail to cast become null without dropping the row. Duplicates are preserved.
    """
    return publish(Warehouse(spark, root), data_dir, "silver_transactions")


def silver_sales_sellers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the bridge table between sales and sellers.

    Transactions reference a sale but no seller, so the fact table looks up sellers here. One row
    per distinct pair of ids after casting, including nulls.
    """
    return publish(Warehouse(spark, root), data_dir, "silver_sales_sellers")


def silver_sellers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Extract the distinct seller records from the sales feed.

    There is no dedicated sellers feed. A seller whose details changed has one row per variant.
    """
    return publish(Warehouse(spark, root), data_dir, "silver_sellers")


def gold_items(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the item dimension.

    One row per distinct id, name and description in the silver transactions.
    """
    return publish(Warehouse(spark, root), data_dir, "gold_items")


def gold_sales(
    spark: SparkSession, data_dir: str, root: str | None = None, strict: bool = False
) -> DataFrame:
    """Publish the sale dimension. If silver fails validation, skip the write and return no rows."""
    return _publish_sales(Warehouse(spark, root), data_dir, "gold_sales", strict)


def gold_transactions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the fact table: cleaned transactions joined to the sellers of their sale.

    A sale with two sellers yields two rows per transaction. Unmatched transactions are dropped.
    """
    return publish(Warehouse(spark, root), data_dir, "gold_transactions")


def gold_buyers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the buyer dimension."""
    return publish(Warehouse(spark, root), data_dir, "gold_buyers")


def gold_sellers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the seller dimension."""
    return publish(Warehouse(spark, root), data_dir, "gold_sellers")


def rule_set_split(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    rules: RuleSet | None = None,
) -> DataFrame:
    """Validate silver transactions against custom rules and return the quarantined rows.

    Valid and invalid rows go to separate tables, and `broken_rules` lists each row's violations.
    By default an offer must be positive and lie between the opening amount and the price.
    """
    offers_df = Datasets(spark, data_dir).transactions_once(
        "sales_id",
        "transactioner",
        "transaction",
        "open_transaction",
        "price",
        "datetime",
    )
    _, quarantined_df = validate_and_quarantine(
        Warehouse(spark, root), "offers", offers_df, rules or offer_rules()
    )
    return quarantined_df


def rule_set_fail_build(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish offers and sellers only if every row passes validation, and report on each build.

    `checked_offers` is built from the export, then rebuilt with the deliveries and an extra rule;
    `checked_sellers` is built last. A failed build is logged and writes nothing. Returns one row
    per build and rule, with the checked and failed counts and the table's resulting row count.
    """
    datasets = Datasets(spark, data_dir)
    warehouse = Warehouse(spark, root)
    offers_df = datasets.transactions_once("*")
    deliveries_df = silver.transactions(read_deliveries(spark, data_dir, TRANSACTIONS))
    id_rule = {"id_positive": "sales_id IS NULL OR sales_id > 0"}
    date_rule = {"date_plausible": "date_transaction >= DATE '2022-01-01'"}
    seller_rules = {
        "has_id": "seller_id IS NOT NULL",
        "email_shape": "contains(email, '@')",
    }
    builds = [
        ("checked_offers", offers_df, RuleSet(id_rule)),
        (
            "checked_offers",
            offers_df.unionByName(deliveries_df),
            RuleSet(id_rule | date_rule),
        ),
        ("checked_sellers", datasets["silver_sellers"], RuleSet(seller_rules)),
    ]
    reports = {
        number: _try_build(warehouse, *build) for number, build in enumerate(builds, 1)
    }
    return union_labelled("build_number", reports)


def transactions_amount_repair(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Recover transactions dropped from silver due to a dollar sign or decimal comma in the amount.

    They are written to a separate table, with `sent_amount` followed by the silver columns.
    """
    repaired_df = cleansing.repair_transactions(
        Datasets(spark, data_dir)["bronze_transactions"]
    )
    comment = "Transactions whose amount had to be mended"
    table = Warehouse(spark, root).table("silver_transactions_repaired", comment)
    return table.replace(repaired_df.hint("rebalance"))


def sellers_consolidated(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish one row per seller, using their most frequent details in the sales feed.

    Unlike `gold_sellers`, it can be joined to the fact table without fan-out.
    """
    sellers_df = cleansing.consolidate_sellers(
        Datasets(spark, data_dir)["bronze_sales"]
    )
    table = Warehouse(spark, root).table(
        "gold_sellers_consolidated", "One row per seller"
    )
    return table.replace(sellers_df)


def _try_build(
    warehouse: Warehouse, name: str, rows: DataFrame, rules: RuleSet
) -> DataFrame:
    published = True
    try:
        publish_validated(warehouse, name, rows, rules)
    except RuleViolationError as exc:
        log.warning("%s is refused: %s", name, exc)
        published = False
    row_count = warehouse.table(name).size().scalar()
    return rules.tally(rows).withColumns(
        {"published": F.lit(published), "stored_rows": row_count}
    )


def _publish_sales(
    warehouse: Warehouse, data_dir: str, name: str, strict: bool
) -> DataFrame:
    try:
        return publish(warehouse, data_dir, name)
    except RuleViolationError as exc:
        if strict:
            raise
        log.warning("%s is refused: %s", name, exc)
        return Datasets(warehouse.spark, data_dir).no_sales()
