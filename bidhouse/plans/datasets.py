"""Registry of the datasets downstream of bronze, with their inputs and build functions."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from bidhouse.operators.rules import RuleViolationError
from bidhouse.plans import gold, silver
from bidhouse.plans.bronze import bronze_table
from bidhouse.plans.calendar import CALENDAR_TABLE, build_calendar, calendar_table
from bidhouse.plans.quality import BUYER_RULES, TRANSACTION_RULES
from bidhouse.sources.feeds import EXPORT_DATE, FEEDS, read_export
from bidhouse.sources.scratch import materialize
from bidhouse.sources.tables import Table
from bidhouse.sources.warehouse import Warehouse, split_name

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Dataset:
    """A dataset that `build` computes from the datasets named in `inputs`.

    A refresh prefers `build_from_tables`, which returns the same rows but may rescan its inputs.
    It also receives the `row_count` of the first input, or None if no count was recorded.
    """

    name: str
    inputs: tuple[str, ...]
    build: Callable[..., DataFrame]
    comment: str
    build_from_tables: Callable[..., DataFrame] | None = None

    def table(self, warehouse: Warehouse) -> Table:
        return warehouse.table(self.name, self.comment)


QUARANTINE = (
    Dataset(
        "quarantine_buyers",
        ("bronze_buyers",),
        BUYER_RULES.failing,
        "Buyer records that break a quality rule, kept for review",
    ),
    Dataset(
        "quarantine_transactions",
        ("bronze_transactions",),
        TRANSACTION_RULES.failing,
        "Transaction records without an amount or a buyer, kept for review",
    ),
)
SILVER = (
    Dataset(
        "silver_buyers",
        ("bronze_buyers",),
        silver.buyers,
        "Buyer records that pass every quality rule",
    ),
    Dataset(
        "silver_sales",
        ("bronze_sales",),
        silver.sales,
        "Distinct sales with their type and length in days",
    ),
    Dataset(
        "silver_transactions",
        ("bronze_transactions",),
        silver.transactions,
        "Typed transactions that have an amount and a buyer",
    ),
    Dataset(
        "silver_sales_sellers",
        ("bronze_sales",),
        silver.sales_sellers,
        "Bridge between sales and their sellers",
    ),
    Dataset(
        "silver_sellers",
        ("bronze_sales",),
        silver.sellers,
        "Distinct seller records from the sales feed",
    ),
)
GOLD = (
    Dataset("gold_items", ("silver_transactions",), gold.items, "Item dimension"),
    Dataset("gold_sales", ("silver_sales",), gold.dimension, "Sale dimension"),
    Dataset(
        "gold_transactions",
        ("silver_transactions", "silver_sales_sellers"),
        gold.fact,
        "Fact table: one row per transaction and seller of its sale",
        build_from_tables=gold.fact_of_tables,
    ),
    Dataset("gold_buyers", ("silver_buyers",), gold.dimension, "Buyer dimension"),
    Dataset("gold_sellers", ("silver_sellers",), gold.dimension, "Seller dimension"),
)
DATASETS = {dataset.name: dataset for dataset in (*QUARANTINE, *SILVER, *GOLD)}


class Datasets:
    """Read-only access to the warehouse's datasets by name.

    `location` is a warehouse root or a directory of feed exports. Datasets stored there are read
    from their tables; the rest are derived from their inputs as part of the caller's query plan.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._warehouse = Warehouse(spark, location)
        self._kept: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._kept:
            return self._kept[name]
        table = self._warehouse.table(name)
        return table.read() if table.exists() else self.derive(name)

    def is_stored(self, name: str) -> bool:
        return self._warehouse.table(name).exists()

    def transactions_once(self, *columns: str) -> DataFrame:
        """Select columns of the silver transactions for a job that scans them several times.

        If the table does not exist, the export is parsed once and materialized in scratch space.
        Downstream datasets derived afterwards use that copy and can access only these columns.
        """
        name = "silver_transactions"
        if not self.is_stored(name):
            self._kept[name] = materialize(self.derive(name).select(*columns))
        return self[name].select(*columns)

    def derive(self, name: str) -> DataFrame:
        """Compute a dataset from its inputs, even if it is stored."""
        layer, entity = split_name(name)
        if layer == "bronze":
            return read_export(self._spark, self._warehouse.root, FEEDS[entity])
        if name == CALENDAR_TABLE:
            # Exports are a snapshot as of the export date; a live warehouse uses the current date.
            is_live = self.is_stored("bronze_transactions")
            return build_calendar(self._spark, None if is_live else EXPORT_DATE)
        dataset = DATASETS[name]
        return dataset.build(*(self[source] for source in dataset.inputs))

    def or_empty(self, name: str) -> DataFrame:
        """Return the dataset, or an empty sales DataFrame if it fails validation.

        Intended for reports that should still run when the sales data is rejected.
        """
        try:
            return self[name]
        except RuleViolationError as error:
            log.warning("%s is refused and counts as empty: %s", name, error)
            return self.no_sales()

    def no_sales(self) -> DataFrame:
        """Return an empty DataFrame with the sales schema."""
        return silver.cast_sales(self["bronze_sales"]).limit(0)


def publish(warehouse: Warehouse, data_dir: str, name: str) -> DataFrame:
    """Build the dataset and overwrite its table. On `RuleViolationError` the table is unchanged."""
    df = Datasets(warehouse.spark, data_dir).derive(name)
    return DATASETS[name].table(warehouse).replace(df)


def register_datasets(warehouse: Warehouse) -> list[str]:
    """Register the stored datasets in the session catalog and return their names.

    Only needed for sessions without a metastore, whose catalog starts out empty.
    """
    tables = [
        *(bronze_table(warehouse, feed) for feed in FEEDS),
        *(dataset.table(warehouse) for dataset in DATASETS.values()),
        calendar_table(warehouse),
    ]
    existing_tables = [table for table in tables if table.exists()]
    for table in existing_tables:
        table.register()
    return [table.entry.name for table in existing_tables]
