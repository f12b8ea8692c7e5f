"""Incremental upserts of each item's current name and description."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidhouse.incremental.merging import EXPORT_LABEL, merge_greatest
from bidhouse.operators.frames import max_row_per_key
from bidhouse.sources.warehouse import Warehouse

RECENCY_ORDER = ("last_seen_at", "item", "item_description")


class CurrentItems:
    """Maintains each item's name and description from its latest transaction.

    Transactions are ordered by event time, so a late delivery never overwrites newer values.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.table = warehouse.keyed_table(
            "gold_items_current",
            ["item_id"],
            "The latest name and description of each item",
        )

    def start(self, transactions: DataFrame) -> None:
        """Initialize the table from the full export's silver transactions."""
        latest_items = max_row_per_key(
            _last_seen_per_version(transactions), ["item_id"], RECENCY_ORDER
        )
        self.table.replace(latest_items, EXPORT_LABEL)

    def merge(self, transactions: DataFrame, label: str | None = None) -> None:
        """Upsert items from the silver transactions of one or more deliveries, in any order."""
        merge_greatest(
            self.table, _last_seen_per_version(transactions), RECENCY_ORDER, label
        )

    def read(self) -> DataFrame:
        return self.table.read()


def _last_seen_per_version(transactions: DataFrame) -> DataFrame:
    """Return when each item version was last seen. A hash aggregate avoids sorting long strings."""
    return (
        transactions.filter(F.col("item_id").isNotNull())
        .groupBy("item_id", "item", "item_description")
        .agg(F.max("datetime").alias("last_seen_at"))
    )
