"""Incremental buyer upserts and release of corrected buyers from quarantine."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidhouse.incremental.merging import EXPORT_LABEL, merge_greatest
from bidhouse.operators.frames import max_row_per_key
from bidhouse.operators.joins import skew_join
from bidhouse.plans.datasets import DATASETS
from bidhouse.plans.quality import BUYER_RULES
from bidhouse.session import run_concurrently
from bidhouse.sources.feeds import BUYERS
from bidhouse.sources.scratch import materialize
from bidhouse.sources.warehouse import Warehouse


class CurrentBuyers:
    """Maintains the most recently delivered valid record per buyer ID. Buyers are never deleted."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.table = warehouse.keyed_table(
            "gold_buyers_current", ["id"], "The latest valid record of each buyer"
        )
        self.quarantine = warehouse.keyed_table(
            "quarantine_buyer_deliveries",
            ["record_id"],
            "Delivered buyers that break a rule",
        )

    def start(self, buyers: DataFrame) -> None:
        """Initialize from silver buyers, keeping each ID's maximum row by the other columns."""
        deduplicated = max_row_per_key(
            buyers.select(*BUYERS.columns), ["id"], BUYERS.columns[1:]
        )
        null = F.lit(None)
        null_metadata = {
            "updated_on": null.cast("date"),
            "record_id": null.cast("bigint"),
        }
        self.table.replace(deduplicated.withColumns(null_metadata), EXPORT_LABEL)

    def merge(self, deliveries: DataFrame, label: str | None = None) -> None:
        """Upsert one or more deliveries, in any order, and quarantine invalid records."""
        valid = BUYER_RULES.passing(deliveries).select(
            *BUYERS.columns, F.col("delivered_on").alias("updated_on"), "record_id"
        )
        invalid = BUYER_RULES.failing(deliveries)
        writes = [
            partial(
                merge_greatest, self.table, valid, ["updated_on", "record_id"], label
            ),
            partial(merge_greatest, self.quarantine, invalid, ["delivered_on"], label),
        ]
        run_concurrently(self.table.spark, writes)

    def read(self) -> DataFrame:
        return self.table.read().select(*BUYERS.columns, "updated_on")


class BuyerQuarantine:
    """Keeps invalid buyers in quarantine until a valid record with the same ID is delivered.

    Correction dates are stored separately from the released rows, so that an out-of-order delivery
    can still move a release date earlier.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.held = DATASETS["quarantine_buyers"].table(warehouse)
        self.released = warehouse.table(
            "quarantine_buyers_released",
            "Quarantined buyers that the source has since mended",
        )
        self.mendings = warehouse.table(
            "quarantine_buyer_mendings",
            "Days on which a quarantined id was delivered valid",
        )

    def start(self, quarantined: DataFrame) -> None:
        """Initialize with the given rows quarantined and none released."""
        empty_released = self.released.replace(quarantined.limit(0), EXPORT_LABEL)
        null_release_date = F.lit(None).cast("date").alias("released_on")
        self.mendings.replace(
            empty_released.select("id", null_release_date), EXPORT_LABEL
        )
        self.held.replace(quarantined, EXPORT_LABEL)

    def release(self, deliveries: DataFrame, label: str | None = None) -> None:
        """Release the quarantined rows corrected by one or more deliveries.

        If there are no new corrections, only record `label` as processed.
        """
        corrections = materialize(
            _earliest_release_dates(BUYER_RULES.passing(deliveries), "delivered_on")
        )
        if not _filter_by_ids(self.held.read(), corrections).isEmpty():
            self.released.append(_filter_by_ids(self._still_held(), corrections))
            self.held.rewrite(self._still_held())

        existing = _filter_by_ids(self.mendings.read(), corrections).withColumnRenamed(
            "released_on", "known_on"
        )
        is_same_or_later = F.col("released_on") >= F.col("known_on")
        candidates = _filter_by_ids(
            corrections, self.released.read().select("id").distinct()
        )
        updates = skew_join(candidates, existing, ["id"], "left_anti", is_same_or_later)
        if label or not updates.isEmpty():
            self.mendings.append(updates, label)

    def read(self) -> DataFrame:
        """Return every row ever quarantined, with its `status` and release date."""
        status = (
            F.when(F.col("id").isNull(), "no_id")
            .when(F.col("released_on").isNull(), "waiting")
            .otherwise("released")
        )
        quarantined = self._still_held()
        release_dates = _earliest_release_dates(self.mendings.read(), "released_on")
        released = skew_join(self.released.read(), release_dates, ["id"], "left")
        all_rows = quarantined.unionByName(released, allowMissingColumns=True)
        return all_rows.select(
            *quarantined.columns, status.alias("status"), "released_on"
        )

    def _still_held(self) -> DataFrame:
        """Return quarantined rows, excluding any left in both tables by an interrupted release."""
        released_ids = self.released.read().select("id").distinct()
        return skew_join(self.held.read(), released_ids, ["id"], "left_anti")


def _earliest_release_dates(df: DataFrame, date_column: str) -> DataFrame:
    return df.groupBy("id").agg(F.min(date_column).alias("released_on"))


def _filter_by_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    return skew_join(df, ids, ["id"], "left_semi")
