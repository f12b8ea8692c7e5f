"""Incremental refresh of the sales tables, validating each batch before it is written."""

from __future__ import annotations

import logging
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame

from bidhouse.incremental.merging import (
    EXPORT_LABEL,
    delivered_on,
    get_delivery_markers,
)
from bidhouse.operators.frames import union_all
from bidhouse.operators.rules import RuleViolationError
from bidhouse.plans import gold, silver
from bidhouse.plans.datasets import DATASETS
from bidhouse.plans.quality import SALE_RULES
from bidhouse.sources.scratch import materialize
from bidhouse.sources.tables import Table
from bidhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class SalesTables:
    """Maintains `silver_sales` and `gold_sales` from all batches that passed the sales rules.

    The first accepted batch overwrites both tables. Later batches only append new sales.
    If a later part of an accepted delivery violates a rule, the whole delivery is rolled back.
    Only a rollback requires a full rebuild.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.accepted = warehouse.table(
            "bronze_sales_accepted",
            "The distinct sales of all accepted batches, as text",
        )
        self.silver = DATASETS["silver_sales"].table(warehouse)
        self.gold = DATASETS["gold_sales"].table(warehouse)

    def refresh(self, batch: DataFrame, label: str) -> None:
        """Publish a batch of raw sales, or raise `RuleViolationError` before writing anything."""
        if self.gold.has(label):
            return
        SALE_RULES.require(silver.cast_sales(batch))
        raw_sales = silver.sale_texts(batch)
        write = Table.replace
        if self.gold.labels() & self.accepted.labels():
            raw_sales = materialize(raw_sales)
            existing = self.accepted.read().join(
                raw_sales, raw_sales.columns, "left_semi"
            )
            raw_sales = raw_sales.join(existing, raw_sales.columns, "left_anti")
            write = Table.append
        self._publish(write, raw_sales, label)

    def catch_up(self, export: DataFrame, deliveries: DataFrame) -> dict[str, str]:
        """Apply the export, then each delivery. Return the violated rule per rejected batch."""
        markers = get_delivery_markers(deliveries)
        batches = {EXPORT_LABEL: export} | {
            markers[day]: delivered_on(deliveries, day) for day in markers
        }
        rejections = {}
        for label, batch in batches.items():
            try:
                self.refresh(batch, label)
            except RuleViolationError as error:
                log.warning(
                    "the sales batch %s is refused: %s", _parse_batch_name(label), error
                )
                rejections[_parse_batch_name(label)] = error.rule_name

        # The tables also go out of sync if a batch grows after a failure between the three writes.
        published_labels = self.gold.labels()
        if self.accepted.labels() - published_labels or rejections.keys() & set(
            map(_parse_batch_name, published_labels)
        ):
            valid_batches = (
                batch
                for label, batch in batches.items()
                if _parse_batch_name(label) not in rejections
            )
            raw_sales = union_all(
                map(silver.sale_texts, [export.limit(0), *valid_batches])
            ).distinct()
            self._publish(Table.replace, raw_sales, f"rebuilt-{uuid4().hex}")
        return rejections

    def _publish(self, write: Callable, raw_sales: DataFrame, label: str) -> None:
        write(self.accepted, raw_sales, label)
        write(self.silver, silver.cast_sales(self.accepted.read_load(label)), label)
        write(self.gold, gold.dimension(self.silver.read_load(label)), label)


def _parse_batch_name(label: str) -> str:
    """Return the export name or delivery date from a load label, without the record count."""
    return label.partition(".")[0]
