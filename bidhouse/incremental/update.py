"""Incrementally update a warehouse with source files that arrived after its last full refresh.

Each update appends one load per table, containing only the delta needed to match a full refresh.
An update records its input files first and reads the tables as they were before its load label, so
an interrupted update can safely be rerun.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidhouse.operators.frames import union_labelled
from bidhouse.operators.joins import skew_join
from bidhouse.operators.rules import RuleViolationError
from bidhouse.plans import gold, silver
from bidhouse.plans.bronze import SOURCE_FILES, CsvSource, bronze_table
from bidhouse.plans.datasets import DATASETS, GOLD, QUARANTINE, SILVER, Dataset
from bidhouse.plans.layout import around
from bidhouse.plans.manifests import Manifests
from bidhouse.plans.quality import SALE_RULES
from bidhouse.plans.refresh import Run, last_refresh
from bidhouse.session import run_concurrently
from bidhouse.sources.feeds import FEEDS
from bidhouse.sources.scratch import materialize
from bidhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Deduplicated datasets, mapped to the key column used to look up existing rows.
DISTINCT_BY = {
    "silver_sales_sellers": "sales_id",
    "silver_sellers": "seller_id",
    "gold_items": "item_id",
}


def update_warehouse(
    spark: SparkSession, root: str, source: CsvSource = SOURCE_FILES
) -> DataFrame:
    """Ingest each new source file once and append to all fifteen tables to match a full refresh.

    Once any file violates a sales rule, `silver_sales` and `gold_sales` keep their last valid rows.
    Nothing is written if there are no new files. Returns one row per `dataset` with `up_to_date`,
    `broken_rule` and the stored `row_count`, which is null if the dataset was never published.
    """
    update = IncrementalUpdate(Warehouse(spark, root), source)
    if update.run.is_unfinished():
        update.complete()
    if any(map(update.new_files, FEEDS)):
        update.run.begin_next()
        update.complete()
    return update.report()


class IncrementalUpdate:
    """Runs incremental updates on top of a warehouse's last full refresh."""

    def __init__(self, warehouse: Warehouse, source: CsvSource) -> None:
        self.warehouse = warehouse
        self.source = source
        self.tables = {
            f"bronze_{feed}": bronze_table(warehouse, feed) for feed in FEEDS
        }
        refresh = last_refresh(warehouse)
        if refresh.is_unfinished() or not all(
            table.exists() for table in self.tables.values()
        ):
            raise FileNotFoundError(
                f"{warehouse.root} holds no finished refresh to build on"
            )
        self.tables |= {
            name: dataset.table(warehouse) for name, dataset in DATASETS.items()
        }
        self.run = Run(warehouse, f"{refresh.label}-update", f"updates/{refresh.label}")
        self._broken_rule: str | None = None

    def new_files(self, feed: str) -> list[str]:
        bronze = self.tables[f"bronze_{feed}"]
        manifests = Manifests(self.warehouse, feed)
        ingested = [manifests.read(label) for label in bronze.labels()]
        if None in ingested:
            raise FileNotFoundError(
                f"the files in {bronze.folder} are not recorded; refresh it"
            )
        return sorted(
            set(self.source.files(self.warehouse, feed)).difference(*ingested)
        )

    def complete(self) -> None:
        run_concurrently(
            self.warehouse.spark, [partial(self._ingest, feed) for feed in FEEDS]
        )
        for layer in (QUARANTINE + SILVER, GOLD):
            run_concurrently(
                self.warehouse.spark,
                [partial(self._extend, dataset) for dataset in layer],
            )
        self.run.finish()

    def report(self) -> DataFrame:
        violated_rule = self._broken_rule or self._broken_sales_rule()
        violations = dict.fromkeys(("silver_sales", "gold_sales"), violated_rule)
        summaries = {
            name: table.size().select(
                F.lit(not violations.get(name)).alias("up_to_date"),
                F.lit(violations.get(name)).cast("string").alias("broken_rule"),
                "row_count",
            )
            for name, table in self.tables.items()
        }
        return union_labelled("dataset", summaries)

    def _ingest(self, feed: str) -> None:
        manifests = Manifests(self.warehouse, feed)
        label = self.run.label
        if manifests.read(label) is None:
            manifests.write(label, self.new_files(feed))
        if files := manifests.read(label):
            bronze = self.tables[f"bronze_{feed}"]
            records = self.source.read(self.warehouse, feed, files)
            schema_aligned = (
                bronze.read().limit(0).unionByName(records, allowMissingColumns=True)
            )
            bronze.counting().append(schema_aligned, label)

    def _extend(self, dataset: Dataset) -> None:
        table = self.tables[dataset.name]
        label = self.run.label
        if table.has(label):
            table.register()
        elif self._any_grew(dataset.inputs):
            if dataset.name != "silver_sales" or not self._broken_sales_rule():
                table.counting().append(self._new_rows(dataset), label)

    def _any_grew(self, table_names: Iterable[str]) -> bool:
        return any(self.tables[name].has(self.run.label) for name in table_names)

    def _added(self, table_name: str) -> DataFrame:
        return self.tables[table_name].read_load(self.run.label)

    def _earlier(self, table_name: str) -> DataFrame:
        return self.tables[table_name].read_without(self.run.label)

    def _new_rows(self, dataset: Dataset) -> DataFrame:
        if dataset.name == "gold_transactions":
            return self._new_facts()
        if dataset.name == "silver_sales":
            raw_sales = materialize(silver.sale_texts(self._added("bronze_sales")))
            return silver.cast_sales(
                _exclude_existing_rows(raw_sales, self._earlier("bronze_sales"))
            )
        incoming = dataset.build(*map(self._added, dataset.inputs))
        if key := DISTINCT_BY.get(dataset.name):
            incoming = materialize(incoming)
            return _exclude_existing_rows(
                incoming, around(self._earlier(dataset.name), key, incoming)
            )
        return incoming

    def _new_facts(self) -> DataFrame:
        """Join new transactions to all their sellers, and existing ones to their new sellers."""
        new_txns = self._added("silver_transactions")
        new_pairs = self._added("silver_sales_sellers")
        bridge = around(
            self.tables["silver_sales_sellers"].read(), "sales_id", new_txns
        )
        table = self.tables["silver_transactions"]
        existing_txns = self._earlier("silver_transactions")
        late_facts = gold.build_fact_for_new_pairs(
            existing_txns, new_pairs, table.recorded_rows()
        )
        return gold.fact_of_tables(
            new_txns, bridge, table.recorded_rows(self.run.label)
        ).union(late_facts)

    def _broken_sales_rule(self) -> str | None:
        """Return the name of a rule violated by bronze sales not yet loaded into silver, if any."""
        bronze = self.tables["bronze_sales"]
        loaded_labels = self.tables["silver_sales"].labels()
        pending_labels = bronze.labels() - loaded_labels
        if not pending_labels:
            return None
        sales = (
            self._added("bronze_sales")
            if pending_labels == {self.run.label}
            else bronze.read()
        )
        try:
            SALE_RULES.require(silver.cast_sales(sales))
        except RuleViolationError as error:
            log.warning("the sales tables keep their last good rows: %s", error)
            self._broken_rule = error.rule_name
            return error.rule_name
        return None


def _exclude_existing_rows(df: DataFrame, existing: DataFrame) -> DataFrame:
    """Anti-join deduplicated `df` with `existing`, first reducing the much larger `existing`."""
    matched = skew_join(existing, df, df.columns, "left_semi", nulls_match=True)
    return skew_join(
        df, matched.select(df.columns), df.columns, "left_anti", nulls_match=True
    )
