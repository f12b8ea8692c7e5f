"""Onboard an additional source feed from a declaration of its schema and validation rules."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidhouse.operators.rules import RuleSet
from bidhouse.plans.bronze import SOURCE_FILES, CsvSource, ingest
from bidhouse.plans.datasets import DATASETS
from bidhouse.session import run_concurrently
from bidhouse.sources.catalog import quoted
from bidhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class FeedDeclaration:
    """Schema and validation rules for a feed in `<root>/source/<name>`.

    `columns` maps each silver column to its source column and SQL type. `rules` are evaluated
    against the raw string columns, before casting.
    """

    name: str
    columns: Mapping[str, tuple[str, str]]
    rules: RuleSet

    @classmethod
    def from_json(cls, text: str) -> FeedDeclaration:
        """Parse `{"name": ..., "columns": {NAME: [SOURCE, TYPE]}, "rules": {NAME: SQL}}`."""
        config = json.loads(text)
        return cls(config["name"], config["columns"], RuleSet(config.get("rules", {})))

    def typed(self, raw_df: DataFrame) -> DataFrame:
        """Cast raw records to the silver schema. Values that fail to cast become null."""
        cast_cols = (
            F.col(quoted(source)).try_cast(dtype)
            for source, dtype in self.columns.values()
        )
        return raw_df.select(*cast_cols).toDF(*self.columns)


def onboard(
    warehouse: Warehouse, feed: FeedDeclaration, source: CsvSource = SOURCE_FILES
) -> tuple[DataFrame, DataFrame]:
    """Overwrite the feed's bronze, silver and quarantine tables, and return the latter two.

    Bronze contains every column found in the file headers. Records that pass all rules are cast
    and written to silver; the rest are quarantined unchanged.
    """
    if f"silver_{feed.name}" in DATASETS:
        raise ValueError(
            f"the tables of {feed.name} belong to the marketplace's own feeds"
        )
    bronze_df = ingest(warehouse, feed.name, source)
    silver_table = warehouse.table(
        f"silver_{feed.name}", f"The typed {feed.name} that pass their rules"
    )
    quarantine_table = warehouse.table(
        f"quarantine_{feed.name}", f"The {feed.name} that break their rules"
    )
    writes = [
        partial(silver_table.replace, feed.typed(feed.rules.passing(bronze_df))),
        partial(quarantine_table.replace, feed.rules.failing(bronze_df)),
    ]
    valid_df, quarantined_df = run_concurrently(warehouse.spark, writes)
    return valid_df, quarantined_df
