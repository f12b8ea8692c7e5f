"""Validate a dataset against custom rules, either quarantining bad rows or failing the write."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from bidhouse.functions.amounts import finite_or_null
from bidhouse.operators.rules import RuleSet
from bidhouse.session import run_concurrently
from bidhouse.sources.warehouse import Warehouse


def offer_rules() -> RuleSet:
    """Return sanity checks for silver transactions. NaN and infinite amounts count as null."""
    amount = finite_or_null("transaction")
    opening = finite_or_null("open_transaction")
    price = finite_or_null("price")
    return RuleSet(
        {
            "amount_positive": amount > 0,
            "opening_met": opening.isNull() | (amount >= opening),
            "within_price": amount <= price,
        }
    )


def validate_and_quarantine(
    warehouse: Warehouse, name: str, df: DataFrame, rules: RuleSet
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into the tables `silver_<name>` and `quarantine_<name>`, and return both.

    Each row goes to exactly one table. Quarantined rows list their violations in `broken_rules`.
    """
    silver_table = warehouse.table(
        f"silver_{name}", f"The {name} that pass their rules"
    )
    quarantine_table = warehouse.table(
        f"quarantine_{name}", f"The {name} that break their rules"
    )
    invalid_df = rules.failing(df).withColumn("broken_rules", rules.broken_names())
    writes = [
        partial(silver_table.replace, rules.passing(df)),
        partial(quarantine_table.replace, invalid_df),
    ]
    valid_df, quarantined_df = run_concurrently(warehouse.spark, writes)
    return valid_df, quarantined_df


def publish_validated(
    warehouse: Warehouse, name: str, df: DataFrame, rules: RuleSet
) -> DataFrame:
    """Overwrite the named table with `df`, unchanged, only if every row passes all rules.

    Otherwise raise `RuleViolationError` before writing, so readers still see the previous table.
    """
    table = warehouse.table(
        name, "Rows that were published only because all keep their rules"
    )
    return table.replace(rules.require(df))
