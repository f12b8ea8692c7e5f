"""Daily totals with restatement for late-arriving transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidhouse.functions.amounts import finite_sum
from bidhouse.incremental.merging import EXPORT_LABEL
from bidhouse.sources.warehouse import Warehouse

DATE_COLUMN = "date_transaction"


class DailyTotals:
    """Maintains daily transaction counts and amounts, and tracks which deliveries revised them.

    Each row stores the contributions from the export and each delivery, so one atomic write both
    restates the total and records its lineage. A delivery that is replayed or has new records
    replaces its previous contribution.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.table = warehouse.keyed_table(
            "gold_daily_totals", [DATE_COLUMN], "Transactions and their amount per day"
        )

    def start(self, transactions: DataFrame) -> None:
        """Initialize the table from the full export's silver transactions."""
        export_rows = transactions.withColumn("delivered_on", F.lit(None).cast("date"))
        self.table.replace(
            _aggregate_contributions(export_rows)
            .groupBy(DATE_COLUMN)
            .agg(*_daily_aggregates()),
            EXPORT_LABEL,
        )

    def restate(self, transactions: DataFrame, label: str | None = None) -> None:
        """Upsert only changed dates. Each input delivery must include all its silver transactions so far."""
        # The table has one row per day, so it is small compared with any delivery.
        existing = self.table.read().select(
            DATE_COLUMN, F.inline("contributions"), F.lit(1).alias("stored")
        )
        most_complete = F.max(F.struct("transaction_count", "stored", "amount")).alias(
            "fullest"
        )
        restated = (
            _aggregate_contributions(transactions)
            .unionByName(existing, allowMissingColumns=True)
            .groupBy(DATE_COLUMN, "delivered_on")
            .agg(most_complete)
            .select(DATE_COLUMN, "delivered_on", "fullest.*")
            .groupBy(DATE_COLUMN)
            .agg(
                *_daily_aggregates(),
                (F.count("stored") < F.count("*")).alias("changed"),
            )
        )
        self.table.upsert(restated.filter("changed").drop("changed"), label)

    def read(self) -> DataFrame:
        revision_dates = F.array_compact("contributions.delivered_on")
        return self.table.read().select(
            DATE_COLUMN,
            "transaction_count",
            "amount",
            F.size(revision_dates).cast("bigint").alias("revision_count"),
            F.array_max(revision_dates).alias("last_revised_on"),
        )


def _aggregate_contributions(transactions: DataFrame) -> DataFrame:
    return (
        transactions.filter(F.col(DATE_COLUMN).isNotNull())
        .groupBy(DATE_COLUMN, "delivered_on")
        .agg(
            F.count("*").alias("transaction_count"),
            finite_sum("transaction").alias("amount"),
        )
    )


def _daily_aggregates() -> list[Column]:
    contribution = F.struct("delivered_on", "transaction_count", "amount")
    return [
        F.sum("transaction_count").alias("transaction_count"),
        F.sum("amount").alias("amount"),
        F.sort_array(F.collect_list(contribution)).alias("contributions"),
    ]
