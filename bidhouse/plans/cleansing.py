"""Cleansing beyond the standard layers. It is heuristic, so results go to separate tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidhouse.plans import silver
from bidhouse.plans.silver import SELLER_DETAILS

# Matches amounts with a leading dollar sign or a decimal comma. '1,234' is ambiguous and excluded.
REPAIRABLE_AMOUNT = r"^ *(?:\$ *-?\d+(?:\.\d+|,\d\d?)?|-?\d+,\d\d?) *\z"


def repair_transactions(raw_transactions: DataFrame) -> DataFrame:
    """Recover the transactions that silver drops for malformed amounts like '$5' or '5,50'.

    The result has the silver schema plus `sent_amount`, which preserves the original string.
    """
    raw_amount = F.col("transaction")
    repaired = raw_transactions.filter(raw_amount.rlike(REPAIRABLE_AMOUNT)).withColumns(
        {"sent_amount": raw_amount, "transaction": F.translate(raw_amount, ",$", ".")}
    )
    return silver.transactions(repaired, keep=["sent_amount"])


def consolidate_sellers(raw_sales: DataFrame) -> DataFrame:
    """Deduplicate the sellers in the raw sales to one row each, so fact joins do not fan out.

    Each attribute takes the seller's most frequent non-null value, with ties going to the smallest.
    """
    value_counts = (
        silver.cast_listings(raw_sales)
        .dropna(subset="seller_id")
        .unpivot("seller_id", list(SELLER_DETAILS), "detail", "value")
        .groupBy("seller_id", "detail", "value")
        .count()
    )

    def most_frequent_value(attribute: str) -> Column:
        has_value = (F.col("detail") == attribute) & F.col("value").isNotNull()
        return F.min(F.when(has_value, F.struct(-F.col("count"), "value")))[
            "value"
        ].alias(attribute)

    return value_counts.groupBy("seller_id").agg(
        *map(most_frequent_value, SELLER_DETAILS)
    )
