"""The gold layer: the star schema built from silver."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidhouse.operators.hot_keys import repartition_non_hot_keys
from bidhouse.operators.joins import estimate_size_bytes, fits_broadcast, skew_join
from bidhouse.plans.layout import around
from bidhouse.sources.scratch import materialize

FACT_COLUMNS = (
    "transaction",
    "sales_id",
    "item_id",
    "seller_id",
    "transactioner",
    "open_transaction",
    "price",
    "datetime",
    "date_transaction",
)
TRANSACTION_COLUMNS = [column for column in FACT_COLUMNS if column != "seller_id"]

# Broadcast limit for the materialized bridge rows of hot sales, regardless of session threshold.
HOT_PAIRS_BYTES = 10 << 20


def fact(
    transactions: DataFrame, bridge: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Build one fact row per silver transaction and seller of its sale, dropping unknown sales."""
    return skew_join(transactions, bridge, ["sales_id"]).select(*FACT_COLUMNS, *keep)


def build_balanced_fact(
    transactions: DataFrame, bridge: DataFrame, row_count: int | None = None
) -> DataFrame:
    """Build `fact` in partitions of bounded size, for jobs that aggregate in the same stage.

    Hot sales are joined only to their own few bridge rows and need no sort. Both inputs are scanned
    several times. The transactions are counted to size the partitions, unless `row_count` provides
    an estimate.
    """
    non_hot_transactions, hot_facts = _split_hot_sales(transactions, bridge, row_count)
    return fact(non_hot_transactions, bridge).unionByName(hot_facts)


def fact_of_tables(
    transactions: DataFrame, bridge: DataFrame, row_count: int | None = None
) -> DataFrame:
    """Build `fact` from stored tables, by broadcast if one is small, else in balanced partitions."""
    if _either_fits_broadcast(transactions, bridge):
        return fact(transactions, bridge)
    return build_balanced_fact(transactions, bridge, row_count)


def build_fact_for_new_pairs(
    transactions: DataFrame, new_pairs: DataFrame, row_count: int | None = None
) -> DataFrame:
    """Like `fact_of_tables` for a bridge subset, pruning transactions to its `sales_id` ranges."""
    if _either_fits_broadcast(transactions, new_pairs):
        return fact(around(transactions, "sales_id", new_pairs), new_pairs)
    # Apply the range filter last so only one scan evaluates it. Spark pushes it below the shuffle.
    non_hot_transactions, hot_facts = _split_hot_sales(
        transactions, new_pairs, row_count
    )
    return fact(
        around(non_hot_transactions, "sales_id", new_pairs), new_pairs
    ).unionByName(hot_facts)


def get_unmatched_transactions(transactions: DataFrame, bridge: DataFrame) -> DataFrame:
    """Return the silver transactions that `fact` drops because they have no match in the bridge."""
    return skew_join(
        transactions, bridge.select("sales_id").distinct(), ["sales_id"], "left_anti"
    )


def items(transactions: DataFrame) -> DataFrame:
    """Build the item dimension: one row per distinct item ID, name and description."""
    return transactions.select("item_id", "item", "item_description").distinct()


def dimension(silver: DataFrame) -> DataFrame:
    """Pass through a silver dataset that already matches its dimension's schema."""
    return silver


def _either_fits_broadcast(transactions: DataFrame, bridge: DataFrame) -> bool:
    return fits_broadcast(bridge) or fits_broadcast(
        transactions.select(TRANSACTION_COLUMNS)
    )


def _split_hot_sales(
    transactions: DataFrame, bridge: DataFrame, row_count: int | None
) -> tuple[DataFrame, DataFrame]:
    """Return evenly repartitioned transactions for non-hot sales, and `fact` rows for hot sales.

    The bridge rows of hot sales are materialized to measure their size, then broadcast, so their
    transactions are joined map-side instead of being shuffled to a single task. If the bridge rows
    are too large to broadcast, both sides are shuffled and Spark splits the skewed partitions.
    """
    keyed_transactions = transactions.dropna(subset="sales_id")
    non_hot_transactions, hot_keys_df = repartition_non_hot_keys(
        keyed_transactions, "sales_id", row_count
    )
    hot_transactions, hot_pairs = (
        df.join(hot_keys_df, "sales_id", "left_semi")
        for df in (keyed_transactions, bridge)
    )
    hot_pairs = materialize(hot_pairs)
    hot_pairs = (
        F.broadcast(hot_pairs)
        if estimate_size_bytes(hot_pairs) <= HOT_PAIRS_BYTES
        else hot_pairs
    )
    return non_hot_transactions, fact(hot_transactions, hot_pairs)
