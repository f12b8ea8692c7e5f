"""Seller history as a Type 2 slowly changing dimension (SCD)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidhouse.incremental.merging import merge_greatest
from bidhouse.operators.frames import max_row_per_key
from bidhouse.operators.joins import skew_join
from bidhouse.plans import silver
from bidhouse.plans.silver import SELLER_DETAILS
from bidhouse.sources.feeds import ARRIVAL_COLUMNS
from bidhouse.sources.scratch import materialize
from bidhouse.sources.warehouse import Warehouse

SELLER_DAY_KEY = ("seller_id", "delivered_on")


def get_latest_daily_details(deliveries: DataFrame) -> DataFrame:
    """Return the last received details per seller and delivery date from raw sales."""
    records = silver.cast_listings(deliveries, keep=ARRIVAL_COLUMNS).drop("sales_id")
    return max_row_per_key(
        records.dropna(subset="seller_id"), SELLER_DAY_KEY, ["record_id"]
    )


def build_scd2_history(daily_details: DataFrame) -> DataFrame:
    """Return one row per change in `get_latest_daily_details`, valid from its date until the next change.

    The window functions process one row per delivery, regardless of how many sales a seller lists.
    """
    seller_window = Window.partitionBy("seller_id").orderBy("delivered_on")
    details = F.struct(*SELLER_DETAILS)
    flagged = daily_details.withColumn(
        "same", details.eqNullSafe(F.lag(details).over(seller_window))
    )
    return flagged.filter(~F.col("same")).select(
        "seller_id",
        *SELLER_DETAILS,
        F.col("delivered_on").alias("valid_from"),
        F.lead("delivered_on").over(seller_window).alias("valid_to"),
    )


def with_seller_as_of(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Left join each fact row to the seller version that was valid on its transaction date."""
    transaction_date = F.col("date_transaction")
    is_effective = (F.col("valid_from") <= transaction_date) & (
        F.col("valid_to").isNull() | (transaction_date < F.col("valid_to"))
    )
    prefixed_history = history.withColumnsRenamed(
        {column: f"seller_{column}" for column in SELLER_DETAILS}
    )
    return skew_join(fact, prefixed_history, ["seller_id"], "left", is_effective)


class SellerHistory:
    """Stores the seller versions produced by `build_scd2_history`.

    A snapshot of each seller's details is also stored per delivery, so an out-of-order delivery
    can be inserted correctly, even between two deliveries with identical details.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.details = warehouse.keyed_table(
            "silver_seller_details",
            SELLER_DAY_KEY,
            "Each seller's details in each delivery",
        )
        self.table = warehouse.keyed_table(
            "gold_sellers_history",
            ["seller_id"],
            "Each seller's details with validity dates",
        )

    def merge(self, deliveries: DataFrame, label: str | None = None) -> None:
        """Apply one or more deliveries of raw sales, restating only the affected sellers."""
        daily_details = get_latest_daily_details(deliveries)
        merge_greatest(self.details, daily_details, ["record_id"])
        seller_ids = materialize(daily_details.select("seller_id").distinct())
        self.table.upsert(build_scd2_history(self.details.lookup(seller_ids)), label)

    def read(self) -> DataFrame:
        return self.table.read()
