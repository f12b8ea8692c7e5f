"""Enrich facts with labels from dimensions that have non-unique keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidhouse.functions.times import utc_date
from bidhouse.operators.joins import fits_broadcast, skew_join
from bidhouse.plans.calendar import with_calendar
from bidhouse.sources.scratch import materialize

Lookups = dict[str, DataFrame]

PAIR_LABELS = ("sales_type", "seller_name")


def with_label(
    df: DataFrame, dimension: DataFrame, join_key: str, label_col: str
) -> DataFrame:
    """Left join the dimension's `label_col` on `join_key` without dropping or duplicating rows.

    If a key has multiple dimension rows, the minimum non-null label is used.
    """
    return skew_join(
        df, _min_label_per_key(dimension, join_key, label_col), [join_key], "left"
    )


def labelled_bridge(
    bridge: DataFrame, sales: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Add `PAIR_LABELS` to the bridge, which saves two shuffles of the much larger fact table."""
    seller_names_df = sellers.select("seller_id", F.col("name").alias("seller_name"))
    labelled_df = with_label(bridge, sales, "sales_id", "sales_type")
    return with_label(labelled_df, seller_names_df, "seller_id", "seller_name")


def with_pair_labels(fact: DataFrame, bridge: DataFrame) -> DataFrame:
    """Join the labels from `labelled_bridge` onto a stored fact table."""
    return skew_join(fact, bridge, ["sales_id", "seller_id"], "left", nulls_match=True)


def build_offer_lookups(items: DataFrame, buyers: DataFrame) -> tuple[Lookups, Lookups]:
    """Return the `buyer_name` and `item` lookups as (too large to broadcast, broadcastable).

    A joined label is carried through every later shuffle, so join the broadcastable lookups last.
    Join the large ones before the two `PAIR_LABELS`, which also leaves the rows clustered by sale.
    """
    buyer_names_df = buyers.select("username", "name").toDF(
        "transactioner", "buyer_name"
    )
    lookups = {
        "buyer_name": materialize(
            _min_label_per_key(buyer_names_df, "transactioner", "buyer_name")
        ),
        "item": materialize(_min_label_per_key(items, "item_id", "item")),
    }
    broadcastable = {
        label: lookup for label, lookup in lookups.items() if fits_broadcast(lookup)
    }
    return {
        label: lookup for label, lookup in lookups.items() if label not in broadcastable
    }, broadcastable


def with_labels(df: DataFrame, lookups: Lookups) -> DataFrame:
    """Left join each lookup, using its first column as the join key."""
    for lookup in lookups.values():
        df = skew_join(df, lookup, lookup.columns[:1], "left")
    return df


def wide_fact(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add calendar columns to a fact with `PAIR_LABELS` and the `build_offer_lookups` labels."""
    fact_cols = [
        "sales_id",
        "item_id",
        "seller_id",
        "transactioner",
        "transaction",
        "datetime",
    ]
    # Recompute the date from the timestamp, as silver does, to avoid shuffling the date column.
    dated_df = fact.withColumn("date_transaction", utc_date("datetime"))
    return with_calendar(
        dated_df, calendar, "date_int", "is_week_day", how="left"
    ).select(*fact_cols, "item", *PAIR_LABELS, "buyer_name", "date_int", "is_week_day")


def _min_label_per_key(
    dimension: DataFrame, join_key: str, label_col: str
) -> DataFrame:
    return dimension.groupBy(join_key).agg(F.min(label_col).alias(label_col))
