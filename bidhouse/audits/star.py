"""Star schema key audits: referential integrity, uniqueness and change detection."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidhouse.functions.identifiers import matchable_name
from bidhouse.operators.frames import union_labelled
from bidhouse.session import run_concurrently
from bidhouse.sources.scratch import materialize

# Primary key of each dimension. Uniqueness is not enforced.
DIMENSION_KEYS = {
    "gold_items": "item_id",
    "gold_sales": "sales_id",
    "gold_sellers": "seller_id",
    "gold_buyers": "id",
}

# Join keys for each dimension, as (fact column, dimension column).
FACT_FOREIGN_KEYS = {
    "gold_items": ("item_id", "item_id"),
    "gold_sales": ("sales_id", "sales_id"),
    "gold_sellers": ("seller_id", "seller_id"),
    "gold_buyers": ("transactioner", "username"),
    "dim_calendar": ("date_transaction", "calendar_date"),
}


def check_referential_integrity(
    fact: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Count fact rows per dimension whose foreign key is null or has zero, one or many matches.

    Both sides are unioned and aggregated by key, which avoids join skew from hot keys. Dimension
    keys are materialized first: union branches share cores in proportion to their shuffle size,
    so a narrow dimension would otherwise be computed entirely in one task.
    """
    key_dfs = (
        df.select(_key_as_string(FACT_FOREIGN_KEYS[name][1]))
        for name, df in dimensions.items()
    )
    materialized = run_concurrently(
        fact.sparkSession, [partial(materialize, df) for df in key_dfs]
    )
    fact_counts = _count_facts_per_key(
        fact, {name: FACT_FOREIGN_KEYS[name][0] for name in dimensions}
    )
    # A null key never counts as a match, but keeps the dimension in the report on empty input.
    null_key_df = fact.sparkSession.range(1, numPartitions=1).select(F.lit(None))
    dimension_keys = {
        name: df.union(null_key_df) for name, df in zip(dimensions, materialized)
    }
    per_key = (
        fact_counts.unionByName(
            union_labelled("dimension", dimension_keys), allowMissingColumns=True
        )
        .groupBy("dimension", "key_value")
        .agg(
            F.zeroifnull(F.sum("facts")).alias("facts"),
            F.count_if(F.col("facts").isNull()).alias("matches"),
        )
    )
    has_key = F.col("key_value").isNotNull()
    match_count = F.col("matches")
    cases = {
        "null_rows": ~has_key,
        "unmatched_rows": has_key & (match_count == 0),
        "single_rows": has_key & (match_count == 1),
        "multiple_rows": has_key & (match_count > 1),
    }
    return per_key.groupBy("dimension").agg(
        *(
            F.sum(case.cast("int") * F.col("facts")).alias(name)
            for name, case in cases.items()
        )
    )


def find_unmatched_buyers(
    offers: DataFrame, buyers: DataFrame, quarantined: DataFrame
) -> DataFrame:
    """Return transactioners with no matching username in the buyer dimension, and a likely reason.

    `reason` is "spelling" if a `suggested_username` differs only in case or surrounding spaces.
    Otherwise it is "quarantined" if the normalized name is in quarantine, or "unregistered" if not.
    """
    offer_counts = offers.groupBy("transactioner").agg(
        F.count("*").alias("offer_count")
    )
    usernames = buyers.select("username").distinct()
    normalized_name = matchable_name("username").alias("name")
    accounts = (
        usernames.select(normalized_name, "username")
        .unionByName(quarantined.select(normalized_name), allowMissingColumns=True)
        .groupBy("name")
        .agg(F.min("username").alias("suggested_username"))
    )
    reason = (
        F.when(F.col("suggested_username").isNotNull(), "spelling")
        .when(F.col("name").isNotNull(), "quarantined")
        .otherwise("unregistered")
    )
    return (
        offer_counts.join(
            usernames, F.col("transactioner") == F.col("username"), "left_anti"
        )
        .join(accounts, matchable_name("transactioner") == F.col("name"), "left")
        .select(*offer_counts.columns, reason.alias("reason"), "suggested_username")
    )


def find_duplicate_keys(dimension: DataFrame, key: str) -> DataFrame:
    """Return duplicate keys with their row count and number of distinct row versions."""
    versions = (
        dimension.filter(F.col(key).isNotNull()).groupBy(*dimension.columns).count()
    )
    per_key = versions.groupBy(_key_as_string(key)).agg(
        F.sum("count").alias("row_count"), F.count("*").alias("version_count")
    )
    return per_key.filter(F.col("row_count") > 1)


def find_keys_with_new_versions(
    existing_df: DataFrame, incoming_df: DataFrame, key: str
) -> DataFrame:
    """Return dimension keys with a row version in `incoming_df` that is not in `existing_df`."""
    combined_df = existing_df.withColumn("known", F.lit(True)).unionByName(
        incoming_df.select(*existing_df.columns, F.lit(False).alias("known"))
    )
    versions = (
        combined_df.filter(F.col(key).isNotNull())
        .groupBy(*existing_df.columns)
        .agg(F.bool_or("known").alias("known"))
    )
    per_key = versions.groupBy(_key_as_string(key)).agg(
        F.count_if("known").alias("versions_before"),
        F.count("*").alias("versions_after"),
    )
    change_kind = F.when(F.col("versions_before") == 0, "new").otherwise("changed")
    return per_key.filter(F.col("versions_after") > F.col("versions_before")).select(
        "key_value",
        change_kind.alias("change_kind"),
        "versions_before",
        "versions_after",
    )


def _count_facts_per_key(fact: DataFrame, foreign_keys: Mapping[str, str]) -> DataFrame:
    """Count fact rows per `dimension` and `key_value` in a single scan."""
    columns = list(foreign_keys.values())
    dimension = F.coalesce(
        *(F.when(F.grouping(key) == 0, name) for name, key in foreign_keys.items())
    )
    return (
        fact.groupingSets([[column] for column in columns], *columns)
        .agg(dimension.alias("dimension"), F.count("*").alias("facts"))
        .select(
            "dimension",
            F.coalesce(*map(_key_as_string, columns)).alias("key_value"),
            "facts",
        )
    )


def _key_as_string(key: str) -> Column:
    return F.col(key).cast("string").alias("key_value")
