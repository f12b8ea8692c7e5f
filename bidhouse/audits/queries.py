"""Entry points that run one audit on a folder of feed exports or on a refreshed warehouse."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bidhouse.audits import (
    consistency,
    deliveries,
    losses,
    rejections,
    source_data,
    star,
)
from bidhouse.operators.frames import union_labelled
from bidhouse.plans import gold, silver
from bidhouse.plans.datasets import Datasets, publish
from bidhouse.session import run_concurrently
from bidhouse.sources.feeds import (
    BUYERS,
    FEEDS,
    SALES,
    TRANSACTIONS,
    read_deliveries,
    read_source_lines,
)
from bidhouse.sources.warehouse import Warehouse


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the three feeds to help define quality rules.

    Returns one row per column, with exact counts of null, distinct and space-padded values, and
    the minimum and maximum length.
    """
    datasets = Datasets(spark, data_dir)
    profiles = {
        feed: source_data.profile_columns(datasets[f"bronze_{feed}"]) for feed in FEEDS
    }
    return union_labelled("feed", profiles)


def conversion_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values in each typed column that are silently cast to null.

    The most frequent failing value often reveals the cause, such as a new placeholder or format.
    """
    datasets = Datasets(spark, data_dir)
    reports = {
        feed: source_data.count_conversion_failures(
            datasets[f"bronze_{feed}"], conversions
        )
        for feed, conversions in source_data.TYPED_COLUMNS.items()
    }
    return union_labelled("feed", reports)


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every archived source file for header changes and field count mismatches.

    Ingestion maps columns by position and silently pads or truncates mismatched records.
    """
    return source_data.audit_csv_files(read_source_lines(spark, data_dir))


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the age of the transactions in each delivery.

    Row counts per age band show how far back reports must be restated.
    """
    return deliveries.summarize_lateness(read_deliveries(spark, data_dir, TRANSACTIONS))


def delivery_resend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new and resent records in each delivery.

    Silver and the fact table do not deduplicate resent transactions, which inflates their totals.
    """
    return _run_audit_per_feed(spark, data_dir, deliveries.resent_records)


def delivery_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag columns whose null rate is much higher in a delivery than in the full export.

    Most columns have no quality rule, so a source that stops populating one would go unnoticed.
    """
    return _run_audit_per_feed(spark, data_dir, deliveries.missing_value_drift)


def quarantine_violation_report(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write both quarantine tables, then count the stored rows that violate each rule.

    A row that violates two rules is counted under both, but only once in `quarantined_rows`.
    """
    warehouse = Warehouse(spark, root)
    table_names = [f"quarantine_{feed}" for feed in rejections.QUARANTINE_RULES]
    run_concurrently(
        spark, [partial(publish, warehouse, data_dir, name) for name in table_names]
    )
    return rejections.count_quarantine_violations(warehouse)


def quarantine_review_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Draw a reproducible sample of quarantined transactions, stratified by failure type.

    Up to 50 rows per type keeps manual review practical and ensures rare failures are included.
    """
    return rejections.sample_quarantine(
        Datasets(spark, data_dir)["quarantine_transactions"], seed=seed
    )


def rule_pass_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count checked and failed rows for every quality rule in the silver build.

    `action` indicates whether a violation drops the row or fails the build. Violations do not
    fail this report.
    """
    datasets = Datasets(spark, data_dir)
    return rejections.compute_rule_metrics(
        datasets["bronze_buyers"],
        datasets["bronze_transactions"],
        datasets["bronze_sales"],
    )


def sales_delivery_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each sales delivery before it is loaded.

    A delivery is `accepted` only if none of its records would fail the sales table builds.
    """
    return rejections.validate_sales_deliveries(read_deliveries(spark, data_dir, SALES))


def daily_reject_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily transaction reject rate and flag spikes above the trailing baseline.

    `alert` is set when a day's rate is more than twice that of the previous 28 days.
    """
    return rejections.compute_reject_rates(
        Datasets(spark, data_dir)["bronze_transactions"]
    )


def transaction_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile transaction row counts between bronze and the fact table.

    Returns one row with counts of quarantined, lost, orphaned, retained and fan-out rows.
    """
    datasets = Datasets(spark, data_dir)
    return losses.reconcile_row_counts(
        datasets["bronze_transactions"], datasets["silver_sales_sellers"]
    )


def transactions_lost_in_typing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the transactions that reach neither silver nor quarantine.

    These have a non-null amount that cannot be parsed as a number. Rows are returned in raw form.
    """
    return losses.find_unparseable_amounts(
        Datasets(spark, data_dir)["bronze_transactions"]
    )


def orphan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List silver transactions excluded from the fact table because they match no sale.

    `reason` distinguishes a null or invalid sale ID from one missing from the sales feed.
    """
    datasets = Datasets(spark, data_dir)
    return losses.find_orphan_transactions(
        datasets["silver_transactions"], datasets["silver_sales_sellers"]
    )


def fact_fan_out_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much multi-seller sales inflate the fact table's row counts and amounts.

    Returns one row per multi-seller sale, with the rows and amount it overcounts in fact totals.
    """
    datasets = Datasets(spark, data_dir)
    return losses.measure_fan_out(
        datasets["silver_transactions"], datasets["silver_sales_sellers"]
    )


def repeated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transactions.

    Rows are compared after casting, so '5' and '5.0' are equal. Returns one row per duplicate
    group, with its size in `copies`.
    """
    return consistency.find_duplicate_rows(
        Datasets(spark, data_dir).transactions_once("*")
    )


def sale_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose transactions have conflicting items, opening amounts or prices.

    These sale attributes are denormalized onto every transaction, so a conflict means bad data.
    """
    return consistency.find_inconsistent_sales(
        Datasets(spark, data_dir)["silver_transactions"]
    )


def sale_overrun_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales that received offers for longer than their sale type allows.

    An overrun means that either the sale type or some offer timestamps are wrong.
    """
    datasets = Datasets(spark, data_dir)
    return consistency.find_overrun_sales(
        datasets["silver_transactions"], datasets.or_empty("gold_sales")
    )


def star_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity between the fact table and its dimensions.

    For each dimension, counts the fact rows an inner join would drop, match once or duplicate.
    """
    datasets = Datasets(spark, data_dir)
    transactions = datasets.transactions_once("*")
    if datasets.is_stored("gold_transactions"):
        fact = datasets["gold_transactions"]
    else:
        fact = gold.build_balanced_fact(transactions, datasets["silver_sales_sellers"])
    dimensions = {name: datasets.or_empty(name) for name in star.FACT_FOREIGN_KEYS}
    return star.check_referential_integrity(fact, dimensions)


def unmatched_buyers_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify bidders missing from the buyer dimension as misspelled, quarantined or unregistered.

    Use `offer_count` to prioritize which accounts to fix.
    """
    datasets = Datasets(spark, data_dir)
    offers = datasets["silver_transactions"]
    return star.find_unmatched_buyers(
        offers, datasets["gold_buyers"], datasets["quarantine_buyers"]
    )


def dimension_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate dimension keys, which would fan out fact rows in a join.

    A `version_count` of 1 means exact duplicates; a higher count means conflicting rows.
    """
    datasets = Datasets(spark, data_dir)
    conflicts = {
        name: star.find_duplicate_keys(datasets.or_empty(name), key)
        for name, key in star.DIMENSION_KEYS.items()
    }
    return union_labelled("dimension", conflicts)


def refresh_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dimension keys that are new or have a new version in the deliveries.

    This previews the changes a refresh would make to items, sellers and buyers.
    """
    datasets = Datasets(spark, data_dir)
    transactions = silver.transactions(read_deliveries(spark, data_dir, TRANSACTIONS))
    incoming_dimensions = {
        "gold_items": gold.items(transactions),
        "gold_sellers": silver.sellers(read_deliveries(spark, data_dir, SALES)),
        "gold_buyers": silver.buyers(read_deliveries(spark, data_dir, BUYERS)),
    }
    changes = {
        name: star.find_keys_with_new_versions(
            datasets[name], df, star.DIMENSION_KEYS[name]
        )
        for name, df in incoming_dimensions.items()
    }
    return union_labelled("dimension", changes)


def _run_audit_per_feed(
    spark: SparkSession,
    data_dir: str,
    audit: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Run `audit` on each feed's export and deliveries; union the results with a `feed` column."""
    datasets = Datasets(spark, data_dir)
    reports = {}
    for name, feed in FEEDS.items():
        export = datasets[f"bronze_{name}"].select(*feed.columns)
        reports[name] = audit(export, read_deliveries(spark, data_dir, feed))
    return union_labelled("feed", reports)
