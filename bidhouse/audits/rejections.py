"""Audits of quality rule violations by rule, dataset and date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidhouse.operators.days import with_trailing_sums
from bidhouse.operators.frames import union_labelled
from bidhouse.operators.sampling import sample_per_group
from bidhouse.plans import silver
from bidhouse.plans.quality import BUYER_RULES, SALE_RULES, TRANSACTION_RULES
from bidhouse.sources.tables import Table
from bidhouse.sources.warehouse import Warehouse

QUARANTINE_RULES = {"buyers": BUYER_RULES, "transactions": TRANSACTION_RULES}


def count_quarantine_violations(warehouse: Warehouse) -> DataFrame:
    """Count stored quarantine rows per feed and violated rule.

    The tables are read by path, so this also works on a copy that is not registered in a catalog.
    """
    rule_counts = {
        feed: rules.tally(
            Table(warehouse.spark, warehouse.folder("quarantine", feed)).read()
        )
        for feed, rules in QUARANTINE_RULES.items()
    }
    return (
        union_labelled("feed", rule_counts)
        .filter(F.col("failed_rows") > 0)
        .select(
            "feed",
            "rule_name",
            F.col("failed_rows").alias("broken_rows"),
            F.col("checked_rows").alias("quarantined_rows"),
        )
    )


def sample_quarantine(
    quarantine: DataFrame, sample_size: int = 50, seed: int = 0
) -> DataFrame:
    """Sample up to `sample_size` quarantined transactions per `fault` (which field is missing)."""
    failure_type = (
        F.when(TRANSACTION_RULES.holds("valid_transactioner"), "transaction")
        .when(TRANSACTION_RULES.holds("valid_transaction"), "transactioner")
        .otherwise("both")
    )
    return sample_per_group(
        quarantine.withColumn("fault", failure_type), "fault", sample_size, seed
    )


def compute_rule_metrics(
    buyers: DataFrame, transactions: DataFrame, sales: DataFrame
) -> DataFrame:
    """Count checked and failed rows in the raw feeds per silver dataset and rule."""
    checks = {
        "silver_buyers": ("drop", BUYER_RULES, buyers),
        "silver_transactions": (
            "drop",
            TRANSACTION_RULES,
            silver.cast_transactions(transactions),
        ),
        "silver_sales": (
            "fail",
            SALE_RULES,
            silver.cast_sales(silver.sale_texts(sales)),
        ),
    }
    rule_counts = {
        dataset: rules.tally(df).withColumn("action", F.lit(action))
        for dataset, (action, rules, df) in checks.items()
    }
    metrics = union_labelled("dataset", rule_counts)
    return metrics.select(
        "dataset", "rule_name", "action", "checked_rows", "failed_rows"
    )


def validate_sales_deliveries(deliveries: DataFrame) -> DataFrame:
    """Count build-failing rows per raw sales delivery and mark those with none as `accepted`."""
    counts = (
        silver.cast_sales(deliveries, keep=["delivered_on"])
        .groupBy("delivered_on")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(SALE_RULES.is_broken("valid_salesid")).alias("bad_salesid_rows"),
            F.count_if(SALE_RULES.is_broken("valid_sales_type")).alias(
                "bad_sales_type_rows"
            ),
        )
    )
    violation_count = F.col("bad_salesid_rows") + F.col("bad_sales_type_rows")
    return counts.withColumn("accepted", violation_count == 0)


def compute_reject_rates(
    raw_df: DataFrame, baseline_days: int = 28, alert_factor: int = 2
) -> DataFrame:
    """Compute the daily rate of raw transactions excluded from silver, and its trailing baseline.

    A day is flagged when its reject rate exceeds `alert_factor` times the baseline.
    """
    daily_counts = (
        silver.cast_transactions(raw_df)
        .groupBy("date_transaction")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(TRANSACTION_RULES.any_broken()).alias("rejected_rows"),
        )
    )
    with_baseline = with_trailing_sums(
        daily_counts,
        "date_transaction",
        baseline_days,
        1,
        rows="row_count",
        rejects="rejected_rows",
    )
    # Cross-multiply as decimals so that rounding and overflow cannot affect the alert.
    scaled_rate = F.col("rejected_rows").cast("decimal(19,0)") * F.col("rows")
    scaled_baseline = F.col("rejects").cast("decimal(19,0)") * F.col("row_count")
    return with_baseline.select(
        *daily_counts.columns,
        (F.col("rejected_rows") / F.col("row_count")).alias("reject_rate"),
        (F.col("rejects") / F.col("rows")).alias("baseline_rate"),
        F.coalesce(scaled_rate > alert_factor * scaled_baseline, F.lit(False)).alias(
            "alert"
        ),
    )
