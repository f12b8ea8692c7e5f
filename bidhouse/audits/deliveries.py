"""Per-delivery audits of late-arriving data, resent records and null rate drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidhouse.functions.fingerprints import row_hash
from bidhouse.operators.joins import skew_join
from bidhouse.plans import silver
from bidhouse.sources.scratch import materialize


def summarize_lateness(deliveries: DataFrame) -> DataFrame:
    """Return the raw transaction count and maximum age in days per delivery and age band."""
    age = F.col("age")
    age_band = (
        F.when(age.isNull(), "undated")
        .when(age < 0, "future")
        .when(age <= 7, "week")
        .when(age <= 30, "month")
        .otherwise("older")
    )
    return (
        silver.cast_transactions(deliveries, keep=["delivered_on"])
        .withColumn("age", F.date_diff("delivered_on", "date_transaction"))
        .groupBy("delivered_on", age_band.alias("band"))
        .agg(F.count("*").alias("row_count"), F.max(age).alias("max_age_days"))
    )


def resent_records(export: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Count new records per delivery of a feed, and resent records by where they first appeared.

    Records are duplicates if they match on every export column. The four counts sum to the
    delivery's row count. On the export side, only row hashes are shuffled.
    """
    record_hash = row_hash(export).alias("record")
    delivered = materialize(deliveries.groupBy(record_hash, "delivered_on").count())
    exported = skew_join(
        export.select(record_hash), delivered.select("record"), ["record"], "left_semi"
    )
    first_delivery_date = F.min("delivered_on").over(Window.partitionBy("record"))
    flagged = delivered.withColumn(
        "first", F.col("delivered_on") == first_delivery_date
    ).join(exported.distinct().withColumn("exported", F.lit(True)), "record", "left")
    in_export = F.col("exported").isNotNull()
    is_first = F.col("first")
    copies = F.col("count")
    count_exprs = {
        "new_rows": F.when(~in_export & is_first, 1),
        "from_export": F.when(in_export, copies),
        "from_earlier_delivery": F.when(~in_export & ~is_first, copies),
        "from_same_delivery": F.when(~in_export & is_first, copies - 1),
    }
    return flagged.groupBy("delivered_on").agg(
        *(F.sum(expr.otherwise(0)).alias(name) for name, expr in count_exprs.items())
    )


def missing_value_drift(
    export: DataFrame, deliveries: DataFrame, limit: float = 4.0
) -> DataFrame:
    """Compare a feed's null counts per delivery and column against the export's null rate.

    `deviation` is the excess null count in standard deviations. The variance is smoothed by
    adding 1 to handle columns with no nulls in the export. `alert` is set when `deviation`
    exceeds `limit`.
    """
    columns = export.columns
    null_counts = (
        export.unionByName(
            deliveries.select(*columns, "delivered_on"), allowMissingColumns=True
        )
        .groupBy("delivered_on")
        .agg(
            F.count("*").alias("row_count"),
            *(F.count_if(F.isnull(column)).alias(column) for column in columns),
        )
        .unpivot(["delivered_on", "row_count"], columns, "column_name", "missing_rows")
    )
    is_export = F.col("delivered_on").isNull()
    observed = F.col("missing_rows")
    export_null_rate = F.max(F.when(is_export, observed / F.col("row_count")))
    expected = F.col("row_count") * F.col("share")
    deviation = (observed - expected) / F.sqrt(expected * (1 - F.col("share")) + 1)
    return (
        null_counts.withColumn(
            "share", export_null_rate.over(Window.partitionBy("column_name"))
        )
        .filter(~is_export)
        .select(
            "delivered_on",
            "column_name",
            "row_count",
            observed,
            expected.alias("expected_rows"),
            deviation.alias("deviation"),
            F.coalesce(deviation > limit, F.lit(False)).alias("alert"),
        )
    )
