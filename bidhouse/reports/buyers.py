"""Buyer reports: lifetime value, cohort retention and activity sessions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidhouse.functions.times import month_index, month_start, utc_date
from bidhouse.operators.sessions import sessionize
from bidhouse.plans.calendar import with_calendar
from bidhouse.reports.sales import bids, outcomes
from bidhouse.sources.scratch import materialize

SESSION_GAP = timedelta(minutes=30)


def value_summary(buyers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Aggregate offers, wins and spend per registered username, with zeros if it has no offers."""
    bids_df = bids(transactions)
    activity_df = bids_df.groupBy(F.col("transactioner").alias("username")).agg(
        F.sum("offer_count").alias("offer_count"),
        F.count_distinct("sales_id").alias("sales_entered"),
        F.min(utc_date("datetime")).alias("first_date"),
        F.max(utc_date("last_at")).alias("last_date"),
    )
    wins_df = (
        outcomes(bids_df)
        .groupBy(F.col("winner").alias("username"))
        .agg(
            F.count("*").alias("sales_won"), F.sum("winning_amount").alias("amount_won")
        )
    )
    metric_cols = ["offer_count", "sales_entered", "sales_won", "amount_won"]
    return (
        buyers.select("username")
        .distinct()
        .join(activity_df, "username", "left")
        .join(wins_df, "username", "left")
        .fillna(0, metric_cols)
        .select("username", *metric_cols, "first_date", "last_date")
    )


def cohort_retention(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute buyer retention by cohort (month of first activity) and months elapsed.

    Partitions of both windows hold at most one row per calendar month, however active a buyer is.
    """
    month = month_start("date_transaction").alias("month")
    buyer_months_df = (
        with_calendar(fact, calendar).select("transactioner", month).distinct()
    )
    cohort_month = F.min("month").over(Window.partitionBy("transactioner"))
    months_later = month_index("month") - month_index("cohort_month")
    counts_df = (
        buyer_months_df.withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", months_later.alias("months_later"))
        .agg(F.count("*").alias("active_buyers"))
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_later")
    cohorts_df = counts_df.withColumn(
        "cohort_size", F.first("active_buyers").over(cohort_window)
    )
    return cohorts_df.withColumn(
        "retention", F.col("active_buyers") / F.col("cohort_size")
    )


def activity_sessions(
    transactions: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Sessionize each buyer's timestamped offers. Inactivity longer than `gap` ends a session."""
    timestamped_df = transactions.filter(F.col("datetime").isNotNull())
    measures = [
        F.count("*").alias("offer_count"),
        F.count_distinct("sales_id").alias("sale_count"),
    ]
    events_df = materialize(
        timestamped_df.select("transactioner", "datetime", "sales_id")
    )
    return sessionize(events_df, "transactioner", "datetime", gap, measures)
