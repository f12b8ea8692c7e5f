"""The calendar dimension."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidhouse.plans.layout import clustered
from bidhouse.sources.tables import Table
from bidhouse.sources.warehouse import Warehouse

CALENDAR_TABLE = "dim_calendar"


def build_calendar(
    spark: SparkSession,
    as_of: date | None = None,
    years_before: int = 2,
    years_after: int = 1,
) -> DataFrame:
    """Build one row per day for the full calendar years around `as_of` (default: today).

    Uses date arithmetic rather than timestamps, so daylight saving changes cannot shift the dates.
    """
    year = (as_of or datetime.now(UTC)).year
    start_date = date(year - years_before, 1, 1)
    end_date = date(year + years_after, 12, 31)
    day = F.date_add(F.lit(start_date), F.col("id").cast("int"))
    iso_weekday = F.extract(F.lit("DAYOFWEEK_ISO"), day)
    attributes = {
        "date_int": F.date_format(day, "yyyyMMdd").cast("int"),
        "calendar_date": day,
        "calendar_year": F.year(day),
        "calendar_month": F.date_format(day, "MMMM"),
        "month_of_year": F.month(day),
        "calendar_day": F.date_format(day, "EEEE"),
        "day_of_week": F.dayofweek(day),
        "day_of_week_start_monday": iso_weekday,
        "is_week_day": _flag(iso_weekday <= 5),
        "day_of_month": F.day(day),
        "is_last_day_of_month": _flag(day == F.last_day(day)),
        "day_of_year": F.dayofyear(day),
        "week_of_year_iso": F.weekofyear(day),
        "quarter_of_year": F.quarter(day),
        "_timestamp": F.current_timestamp(),
    }
    day_offsets = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return day_offsets.select(
        *(value.alias(name) for name, value in attributes.items())
    )


def calendar_table(warehouse: Warehouse) -> Table:
    return warehouse.table(CALENDAR_TABLE, "Calendar dimension: one row per day")


def publish_calendar(warehouse: Warehouse, as_of: date | None = None) -> DataFrame:
    """Overwrite the `dim_calendar` table, sorted by date."""
    calendar_df = clustered(
        build_calendar(warehouse.spark, as_of), ["calendar_date"], files=1
    )
    return calendar_table(warehouse).replace(calendar_df)


def with_calendar(
    facts: DataFrame, calendar_df: DataFrame, *attributes: str, how: str = "inner"
) -> DataFrame:
    """Join calendar attributes to the facts on `date_transaction`.

    An inner join also drops facts outside the calendar's date range. At 366 rows a year, the
    calendar is always small enough to broadcast.
    """
    date_lookup = calendar_df.select(
        F.col("calendar_date").alias("date_transaction"), *attributes
    )
    return facts.join(F.broadcast(date_lookup), "date_transaction", how)


def _flag(condition: Column) -> Column:
    return F.when(condition, "Y").otherwise("N")
