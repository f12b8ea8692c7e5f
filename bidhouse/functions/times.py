"""Date and time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_microseconds(duration: timedelta) -> int:
    """Return the exact duration in microseconds."""
    return duration // timedelta(microseconds=1)


def period_index(timestamp: Column | str, period: timedelta) -> Column:
    """Return the index of the period containing the timestamp, counted from the epoch."""
    micros = F.unix_micros(timestamp)
    period_micros = F.lit(to_microseconds(period))
    return F.call_function("div", micros - F.pmod(micros, period_micros), period_micros)


def ntz_to_utc_timestamp(timestamp_ntz: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to a timestamp, interpreting it as UTC."""
    elapsed = timestamp_ntz - F.expr("TIMESTAMP_NTZ '1970-01-01'")
    return F.timestamp_micros(
        F.call_function("div", elapsed, F.expr("INTERVAL '0.000001' SECOND"))
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's date in UTC."""
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the timestamp's hour of the day in UTC, from 0 to 23."""
    return F.pmod(period_index(timestamp, HOUR), F.lit(24)).cast("int")


def utc_hour_start(timestamp: Column | str) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    return F.timestamp_micros(period_index(timestamp, HOUR) * to_microseconds(HOUR))


def month_start(date: Column | str) -> Column:
    """Return the first day of the date's month."""
    return F.trunc(date, "month")


def month_index(date: Column | str) -> Column:
    """Return a sequential month number, for computing differences in calendar months."""
    return F.year(date) * 12 + F.month(date)
