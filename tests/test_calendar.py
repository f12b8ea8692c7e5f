"""Test the calendar dimension against Python's datetime module."""

from datetime import UTC, date, datetime, timedelta

import pytest

from bidhouse.plans.calendar import build_calendar, publish_calendar
from tests.support import assert_rows, settings


def attributes(day):
    weekday = day.isoweekday()
    return (
        int(f"{day:%Y%m%d}"),
        day,
        day.year,
        f"{day:%B}",
        day.month,
        f"{day:%A}",
        weekday % 7 + 1,
        weekday,
        "Y" if weekday <= 5 else "N",
        day.day,
        "Y" if (day + timedelta(days=1)).day == 1 else "N",
        day.timetuple().tm_yday,
        day.isocalendar().week,
        (day.month + 2) // 3,
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "America/Havana"])
def test_calendar_covers_four_full_years_in_any_time_zone(spark, zone):
    days = [date(2022, 1, 1) + timedelta(days=offset) for offset in range(1461)]
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert_rows(
            build_calendar(spark, date(2024, 2, 29)).drop("_timestamp"),
            map(attributes, days),
        )


def test_published_calendar_is_one_sorted_file_based_on_current_year(warehouse):
    calendar_df = publish_calendar(warehouse)
    days = [row.calendar_date for row in calendar_df.collect()]
    current_year = datetime.now(UTC).year

    assert len(calendar_df.inputFiles()) == 1
    assert days == sorted(days)
    assert (days[0], days[-1]) == (
        date(current_year - 2, 1, 1),
        date(current_year + 1, 12, 31),
    )
    assert calendar_df.select("_timestamp").distinct().count() == 1
