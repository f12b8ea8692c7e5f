"""Test that feed type conversions are independent of the session's ANSI mode and time zone."""

import math
from datetime import date, datetime

import pytest
from bidhouse.functions.times import utc_date, utc_hour, utc_hour_start
from tests.support import assert_rows, make_df, settings

SESSION_CONFIGS = {
    "default": {},
    "lenient_in_havana": {
        "spark.sql.ansi.enabled": "false",
        "spark.sql.session.timeZone": "America/Havana",
    },
}


def test_extracts_utc_parts_from_pre_epoch_timestamps(spark):
    timestamps_df = make_df(
        spark, "at timestamp", [[datetime(1969, 12, 31, 23, 59, 59, 999_999)]]
    )
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        parts_df = timestamps_df.select(
            utc_date("at"), utc_hour("at"), utc_hour_start("at")
        )
        assert_rows(parts_df, [(date(1969, 12, 31), 23, datetime(1969, 12, 31, 23))])
