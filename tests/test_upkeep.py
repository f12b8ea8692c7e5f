"""Test warehouse maintenance after a refresh: updates, rolling calendar, erasure and new feeds."""

import json
from datetime import date

import pyarrow.parquet as pq
import pytest

from bidhouse.cli import EXIT_REFUSED, main
from bidhouse.sources import tables
from tests.support import assert_rows, rows_of, write_file, write_sources

LATER_OFFER = "2,7,ANN ,5,7,Lamp,works,20,2026-03-01 12:00:00.0"


@pytest.fixture(autouse=True)
def sources(tmp_path):
    write_sources(tmp_path)


def test_feed_is_onboarded_from_config_and_rule_violation_blocks_publish(
    warehouse, tmp_path
):
    feed_config = {
        "name": "refunds",
        "columns": {"amount": ["sum.eur", "double"], "day": ["on", "date"]},
        "rules": {"dated": "`on` IS NOT NULL"},
    }
    write_file(tmp_path / "refunds.json", json.dumps(feed_config))
    lines = ["on,sum.eur,note", "2024-06-01,1.5,x", "someday,2,", ",3,y"]
    write_file(tmp_path / "source/refunds/first.csv", *lines)
    main(["onboard", warehouse.root, str(tmp_path / "refunds.json")])

    expected = [(1.5, date(2024, 6, 1)), (2.0, None)]
    assert_rows(warehouse.table("silver_refunds").read(), expected)
    assert_rows(warehouse.table("quarantine_refunds").read(), [(None, "3", "y")])

    def publish(table, rule):
        return main(
            ["publish", warehouse.root, table, "checked_refunds", "--rule", "own", rule]
        )

    assert publish("silver_refunds", "day < current_date()") == EXIT_REFUSED
    assert not warehouse.table("checked_refunds").exists()
    assert publish("silver_refunds", "amount > 0") == 0
    assert publish("bronze_refunds", "note != ''") == EXIT_REFUSED
    assert_rows(warehouse.table("checked_refunds").read(), expected)
