"""Test amount repair and seller deduplication. The malformed values are synthetic."""

from bidhouse.plans.cleansing import consolidate_sellers, repair_transactions
from bidhouse.sources.feeds import SALES, TRANSACTIONS
from tests.support import assert_rows, make_raw_df


def test_repairs_only_unambiguous_malformed_amounts(spark):
    expected_repairs = {"$5": 5.0, " $ -5.25 ": -5.25, "5,5": 5.5, "$1234,56": 1234.56}
    skipped_amounts = ["5", "5.5", "1,234", "$1,234.50", "$", "n/a", None]
    raw_df = make_raw_df(
        spark,
        TRANSACTIONS,
        *({"transaction": amount} for amount in [*expected_repairs, *skipped_amounts])
    )

    assert_rows(
        repair_transactions(raw_df).select("sent_amount", "transaction"),
        expected_repairs.items(),
    )


def test_seller_attributes_use_most_frequent_non_null_value(spark):
    records = [
        {"name": "Zed", "email": None, "username": None},
        {"name": "Zed", "email": None, "username": None, "seller_id": "0100"},
        {"name": "Al", "email": "b@shop.example", "username": None},
        {"name": None, "email": "a@shop.example", "username": None},
        {"seller_id": "V1"},
    ]
    sellers_df = consolidate_sellers(make_raw_df(spark, SALES, *records))
    assert_rows(sellers_df, [(100, "Zed", "a@shop.example", None)])
