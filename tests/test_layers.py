"""Test silver and gold transformations on edge-case records, and check their query plans."""

from datetime import date, datetime

import pytest

from bidhouse.audits.losses import find_unparseable_amounts
from bidhouse.operators.rules import RuleViolationError
from bidhouse.plans import gold, silver
from bidhouse.plans.datasets import Datasets
from bidhouse.plans.quality import BUYER_RULES, TRANSACTION_RULES
from bidhouse.sources.feeds import BUYERS, SALES, TRANSACTIONS
from tests.support import assert_rows, final_plan, make_raw_df, settings


def test_buyers_are_split_between_silver_and_quarantine(spark):
    invalid_rows = [
        {"id": None},
        {"name": None, "email": "ab"},
        {"username": None},
        {"email": None},
    ]
    buyers_df = make_raw_df(
        spark, BUYERS, {"name": " "}, {"name": "NULL"}, *invalid_rows
    )

    assert_rows(silver.buyers(buyers_df).select("name"), [[" "], ["NULL"]])
    assert BUYER_RULES.failing(buyers_df).count() == len(invalid_rows)


def test_transaction_columns_are_cast_and_renamed(spark):
    record = {
        "salesid": "01",
        "itemid": "12.7",
        "price": "pending",
        "item_description": " \ta ",
    }
    timestamp = datetime(2023, 5, 1, 12)
    assert_rows(
        silver.transactions(make_raw_df(spark, TRANSACTIONS, record)),
        [(1, 10.0, "ann", 5.0, None, "Lamp", "\ta", None, timestamp, date(2023, 5, 1))],
    )


def test_non_numeric_amount_is_excluded_from_silver_and_quarantine(spark):
    raw_df = make_raw_df(
        spark, TRANSACTIONS, *({"transaction": amount} for amount in ["7", "n/a", None])
    )

    assert_rows(silver.transactions(raw_df).select("transaction"), [[7.0]])
    assert_rows(TRANSACTION_RULES.failing(raw_df).select("transaction"), [[None]])
    assert_rows(find_unparseable_amounts(raw_df).select("transaction"), [["n/a"]])


def test_sales_are_deduplicated_before_casting_and_bridge_after_casting(spark):
    sales_df = make_raw_df(spark, SALES, {}, {}, {"salesid": "01", "seller_id": "0100"})

    assert_rows(silver.sales(sales_df), [(1, "Sale 7 days", 7)] * 2)
    assert_rows(silver.sales_sellers(sales_df), [(100, 1)])
    assert silver.sellers(sales_df).count() == 1


@pytest.mark.parametrize(
    ("fault", "rule"),
    [
        ({"salesid": None}, "valid_salesid"),
        ({"salesid": "S-1"}, "valid_salesid"),
        ({"sales_type": None}, "valid_sales_type"),
    ],
)
def test_one_invalid_sale_fails_entire_batch(spark, fault, rule):
    with pytest.raises(RuleViolationError, match=rule):
        silver.sales(make_raw_df(spark, SALES, {}, fault))


def test_fact_has_one_row_per_seller_and_excludes_unmatched_transactions(spark):
    raw_df = make_raw_df(spark, TRANSACTIONS, {}, {"salesid": "404"}, {"salesid": None})
    sales_df = make_raw_df(spark, SALES, {}, {}, {"seller_id": None}, {"salesid": None})
    transactions_df = silver.transactions(raw_df)
    bridge_df = silver.sales_sellers(sales_df)

    assert_rows(
        gold.fact(transactions_df, bridge_df).select("seller_id"), [[100], [None]]
    )
    assert_rows(
        gold.get_unmatched_transactions(transactions_df, bridge_df).select("sales_id"),
        [[404], [None]],
    )


def test_item_has_one_row_per_distinct_description(spark):
    descriptions = ["works", " works ", "Works"]
    raw_df = make_raw_df(
        spark, TRANSACTIONS, *({"item_description": text} for text in descriptions)
    )
    items_df = gold.items(silver.transactions(raw_df))
    assert_rows(items_df, [(7, "Lamp", "works"), (7, "Lamp", "Works")])


def test_rule_predicates_are_pushed_down_to_bronze_scan(spark, warehouse):
    warehouse.table("bronze_buyers").replace(make_raw_df(spark, BUYERS, {}))
    warehouse.table("bronze_transactions").replace(make_raw_df(spark, TRANSACTIONS, {}))
    datasets = Datasets(spark, warehouse.root)

    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "StringContains(email,@)" in final_plan(datasets["silver_buyers"])
        assert "IsNotNull(transactioner)" in final_plan(datasets["silver_transactions"])
