"""Test which records the incremental jobs write, defer, quarantine or reject for each delivery."""

from datetime import date

from bidhouse.incremental.buyers import BuyerQuarantine, CurrentBuyers
from bidhouse.incremental.fact import FactLoader
from bidhouse.incremental.items import CurrentItems
from bidhouse.incremental.merging import iter_pending_deliveries
from bidhouse.incremental.sales import SalesTables
from bidhouse.incremental.sellers import SellerHistory
from bidhouse.incremental.totals import DailyTotals
from bidhouse.plans import silver
from bidhouse.sources.feeds import BUYERS, SALES, TRANSACTIONS
from tests.support import assert_rows, make_delivery_df, make_raw_df

FIRST = date(2024, 6, 8)
SECOND = date(2024, 6, 15)
THIRD = date(2024, 6, 22)


def read_latest_load(table):
    return table.read_load(table.loads()[-1].label)


def test_already_loaded_deliveries_are_skipped(spark, warehouse):
    table = warehouse.table("silver_things")
    first_df = make_delivery_df(spark, BUYERS, FIRST, {})
    second_df = make_delivery_df(spark, BUYERS, SECOND, {})
    for deliveries_df in (
        second_df,
        second_df.union(first_df),
        second_df.union(first_df),
    ):
        for batch_df, label in iter_pending_deliveries(deliveries_df, table):
            table.append(batch_df.select("delivered_on"), label)
    assert_rows(table.read(), [[FIRST], [SECOND]])


def test_buyer_merge_writes_only_changes_and_quarantines_invalid_rows(spark, warehouse):
    buyers = CurrentBuyers(warehouse)
    buyers.start(make_raw_df(spark, BUYERS, {}, {"id": "2"}))
    delivery_df = make_delivery_df(
        spark, BUYERS, FIRST, {"name": "Zed"}, {"name": "Al"}, {"email": "ab"}
    )

    buyers.merge(delivery_df)
    assert_rows(read_latest_load(buyers.table).select("id", "name"), [("1", "Al")])
    buyers.merge(delivery_df)
    assert read_latest_load(buyers.table).isEmpty()
    assert_rows(buyers.quarantine.read().select("email"), [["ab"]])


def test_released_buyers_are_removed_from_quarantine_table(spark, warehouse):
    quarantine = BuyerQuarantine(warehouse)
    quarantine.start(
        make_raw_df(
            spark, BUYERS, {"email": None}, {"id": "2", "name": None}, {"id": None}
        )
    )
    quarantine.release(
        make_delivery_df(spark, BUYERS, FIRST, {}, {"id": "2", "email": "ab"})
    )

    assert_rows(
        warehouse.table("quarantine_buyers").read().select("id"), [["2"], [None]]
    )


def test_quarantine_release_keeps_earliest_date_and_is_idempotent(
    spark, warehouse, tmp_path
):
    quarantine = BuyerQuarantine(warehouse)
    quarantine.start(make_raw_df(spark, BUYERS, {"email": None}))
    for day in (SECOND, FIRST):
        quarantine.release(make_delivery_df(spark, BUYERS, day, {}))
    paths_before = set(tmp_path.rglob("*"))
    for day in (FIRST, THIRD):
        quarantine.release(make_delivery_df(spark, BUYERS, day, {}))

    assert set(tmp_path.rglob("*")) == paths_before
    assert_rows(
        quarantine.read().select("status", "released_on"), [("released", FIRST)]
    )


def test_additional_delivery_part_extends_or_rolls_back_entire_sales_batch(
    spark, warehouse
):
    tables = SalesTables(warehouse)
    export_df = make_raw_df(spark, SALES, {})
    other_batch_df = make_delivery_df(spark, SALES, SECOND, {"salesid": "2"})
    for delivered_ids, expected_ids in [
        ("2", [1, 2]),
        ("23", [1, 2, 3]),
        ("23x", [1, 2]),
        ("23x4", [1, 2]),
    ]:
        batch_df = make_delivery_df(
            spark, SALES, FIRST, *({"salesid": sales_id} for sales_id in delivered_ids)
        )
        tables.catch_up(export_df, batch_df.union(other_batch_df))
        assert_rows(tables.gold.read().select("sales_id"), zip(expected_ids))


def test_invalid_sales_batch_is_reported_and_excluded_from_later_loads(
    spark, warehouse
):
    tables = SalesTables(warehouse)
    invalid_df = make_delivery_df(
        spark, SALES, FIRST, {"salesid": "2"}, {"salesid": "S-3"}
    )
    valid_df = make_delivery_df(
        spark, SALES, SECOND, {}, {"salesid": "01"}, {"salesid": "4"}
    )

    assert tables.catch_up(make_raw_df(spark, SALES, {}), invalid_df) == {
        "2024-06-08": "valid_salesid"
    }
    assert_rows(tables.gold.read().select("sales_id"), [[1]])
    tables.catch_up(make_raw_df(spark, SALES, {}), invalid_df.union(valid_df))
    for table in (tables.silver, tables.gold):
        assert_rows(table.read().select("sales_id"), [[1], [1], [4]])


def test_catch_up_after_full_refresh_does_not_duplicate_sales(spark, warehouse):
    tables = SalesTables(warehouse)
    export_df = make_raw_df(spark, SALES, {})
    for _ in range(2):
        tables.gold.replace(tables.silver.replace(silver.sales(export_df)))
        tables.catch_up(
            export_df, make_delivery_df(spark, SALES, FIRST, {"salesid": "2"})
        )
        for table in (tables.silver, tables.gold):
            assert_rows(table.read().select("sales_id"), [[1], [2]])


def test_late_arriving_delivery_splits_seller_validity_interval(spark, warehouse):
    history = SellerHistory(warehouse)
    history.merge(
        make_delivery_df(spark, SALES, FIRST, {}).union(
            make_delivery_df(spark, SALES, THIRD, {})
        )
    )
    history.merge(make_delivery_df(spark, SALES, SECOND, {"name": None}))

    assert_rows(
        history.read().select("name", "valid_from", "valid_to"),
        [("Sam", FIRST, SECOND), (None, SECOND, THIRD), ("Sam", THIRD, None)],
    )


def test_item_merge_ignores_stale_and_duplicate_transactions(spark, warehouse):
    items = CurrentItems(warehouse)
    items.start(silver.transactions(make_raw_df(spark, TRANSACTIONS, {})))
    stale_rows = [
        {"item": "Torch", "datetime": timestamp}
        for timestamp in (None, "2023-01-01 12:00:00.0")
    ]

    items.merge(silver.transactions(make_raw_df(spark, TRANSACTIONS, {}, *stale_rows)))
    assert read_latest_load(items.table).isEmpty()


def test_daily_totals_restate_only_affected_dates(spark, warehouse):
    totals = DailyTotals(warehouse)
    other_day = {"datetime": "2023-05-02 12:00:00.0"}
    totals.start(silver.transactions(make_raw_df(spark, TRANSACTIONS, {}, other_day)))
    late_df = make_delivery_df(spark, TRANSACTIONS, FIRST, {}, {"transaction": "NaN"})

    totals.restate(silver.transactions(late_df, keep=["delivered_on"]))
    restated_df = read_latest_load(totals.table).select(
        "date_transaction", "transaction_count", "amount"
    )
    assert_rows(restated_df, [(date(2023, 5, 1), 3, 20.0)])
    totals.restate(silver.transactions(late_df, keep=["delivered_on"]))
    assert read_latest_load(totals.table).isEmpty()


def test_fact_load_defers_unmatched_transactions_and_preserves_existing_files(
    spark, warehouse
):
    loader = FactLoader(warehouse)
    export_df = make_raw_df(spark, TRANSACTIONS, {}, {"salesid": "2"})
    loader.start(
        silver.transactions(export_df),
        silver.sales_sellers(make_raw_df(spark, SALES, {})),
    )
    initial_files = set(loader.read().inputFiles())

    offers_df = make_delivery_df(
        spark, TRANSACTIONS, FIRST, {"salesid": "3"}, {"transactioner": None}
    )
    sales_df = make_delivery_df(
        spark, SALES, SECOND, {}, {"seller_id": "101"}, {"salesid": "2"}
    )
    loader.catch_up(offers_df, sales_df, days_per_step=1)

    assert_rows(
        loader.read().select("sales_id", "seller_id", "loaded_on"),
        [(1, 100, None), (1, 101, SECOND), (2, 100, SECOND)],
    )
    assert_rows(loader.waiting().select("sales_id"), [[3]])
    assert loader.quarantine.read().count() == 1
    assert initial_files < set(loader.read().inputFiles())
