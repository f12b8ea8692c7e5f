"""Check that initial and incremental loads avoid count-only scans and recomputation."""

from datetime import date

import pytest

from bidhouse.incremental.fact import FactLoader
from bidhouse.plans.datasets import Datasets
from bidhouse.sources.feeds import SALES, TRANSACTIONS
from tests.plan_metrics import measuring
from tests.support import (
    assert_rows,
    make_delivery_df,
    append_export,
    rows_of,
    settings,
    write_file,
    write_sources,
)

# Disable broadcast joins and show untruncated paths in query plans.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "1000",
}

DAY = date(2024, 6, 8)

# Synthetic records with missing and malformed keys, each included twice.
EDGE_CASE_OFFERS = 2 * [
    ",4,ann,,,,,,",
    "S-1,4,ann,,7,Lamp,,,",
    "2,4,ann,,,,,,",
    "3,NaN,ann,,,,,,",
]
EDGE_CASE_SALES = 2 * ["2,Direct,,,,", "1,Sale 7 days,100,Sam,,sam"]


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def sources(tmp_path):
    write_sources(tmp_path)
    write_file(tmp_path / "source/transactions/odd.csv", "header", *EDGE_CASE_OFFERS)
    write_file(tmp_path / "source/sales/odd.csv", "header", *EDGE_CASE_SALES)


def count_aggregate_rows(metrics):
    return metrics.rows_of("HashAggregate(keys=[], functions=[count(1)])")


def init_loader(warehouse, root_dir, offers, sales):
    append_export(root_dir, TRANSACTIONS, offers)
    append_export(root_dir, SALES, sales)
    loader = FactLoader(warehouse)
    datasets = Datasets(warehouse.spark, str(root_dir))
    loader.start(datasets["silver_transactions"], datasets["silver_sales_sellers"])
    return loader


@pytest.mark.parametrize("name", ["silver_things", "quarantine_things"])
def test_table_size_is_correct_with_or_without_recorded_row_counts(
    spark, warehouse, name
):
    table = warehouse.table(name).counting()
    assert_rows(table.size(), [[None]])
    for label, row_count, expected_total in [
        ("none", 0, 0),
        ("monday", 3, 3),
        ("monday", 3, 3),
    ]:
        table.append(spark.range(row_count), label)
        assert table.recorded_rows() == expected_total
        assert_rows(table.size(), [[expected_total]])

    warehouse.table(name).append(spark.range(2), "tuesday")
    assert (table.recorded_rows(), table.recorded_rows("monday")) == (None, 3)
    assert_rows(table.size(), [[5]])
    warehouse.table(name).rewrite(table.read().filter("id > 0"))
    assert_rows(table.size(), [[3]])


def test_fact_and_pending_offers_share_one_scan_and_one_shuffle(
    spark, warehouse, tmp_path
):
    sales = [{"salesid": str(sales_id)} for sales_id in range(50)]
    with measuring(spark) as metrics:
        loader = init_loader(warehouse, tmp_path, 3 * sales, sales[:40])

    assert (loader.read().count(), loader.waiting().count()) == (120, 30)
    assert metrics.rows_read("raw_transactions") == 150
    assert metrics.rows_of("Exchange").count(150) == 1


def test_both_joins_split_hot_key_in_shared_shuffle(spark, warehouse, tmp_path):
    for _ in range(8):
        append_export(
            tmp_path, TRANSACTIONS, ({"transaction": str(n)} for n in range(500))
        )
    sales = [{"salesid": str(sales_id)} for sales_id in range(50)]
    skew_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }
    with settings(spark, skew_conf), measuring(spark) as metrics:
        init_loader(warehouse, tmp_path, sales, sales[:40])

    assert sorted(metrics.rows_of("SortMergeJoin(skew=true)")) == [10, 4040]


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10m"])
def test_new_delivery_scans_fact_once_and_skips_ledger_join(
    spark, warehouse, tmp_path, broadcast_bytes
):
    loader = init_loader(warehouse, tmp_path, 20 * [{}], [{}])
    empty_offers_df = make_delivery_df(spark, TRANSACTIONS, DAY)
    loader.catch_up(
        empty_offers_df, make_delivery_df(spark, SALES, date(2024, 6, 1), {})
    )
    broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    with settings(spark, broadcast_conf), measuring(spark) as metrics:
        loader.catch_up(
            empty_offers_df, make_delivery_df(spark, SALES, DAY, {"seller_id": "7"})
        )

    assert loader.read().filter("seller_id = 7").count() == 20
    assert metrics.rows_read("gold/transactions/") == 20
    assert not any("hashpartitioning(record_id" in plan for plan in metrics.plans)


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10m"])
def test_fact_load_handles_null_keys_and_duplicates_with_either_join_strategy(
    spark, warehouse, tmp_path, broadcast_bytes
):
    # The malformed ID is synthetic test data.
    offers = 2 * [
        {"salesid": sales_id} for sales_id in ("1", "2", "3", "4", None, "", "S-1")
    ]
    initial_sales = 2 * [{}, {"salesid": "2", "seller_id": None}, {"salesid": None}]
    new_sales = 2 * [
        {},
        {"salesid": "2"},
        {"salesid": "3", "seller_id": None},
        {"salesid": None},
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        loader = init_loader(warehouse, tmp_path, offers, initial_sales)
        assert_rows(loader.early.read().select("sales_id"), 2 * [[3], [4]])
        loader.catch_up(
            make_delivery_df(spark, TRANSACTIONS, DAY),
            make_delivery_df(spark, SALES, DAY, *new_sales),
        )

    assert_rows(
        loader.read().select("sales_id", "seller_id", "loaded_on"),
        2 * [(1, 100, None), (2, None, None), (2, 100, DAY), (3, None, DAY)],
    )
    assert_rows(loader.waiting().select("sales_id"), 2 * [[4]])


def test_empty_export_initializes_empty_fact_table(warehouse, tmp_path):
    loader = init_loader(warehouse, tmp_path, [], [])
    assert loader.read().isEmpty() and loader.waiting().isEmpty()
