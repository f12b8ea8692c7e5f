"""Check that small deliveries stay cheap regardless of table size and reports parse input once."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from bidhouse.jobs import JOBS
from bidhouse.sources.feeds import BUYERS, FEEDS, SALES, TRANSACTIONS
from tests.plan_metrics import measuring
from tests.support import (
    make_arrow_table,
    make_delivery_rows,
    append_parquet,
    append_export,
    rows_of,
    settings,
)

SIZE = 6000

# Disable broadcast joins and partition coalescing, so every table has several files.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "12",
    "spark.sql.maxMetadataStringLength": "1000",
}


@pytest.fixture(autouse=True)
def market(spark, tmp_path):
    """Write SIZE sales with one offer each, plus SIZE / 2 extra offers to skew sale 1."""
    ids = [str(i) for i in range(SIZE)]
    hot_key_offers = [{"transaction": amount} for amount in ids[::2]]
    append_export(
        tmp_path,
        TRANSACTIONS,
        [{"salesid": n, "itemid": n} for n in ids] + hot_key_offers,
    )
    append_export(tmp_path, SALES, [{"salesid": sales_id} for sales_id in ids])
    append_export(tmp_path, BUYERS, [{"id": buyer_id} for buyer_id in ids])
    for feed in FEEDS.values():
        append_delivery(tmp_path, feed, 1)
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


def append_delivery(root_dir, feed, day, *overrides):
    rows = make_delivery_rows(feed, date(2024, 6, day), overrides)
    append_parquet(
        root_dir, feed.deliveries_table, make_arrow_table(feed.deliveries_schema, rows)
    )


def test_adding_seller_avoids_full_scan_of_fact_and_bridge(spark, warehouse, tmp_path):
    fact_df = JOBS["fact_incremental_load"](spark, warehouse.root, warehouse.root)
    assert (
        fact_df.filter("sales_id = 1").select(F.input_file_name()).distinct().count()
        >= 4
    )

    append_delivery(tmp_path, SALES, 8, {"salesid": "4000", "seller_id": "7"})
    with measuring(spark) as metrics:
        fact_df = JOBS["fact_incremental_load"](spark, warehouse.root, warehouse.root)

    assert fact_df.filter("seller_id = 7").count() == 1
    assert 0 < metrics.rows_read("gold/transactions/") < SIZE / 5
    assert 0 < metrics.rows_read("silver/sales_sellers/") < SIZE / 5


@pytest.mark.parametrize(
    ("job", "feed", "table"),
    [
        ("buyers_upsert", BUYERS, "gold_buyers_current"),
        ("items_upsert", TRANSACTIONS, "gold_items_current"),
        ("sellers_history", SALES, "gold_sellers_history"),
    ],
)
def test_upsert_and_read_do_not_shuffle_target_table(
    spark, warehouse, tmp_path, job, feed, table
):
    append_delivery(tmp_path, SALES, 8, *({"seller_id": str(i)} for i in range(SIZE)))
    JOBS[job](spark, warehouse.root, warehouse.root)
    append_delivery(tmp_path, feed, 22, {"name": "New", "item": "New"})
    with measuring(spark) as metrics:
        result = JOBS[job](spark, warehouse.root, warehouse.root).collect()
        catalog_rows = spark.table(f"{warehouse.database}.{table}").collect()

    assert len(catalog_rows) == len(result) >= SIZE
    assert sum("New" in tuple(row) for row in result) == 1
    assert metrics.largest_shuffle() < 10


@pytest.mark.parametrize(
    "job",
    [
        "fact_wide_table",
        "buyer_value_summary",
        "top_items_per_quarter",
        "star_reference_audit",
        "rule_set_split",
    ],
)
def test_export_is_parsed_once(spark, warehouse, job):
    with measuring(spark) as metrics:
        JOBS[job](spark, warehouse.root).collect()
    assert metrics.rows_read("raw_transactions") == 1.5 * SIZE


def test_wide_table_shuffles_fact_once_each_for_bridge_item_and_buyer_joins(
    spark, warehouse
):
    with measuring(spark) as metrics:
        JOBS["fact_wide_table"](spark, warehouse.root)
    assert metrics.rows_of("Exchange").count(1.5 * SIZE) == 3


def test_wide_table_excludes_date_and_sale_attributes_from_fact_shuffles(
    spark, warehouse
):
    with measuring(spark) as metrics:
        JOBS["fact_wide_table"](spark, warehouse.root)
    shuffled_columns = set().union(
        *(names for names in metrics.shuffled_columns() if "datetime" in names)
    )
    assert "transaction" in shuffled_columns
    assert not shuffled_columns & {
        "date_transaction",
        "seller_id",
        "seller_name",
        "sales_type",
    }


def test_sale_outcomes_sort_only_highest_bids(spark, warehouse):
    with measuring(spark) as metrics:
        JOBS["sale_outcomes"](spark, warehouse.root).collect()

    assert metrics.rows_of("ShuffledHashJoin") == [SIZE]
    assert max(metrics.rows_of("SortAggregate")) == SIZE
