"""Streaming jobs that load the bronze, silver, quarantine and gold fact tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from bidhouse.plans import gold, silver
from bidhouse.plans.bronze import bronze_table
from bidhouse.plans.datasets import DATASETS
from bidhouse.plans.layout import around
from bidhouse.plans.quality import TRANSACTION_RULES
from bidhouse.session import run_concurrently
from bidhouse.sources.csv_files import stream_csv
from bidhouse.sources.feeds import ARRIVAL_COLUMNS, Feed
from bidhouse.sources.warehouse import SOURCE_LAYER, Warehouse
from bidhouse.streaming.runner import StreamJob, file_stream, build_table_sink_job


def ingest_files(feed: Feed, warehouse: Warehouse) -> StreamJob:
    """Append each new CSV file in the feed's source folder to its bronze table exactly once."""
    folder = warehouse.folder(SOURCE_LAYER, feed.name)
    records = stream_csv(
        warehouse.spark, folder, feed.columns, file_stream(warehouse.spark)
    )
    return build_table_sink_job(records, bronze_table(warehouse, feed.name), warehouse)


def validate_transactions(deliveries: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Cast and append valid transactions to silver, and quarantine invalid ones in raw form."""
    silver_table = DATASETS["silver_transactions"].table(warehouse)
    quarantine_table = DATASETS["quarantine_transactions"].table(warehouse)

    def write_batch(batch: DataFrame, label: str) -> None:
        writes = [
            partial(
                silver_table.append,
                silver.transactions(batch, keep=ARRIVAL_COLUMNS),
                label,
            ),
            partial(quarantine_table.append, TRANSACTION_RULES.failing(batch), label),
        ]
        run_concurrently(batch.sparkSession, writes)

    return StreamJob(deliveries, write_batch, silver_table, warehouse)


def append_to_fact(raw_df: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Enrich raw transactions with sellers from the bridge table and append to the fact table.

    The join runs inside each micro-batch, where Spark can measure its inputs and split skewed keys.
    If the bridge table is clustered on `sales_id`, only ranges covering the batch's sales are read.
    """
    bridge_table = DATASETS["silver_sales_sellers"].table(warehouse)
    fact_table = DATASETS["gold_transactions"].table(warehouse)

    def write_batch(batch: DataFrame, label: str) -> None:
        fact_table.append(
            gold.fact(batch, around(bridge_table.read(), "sales_id", batch)), label
        )

    transactions = silver.transactions(raw_df).drop("item", "item_description")
    return StreamJob(transactions, write_batch, fact_table, warehouse)
