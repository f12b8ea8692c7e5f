"""Entry points that stream a feed from a data directory into a table and return that table.

Each processes the available files and stops. Called again with the same `root`, it resumes from
its checkpoint there. Without `root` it uses a scratch warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidhouse.plans import silver
from bidhouse.plans.datasets import DATASETS, Datasets
from bidhouse.sources.feeds import SALES, TRANSACTIONS
from bidhouse.sources.warehouse import Warehouse
from bidhouse.streaming import layers, stateful
from bidhouse.streaming.matching import FeedMatcher
from bidhouse.streaming.runner import (
    build_table_sink_job,
    stream_deliveries,
    stream_export,
)


def stream_transactions_split(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Route delivered transactions to silver or quarantine and return each with its destination.

    The rules match the batch layers: a row with a non-numeric amount goes to neither table.
    """
    warehouse = Warehouse(spark, root)
    deliveries = stream_deliveries(spark, data_dir, TRANSACTIONS)
    layers.validate_transactions(deliveries, warehouse).drain()

    def read_layer(layer: str, *columns: str) -> DataFrame:
        df = warehouse.table(f"{layer}_transactions").read()
        return df.select("record_id", F.lit(layer).alias("destination"), *columns)

    valid_df = read_layer(
        "silver", "transactioner", "sales_id", "transaction", "datetime"
    )
    return valid_df.unionByName(
        read_layer("quarantine", "transactioner"), allowMissingColumns=True
    )


def stream_drop_resent(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Deduplicate delivered transactions, no matter how often or how late they are resent.

    Records are duplicates if their typed values are equal, regardless of `record_id`.
    """
    warehouse = Warehouse(spark, root)
    table = warehouse.table(
        "silver_transactions_distinct", "Each delivered transaction once"
    )
    transactions = silver.transactions(stream_deliveries(spark, data_dir, TRANSACTIONS))
    build_table_sink_job(
        stateful.deduplicate_stream(transactions), table, warehouse
    ).drain()
    return table.read()


def stream_hourly_totals(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain hourly event-time totals over transactions that arrive out of order.

    A late row still counts toward its event-time hour, and only changed hours are upserted.
    """
    warehouse = Warehouse(spark, root)
    table = warehouse.keyed_table(
        "gold_hourly_totals", ["hour_start"], "Totals per UTC hour"
    )
    transactions = silver.transactions(stream_export(spark, data_dir, TRANSACTIONS))
    build_table_sink_job(stateful.hourly_totals(transactions), table, warehouse).drain()
    return table.read()


def stream_sale_leader(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain a table of each sale's current leading offer.

    State never expires, so a late offer can still take the lead.
    """
    warehouse = Warehouse(spark, root)
    table = warehouse.keyed_table(
        "gold_sale_leaders", ["sales_id"], "Each sale's leading offer"
    )
    transactions = silver.transactions(stream_deliveries(spark, data_dir, TRANSACTIONS))
    build_table_sink_job(stateful.sale_leaders(transactions), table, warehouse).drain()
    return table.read()


def stream_two_feed_fact(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Match delivered transactions with the sales delivered up to 28 days before or after.

    Either side may arrive first. The result has one row per transaction record and seller, even
    if the sale is redelivered.
    """
    matcher = FeedMatcher(Warehouse(spark, root))
    transactions = stream_deliveries(spark, data_dir, TRANSACTIONS)
    matcher.job(transactions, stream_deliveries(spark, data_dir, SALES)).drain()
    return matcher.fact.read()
