"""Definitions and Parquet readers for the marketplace's three feeds.

For each feed, a data folder holds one full export and one table of incremental deliveries.
Feed columns are raw strings. As in CSV, an empty string is a missing value and is read as null.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidhouse.functions.conversions import empty_to_null

# The first day after the full export, and the default as-of date for jobs that need one.
EXPORT_DATE = date(2024, 6, 1)

# Ingestion metadata added to each delivered record.
ARRIVAL_COLUMNS = ("record_id", "delivered_on")
ARRIVAL_SCHEMA = "record_id bigint, delivered_on date"

SOURCE_LINES_SCHEMA = "line_id bigint, feed string, file_name string, line_text string"


@dataclass(frozen=True)
class Feed:
    """A feed definition: its columns in file order and the names of its two Parquet tables."""

    name: str
    columns: tuple[str, ...]
    export_table: str
    deliveries_table: str

    @property
    def schema(self) -> str:
        return ", ".join(f"{column} string" for column in self.columns)

    @property
    def deliveries_schema(self) -> str:
        return f"{ARRIVAL_SCHEMA}, {self.schema}"

    def with_nulls(self, df: DataFrame) -> DataFrame:
        """Replace empty strings with null in every column of this feed."""
        return df.withColumns(
            {column: empty_to_null(F.col(column)) for column in self.columns}
        )


TRANSACTIONS = Feed(
    name="transactions",
    columns=(
        "salesid",
        "transaction",
        "transactioner",
        "opentransaction",
        "itemid",
        "item",
        "item_description",
        "price",
        "datetime",
    ),
    export_table="raw_transactions",
    deliveries_table="transaction_deliveries",
)
SALES = Feed(
    name="sales",
    columns=("salesid", "sales_type", "seller_id", "name", "email", "username"),
    export_table="raw_sales",
    deliveries_table="sale_deliveries",
)
BUYERS = Feed(
    name="buyers",
    columns=("id", "name", "username", "email"),
    export_table="raw_buyers",
    deliveries_table="buyer_deliveries",
)
FEEDS = {feed.name: feed for feed in (TRANSACTIONS, SALES, BUYERS)}


def read_export(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read the feed's full export."""
    path = f"{data_dir}/{feed.export_table}.parquet"
    return feed.with_nulls(spark.read.schema(feed.schema).parquet(path))


def read_deliveries(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read all records delivered since the export, including `record_id` and `delivered_on`."""
    path = f"{data_dir}/{feed.deliveries_table}.parquet"
    return feed.with_nulls(spark.read.schema(feed.deliveries_schema).parquet(path))


def read_source_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source file archive, with one unparsed line per row."""
    return spark.read.schema(SOURCE_LINES_SCHEMA).parquet(
        f"{data_dir}/source_lines.parquet"
    )
