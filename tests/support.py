"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bidhouse.sources.feeds import FEEDS, SOURCE_LINES_SCHEMA, Feed
from bidhouse.sources.tables import Table
from bidhouse.sql_definitions import load_definitions

Result = DataFrame | pa.Table

DEFINITIONS = load_definitions()

ORDERS_SCHEMA = (
    "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
    "o_orderdate date"
)
FEED_TABLES = {
    **{feed.export_table: feed.schema for feed in FEEDS.values()},
    **{feed.deliveries_table: feed.deliveries_schema for feed in FEEDS.values()},
    "source_lines": SOURCE_LINES_SCHEMA,
    "orders": ORDERS_SCHEMA,
}

# All people, addresses and sales in the tests are synthetic.
VALID_RECORDS = {
    "transactions": {
        "salesid": "1",
        "transaction": "10",
        "transactioner": "ann",
        "opentransaction": "5",
        "itemid": "7",
        "item": "Lamp",
        "item_description": "works",
        "price": "20",
        "datetime": "2023-05-01 12:00:00.000000000",
    },
    "sales": {
        "salesid": "1",
        "sales_type": "Sale 7 days",
        "seller_id": "100",
        "name": "Sam",
        "email": "sam@shop.example",
        "username": "sam",
    },
    "buyers": {
        "id": "1",
        "name": "Ann",
        "username": "ann",
        "email": "ann@mail.example",
    },
}

# Deliberately bad values, each overriding one column of an otherwise valid transaction.
EDGE_CASE_TRANSACTIONS = [
    {column: value}
    for column, values in {
        "salesid": [None, "S-1", "01", "01"],
        "transaction": [None, "n/a", "NaN", "Infinity", "0", "-5"],
        "transactioner": [None, "", " ", "ANN"],
        "opentransaction": [None, "NaN", "0"],
        "itemid": [None, "12.7"],
        "price": [None, "pending", "NaN", "-1"],
        "datetime": [None, "unknown", "1970-01-01 00:00:00.0", "2032-01-01 00:00:00.0"],
    }.items()
    for value in values
]

SOURCE_RECORDS = {
    "transactions": [
        "1,10,ann,5,7,Lamp, works ,20,2023-05-01 12:00:00.500000000",
        "1,n/a,ann,5,7,Lamp,works,20,2023-05-01 12:01:00.000000000",
        "1,12,,5,7,Lamp,works,20,2023-05-01 12:02:00.000000000",
        '404,3,bob,1,8,Vase,"tall, blue",3,unknown',
    ],
    "sales": [
        "1,Sale 7 days,100,Sam,sam@shop.example,sam",
        "1,Sale 7 days,100,Sam,sam@shop.example,sam",
        "1,Sale 7 days,101,Lee,lee@shop.example,lee",
        "2,Direct,100,Sam,sam@shop.example,sam",
    ],
    "buyers": ["1,Ann,ann,ann@mail.example", "2,Bob,bob,no address"],
}


class SimulatedFailure(Exception):
    """Raised to simulate a job failing mid-run."""


def sample_data_dir(scale: str) -> str:
    """Return the directory of generated sample data for the given scale."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            f"set TEST_DATA_DIR to the folder that holds the sample data {scale}"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a small DataFrame. Timestamps are interpreted as UTC."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_feed_rows(feed: Feed, overrides: Iterable[Mapping]) -> list[tuple]:
    """Build one row per mapping by applying its overrides to the feed's default valid record."""
    defaults = VALID_RECORDS[feed.name]
    return [
        tuple({**defaults, **override}[column] for column in feed.columns)
        for override in overrides
    ]


def make_raw_df(spark: SparkSession, feed: Feed, *overrides: Mapping) -> DataFrame:
    return make_df(spark, feed.schema, make_feed_rows(feed, overrides))


def make_delivery_rows(
    feed: Feed, delivery_date: date, overrides: Iterable[Mapping]
) -> list[tuple]:
    first_id = delivery_date.toordinal() * 1000
    return [
        (first_id + i, delivery_date, *row)
        for i, row in enumerate(make_feed_rows(feed, overrides))
    ]


def make_delivery_df(
    spark: SparkSession, feed: Feed, delivery_date: date, *overrides: Mapping
) -> DataFrame:
    return make_df(
        spark,
        feed.deliveries_schema,
        make_delivery_rows(feed, delivery_date, overrides),
    )


def append_parquet(data_dir: Path, table_name: str, rows: pa.Table) -> None:
    """Append one Parquet part file to a table in `data_dir`."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def append_export(data_dir: Path, feed: Feed, overrides: Iterable[Mapping]) -> None:
    append_parquet(
        data_dir,
        feed.export_table,
        make_arrow_table(feed.schema, make_feed_rows(feed, overrides)),
    )


def write_sources(root: Path) -> None:
    """Write one small CSV file to each source directory of a warehouse."""
    for name, records in SOURCE_RECORDS.items():
        write_file(
            root / "source" / name / "first.csv",
            ",".join(FEEDS[name].columns),
            *records,
        )


def write_file(path: Path, *lines: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def run_sql(data_dir: str | Path, query: str) -> pa.Table:
    """Run a DuckDB query on the feed tables in `data_dir`. Missing tables are treated as empty."""
    with duckdb.connect(
        config={"memory_limit": "4GB", "temp_directory": ""}
    ) as connection:
        for table_name, schema in FEED_TABLES.items():
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table_name)
            else:
                connection.execute(f"CREATE TABLE {table_name} ({schema})")
        return pa.table(connection.sql(query))


def reference_rows(
    data_dir: str | Path, dataset_name: str, columns: str = "*"
) -> list[tuple]:
    """Run a dataset's reference SQL definition and return the selected columns."""
    return rows_of(
        run_sql(data_dir, f"SELECT {columns} FROM ({DEFINITIONS[dataset_name]})")
    )


def reference_silver_rows(data_dir: str | Path, columns: str) -> list[tuple]:
    return reference_rows(data_dir, "silver_transactions", columns)


def rows_of(result: Result) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with timestamps as naive UTC datetimes."""
    columns = [
        map(_normalize_value, column.to_pylist())
        for column in _to_arrow(result).columns
    ]
    return sorted(zip(*columns), key=_sort_key)


def assert_rows(result: Result, expected: Iterable[Sequence]) -> None:
    """Assert that the result has exactly the expected rows, including duplicates, in any order."""
    actual_rows = rows_of(result)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}: {actual_rows[:9]}"
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} is not {want}"


def assert_matches_sql(result: Result, data_dir: str | Path, query: str) -> None:
    actual = _to_arrow(result)
    expected = run_sql(data_dir, query)
    assert actual.column_names == expected.column_names
    assert_rows(actual, rows_of(expected))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stopping(after_writing: Callable[[Table], bool]) -> Iterator[None]:
    """Inject a failure immediately after a matching table is written, before it is registered."""
    original_register = Table.register

    def fail_or_register(table: Table) -> None:
        if after_writing(table):
            raise SimulatedFailure("made-up stop")
        original_register(table)

    with patch.object(Table, "register", fail_or_register):
        yield


def final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _to_arrow(result: Result) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _normalize_value(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so rounding differences cannot change which rows are paired."""
    exact_values = ["" if isinstance(value, float) else repr(value) for value in row]
    return exact_values, [
        f"{value + 0.0:.9g}" for value in row if isinstance(value, float)
    ]


def _values_match(got, want) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        both_nan = math.isnan(got) and math.isnan(want)
        return both_nan or math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-12)
    return got == want
