"""File-level and column-level audits of the raw feeds."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidhouse.functions.conversions import to_amount, to_int, to_long, to_moment
from bidhouse.operators.frames import union_labelled
from bidhouse.sources.csv_files import is_filled, read_lines
from bidhouse.sources.feeds import FEEDS, Feed
from bidhouse.sources.warehouse import SOURCE_LAYER, Warehouse

Conversion = Callable[[Column], Column]

# Raw columns that are cast in the silver layer, keyed by feed.
TYPED_COLUMNS: Mapping[str, Mapping[str, Conversion]] = {
    "transactions": {
        "salesid": to_long,
        "transaction": to_amount,
        "opentransaction": to_amount,
        "itemid": to_long,
        "price": to_amount,
        "datetime": to_moment,
    },
    "sales": {"salesid": to_long, "seller_id": to_int},
}

# Matches a double-quoted field, including any escaped or doubled quotes inside it.
QUOTED_FIELD_PATTERN = r'"(?<![^,]")[^"\\]*+(?:(?:\\(?s:.)|"")[^"\\]*+)*+"'


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Return null, distinct and padded counts, and min/max length, for each string column.

    Rows are pre-aggregated by value, so all columns share one scan and one large shuffle.
    """
    unpivoted = raw_df.unpivot([], raw_df.columns, "column_name", "value")
    counts = _add_zero_counts(
        unpivoted.groupBy("column_name", "value").count(), raw_df.columns
    )
    value = F.col("value")
    return counts.groupBy("column_name").agg(
        _count_rows_where(F.lit(True)).alias("row_count"),
        _count_rows_where(value.isNull()).alias("null_count"),
        F.count(value).alias("distinct_count"),
        _count_rows_where(value.startswith(" ") | value.endswith(" ")).alias(
            "padded_count"
        ),
        F.min(F.length(value)).alias("min_length"),
        F.max(F.length(value)).alias("max_length"),
    )


def count_conversion_failures(
    raw_df: DataFrame, conversions: Mapping[str, Conversion]
) -> DataFrame:
    """Return null, converted and failed counts per column, with the most frequent failing value."""
    cast_results = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).isNull().alias("missing"),
            F.when(convert(F.col(name)).isNull(), F.col(name)).alias("failure"),
        )
        for name, convert in conversions.items()
    ]
    unpivoted = raw_df.select(F.inline(F.array(*cast_results)))
    counts = _add_zero_counts(
        unpivoted.groupBy(*unpivoted.columns).count(), list(conversions)
    )
    is_missing = F.col("missing")
    cast_failed = F.col("failure").isNotNull()
    most_frequent = F.min(F.when(cast_failed, F.struct(-F.col("count"), "failure")))
    return counts.groupBy("column_name").agg(
        _count_rows_where(is_missing).alias("missing_rows"),
        _count_rows_where(~is_missing & ~cast_failed).alias("converted_rows"),
        _count_rows_where(cast_failed).alias("failed_rows"),
        most_frequent["failure"].alias("commonest_failure"),
    )


def audit_csv_files(lines: DataFrame) -> DataFrame:
    """Validate each CSV file's header and count the records ingestion would pad or truncate.

    `lines` must have `feed`, `file_name`, `line_id` (line order) and `line_text`. The header is
    found by aggregation and subtracted from the counts, to avoid shuffling a whole file into
    a single task.
    """
    text = F.col("line_text")
    unquoted = F.when(
        text.contains('"'), F.regexp_replace(text, QUOTED_FIELD_PATTERN, "")
    )
    comma_count = F.octet_length("unquoted") - F.octet_length(
        F.replace(F.col("unquoted"), F.lit(","))
    )
    is_non_blank = is_filled(text)
    line_stats = (
        lines.filter(F.col("feed").isin(*FEEDS))
        .withColumn("unquoted", unquoted.otherwise(text))
        .select(
            "feed",
            "file_name",
            "line_id",
            (text == _lookup_by_feed(lambda feed: ",".join(feed.columns))).alias(
                "names_columns"
            ),
            F.when(
                is_non_blank,
                comma_count + 1 - _lookup_by_feed(lambda feed: len(feed.columns)),
            ).alias("surplus"),
        )
    )
    field_count_diff = F.col("surplus")
    line_struct = F.struct("line_id", "names_columns", "surplus")
    file_stats = line_stats.groupBy("feed", "file_name").agg(
        F.min(F.when(field_count_diff.isNotNull(), line_struct)).alias("header"),
        F.count(field_count_diff).alias("filled"),
        F.count_if(field_count_diff.isNull()).alias("blank_lines"),
        F.count_if(field_count_diff < 0).alias("short"),
        F.count_if(field_count_diff > 0).alias("long"),
    )

    def subtract_header(count_column: str, includes_header: Column) -> Column:
        return F.col(count_column) - F.when(includes_header, 1).otherwise(0)

    return file_stats.select(
        "feed",
        "file_name",
        F.coalesce("header.names_columns", F.lit(False)).alias("header_ok"),
        subtract_header("filled", F.col("header").isNotNull()).alias("record_count"),
        "blank_lines",
        subtract_header("short", F.col("header.surplus") < 0).alias("short_records"),
        subtract_header("long", F.col("header.surplus") > 0).alias("long_records"),
    )


def audit_source_folders(warehouse: Warehouse) -> DataFrame:
    """Run `audit_csv_files` on the files in a warehouse's source folders."""
    folders = {feed: warehouse.folder(SOURCE_LAYER, feed) for feed in FEEDS}
    lines = {
        feed: read_lines(warehouse.spark, folder) for feed, folder in folders.items()
    }
    return audit_csv_files(union_labelled("feed", lines))


def _count_rows_where(condition: Column) -> Column:
    return F.zeroifnull(F.sum(F.when(condition, F.col("count"))))


def _add_zero_counts(counts: DataFrame, columns: list[str]) -> DataFrame:
    """Add a placeholder row per column so that an empty table still reports zero counts."""
    placeholders = counts.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(columns))
    )
    return counts.unionByName(
        placeholders.toDF("column_name"), allowMissingColumns=True
    )


def _lookup_by_feed(get_value: Callable[[Feed], str | int]) -> Column:
    feed_cases = [
        F.when(F.col("feed") == name, get_value(feed)) for name, feed in FEEDS.items()
    ]
    return F.coalesce(*feed_cases)
