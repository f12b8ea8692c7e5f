"""Delivery tracking and upsert helpers shared by the incremental jobs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidhouse.operators.frames import max_row_per_key
from bidhouse.sources.scratch import materialize
from bidhouse.sources.tables import KeyedTable, Table

# Load label for the full export.
EXPORT_LABEL = "export"
# Other load labels concatenate their delivery markers and must fit in a directory name.
DAYS_PER_LOAD = 9


def get_delivery_markers(deliveries: DataFrame) -> dict[date, str]:
    """Map each delivery date, in order, to a marker that changes when records are added.

    Feeds are append-only, so the date and record count are enough to detect a change.
    """
    record_counts = deliveries.groupBy("delivered_on").count().collect()
    return {day: f"{day}.{count}" for day, count in sorted(record_counts)}


def delivered_on(deliveries: DataFrame, *dates: date) -> DataFrame:
    """Return the records delivered on any of the given dates."""
    return deliveries.filter(F.col("delivered_on").isin(list(dates)))


def iter_pending_deliveries(
    deliveries: DataFrame, *tables: Table
) -> Iterator[tuple[DataFrame, str]]:
    """Yield batches of deliveries that are missing or incomplete in any of the tables.

    Each batch contains whole deliveries and is paired with its load label. If nothing is pending
    but a table does not exist yet, yield one empty batch so that the table gets created.
    """
    loaded_markers = set.intersection(
        *(
            {marker for label in table.labels() for marker in label.split("_")}
            for table in tables
        )
    )
    pending_markers = {
        day: marker
        for day, marker in get_delivery_markers(deliveries).items()
        if marker not in loaded_markers
    }
    batches = list(batched(pending_markers, DAYS_PER_LOAD))
    if not (batches or all(table.exists() for table in tables)):
        batches = [()]
    for dates in batches:
        yield delivered_on(deliveries, *dates), "_".join(
            ["delivered", *map(pending_markers.get, dates)]
        )


def merge_greatest(
    table: KeyedTable, rows: DataFrame, order: Sequence[str], label: str | None = None
) -> None:
    """Upsert each key's maximum row by `order`, writing only the keys whose maximum changes.

    Taking a maximum is idempotent and commutative, so late and duplicate rows are safe.
    """
    changes = max_row_per_key(rows, table.keys, order)
    if table.exists():
        changes = materialize(changes)
        sort_key = F.struct(*order)
        existing = table.lookup(changes).select(*table.keys, sort_key.alias("_stored"))
        should_upsert = F.col("_stored").isNull() | (sort_key > F.col("_stored"))
        changes = (
            changes.join(existing, table.keys, "left")
            .filter(should_upsert)
            .select(rows.columns)
        )
    table.upsert(changes, label)
