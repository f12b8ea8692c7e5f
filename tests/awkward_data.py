"""Generate a directory of synthetic feeds with many nulls, ties, duplicates and malformed values."""

from __future__ import annotations

import math
from datetime import date
from pathlib import Path
from random import Random

from bidhouse.sources.feeds import FEEDS, SOURCE_LINES_SCHEMA, Feed
from tests.support import ORDERS_SCHEMA, make_arrow_table, append_parquet

MISSING = [None, ""]
NAMES = [*MISSING, " ", "ann", "ANN", "ann ", "bob", "Zoë", "Zoë", "ｚ", "📦", "NULL"]
NAMES += [f"user{i}" for i in range(25)]
EMAILS = [
    *MISSING,
    "@",
    "none@unknown.invalid",
    "no-at",
    "a＠x.example",
    " A1@X.example",
]
EMAILS += [f"a{i}@x.example" for i in range(60)]
SALE_IDS = [*["1"] * 15, "01", " 2 ", "+3", "-4", *map(str, range(2, 40))]
BAD_IDS = [*MISSING, "12.7", "S-1", "9223372036854775808"]
AMOUNTS = [
    *MISSING,
    " ",
    "n/a",
    "$5",
    "5,50",
    "NaN",
    "Infinity",
    "-Infinity",
    "0",
    "-3",
    "1e1",
]
AMOUNTS += ["5", "5.0", " 5 ", "10", "20", "20.25", "99"] * 3
TIMES = [
    *MISSING,
    "unknown",
    "2023-02-30 10:00:00.0",
    "2023-05-01 12:00:00",
    "2023-5-1 1:2:3.4",
]
TIMES += [
    f"{day} {time}"
    for day in [
        "1969-12-31",
        "2022-01-01",
        "2023-12-04",
        "2023-12-31",
        "2024-01-01",
        "2024-02-29",
    ]
    + ["2024-03-01", "2024-06-08", "2024-07-06", "2025-12-31", "2032-01-01"]
    for time in ["00:00:00.0", "00:30:00.000", "01:00:00.000001", "23:59:59.999999999"]
]
VALUES = {
    "salesid": SALE_IDS + BAD_IDS + ["404", "9223372036854775807"],
    "transaction": AMOUNTS,
    "transactioner": NAMES + ["ann"] * 15,
    "opentransaction": AMOUNTS,
    "itemid": [*["7"] * 8, "+7", *map(str, range(15)), *BAD_IDS],
    "item": [*MISSING, "Lamp", "LAMP", "Lamp ", "ｚ", "📦"],
    "item_description": [
        *MISSING,
        "  ",
        " works ",
        "works",
        "\tworks",
        'a, "b"',
        "x\\",
        "a\nb",
    ],
    "price": AMOUNTS,
    "datetime": TIMES,
    "sales_type": ["Sale 7 days"] * 4
    + ["Direct", "14 or 30 days", "Promo 88800011122", " "],
    "seller_id": [*map(str, range(100, 125)), "0100", "V1", "2147483648", *MISSING],
    "id": [*map(str, range(60)), "07", "B-1", *MISSING],
    "name": NAMES[:12],
    "username": NAMES,
    "email": EMAILS,
}
# The gaps between these days include exactly 28 and 29 days.
DELIVERY_DAYS = [date(2024, 6, 8), date(2024, 6, 9), date(2024, 7, 7), date(2024, 7, 8)]
DELIVERY_DAYS += [date(2024, 9, 1)]
ORDER_DAYS = [None, date(1995, 1, 1)]


def write_edge_case_data(data_dir: Path, size: int, seed: int = 0) -> str:
    """Write all feed tables, with about `size` exported transactions."""
    rng = Random(seed)
    lines = []
    for feed in FEEDS.values():
        count = size if feed.name == "transactions" else size // 60
        # One invalid id would get the whole sales export rejected, leaving nothing to compare.
        overrides = {"salesid": SALE_IDS} if feed.name == "sales" else {}
        export = _generate_records(rng, feed, count, {**VALUES, **overrides})
        delivered = (
            _generate_records(rng, feed, count // 2, VALUES) + export[: count // 10]
        )
        delivery_rows = [
            (i, rng.choice(DELIVERY_DAYS), *row) for i, row in enumerate(delivered)
        ]
        for half in (slice(0, None, 2), slice(1, None, 2)):
            append_parquet(
                data_dir, feed.export_table, make_arrow_table(feed.schema, export[half])
            )
            append_parquet(
                data_dir,
                feed.deliveries_table,
                make_arrow_table(feed.deliveries_schema, delivery_rows[half]),
            )
        lines += _build_source_lines(rng, feed, export[:200])
    numbered_lines = [(3 * i - 50, *line) for i, line in enumerate(lines)]
    rng.shuffle(numbered_lines)
    append_parquet(
        data_dir, "source_lines", make_arrow_table(SOURCE_LINES_SCHEMA, numbered_lines)
    )
    choices = (
        [None, 1],
        [*MISSING, "O", "F", "o", "F "],
        [None, 0.1, math.nan],
        ORDER_DAYS,
    )
    orders = [(key, *map(rng.choice, choices)) for key in range(size // 10)]
    append_parquet(data_dir, "orders", make_arrow_table(ORDERS_SCHEMA, orders))
    return str(data_dir)


def _generate_records(rng: Random, feed: Feed, count: int, values: dict) -> list[tuple]:
    rows = [
        tuple(rng.choice(values[column]) for column in feed.columns)
        for _ in range(count)
    ]
    return rows + rows[: count // 10]


def _build_source_lines(rng: Random, feed: Feed, rows: list[tuple]) -> list[tuple]:
    header = ",".join(feed.columns)
    files = {
        "plain.csv": [header],
        "with space+%.csv": ["", "  ", f"{header},channel"],
        "_reordered.csv": [",".join(reversed(feed.columns))],
    }
    for row in rows:
        fields = [*map(_format_csv_field, row), "web", "surplus"][
            : len(row) + rng.choice([-1, 0, 0, 1, 2])
        ]
        blank_lines = [""] if rng.random() < 0.1 else []
        files[rng.choice(list(files))] += [",".join(fields), *blank_lines]
    files |= {
        "header_only.csv": [header],
        "blank.csv": [" "],
        "twice.csv": [header, header],
    }
    return [
        (feed.name, name, line)
        for name, lines in files.items()
        for line in lines
        if rows
    ]


def _format_csv_field(value: str | None) -> str:
    if value is None:
        return ""
    if "\\" in value or "\n" in value:
        return '"said ""so"" twice"'
    return '"' + value.replace('"', '\\"') + '"' if not value or "," in value else value
