"""Test the jobs on a small synthetic marketplace dataset against hand-calculated results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from typing import NamedTuple

import pytest

from bidhouse.jobs import JOBS
from bidhouse.sources.feeds import BUYERS, SALES, TRANSACTIONS
from tests.support import (
    make_arrow_table,
    assert_rows,
    make_delivery_rows,
    append_parquet,
    append_export,
)

# Monday 2 January, Saturday 4 February, Monday 3 April and Wednesday 5 April. March has no offers.
NOON = datetime(2023, 1, 2, 12)
HALF_PAST = datetime(2023, 1, 2, 12, 30)
JUST_PAST_ONE = datetime(2023, 1, 2, 13, 0, 0, 1)
FEBRUARY = datetime(2023, 2, 4, 9)
FAR_OFF = datetime(2032, 1, 1)
APRIL_3 = datetime(2023, 4, 3, 12)
APRIL_5 = datetime(2023, 4, 5, 12)
FIRST = date(2024, 6, 8)
SECOND = date(2024, 6, 15)
DAY_BEFORE_FIRST_DELIVERY = datetime(2024, 6, 7, 12)


def make_offer(sale_id, amount, buyer, offered_at, **overrides):
    timestamp = (
        f"{offered_at:%Y-%m-%d %H:%M:%S.%f}"
        if isinstance(offered_at, datetime)
        else offered_at
    )
    record = {
        "salesid": str(sale_id),
        "transaction": str(amount),
        "transactioner": buyer,
    }
    return {**record, "datetime": timestamp, **overrides}


LEE = {
    "seller_id": "101",
    "name": "Lee",
    "email": "lee@shop.example",
    "username": "Ann",
}
CY = {"id": "3", "name": "Cy", "username": "cy", "email": "cy@mail.example"}
EXPORTS = {
    BUYERS: [
        {},
        {},
        {"id": "2", "name": "Bob", "username": "bob", "email": "SAM@shop.example "},
        {**CY, "name": None},
        {"id": None, "name": "Di", "username": "di", "email": "no address"},
    ],
    SALES: [
        {},
        LEE,
        {"salesid": "2", "sales_type": "Direct"},
        {"salesid": "3", "name": "Al"},
        {"salesid": "4", **LEE},
        {"salesid": "5", "sales_type": "Direct", "seller_id": None},
    ],
    TRANSACTIONS: [
        make_offer(1, 10, "ann", NOON),
        make_offer(1, 20, "bob", HALF_PAST),
        make_offer(1, 20, "ann", HALF_PAST),
        make_offer(2, 30, "ann", None, item="LAMP", price="30"),
        make_offer(2, 30, "bob", FEBRUARY, price="30"),
        *[make_offer(3, 8, "guest", APRIL_3, itemid="8", item="Vase", price="8")] * 2,
        make_offer(3, "NaN", "bob", APRIL_5, price="10"),
        make_offer(5, 4, "cy", FAR_OFF, itemid=None),
        make_offer(
            404, 1, "ann", JUST_PAST_ONE, opentransaction="none", price="pending"
        ),
        make_offer("S-1", 6, "bob", "unknown"),
        make_offer(1, "n/a", "ann", NOON),
        make_offer(1, 10, None, FEBRUARY),
    ],
}
DELIVERIES = {
    (BUYERS, FIRST): [{}, CY],
    (BUYERS, SECOND): [{"name": "Anna"}, CY],
    (SALES, FIRST): [{}],
    (SALES, SECOND): [
        {"salesid": "6", "name": "Samuel"},
        {"salesid": "S-7", "seller_id": "102", "sales_type": None},
    ],
    (TRANSACTIONS, SECOND): [
        make_offer(6, 9, "cy", DAY_BEFORE_FIRST_DELIVERY),
        make_offer(6, 9, "bob", DAY_BEFORE_FIRST_DELIVERY),
        make_offer(6, 9, "ann", datetime(2024, 6, 8)),
        make_offer(6, 9, "al", None),
        make_offer(6, 1, "di", datetime(2024, 6, 15)),
        make_offer(404, "NaN", "di", datetime(2024, 6, 16), item="Torch"),
        make_offer(6, 99, None, None),
        make_offer(6, "n/a", "di", None),
    ],
}


class ExpectedResult(NamedTuple):
    """Expected job output rows, with an optional column selection and row filter."""

    rows: list[tuple]
    columns: str = "*"
    where: str = "true"


EXPECTED_WITH_REFUSED_SALES = {
    "gold_sales": ExpectedResult([]),
    "sale_length_performance": ExpectedResult([]),
    "fact_wide_table": ExpectedResult([[None]] * 12, "sales_type"),
    "star_reference_audit": ExpectedResult(
        [[12]], "unmatched_rows", "dimension = 'gold_sales'"
    ),
}


def run_jobs(spark, data_dir, expected_results):
    for feed, records in EXPORTS.items():
        append_export(data_dir, feed, records)
    for (feed, delivery_date), records in DELIVERIES.items():
        delivery_table = make_arrow_table(
            feed.deliveries_schema, make_delivery_rows(feed, delivery_date, records)
        )
        append_parquet(data_dir, feed.deliveries_table, delivery_table)

    def run_job(name):
        _, columns, condition = expected_results[name]
        result_df = JOBS[name](spark, str(data_dir))
        return result_df.filter(condition).selectExpr(*columns.split()).toArrow()

    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(run_job, name) for name in expected_results}


@pytest.fixture(scope="module")
def results_with_refused_sales(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("refused")
    append_export(data_dir, SALES, [{"salesid": "S-9"}])
    return run_jobs(spark, data_dir, EXPECTED_WITH_REFUSED_SALES)


@pytest.mark.parametrize("name", EXPECTED_WITH_REFUSED_SALES)
def test_rejected_sales_export_is_treated_as_empty(name, results_with_refused_sales):
    assert_rows(
        results_with_refused_sales[name].result(),
        EXPECTED_WITH_REFUSED_SALES[name].rows,
    )
