"""Test data quality audits on small inputs with hand-computed expected results."""

from datetime import date

from bidhouse.audits.consistency import find_overrun_sales, find_duplicate_rows
from bidhouse.audits.deliveries import missing_value_drift, resent_records
from bidhouse.audits.rejections import compute_reject_rates
from bidhouse.audits.star import find_unmatched_buyers
from bidhouse.plans import silver
from bidhouse.sources.feeds import BUYERS, SALES, TRANSACTIONS
from tests.plan_metrics import measuring
from tests.support import assert_rows, make_delivery_df, make_df, make_raw_df

FIRST = date(2024, 6, 8)
SECOND = date(2024, 6, 15)


def record_on_day(day, **overrides):
    return {"datetime": f"2023-05-{day:02d} 12:00:00.0", **overrides}


def test_resent_records_are_attributed_to_first_occurrence(spark):
    first_df = make_delivery_df(spark, BUYERS, FIRST, {}, {"id": None}, {"id": None})
    second_df = make_delivery_df(
        spark, BUYERS, SECOND, {}, {}, {"id": None}, {"name": None}
    )

    report_df = resent_records(
        make_raw_df(spark, BUYERS, {}, {}), first_df.union(second_df)
    )
    assert_rows(report_df, [(FIRST, 1, 1, 0, 1), (SECOND, 1, 2, 1, 0)])


def test_alerts_when_column_becomes_all_null(spark):
    baseline = [{}] * 18 + [{"name": None}] * 2
    first_df = make_delivery_df(spark, BUYERS, FIRST, *baseline, {"email": None})
    second_df = make_delivery_df(
        spark, BUYERS, SECOND, *({**record, "email": None} for record in baseline)
    )

    report_df = missing_value_drift(
        make_raw_df(spark, BUYERS, *baseline), first_df.union(second_df)
    )
    assert_rows(
        report_df.filter("alert").select("delivered_on", "column_name"),
        [(SECOND, "email")],
    )


def test_does_not_alert_at_exactly_twice_baseline_reject_rate(spark):
    def make_records(day, n_rejected):
        return [record_on_day(day, transaction="n/a")] * n_rejected + [
            record_on_day(day)
        ] * (10 - n_rejected)

    rates_df = compute_reject_rates(
        make_raw_df(
            spark,
            TRANSACTIONS,
            *make_records(1, 1),
            *make_records(2, 2),
            *make_records(3, 4),
        )
    )
    assert_rows(
        rates_df.select("baseline_rate", "alert"),
        [(None, False), (0.1, False), (0.15, True)],
    )


def test_sale_overruns_only_after_its_longest_duration(spark):
    bids = [
        record_on_day(day, salesid=sales_id) for sales_id in "123" for day in (1, 10)
    ]
    nine_day = {"sales_type": "Sale 9 days"}
    open_ended = {"sales_type": "Direct"}
    sales = [
        {},
        {"salesid": "2"},
        {"salesid": "2", **nine_day},
        {"salesid": "3", **open_ended},
    ]

    transactions_df = silver.transactions(make_raw_df(spark, TRANSACTIONS, *bids))
    report_df = find_overrun_sales(
        transactions_df, silver.sales(make_raw_df(spark, SALES, *sales))
    )
    assert_rows(report_df.select("sales_id", "overrun_days"), [(1, 2)])


def test_each_unmatched_bidder_gets_one_reason(spark):
    bidders = ["ann", "ANN ", "ANN ", "bob", "guest"]
    bids_df = make_raw_df(
        spark, TRANSACTIONS, *({"transactioner": name} for name in bidders)
    )
    quarantined_df = make_raw_df(
        spark, BUYERS, {"email": None}, {"username": "bob", "id": None}
    )

    assert_rows(
        find_unmatched_buyers(
            bids_df, make_raw_df(spark, BUYERS, {}, {}), quarantined_df
        ),
        [
            ("ANN ", 2, "spelling", "ann"),
            ("bob", 1, "quarantined", None),
            ("guest", 1, "unregistered", None),
        ],
    )


def test_duplicate_check_fully_compares_only_rows_with_matching_hashes(spark):
    unique_rows = [(f"item {i}", "works", 1.0) for i in range(1000)]
    # Hashing skips nulls, so these two rows collide even though they are not duplicates.
    colliding_rows = [("Lamp", None, 1.0), (None, "Lamp", 1.0)]
    duplicate_rows = [
        ("Vase", "blue", 0.0),
        ("Vase", "blue", -0.0),
        *[(None, None, float("nan"))] * 3,
    ]
    df = make_df(
        spark,
        "item string, note string, price double",
        unique_rows + colliding_rows + duplicate_rows,
    )
    with measuring(spark) as metrics:
        assert_rows(
            find_duplicate_rows(df),
            [("Vase", "blue", 0.0, 2), (None, None, float("nan"), 3)],
        )
    assert (
        0
        < max(metrics.rows_of("HashAggregate", "note"))
        <= len(colliding_rows + duplicate_rows)
    )
