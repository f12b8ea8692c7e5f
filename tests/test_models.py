"""Test the models on a small synthetic market with known patterns, scoring on held-out data."""

import math
from datetime import date, timedelta
from random import Random
from statistics import mean, median

import numpy as np
import pytest

from bidhouse.models import queries as models
from bidhouse.models.queries import DEFAULT_CUTOFF
from bidhouse.sources.feeds import BUYERS, SALES, TRANSACTIONS
from tests.support import EDGE_CASE_TRANSACTIONS, assert_rows, append_export, rows_of

FIRST_DAY, DAYS = date(2023, 6, 1), 366
KINDS, ITEMS, PEOPLE, SELLERS = 6, 180, 900, 60


def generate_market():
    """Generate synthetic sales and offers.

    Each item has a base price. Each buyer prefers one item category, and some buyers churn.
    `robot` bids once in every other sale. `shill` bids in all of one seller's sales and never wins.
    """
    rng = Random(0)
    base_prices = [rng.lognormvariate(4, 1.2) for _ in range(ITEMS)]
    churn_days = [rng.uniform(0, 1.5 * DAYS) for _ in range(PEOPLE)]
    sales, offers = [], []
    for sales_id in range(100, 2600):
        item_id, day, seller_id = (
            rng.randrange(ITEMS),
            rng.randrange(DAYS),
            sales_id % SELLERS,
        )
        eligible_buyers = [
            buyer_id
            for buyer_id in range(item_id % KINDS, PEOPLE, KINDS)
            if churn_days[buyer_id] > day
        ]
        bidders = ["shill"] * 2 * (seller_id == 1) + [
            f"user{n}" for n in rng.sample(eligible_buyers, 3)
        ] * 2
        if sales_id % 2 == 0:
            bidders.insert(rng.randrange(len(bidders) + 1), "robot")
        price = base_prices[item_id] * rng.lognormvariate(0, 0.1)
        sales.append({"salesid": str(sales_id), "seller_id": str(seller_id)})
        offers += [
            {
                "salesid": str(sales_id),
                "itemid": str(item_id),
                "transactioner": bidder,
                "transaction": f"{price * bid_number / len(bidders):.2f}",
                "opentransaction": (
                    f"{base_prices[item_id] / 2:.2f}" if sales_id % 5 else "none"
                ),
                "price": f"{price:.2f}",
                "datetime": f"{FIRST_DAY + timedelta(days=day)} 10:0{bid_number}:00.0",
            }
            for bid_number, bidder in enumerate(bidders, start=1)
        ]
    return sales, offers


def write_market(root_dir, sales, offers):
    append_export(root_dir, SALES, sales)
    append_export(root_dir, TRANSACTIONS, offers + EDGE_CASE_TRANSACTIONS)
    append_export(
        root_dir,
        BUYERS,
        [{"username": f"user{buyer_id}"} for buyer_id in range(PEOPLE)],
    )
    return str(root_dir)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_market(tmp_path_factory.mktemp("market"), *generate_market())


def write_market_with_changed_future(root_dir, **overrides):
    sales, offers = generate_market()
    offers = [
        offer | overrides if offer["datetime"] >= str(DEFAULT_CUTOFF) else offer
        for offer in offers
    ]
    return write_market(root_dir, sales, offers)


def test_price_model_beats_median_baseline_without_target_leakage(
    spark, data_dir, tmp_path
):
    predictions = rows_of(models.closing_price_model(spark, data_dir))
    median_price = median(actual for _, actual, _ in predictions)

    assert len(predictions) > 500
    assert all(0 < predicted < math.inf for _, _, predicted in predictions)
    error = mean(
        abs(math.log(predicted / actual)) for _, actual, predicted in predictions
    )
    assert error < 0.2 * mean(
        abs(math.log(median_price / actual)) for _, actual, _ in predictions
    )

    modified_data_dir = write_market_with_changed_future(
        tmp_path, price="1", transaction="1"
    )
    assert_rows(
        models.closing_price_model(spark, modified_data_dir).drop("actual_price"),
        [(sales_id, predicted) for sales_id, _, predicted in predictions],
    )


def test_recommends_all_unseen_items_when_few_candidates_exist(spark, tmp_path):
    offers = [("ann", "1"), ("ann", "2"), ("ann", "3"), ("bob", "1"), ("bob", None)]
    append_export(
        tmp_path, TRANSACTIONS, [{"transactioner": b, "itemid": i} for b, i in offers]
    )
    result_df = models.item_recommendations(spark, str(tmp_path))
    assert_rows(result_df.drop("place"), [("bob", 2), ("bob", 3)])


def test_only_bot_and_shill_bidders_are_flagged(spark, data_dir):
    flagged_df = models.suspicious_buyer_scores(spark, data_dir).filter(
        "pattern != 'ordinary'"
    )
    assert_rows(
        flagged_df.select("transactioner", "pattern", "registered"),
        [("robot", "automatic_bidder", False), ("shill", "price_pusher", False)],
    )


def test_segmentation_handles_fewer_distinct_buyers_than_segments(spark, tmp_path):
    amounts = {"ann": "10", "bob": "10", "cy": "500"}
    offers = [
        {"transactioner": name, "transaction": amount}
        for name, amount in amounts.items()
    ]
    append_export(tmp_path, TRANSACTIONS, offers)

    ann_segment, bob_segment, cy_segment = (
        row[-1] for row in rows_of(models.buyer_segments(spark, str(tmp_path)))
    )
    assert ann_segment == bob_segment != cy_segment
