"""Entry points that each train and apply a model on a feed export directory or a warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bidhouse.models.prices import predict_closing_prices
from bidhouse.models.recommendations import recommend_items
from bidhouse.models.returns import predict_returns
from bidhouse.models.segments import segment_buyers
from bidhouse.models.suspicion import score_buyers
from bidhouse.plans.datasets import Datasets
from bidhouse.sources.feeds import EXPORT_DATE

# Models are trained on data before this date. The export's last quarter is held out.
DEFAULT_CUTOFF = date(2024, 3, 1)


def closing_price_model(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the closing price of each sale that began on or after `cutoff`.

    Earlier sales form the training set. Predictions use only the item and opening amount of each
    held-out sale. `actual_price` is included for evaluation.
    """
    return predict_closing_prices(
        Datasets(spark, data_dir)["silver_transactions"], cutoff
    )


def buyer_return_model(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict which buyers make another offer in the three months from `cutoff`.

    Returns one row per existing buyer, with the predicted `probability` and the `returned` label.
    """
    return predict_returns(Datasets(spark, data_dir)["silver_transactions"], cutoff)


def buyer_segments(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Cluster buyers into five segments by bid recency, frequency and monetary value (RFM).

    Returns one row per buyer, with the three RFM metrics. Segment ids are unordered.
    """
    return segment_buyers(Datasets(spark, data_dir)["silver_transactions"], as_of)


def item_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Recommend ten new items to each buyer, based on offers before `cutoff`.

    Items are ranked by popularity among similar buyers, with the top item at `place` 1.
    """
    return recommend_items(Datasets(spark, data_dir)["silver_transactions"], cutoff)


def suspicious_buyer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score buyers for anomalous bidding, to detect bots and shill bidders.

    Returns one row per bidder, with the signals behind the `score`. A `pattern` other than
    'ordinary' flags the bidder for review and is not proof of abuse.
    """
    datasets = Datasets(spark, data_dir)
    transactions = datasets["silver_transactions"]
    return score_buyers(
        transactions, datasets["silver_sales_sellers"], datasets["gold_buyers"]
    )
