"""Predict buyer retention.

To avoid leaking data from after the cutoff, training is shifted back by one prediction horizon.
Features are computed as of that earlier date, and the label is whether the buyer returned between
then and the cutoff.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidhouse.models.linear import linear_score
from bidhouse.sources.scratch import materialize

# Lookback windows for the offer count features, in days before the prediction date.
LOOK_BACK_DAYS = (30, 90, 270)


def predict_returns(
    transactions: DataFrame, cutoff: date, horizon_months: int = 3
) -> DataFrame:
    """Predict the `probability` of an offer within `horizon_months` per buyer seen before `cutoff`.

    The `returned` column holds the actual outcome, for model evaluation.
    """
    prediction_date = F.lit(cutoff)
    train_cutoff = F.add_months(prediction_date, -horizon_months)
    buyers = materialize(
        transactions.filter(F.col("date_transaction").isNotNull())
        .groupBy("transactioner")
        .agg(
            _buyer_features(train_cutoff).alias("past_features"),
            _is_active_between(train_cutoff, prediction_date).alias("past_returned"),
            _buyer_features(prediction_date).alias("features"),
            _is_active_between(
                prediction_date, F.add_months(prediction_date, horizon_months)
            ).alias("returned"),
        )
        .dropna(subset="features")
    )
    train_df = buyers.dropna(subset="past_features").select(
        array_to_vector("past_features").alias("features"),
        F.col("past_returned").cast("double").alias("label"),
    )
    num_examples, num_positives = train_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if 0 < num_positives < num_examples:
        model = LogisticRegression(regParam=0.01, tol=1e-5).fit(train_df)
        probability = F.round(1 / (1 + F.exp(-linear_score(model, "features"))), 6)
    else:
        probability = F.lit((num_positives + 1) / (num_examples + 2))
    return buyers.select("transactioner", "returned", probability.alias("probability"))


def _buyer_features(as_of: Column) -> Column:
    """Aggregate a buyer's recency, tenure and offer counts before `as_of`; null if no offers."""
    days_ago = F.date_diff(as_of, "date_transaction")
    offer_age = F.when(days_ago > 0, days_ago)
    recent_counts = [F.count_if(offer_age <= days) for days in LOOK_BACK_DAYS]
    metrics = [F.min(offer_age), F.max(offer_age), F.count(offer_age), *recent_counts]
    return F.when(
        F.count(offer_age) > 0,
        F.array(*map(F.log1p, metrics), F.sqrt(F.min(offer_age))),
    )


def _is_active_between(start: Column, end: Column) -> Column:
    transaction_date = F.col("date_transaction")
    return F.bool_or((transaction_date >= start) & (transaction_date < end))
