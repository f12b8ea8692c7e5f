"""Predict a sale's closing price from the information available when it opens.

Prices are modelled in log space. The baseline is the mean of the item's historical log prices. A
linear regression on the residual learns how far to adjust the baseline towards the opening amount,
depending on how sparse the item's history is.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidhouse.functions.amounts import is_finite
from bidhouse.models.linear import linear_score
from bidhouse.operators.joins import skew_join
from bidhouse.sources.scratch import materialize

# Opening amounts at or below this value carry no signal about the seller's expected price.
NOMINAL_OPENING_AMOUNT = 1.0
# Pseudo-count of sales used to smooth each item's mean towards the global mean.
PRIOR_SALES = 0.05
# Clamping log prices to this magnitude keeps their exponential a finite, positive double.
LOG_LIMIT = 700.0


def predict_closing_prices(transactions: DataFrame, cutoff: date) -> DataFrame:
    """Train on sales that began before `cutoff` and return a `predicted_price` for the rest."""
    sales = materialize(
        _aggregate_sales(transactions).withColumn("trains", F.col("first_day") < cutoff)
    )
    train_sales = sales.filter("trains")
    global_mean = train_sales.agg(F.avg("log_price")).first()[0]
    features_df = _with_features(sales, train_sales, global_mean or 0.0)
    if global_mean is None:
        correction = F.zeroifnull(F.log("opening"))
    else:
        train_df = features_df.filter("trains").withColumn(
            "features", array_to_vector("features")
        )
        model = LinearRegression(labelCol="error", regParam=1e-4, solver="normal").fit(
            train_df
        )
        correction = linear_score(model, "features")
    log_price = F.round(F.col("guess") + correction, 6)
    clamped = F.greatest(F.least(log_price, F.lit(LOG_LIMIT)), F.lit(-LOG_LIMIT))
    holdout_df = features_df.filter(~F.col("trains"))
    return holdout_df.select(
        "sales_id", "actual_price", F.exp(clamped).alias("predicted_price")
    )


def _aggregate_sales(transactions: DataFrame) -> DataFrame:
    """Aggregate to one row per priced sale, using the most frequent item and opening amount."""
    opening = F.col("open_transaction")
    sale_variants = (
        transactions.dropna(subset=["sales_id", "date_transaction"])
        .filter(is_finite("price") & (F.col("price") > 0))
        .withColumn(
            "opening",
            F.when(is_finite(opening) & (opening > NOMINAL_OPENING_AMOUNT), opening),
        )
        .groupBy("sales_id", "item_id", "opening")
        .agg(
            F.count("*").alias("rows"),
            F.max("price").alias("price"),
            F.min("date_transaction").alias("day"),
        )
    )

    def most_frequent(col_name: str) -> Column:
        return F.max(F.when(F.col(col_name).isNotNull(), F.struct("rows", col_name)))[
            col_name
        ].alias(col_name)

    return sale_variants.groupBy("sales_id").agg(
        most_frequent("item_id"),
        most_frequent("opening"),
        F.max("price").alias("actual_price"),
        F.log(F.max("price")).alias("log_price"),
        F.min("day").alias("first_day"),
    )


def _with_features(
    sales: DataFrame, train_sales: DataFrame, global_mean: float
) -> DataFrame:
    item_stats = train_sales.groupBy("item_id").agg(
        F.count("*").alias("item_sales"), F.sum("log_price").alias("item_sum")
    )
    # Leave-one-out: exclude each training sale from its item's history, as at prediction time.
    is_train = F.col("trains")
    smoothed_count = (
        F.zeroifnull("item_sales") - F.when(is_train, 1).otherwise(0) + PRIOR_SALES
    )
    log_price_sum = F.zeroifnull("item_sum") - F.when(
        is_train, F.col("log_price")
    ).otherwise(0)
    baseline = (log_price_sum + PRIOR_SALES * global_mean) / smoothed_count
    prior_weight = PRIOR_SALES / smoothed_count
    has_opening = F.col("opening").isNotNull().cast("double")
    opening_gap = F.zeroifnull(F.log("opening") - baseline)
    features = F.array(
        has_opening, opening_gap, prior_weight * has_opening, prior_weight * opening_gap
    )
    return skew_join(sales, item_stats, ["item_id"], "left").withColumns(
        {
            "guess": baseline,
            "error": F.col("log_price") - baseline,
            "features": features,
        }
    )
