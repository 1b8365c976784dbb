"""Nightly price model based on a listing's location and attributes.

Location, type, capacity, rating and season have multiplicative effects, so the model is a ridge
regression on log price.
"""

import math

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    floor,
    least,
    lit,
    ln,
    percentile_approx,
    when,
)

from staylake.functions.columns import named
from staylake.functions.keys import place_key
from staylake.learning.training import (
    MAX_ITERATIONS,
    fit_hashed_regression,
    aggregate_training_rows,
)

_NUM_HASH_FEATURES = 2**15
_DEFAULT_PRICE = 100
_TOLERANCE = 1e-6

# Regularization shrinks the effect of a category seen in this many listing-months by half.
_PRIOR_LISTING_MONTHS = 10


def _feature_columns() -> dict[str, Column]:
    guests = when(col("accommodates") > 0, least("accommodates", lit(32)))
    return {
        "place": place_key(col("listing_neighbourhood")),
        "building": place_key(col("property_type")),
        "room": place_key(col("room_type")),
        "guests": coalesce(guests.cast("string"), lit("unknown")),
        "log_guests": coalesce(ln(guests), lit(0.0)),
        "rating_band": floor(col("avg_review_rating") / 10).cast("string"),
        "month": col("fact_month").cast("string"),
    }


def priced(listing_months: DataFrame) -> DataFrame:
    """Filter to listing-months with a positive price, for training or evaluation."""
    return listing_months.filter(col("avg_price") > 0)


def is_held_out() -> Column:
    """Return a predicate for the fixed 20% holdout of listings, which must not be trained on."""
    return col("listing_id") % 5 == 0


def fit_price_model(train_df: DataFrame) -> PipelineModel:
    """Fit the price model on listing-months with a positive price."""
    features = _feature_columns()
    weighted_df = aggregate_training_rows(
        train_df, features, avg(ln("avg_price")), [math.log(_DEFAULT_PRICE)]
    )
    regression = LinearRegression(
        weightCol="weight",
        regParam=_PRIOR_LISTING_MONTHS / weighted_df.agg(F.sum("weight")).first()[0],
        standardization=False,
        solver="l-bfgs",
        tol=_TOLERANCE,
        maxIter=MAX_ITERATIONS,
    )
    return fit_hashed_regression(
        weighted_df, list(features), _NUM_HASH_FEATURES, regression
    )


def predict_prices(model: PipelineModel, listing_months: DataFrame) -> DataFrame:
    """Return each listing-month's `actual_price` and `predicted_price`."""
    return model.transform(listing_months.withColumns(_feature_columns())).select(
        "listing_id",
        *named(actual_price=col("avg_price"), predicted_price=exp("prediction"))
    )


def evaluate_price_predictions(
    predictions: DataFrame, baseline_df: DataFrame
) -> DataFrame:
    """Compare the model's mean absolute log error with that of the median price in `baseline_df`."""
    median = baseline_df.agg(percentile_approx("avg_price", 0.5)).scalar()
    log_actual = ln("actual_price")
    errors = predictions.select(
        *named(
            model=F.abs(ln("predicted_price") - log_actual),
            baseline=F.abs(ln(median) - log_actual),
        )
    )
    return errors.agg(
        *named(
            listings=count("*"),
            model_error=avg("model"),
            baseline_error=avg("baseline"),
        )
    )
