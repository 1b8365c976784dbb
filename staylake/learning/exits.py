"""Listing churn model: logistic regression on current features to predict next-month exits."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_contains,
    avg,
    bool_or,
    col,
    collect_set,
    count_if,
    greatest,
    last,
    lead,
    least,
    lit,
    log1p,
    try_divide,
)

from staylake.functions.columns import named
from staylake.functions.keys import place_key
from staylake.learning.training import (
    MAX_ITERATIONS,
    fit_hashed_regression,
    aggregate_training_rows,
)
from staylake.models.listings import group_by_listing_month

_NUM_HASH_FEATURES = 2**12

# Scores that are equal when rounded to this many decimals count as ties in the AUC.
_SCORE_DECIMALS = 5


def exit_examples(clean_listings: DataFrame) -> DataFrame:
    """Build one example per listing and month, with point-in-time features and an `exited` label.

    Every listing in the latest month is labelled as exited, because the next month has no data yet.
    """
    listing_months = group_by_listing_month(clean_listings).agg(
        *named(
            active=bool_or("has_availability"),
            superhost=bool_or("host_is_superhost"),
            free_nights=avg("availability_30"),
            rating=avg("review_scores_rating"),
            reviews=F.max("number_of_reviews"),
            room_type=F.max("room_type"),
        )
    )
    listing_window = Window.partitionBy("listing_id").orderBy("fact_month")
    cumulative_window = listing_window.rowsBetween(Window.unboundedPreceding, 0)
    return listing_months.withColumns(
        {
            # Forward-fill: a value that fails to parse this month was usually valid in an earlier one.
            **{
                name: last(name, True).over(cumulative_window)
                for name in ("rating", "reviews", "room_type")
            },
            "active_share": avg(col("active").cast("int")).over(cumulative_window),
            "exited": ~lead("fact_month")
            .over(listing_window)
            .eqNullSafe(add_months("fact_month", 1)),
        }
    )


def split_train_test_by_time(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split examples into training and test sets, testing on the month before the latest.

    A month just before a delivery gap is excluded from training, because all of its listings
    appear to exit whether or not they did.
    """
    month = col("fact_month")
    prev_month = add_months(month, -1)
    months_with_next, test_month = examples.agg(
        collect_set(prev_month).cast("array<string>"), F.max(prev_month).cast("string")
    ).first()
    has_next = array_contains(lit(months_with_next).cast("array<date>"), month)
    return examples.filter(has_next & (month < test_month)), examples.filter(
        month == test_month
    )


def _feature_columns() -> dict[str, Column]:
    rating = col("rating")
    reviews = greatest("reviews", lit(0))
    numeric_features = {
        "is_inactive": ~col("active"),
        "is_closed": ~col("active") & col("free_nights").eqNullSafe(0),
        "inactive_share": 1 - col("active_share"),
        "is_superhost": col("superhost"),
        "is_unrated": rating.isNull(),
        "rating_gap": least(greatest(100 - rating, lit(0)), lit(40)) / 10,
        "log_reviews": log1p(reviews),
    }
    features = {name: value.cast("double") for name, value in numeric_features.items()}
    return features | {"room": place_key(col("room_type"))}


def fit_exit_model(train_df: DataFrame) -> PipelineModel:
    """Fit the exit model on examples with a known outcome."""
    features = _feature_columns()
    label = col("exited").cast("double")
    weighted_df = aggregate_training_rows(
        train_df, features | {"outcome": label}, F.max(label), [0.0, 1.0]
    )
    regression = LogisticRegression(
        family="binomial",
        weightCol="weight",
        regParam=1e-4,
        standardization=False,
        tol=1e-4,
        maxIter=MAX_ITERATIONS,
    )
    return fit_hashed_regression(
        weighted_df, list(features), _NUM_HASH_FEATURES, regression
    )


def score_exits(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Return each example's label and predicted `exit_probability`."""
    return model.transform(examples.withColumns(_feature_columns())).select(
        "listing_id",
        "exited",
        vector_to_array("probability")[1].alias("exit_probability"),
    )


def evaluate_ranking(scores: DataFrame) -> DataFrame:
    """Compute the ROC AUC, the observed exit rate and the mean predicted probability.

    The AUC comes from a score histogram, so no task has to sort the individual listings.
    """
    positives = col("exits")
    negatives = col("stays")
    histogram = scores.groupBy(
        F.round("exit_probability", _SCORE_DECIMALS).alias("score")
    ).agg(
        *named(
            exits=count_if("exited").cast("double"),
            stays=count_if(~col("exited")),
            expected=F.sum("exit_probability"),
        )
    )
    negatives_below = F.sum(negatives).over(Window.orderBy("score")) - negatives / 2
    listing_count = F.sum(positives + negatives)
    return histogram.withColumn("outscored", negatives_below).agg(
        *named(
            auc=try_divide(
                F.sum(positives * col("outscored")), F.sum(positives) * F.sum(negatives)
            ),
            exit_rate=F.sum(positives) / listing_count,
            mean_probability=F.sum("expected") / listing_count,
        )
    )
