"""Shared regression helpers: feature hashing and aggregation of training data into weighted rows."""

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, lit

from staylake.functions.columns import named
from staylake.sources.scratch import materialize

# Training should stop on tolerance. Spark also requires an iteration limit; reaching it is an error.
MAX_ITERATIONS = 5000


def aggregate_training_rows(
    df: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    prior_labels: Sequence[float],
) -> DataFrame:
    """Materialize one row per combination of `features`, with a `weight` and an aggregated `label`.

    Fitting on the result is equivalent to fitting on `df`, but each pass scans only the distinct
    combinations. Each of `prior_labels` adds a row with no features, so a fit is always possible.
    """
    weighted_df = df.groupBy(*named(**features)).agg(
        *named(label=label, weight=count("*"))
    )
    labels_df = df.sparkSession.tvf.explode(lit(list(prior_labels)))
    prior_df = labels_df.selectExpr("col AS label", "1L AS weight")
    return materialize(
        weighted_df.unionByName(prior_df, allowMissingColumns=True).fillna(0), "cells"
    )


def fit_hashed_regression(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    num_features: int,
    regression: Estimator,
) -> PipelineModel:
    """Fit `regression` on `feature_cols`, hashed into a vector of size `num_features`.

    Hashing keeps the model size fixed at any cardinality and handles unseen and missing values.
    """
    hasher = FeatureHasher(
        inputCols=list(feature_cols), outputCol="features", numFeatures=num_features
    )
    model = Pipeline(stages=[hasher, regression]).fit(train_df)
    if model.stages[-1].summary.totalIterations >= MAX_ITERATIONS:
        raise ArithmeticError(
            f"the fit did not converge in {MAX_ITERATIONS} iterations"
        )
    return model
