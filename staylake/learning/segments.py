"""Market segmentation of active listings: k-means on price, capacity and stays."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    ln,
    stddev_pop,
    struct,
    when,
)

from staylake.functions.columns import named
from staylake.session import run_concurrently
from staylake.sources.scratch import materialize

Z_SCORE_COLUMNS = ("z_price", "z_accommodates", "z_stays")


def standardise(listing_months: DataFrame) -> DataFrame:
    """Filter to active listing-months with a price and capacity, and add the `Z_SCORE_COLUMNS`."""
    valid_df = listing_months.filter(
        "active_flag AND avg_price > 0 AND accommodates IS NOT NULL"
    )
    columns = ["listing_id", "avg_price", "accommodates", "total_stays_active"]
    market_df = materialize(valid_df.select(*columns), "market")
    features = {
        "z_price": ln("avg_price"),
        "z_accommodates": col("accommodates"),
        "z_stays": col("total_stays_active"),
    }

    def compute_mean_stddev(value: Column) -> Column:
        return struct(avg(value), when(F.min(value) < F.max(value), stddev_pop(value)))

    stats = market_df.agg(*map(compute_mean_stddev, features.values())).first()
    return market_df.withColumns(
        {
            name: (value - mean) / stddev if stddev else lit(0.0)
            for (name, value), (mean, stddev) in zip(features.items(), stats)
        }
    )


def assign_segments(
    scaled_df: DataFrame, num_segments: int = 8, num_runs: int = 3
) -> DataFrame:
    """Add a zero-based `segment` to each row, fitting rows with equal features as one weighted point.

    A poor initialization can waste clusters on a few outliers, so k-means runs `num_runs` times
    and the model with the lowest training cost is used.
    """
    features = array_to_vector(array(*Z_SCORE_COLUMNS))
    points = materialize(scaled_df.groupBy(*Z_SCORE_COLUMNS).count(), "points")
    if points.count() < 2:
        return scaled_df.withColumn("segment", lit(0))

    def fit_kmeans(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_segments, seed=seed, weightCol="count", maxIter=50, tol=0.02
        )
        return kmeans.setPredictionCol("segment").fit(
            points.withColumn("features", features)
        )

    models = run_concurrently(
        points.sparkSession, *(partial(fit_kmeans, seed) for seed in range(num_runs))
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled_df.withColumn("features", features)).drop(
        "features"
    )


def describe_segments(segmented_df: DataFrame) -> DataFrame:
    """Return each segment's size and its mean price, capacity and stays."""
    return segmented_df.groupBy("segment").agg(
        *named(
            listings=count("*"),
            mean_price=avg("avg_price").cast("double"),
            mean_accommodates=avg("accommodates"),
            mean_stays=avg("total_stays_active"),
        )
    )
