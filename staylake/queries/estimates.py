"""Approximate aggregates, ML models and forecasts. Models are saved with an evaluation report."""

import logging
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from staylake.analytics import sketches
from staylake.learning import exits, forecasts, prices, segments
from staylake.models import listings
from staylake.models.marts import NEIGHBOURHOOD_MART
from staylake.plans.star import Star
from staylake.queries.layers import listing_month_measures
from staylake.session import run_concurrently
from staylake.sources.raw import read_extracts
from staylake.sources.scratch import materialize
from staylake.sources.store import TableStore

log = logging.getLogger(__name__)

SUPPLY_SUMMARIES = "supply_summaries"


def approx_distinct_supply(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct active listings and hosts per neighbourhood and month, with all rollups.

    Monthly sketches are persisted so that `estimate_supply` can query any range of months.
    """
    store = TableStore(spark, output)
    summaries = sketches.supply_summaries(listing_month_measures(spark, data_dir))
    store.replace(SUPPLY_SUMMARIES, summaries)
    return sketches.estimate_supply(store.read(SUPPLY_SUMMARIES))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles for active listings per room type and month."""
    return sketches.price_quantiles(listing_month_measures(spark, data_dir))


def approx_heavy_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter hosts that each account for at least 0.5% of all raw rows."""
    return sketches.find_heavy_hitter_hosts(read_extracts(spark, data_dir))


def load_model(store: TableStore, name: str) -> PipelineModel:
    """Load the latest model saved by the named query."""
    return PipelineModel.load(f"{store.root}/{store.notes[name]}")


def _report(store: TableStore, name: str, report: DataFrame) -> None:
    store.replace(f"{name}_report", report)
    for row in store.read(f"{name}_report").collect():
        log.info("%s: %s", name, row.asDict())


def _store_model(
    store: TableStore, name: str, model: PipelineModel, report: DataFrame
) -> None:
    with store.transaction():
        store.notes[name] = f"models/{name}/{uuid.uuid4().hex}"
        run_concurrently(
            store.spark,
            lambda: model.write()
            .session(store.spark)
            .save(f"{store.root}/{store.notes[name]}"),
            lambda: _report(store, name, report),
        )


def price_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a nightly price model on 80% of listings and score the holdout for the latest month."""
    listing_months = materialize(
        listing_month_measures(spark, data_dir), "listing-months"
    )
    is_latest_month = (
        col("fact_month")
        == listing_months.agg(F.max("fact_month").cast("string")).first()[0]
    )
    train_df = prices.priced(listing_months).filter(~prices.is_held_out())
    test_df = prices.priced(listing_months).filter(prices.is_held_out())
    model = prices.fit_price_model(train_df)
    predictions = prices.predict_prices(model, test_df.filter(is_latest_month))
    report = prices.evaluate_price_predictions(
        predictions, train_df.filter(is_latest_month)
    )
    _store_model(TableStore(spark, output), "price_model", model, report)
    return predictions


def listing_exit_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the latest month with known exit labels using a model trained on earlier months."""
    observations = listings.clean_listings(read_extracts(spark, data_dir))
    examples = materialize(exits.exit_examples(observations), "exit-examples")
    train_df, test_df = exits.split_train_test_by_time(examples)
    model = exits.fit_exit_model(train_df)
    predictions = exits.score_exits(model, test_df)
    report = exits.evaluate_ranking(predictions)
    _store_model(TableStore(spark, output), "listing_exit_model", model, report)
    return predictions


def listing_market_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster the latest month's active listings into eight segments by price, capacity and stays."""
    extracts = read_extracts(spark, data_dir)
    start_date = listings.get_lookback_start(listings.parse_raw_rows(extracts), 1)
    is_latest_month = col("scraped_date") >= start_date
    listing_months = listings.listing_months(
        listings.clean_listings(extracts).filter(is_latest_month)
    )
    segmented = segments.assign_segments(segments.standardise(listing_months))
    _report(
        TableStore(spark, output),
        "market_segments",
        segments.describe_segments(segmented),
    )
    return segmented.select("listing_id", *segments.Z_SCORE_COLUMNS, "segment")


def neighbourhood_revenue_forecast(
    spark: SparkSession, data_dir: str, horizon: int = 3
) -> DataFrame:
    """Forecast monthly active listings and revenue per neighbourhood, with error estimates."""
    mart = NEIGHBOURHOOD_MART
    star = Star.from_raw(spark, data_dir)
    measures = ["active_listings", "revenue"]
    metrics = mart.monthly_figures(star.fact(*mart.dimensions))
    metrics = materialize(
        metrics.select(*mart.segment, "month_year", *measures), "figures"
    )
    files = listings.list_monthly_files(star.extracts)
    series = materialize(
        forecasts.build_neighbourhood_series(metrics, measures, files), "series"
    )
    return forecasts.forecast_with_market(
        series, mart.segment, "month_year", measures, horizon
    )
