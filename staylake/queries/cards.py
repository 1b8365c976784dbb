"""Dashboard card queries, run individually or together against a single warehouse snapshot."""

from pyspark.sql import DataFrame, SparkSession

from staylake.analytics import dashboard
from staylake.analytics.dashboard import NO_FILTERS, Card, Filters
from staylake.models.dimensions import DIMENSIONS, NEIGHBOURHOOD, PROPERTY
from staylake.models.fact import FACT_TABLE
from staylake.models.marts import MARTS
from staylake.plans.star import Star
from staylake.queries.builds import build_warehouse
from staylake.sources.scratch import materialize


def _show_card(
    spark: SparkSession, data_dir: str, card: Card, filters: Filters
) -> DataFrame:
    star = Star.from_raw(spark, data_dir)
    if card.source == FACT_TABLE:
        filter_dimensions = [
            d for d in DIMENSIONS if filters.chosen().keys() & d.attributes
        ]
        return card.show(star.fact(*filter_dimensions), filters)
    mart = next(mart for mart in MARTS if mart.name == card.source)
    if card.monthly and filters.month is None:
        # The mart shares the fact table's latest month, unless no row that month maps to a segment.
        latest_month_df = materialize(
            mart.of(star.fact(*mart.dimensions, months=1)), "latest-month"
        )
        if not latest_month_df.isEmpty():
            return card.show(latest_month_df, filters)
    return card.show(star.mart(mart), filters)


def card_active_listings(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Count the listings that have been active."""
    return _show_card(spark, data_dir, dashboard.ACTIVE_LISTINGS, filters)


def card_estimated_revenue(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return total estimated revenue."""
    return _show_card(spark, data_dir, dashboard.ESTIMATED_REVENUE, filters)


def card_active_trend(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Count active listings per month."""
    return _show_card(spark, data_dir, dashboard.ACTIVE_TREND, filters)


def card_neighbourhood_revenue(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return revenue per active listing by neighbourhood for the latest or selected month."""
    return _show_card(spark, data_dir, dashboard.NEIGHBOURHOOD_REVENUE, filters)


def card_neighbourhood_median_price(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return the median price by neighbourhood for the latest or selected month."""
    return _show_card(spark, data_dir, dashboard.NEIGHBOURHOOD_MEDIAN_PRICE, filters)


def card_superhost_rate(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return the superhost rate by neighbourhood for the latest or selected month."""
    return _show_card(spark, data_dir, dashboard.SUPERHOST_RATE, filters)


def card_host_lga_revenue(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return mean monthly revenue per host by host area."""
    return _show_card(spark, data_dir, dashboard.HOST_AREA_REVENUE, filters)


def card_property_performance(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return mean revenue per active listing by property type and room type."""
    return _show_card(spark, data_dir, dashboard.PROPERTY_PERFORMANCE, filters)


def card_property_occupancy(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return estimated stays by property type, room type and capacity."""
    return _show_card(spark, data_dir, dashboard.PROPERTY_OCCUPANCY, filters)


def card_fact_rows(
    spark: SparkSession,
    data_dir: str,
    filters: Filters = NO_FILTERS,
    active: bool | None = True,
) -> DataFrame:
    """Return active, inactive or all fact rows for the latest or selected month."""
    fact = Star.from_raw(spark, data_dir).fact(
        *DIMENSIONS, months=None if filters.month else 1
    )
    return dashboard.fact_rows(fact, filters, active)


def dashboard_filter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active listings and revenue for every value of each of the six filters."""
    return dashboard.compute_totals_by_filter(
        Star.from_raw(spark, data_dir).fact(NEIGHBOURHOOD, PROPERTY)
    )


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    filters: Filters = NO_FILTERS,
) -> DataFrame:
    """Register all ten cards from one build as temp views and union the nine summary cards."""
    warehouse = build_warehouse(spark, data_dir, output)
    cards = dashboard.refresh(warehouse, filters)
    for name, card in cards.items():
        card.createOrReplaceTempView(name)
    return dashboard.union_cards(cards)
