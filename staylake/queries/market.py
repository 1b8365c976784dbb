"""Area, host and supply analytics queries. The default window is the last twelve months."""

from pyspark.sql import DataFrame, SparkSession

from staylake.analytics import areas, hosts, networks, supply
from staylake.models import census, listings
from staylake.models.dimensions import HOST, NEIGHBOURHOOD, PROPERTY
from staylake.models.fact import enforce_strict_grain
from staylake.plans.star import Star
from staylake.sources.raw import read_extracts, read_raw

MONTHS_PER_YEAR = 12


def _load_population(spark: SparkSession, data_dir: str) -> DataFrame:
    return census.build_population_table(read_raw(spark, data_dir, "census_people"))


def _load_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return census.build_medians_table(read_raw(spark, data_dir, "census_medians"))


def census_age_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each area's population in four age groups."""
    return census.compute_age_shares(_load_population(spark, data_dir))


def lga_revenue_ranking(
    spark: SparkSession, data_dir: str, months: int = MONTHS_PER_YEAR
) -> DataFrame:
    """Rank areas by revenue per active listing, in both descending and ascending order."""
    return areas.rank_areas(Star.from_raw(spark, data_dir).fact(months=months))


def top_bottom_lga_demographics(
    spark: SparkSession, data_dir: str, months: int = MONTHS_PER_YEAR
) -> DataFrame:
    """Compare age distribution and household size for the top three and bottom three areas."""
    ranking_df = lga_revenue_ranking(spark, data_dir, months)
    return areas.compare_top_and_bottom_areas(
        ranking_df, _load_population(spark, data_dir), _load_medians(spark, data_dir)
    )


def age_revenue_correlation(
    spark: SparkSession, data_dir: str, months: int = MONTHS_PER_YEAR
) -> DataFrame:
    """Correlate area median age with neighbourhood revenue per active listing."""
    fact_df = Star.from_raw(spark, data_dir).fact(NEIGHBOURHOOD, months=months)
    return areas.correlate_age_with_revenue(fact_df, _load_medians(spark, data_dir))


def best_config_top_neighbourhoods(
    spark: SparkSession, data_dir: str, months: int = MONTHS_PER_YEAR
) -> DataFrame:
    """Return the property configuration with the most stays in each top-five neighbourhood."""
    fact_df = Star.from_raw(spark, data_dir).fact(
        NEIGHBOURHOOD, PROPERTY, months=months
    )
    return areas.get_top_configurations(fact_df)


def supply_versus_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each area's latest-month active listings with its population, income and rent."""
    star = Star.from_raw(spark, data_dir)
    return areas.supply_per_resident(
        star.fact(months=1),
        star.areas(),
        _load_population(spark, data_dir),
        _load_medians(spark, data_dir),
    )


def host_to_listing_lga_flows(
    spark: SparkSession, data_dir: str, months: int = MONTHS_PER_YEAR
) -> DataFrame:
    """Break down each area's revenue by the host's area of residence."""
    return areas.revenue_flows(
        enforce_strict_grain(Star.from_raw(spark, data_dir).fact(months=months))
    )


def _build_fact_with_hosts(
    spark: SparkSession, data_dir: str, months: int
) -> DataFrame:
    return Star.from_raw(spark, data_dir).fact(HOST, months=months)


def host_concentration(
    spark: SparkSession, data_dir: str, months: int = MONTHS_PER_YEAR
) -> DataFrame:
    """Report whether multi-listing host versions operate in one area or several."""
    return hosts.compute_host_concentration(
        _build_fact_with_hosts(spark, data_dir, months), per_version=True
    )


def host_concentration_by_host(
    spark: SparkSession, data_dir: str, months: int = MONTHS_PER_YEAR
) -> DataFrame:
    """Report whether multi-listing hosts operate in one area, combining each host's versions."""
    return hosts.compute_host_concentration(
        _build_fact_with_hosts(spark, data_dir, months), per_version=False
    )


def mortgage_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per area, single-listing host versions that cover the annual median mortgage."""
    fact_df = _build_fact_with_hosts(spark, data_dir, MONTHS_PER_YEAR)
    return hosts.compute_mortgage_coverage(
        fact_df, _load_medians(spark, data_dir), per_version=True
    )


def mortgage_cover_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mortgage coverage per host, not version, so revenue and payments both span a year."""
    fact_df = _build_fact_with_hosts(spark, data_dir, MONTHS_PER_YEAR)
    return hosts.compute_mortgage_coverage(
        fact_df, _load_medians(spark, data_dir), per_version=False
    )


def host_market_share(
    spark: SparkSession, data_dir: str, months: int = MONTHS_PER_YEAR
) -> DataFrame:
    """Return each area's top five hosts by revenue, with their market share."""
    return hosts.get_top_hosts_by_revenue(
        enforce_strict_grain(_build_fact_with_hosts(spark, data_dir, months))
    )


def host_transfer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of host accounts connected by listing transfers, over the full history."""
    return networks.find_host_components(
        listings.clean_listings(read_extracts(spark, data_dir))
    )


def listing_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize new, retained, returning and churned listings by month."""
    return supply.summarize_listing_lifecycle(
        listings.parse_raw_rows(read_extracts(spark, data_dir))
    )


def listing_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all month-over-month listing price changes."""
    cleaned_df = listings.clean_listings(read_extracts(spark, data_dir))
    return supply.find_price_changes(listings.listing_months(cleaned_df))
