"""Queries that build individual warehouse tables, from cleaned observations to marts."""

from pyspark.sql import DataFrame, SparkSession

from staylake.audits.raw_text import quarantine_cells
from staylake.models import census, geography, listings
from staylake.models.dimensions import (
    DIMENSIONS,
    HOST,
    NEIGHBOURHOOD,
    PROPERTY,
    Dimension,
    get_latest_state,
)
from staylake.models.fact import (
    FACT_TABLE,
    select_published_columns,
    enforce_strict_grain,
)
from staylake.models.marts import (
    HOST_AREA_MART,
    NEIGHBOURHOOD_MART,
    PROPERTY_MART,
    Mart,
)
from staylake.plans.quality import run_and_record_tests
from staylake.plans.star import Star
from staylake.plans.warehouse import AREA_DIM_TABLE, Warehouse, merge_area_history
from staylake.queries.builds import build_warehouse
from staylake.session import run_concurrently
from staylake.sources.raw import read_area_lists, read_extracts, read_raw
from staylake.sources.store import TableStore


def _publish_table(
    store: TableStore, name: str, rows: DataFrame, **parents: DataFrame
) -> DataFrame:
    """Overwrite a table, record its test results in the same commit, and return the stored table."""
    with store.transaction():
        store.replace(name, rows)
        run_and_record_tests(
            store, {name: store.read(name), **parents}, name, only=name
        )
    return store.read(name)


def _load_clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.clean_listings(read_extracts(spark, data_dir))


def listings_clean(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish typed observations, deduplicated by listing and scrape date.

    Unparseable cells are set to null and recorded in the store's cell quarantine table.
    """
    store = TableStore(spark, output)
    with store.transaction():
        observations, _ = run_concurrently(
            spark,
            lambda: _publish_table(
                store, "listings_clean", _load_clean_listings(spark, data_dir)
            ),
            lambda: quarantine_cells(store, read_extracts(spark, data_dir)),
        )
    return observations


def suburb_bridge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the bridge table that maps suburbs to area codes."""
    bridge = geography.build_suburb_bridge(*read_area_lists(spark, data_dir))
    return _publish_table(TableStore(spark, output), "suburb_bridge", bridge)


def census_population_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish census population counts and age bands per area, with warehouse column names."""
    table = census.build_population_table(read_raw(spark, data_dir, "census_people"))
    return _publish_table(TableStore(spark, output), "census_population_table", table)


def census_medians_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish census medians and averages per area, with warehouse column names."""
    table = census.build_medians_table(read_raw(spark, data_dir, "census_medians"))
    return _publish_table(TableStore(spark, output), "census_medians_table", table)


def host_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's attributes from its latest observation."""
    return get_latest_state(HOST, _load_clean_listings(spark, data_dir))


def property_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each combination of property type, room type and capacity, with its natural key."""
    return get_latest_state(PROPERTY, _load_clean_listings(spark, data_dir))


def neighbourhood_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each neighbourhood's latest spelling and case-insensitive natural key."""
    return get_latest_state(NEIGHBOURHOOD, _load_clean_listings(spark, data_dir))


def listing_month_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity, mean price and rating, estimated stays and revenue per listing-month."""
    return listings.listing_months(_load_clean_listings(spark, data_dir))


def place_lga_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each place in the listings to an area by area name, falling back to suburb name."""
    places = Star.from_raw(spark, data_dir).places()
    return places.select("place", "direct_code", "suburb_code", "lga_code")


def _update_history(
    spark: SparkSession, data_dir: str, output: str | None, dimension: Dimension
) -> DataFrame:
    """Merge unapplied monthly files into a dimension's SCD2 table and test the result."""
    warehouse = Warehouse(spark, output)
    with warehouse.store.transaction():
        warehouse.apply_files(read_extracts(spark, data_dir), [dimension])
        run_and_record_tests(
            warehouse.store,
            warehouse.tables([dimension.table]),
            dimension.table,
            only=dimension.table,
        )
    return warehouse.table(dimension.table)


def dim_host(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the SCD2 host dimension from the monthly files."""
    return _update_history(spark, data_dir, output, HOST)


def dim_property(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the SCD2 property configuration dimension from the monthly files."""
    return _update_history(spark, data_dir, output, PROPERTY)


def dim_neighbourhood(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the SCD2 neighbourhood dimension from the monthly files."""
    return _update_history(spark, data_dir, output, NEIGHBOURHOOD)


def dim_lga(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Publish one open version per area with a suburb, merging into any existing dimension."""
    store = TableStore(spark, output)
    bridge = geography.build_suburb_bridge(*read_area_lists(spark, data_dir))
    return _publish_table(
        store, AREA_DIM_TABLE, merge_area_history(store, bridge, run_time=None)
    )


def fact_listing_monthly(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish listing-month facts with their five point-in-time dimension keys."""
    star = Star.from_raw(spark, data_dir)
    fact = select_published_columns(star.fact(*DIMENSIONS))
    histories = {
        d.table: versions
        for d, versions in star.histories(*DIMENSIONS, for_facts=True).items()
    }
    return _publish_table(
        TableStore(spark, output), FACT_TABLE, fact, dim_lga=star.areas(), **histories
    )


def fact_strict_grain(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the fact table with exactly one row per listing-month, to prevent double counting."""
    fact = select_published_columns(
        enforce_strict_grain(Star.from_raw(spark, data_dir).fact(*DIMENSIONS))
    )
    return _publish_table(TableStore(spark, output), "fact_strict_grain", fact)


def _build_mart(
    spark: SparkSession, data_dir: str, output: str | None, mart: Mart, ordered: bool
) -> DataFrame:
    """Build a mart and register it as a temp view of the same name.

    With `output`, the mart is persisted in that warehouse: its view reflects later loads, and any
    session that opens the warehouse can query it. Otherwise it is computed once from the raw tables.
    """
    if output:
        return build_warehouse(spark, data_dir, output, marts=[mart]).mart(
            mart, ordered
        )
    mart_df = Star.from_raw(spark, data_dir).mart(mart, ordered)
    mart_df.createOrReplaceTempView(mart.name)
    return mart_df


def mart_listing_neighbourhood(
    spark: SparkSession, data_dir: str, output: str | None = None, ordered: bool = False
) -> DataFrame:
    """Return monthly supply, price, host, stay and revenue metrics per neighbourhood."""
    return _build_mart(spark, data_dir, output, NEIGHBOURHOOD_MART, ordered)


def mart_property_type(
    spark: SparkSession, data_dir: str, output: str | None = None, ordered: bool = False
) -> DataFrame:
    """Return the neighbourhood mart's monthly metrics per property type, room type and capacity."""
    return _build_mart(spark, data_dir, output, PROPERTY_MART, ordered)


def mart_host_lga(
    spark: SparkSession, data_dir: str, output: str | None = None, ordered: bool = False
) -> DataFrame:
    """Return monthly host counts, revenue and revenue per host by the host's area of residence."""
    return _build_mart(spark, data_dir, output, HOST_AREA_MART, ordered)
