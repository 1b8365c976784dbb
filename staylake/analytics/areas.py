"""Area and neighbourhood performance metrics and their relationship to census demographics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    explode,
    row_number,
    try_divide,
    when,
)

from staylake.functions.arithmetic import (
    correlation,
    sum_money,
    sum_money_or_zero,
    percentage,
    quotient,
    ratio,
)
from staylake.functions.columns import named
from staylake.functions.keys import normalize_area_code, coalesce_unknown_key
from staylake.models.census import compute_age_shares, cast_numeric_columns, join_census
from staylake.models.dimensions import PROPERTY
from staylake.operators.ranking import first_per_key
from staylake.sources.scratch import materialize


def active_listings() -> Column:
    """Return an aggregate expression that counts distinct active listings."""
    return count_distinct(when(col("active_flag"), col("listing_id")))


def _listing_area_columns() -> list[Column]:
    return named(lga_code=col("listing_lga_code"), lga_name=col("listing_lga_name"))


def _revenue_per_active_listing() -> Column:
    return quotient(F.sum("revenue_active"), active_listings())


def rank_areas(fact: DataFrame, more_than: int = 50) -> DataFrame:
    """Rank areas by revenue per active listing, if their active listing count exceeds `more_than`.

    Other areas get null ranks. The ranking windows process only one row per area.
    """
    areas = (
        fact.filter(col("listing_lga_code").isNotNull())
        .groupBy(*_listing_area_columns())
        .agg(
            *named(
                revenue=sum_money("revenue_active"), active_listings=active_listings()
            )
        )
    )
    revenue = col("revenue")
    active_count = col("active_listings")
    is_eligible = active_count > more_than
    exact_ratio = quotient(revenue, active_count)

    def rank_by(order: Column) -> Column:
        window = Window.partitionBy(is_eligible).orderBy(order, "lga_code")
        return when(is_eligible, row_number().over(window))

    return areas.withColumns(
        {
            "rev_per_active_listing": ratio(revenue, active_count),
            "rank_from_top": rank_by(exact_ratio.desc_nulls_last()),
            "rank_from_bottom": rank_by(exact_ratio.asc_nulls_last()),
        }
    )


def compare_top_and_bottom_areas(
    ranking: DataFrame, population: DataFrame, medians: DataFrame, n: int = 3
) -> DataFrame:
    """Return age shares and household size for the top and bottom `n` areas from `rank_areas`.

    With few ranked areas, an area can be in both groups; it then appears twice with the top label.
    """
    is_top = col("rank_from_top") <= n
    is_bottom = col("rank_from_bottom") <= n
    selected_areas = (
        ranking.withColumn("listed", explode(array(is_top, is_bottom)))
        .filter("listed")
        .select(
            when(is_top, f"Top {n}").otherwise(f"Bottom {n}").alias("category"),
            "lga_name",
            "lga_code",
            "rev_per_active_listing",
        )
    )
    with_ages = join_census(
        selected_areas, compute_age_shares(population).drop("lga_number")
    )
    return join_census(
        with_ages, cast_numeric_columns(medians, "median_age", "avg_household_size")
    )


def correlate_age_with_revenue(fact: DataFrame, medians: DataFrame) -> DataFrame:
    """Compute Pearson's r between area median age and neighbourhood revenue per active listing."""
    revenue_per_listing = (
        fact.dropna(subset=["listing_neighbourhood", "listing_lga_code"])
        .groupBy("listing_neighbourhood", col("listing_lga_code").alias("lga_code"))
        .agg(_revenue_per_active_listing().cast("double").alias("yield"))
    )
    return join_census(
        revenue_per_listing,
        cast_numeric_columns(medians, "median_age"),
        keep_unmatched=False,
    ).agg(
        correlation(col("median_age"), col("yield")).alias("correlation_coefficient"),
        count("*").alias("data_points"),
    )


def get_top_configurations(fact: DataFrame, n: int = 5) -> DataFrame:
    """Return the configuration with the most stays in each of the `n` top-yield neighbourhoods."""
    place_col = "listing_neighbourhood"
    config_cols = PROPERTY.attributes
    listing_totals = materialize(
        fact.filter(col(place_col).isNotNull())
        .groupBy(place_col, "listing_id", *config_cols)
        .agg(
            bool_or("active_flag").alias("active_flag"),
            F.sum("revenue_active").alias("revenue_active"),
            F.sum("total_stays_active").alias("stays"),
        ),
        "listing-totals",
    )
    revenue_per_listing = listing_totals.groupBy(place_col).agg(
        _revenue_per_active_listing().alias("yield")
    )
    top_neighbourhoods = revenue_per_listing.orderBy(
        desc_nulls_last("yield"), place_col
    ).limit(n)
    stays = (
        listing_totals.join(broadcast(top_neighbourhoods), place_col, "left_semi")
        .dropna(subset=config_cols)
        .groupBy(place_col, *config_cols)
        .agg(F.sum("stays").alias("predicted_highest_stays"))
    )
    return first_per_key(
        stays, [place_col], [desc("predicted_highest_stays"), *config_cols]
    )


def supply_per_resident(
    fact: DataFrame, areas: DataFrame, population: DataFrame, medians: DataFrame
) -> DataFrame:
    """Return active listings per area with population and median age, household income and rent."""

    def deduplicate_by_area(census: DataFrame) -> DataFrame:
        normalized = census.withColumn("number", normalize_area_code(col("lga_code")))
        return first_per_key(normalized, ["number"], [col("lga_code")]).drop("number")

    supply = fact.groupBy(col("listing_lga_code").alias("lga_code")).agg(
        active_listings().alias("active_listings")
    )
    median_cols = ["median_age", "median_weekly_household_income", "median_weekly_rent"]
    joined = (
        areas.select("lga_code", "lga_name").join(supply, "lga_code", "left").fillna(0)
    )
    joined = join_census(
        joined,
        deduplicate_by_area(
            cast_numeric_columns(population, "total_population_person")
        ),
    )
    joined = join_census(
        joined, deduplicate_by_area(cast_numeric_columns(medians, *median_cols))
    )
    residents = col("total_population_person")
    return joined.select(
        "lga_code",
        "lga_name",
        "active_listings",
        *named(
            population=residents,
            listings_per_1000_residents=try_divide(
                col("active_listings") * 1000, residents
            ),
        ),
        *median_cols,
    )


def revenue_flows(strict_fact: DataFrame) -> DataFrame:
    """Break down each listing area's revenue by host area."""
    flows = (
        strict_fact.filter(col("active_flag") & col("listing_lga_code").isNotNull())
        .groupBy(
            "listing_lga_code",
            coalesce_unknown_key("host_lga_code").alias("host_lga_code"),
        )
        .agg(
            active_listings().alias("active_listings"),
            sum_money_or_zero("revenue_active").alias("revenue"),
        )
    )
    # After aggregation, each window partition has only one row per host area.
    area_total = F.sum("revenue").over(Window.partitionBy("listing_lga_code"))
    share = percentage(col("revenue"), area_total, "decimal(18,2)")
    return flows.withColumn("revenue_share", share)
