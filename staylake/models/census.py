"""Census statistics per area. Published columns remain strings; consumers cast them as needed."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, try_divide

from staylake.functions.keys import normalize_area_code
from staylake.functions.parsing import parse_number
from staylake.operators.joins import lookup_join

# Maps each reported age group to its census age band columns (person counts).
AGE_GROUPS = {
    "pct_age_0_19": ("age_0_4_yr_p", "age_5_14_yr_p", "age_15_19_yr_p"),
    "pct_age_20_44": ("age_20_24_yr_p", "age_25_34_yr_p", "age_35_44_yr_p"),
    "pct_age_45_64": ("age_45_54_yr_p", "age_55_64_yr_p"),
    "pct_age_65_plus": ("age_65_74_yr_p", "age_75_84_yr_p", "age_85ov_p"),
}

# Mappings from census source column names to warehouse column names.
POPULATION_COLUMN_MAP = {
    "lga_code_2016": "lga_code",
    "tot_p_m": "total_population_male",
    "tot_p_f": "total_population_female",
    "tot_p_p": "total_population_person",
}
MEDIAN_COLUMN_MAP = {
    "lga_code_2016": "lga_code",
    "median_age_persons": "median_age",
    "median_mortgage_repay_monthly": "median_mortgage_repay_monthly",
    "median_tot_prsnl_inc_weekly": "median_weekly_personal_income",
    "median_rent_weekly": "median_weekly_rent",
    "median_tot_fam_inc_weekly": "median_weekly_family_income",
    "average_num_psns_per_bedroom": "avg_persons_per_bedroom",
    "median_tot_hhd_inc_weekly": "median_weekly_household_income",
    "average_household_size": "avg_household_size",
}


def build_population_table(raw_population: DataFrame) -> DataFrame:
    """Select the population totals and age bands, using the warehouse column names."""
    bands = [band for group in AGE_GROUPS.values() for band in group]
    return raw_population.select(*POPULATION_COLUMN_MAP, *bands).withColumnsRenamed(
        POPULATION_COLUMN_MAP
    )


def build_medians_table(raw_medians: DataFrame) -> DataFrame:
    """Select the medians and averages, using the warehouse column names."""
    return raw_medians.select(*MEDIAN_COLUMN_MAP).withColumnsRenamed(MEDIAN_COLUMN_MAP)


def compute_age_shares(population: DataFrame) -> DataFrame:
    """Compute each age group's percentage of the area population; null if a value fails to parse."""

    def parse_count(column: str) -> Column:
        return parse_number(col(column), "decimal(22,6)")

    def compute_share(bands: tuple[str, ...]) -> Column:
        group_total = reduce(add, map(parse_count, bands))
        return try_divide(group_total * 100, parse_count("total_population_person"))

    return population.select(
        "lga_code",
        normalize_area_code(col("lga_code")).try_cast("int").alias("lga_number"),
        *(
            compute_share(bands).try_cast("decimal(18,1)").alias(name)
            for name, bands in AGE_GROUPS.items()
        ),
    )


def cast_numeric_columns(
    df: DataFrame, *columns: str, data_type: str = "double"
) -> DataFrame:
    """Select `lga_code` and `columns` from a census table, parsing `columns` as `data_type`."""
    return df.select(
        "lga_code", *(parse_number(col(c), data_type).alias(c) for c in columns)
    )


def join_census(
    df: DataFrame, census: DataFrame, keep_unmatched: bool = True
) -> DataFrame:
    """Join a stored `census` table to `df` on the normalized `lga_code`."""
    join_key = normalize_area_code(col("lga_code"))
    lookup = census.withColumn("number", join_key).withColumnRenamed(
        "lga_code", "_census_code"
    )
    joined = lookup_join(df, lookup, {"number": join_key}, df.columns)
    return (joined if keep_unmatched else joined.dropna(subset="_census_code")).drop(
        "_census_code"
    )
