"""Coverage gaps across listings, area list, suburb map and census that drop or duplicate rows."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from staylake.functions.columns import named
from staylake.functions.keys import normalize_area_code, place_key
from staylake.models.geography import build_suburb_bridge


def find_coverage_gaps(
    places: DataFrame,
    codes: DataFrame,
    suburbs: DataFrame,
    population: DataFrame,
    medians: DataFrame,
) -> DataFrame:
    """Return one row per coverage issue and subject. `places` is the output of `resolve_places`."""

    def tag_issue(name: str, df: DataFrame, subject_col: str) -> DataFrame:
        return df.select(*named(issue=lit(name), subject=col(subject_col)))

    def normalize_codes(df: DataFrame) -> DataFrame:
        return df.select(
            "lga_code", normalize_area_code(col("lga_code")).alias("number")
        )

    def add_join_key(df: DataFrame) -> DataFrame:
        return df.withColumn("area", place_key(col("lga_name")))

    unmatched_areas = codes.join(
        build_suburb_bridge(codes, suburbs), "lga_code", "left_anti"
    )
    gaps = [
        tag_issue("area_without_suburb", unmatched_areas, "lga_code"),
        tag_issue(
            "unknown_area_name",
            add_join_key(suburbs).join(add_join_key(codes), "area", "left_anti"),
            "lga_name",
        ),
    ]
    areas = normalize_codes(codes)
    for census in map(normalize_codes, (population, medians)):
        gaps.append(
            tag_issue(
                "area_without_census",
                areas.join(census, "number", "left_anti"),
                "lga_code",
            )
        )
        gaps.append(
            tag_issue(
                "census_without_area",
                census.join(areas, "number", "left_anti"),
                "lga_code",
            )
        )
    reference_gaps = reduce(DataFrame.unionByName, gaps).dropna().distinct()

    place_issue = when(count("lga_code") == 0, "unmapped_place").when(
        count("*") > 1, "ambiguous_place"
    )
    listing_gaps = places.groupBy(col("place").alias("subject"), "observations").agg(
        place_issue.alias("issue")
    )
    return reference_gaps.unionByName(listing_gaps.dropna(), allowMissingColumns=True)
