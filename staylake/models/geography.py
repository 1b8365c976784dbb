"""Local government areas (LGAs), their suburbs, and the mapping from place names to areas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    lit,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from staylake.functions.columns import named
from staylake.functions.keys import place_key, surrogate_key
from staylake.operators.joins import lookup_join

# The source area lists have no timestamps, so every area is treated as valid from this default.
AREAS_VALID_FROM = "1900-01-01 00:00:00"


def areas_valid_from() -> Column:
    """Return `AREAS_VALID_FROM` as a timestamp literal."""
    return lit(AREAS_VALID_FROM).cast("timestamp_ntz")


def build_suburb_bridge(codes: DataFrame, suburbs: DataFrame) -> DataFrame:
    """Join area codes to the suburb list on area name, ignoring case and spacing."""
    areas = codes.withColumn("area", place_key(col("lga_name")))
    keyed_suburbs = suburbs.select(
        place_key(col("lga_name")).alias("area"), "suburb_name"
    )
    return keyed_suburbs.join(areas, "area").select(
        "lga_code", "lga_name", "suburb_name"
    )


def build_area_dimension(bridge: DataFrame) -> DataFrame:
    """Build the area dimension, with one open version for each area that has a suburb."""
    return (
        bridge.select("lga_code", "lga_name")
        .distinct()
        .select(
            surrogate_key(col("lga_code"), areas_valid_from()).alias("lga_dim_id"),
            "*",
            *named(
                valid_from=areas_valid_from(), valid_to=lit(None).cast("timestamp_ntz")
            ),
        )
    )


def merge_area_versions(
    stored: DataFrame, snapshot: DataFrame, run_time: str
) -> DataFrame:
    """Merge a `snapshot` from `build_area_dimension` into the `stored` versions.

    Open versions missing from the snapshot are closed at `run_time`, and a version is inserted for
    each area without an open one. The source lists have no update timestamp, so a version keeps its
    original name, and an area that reappears reuses its id.
    """
    is_open = col("valid_to").isNull()
    joined_df = stored.join(
        snapshot.selectExpr("lga_code", "true AS listed"), "lga_code", "left"
    )
    end_ts = when(col("listed").isNull(), lit(run_time).cast("timestamp_ntz"))
    updated_df = joined_df.withColumn("valid_to", coalesce("valid_to", end_ts)).select(
        stored.columns
    )
    return updated_df.unionByName(
        snapshot.join(stored.filter(is_open), "lga_code", "anti")
    )


def gazetteer(bridge: DataFrame) -> DataFrame:
    """Build a lookup table of the candidate areas for each known place name, keyed by `place_key`.

    A name can match an area (`direct_code`), a suburb (`suburb_code`), or several of each. There is
    one row per combination, and a direct match takes precedence as its area. `is_primary` flags the
    one row per name to use to avoid double counting. The arrays collected per name are bounded by
    the size of the official area list.
    """
    area = struct("lga_code", "lga_name")
    names = bridge.select(
        area.alias("area"), posexplode(array("lga_name", "suburb_name"))
    )

    def collect_areas(position: int) -> Column:
        return sort_array(collect_set(when(col("pos") == position, col("area"))))

    candidates = (
        names.filter(col("col").isNotNull())
        .groupBy(place_key(col("col")).alias("place_key"))
        .agg(*named(as_area=collect_areas(0), as_suburb=collect_areas(1)))
        .select("*", posexplode_outer("as_area").alias("direct_no", "direct"))
        .select("*", posexplode_outer("as_suburb").alias("suburb_no", "suburb"))
    )
    resolved_area = coalesce("direct", "suburb")
    return candidates.select(
        "place_key",
        *named(
            direct_code=col("direct.lga_code"),
            suburb_code=col("suburb.lga_code"),
            lga_code=resolved_area["lga_code"],
            lga_name=resolved_area["lga_name"],
            lga_dim_id=surrogate_key(resolved_area["lga_code"], areas_valid_from()),
            is_primary=greatest("direct_no", "suburb_no") == 0,
            closed_at=lit(None).cast("timestamp_ntz"),
        ),
    )


def build_versioned_gazetteer(bridge: DataFrame, versions: DataFrame) -> DataFrame:
    """Build the `gazetteer` with one row per candidate area version, valid until `closed_at`."""
    candidates = gazetteer(bridge)
    area_versions = versions.selectExpr("lga_code", "lga_name", "valid_to AS closed_at")
    return (
        candidates.drop("lga_name", "closed_at")
        .join(area_versions, "lga_code")
        .withColumn("is_primary", expr("is_primary AND closed_at IS NULL"))
        .select(candidates.columns)
    )


def resolve_places(clean_df: DataFrame, stored_gazetteer: DataFrame) -> DataFrame:
    """Join each observed place name, in its original spelling, to its candidate areas.

    An unmatched place gets one row with null area columns. `observations` counts the rows that
    reference the place.
    """
    place_names = array_distinct(array("listing_neighbourhood", "host_neighbourhood"))
    place_counts = (
        clean_df.select(explode(place_names).alias("place"))
        .dropna()
        .groupBy("place")
        .agg(count("*").alias("observations"))
    )
    return lookup_join(
        place_counts,
        stored_gazetteer,
        {"place_key": place_key(col("place"))},
        ["place"],
    )
