"""Monthly fact table: one record per listing-month, joined to its point-in-time dimension versions.

The fact is built and stored denormalized. Besides the keys and measures exposed by
`select_published_columns`, each row holds the dimension attributes that reports group by (null
where the key is unknown). This is safe because a version's attributes are immutable, and it saves
every report a join against the full fact.

A place that maps to several areas fans out its listing-months, including their measures. Exactly
one of those rows has `is_primary` set.

A version starts only after all earlier observations of its key, so it cannot change the assignment
of a listing-month that was matched on observed values. However, property type, room type and
capacity are independent monthly maximums, which can form a combination that none of the month's
rows had. Such fact rows store that combination in `mixed_property`.
"""

from collections.abc import Mapping
from dataclasses import replace
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, coalesce, col, expr, struct, when

from staylake.functions.columns import named
from staylake.functions.keys import coalesce_unknown_key, place_key, surrogate_key
from staylake.models.dimensions import DIMENSIONS, HOST, PROPERTY, Dimension
from staylake.models.geography import areas_valid_from
from staylake.models.listings import (
    MEASURES,
    anchor_time,
    filter_dated_rows,
    fact_month,
    listing_months,
    listing_month_aggregates,
)
from staylake.operators.joins import (
    as_of_join,
    fits_broadcast,
    is_valid_at,
    lookup_join,
    salted_join,
)
from staylake.operators.partitioning import compact_repartition
from staylake.sources.scratch import materialize

FACT_TABLE = "fact_listing_monthly"
GRAIN = ("listing_id", "fact_month")
FACT_KEYS = (
    "neighbourhood_dim_id",
    "property_dim_id",
    "host_dim_id",
    "listing_lga_dim_id",
    "host_lga_dim_id",
)

# Identifies a host version just like `host_dim_id`, but is cheaper to group by.
HOST_VERSION_KEY = ("host_id", "host_valid_from")

_AREA_ROLES = ("listing", "host")
_AREA_COLUMNS = ("lga_dim_id", "lga_code", "lga_name")

# Column groups where a few thousand distinct combinations cover nearly all observations.
_LOW_CARDINALITY_GROUPS = (
    ("listing_neighbourhood",),
    ("host_neighbourhood",),
    PROPERTY.matched_on,
    ("has_availability", "availability_30", "review_scores_rating"),
)


def wide_fact(
    clean_df: DataFrame,
    gazetteer: DataFrame,
    histories: Mapping[Dimension, DataFrame],
    since: str | None = None,
) -> DataFrame:
    """Build the wide fact from cleaned observations, a stored gazetteer and stored histories.

    Versions never overlap, so omitting a dimension from `histories` only omits its columns.
    If `since` (the first day of a month) is set, earlier observations and versions are not read.
    """
    if since:
        clean_df = clean_df.filter(col("scraped_date") >= since)
        histories = {
            d: filter_unexpired_versions(versions, since)
            for d, versions in histories.items()
        }
    dimensions = tuple(dimension for dimension in DIMENSIONS if dimension in histories)
    if HOST in dimensions:
        fact_df = _aggregate_with_host_versions(clean_df, histories[HOST])
    else:
        fact_df = listing_months(clean_df, _property_if_mixed())
    for dimension in (dimension for dimension in dimensions if dimension is not HOST):
        columns = [*dimension.matched_on, "valid_from", "valid_to", dimension.surrogate]
        versions = histories[dimension].selectExpr(*columns)
        fact_df = as_of_join(
            fact_df, versions, dimension.matched_on, "anchor_ts", GRAIN, clean_df
        )
        fact_df = fact_df.drop("valid_from", "valid_to")
    for role in _AREA_ROLES:
        fact_df = _join_areas(fact_df, gazetteer, role, clean_df)
    return fact_df.select(
        *GRAIN, *MEASURES, *_resolved_columns(dimensions), "mixed_property"
    )


def prune_to_fact_attributes(dimension: Dimension) -> Dimension:
    """Return the dimension with only the attributes that the wide fact reads from its versions."""
    return (
        replace(HOST, attributes=("host_is_superhost",))
        if dimension is HOST
        else dimension
    )


def _aggregate_with_host_versions(clean_df: DataFrame, history: DataFrame) -> DataFrame:
    """Aggregate observations to listing-months and join their host versions.

    If the versions are too large to broadcast, the aggregation and join share one shuffle by host.
    """
    versions = history.select(
        HOST.key, "valid_from", "valid_to", *prune_to_fact_attributes(HOST).attributes
    )
    assigned_df = None if fits_broadcast(versions) else _assign_monthly_hosts(clean_df)
    repartition = partial(
        compact_repartition, stored=clean_df, coded=_LOW_CARDINALITY_GROUPS
    )
    if assigned_df is None:
        monthly_df = listing_months(
            clean_df, _property_if_mixed(), repartition=repartition
        )
        df = as_of_join(
            monthly_df, versions, HOST.matched_on, "anchor_ts", GRAIN, clean_df
        )
    else:
        is_valid = is_valid_at(col("anchor_ts"), col("valid_from"), col("valid_to"))
        join_keys = {HOST.key: col(HOST.key)}
        aggs = [*listing_month_aggregates(HOST.key), _property_if_mixed()]
        df = salted_join(
            assigned_df,
            versions,
            join_keys,
            GRAIN,
            is_valid,
            clean_df,
            aggs,
            repartition,
        )
    # Compute the surrogate key after the join, as the hash would dominate a version's shuffle size.
    keyed_df = df.withColumn(
        HOST.surrogate, surrogate_key(col(HOST.key), col("valid_from"))
    )
    return keyed_df.withColumnRenamed("valid_from", "host_valid_from").drop("valid_to")


def _assign_monthly_hosts(clean_df: DataFrame) -> DataFrame | None:
    """Return the dated observations with their `fact_month` and the host assigned to that month.

    Return None if there are too many listing-months with a host change to broadcast.
    """
    df = filter_dated_rows(clean_df).withColumn("fact_month", fact_month())
    host = col(HOST.key)
    host_changed = (F.min(host) < F.max(host)) | (
        bool_or(host.isNull()) & F.max(host).isNotNull()
    )
    grouped = compact_repartition(df, "listing_id", stored=clean_df, coded=()).groupBy(
        *GRAIN
    )
    monthly_hosts = grouped.agg(*named(month_host=F.max(host), differs=host_changed))
    host_changes = materialize(
        monthly_hosts.filter("differs").drop("differs"), "handovers"
    )
    if not fits_broadcast(host_changes):
        return None
    joined_df = df.join(broadcast(host_changes), list(GRAIN), "left")
    return joined_df.withColumn(HOST.key, coalesce("month_host", host)).drop(
        "month_host"
    )


def _join_areas(
    df: DataFrame, gazetteer: DataFrame, role: str, clean_df: DataFrame
) -> DataFrame:
    columns = (*_AREA_COLUMNS, "is_primary", "closed_at")
    lookup_df = gazetteer.selectExpr(
        "place_key", *(f"{name} AS {role}_{name}" for name in columns)
    )
    closed_at = col(f"{role}_closed_at")
    is_valid = closed_at.isNull() | is_valid_at(
        col("anchor_ts"), areas_valid_from(), closed_at
    )
    join_keys = {"place_key": place_key(col(f"{role}_neighbourhood"))}
    return lookup_join(df, lookup_df, join_keys, GRAIN, is_valid, key_source=clean_df)


def filter_unexpired_versions(versions: DataFrame, since: str | None) -> DataFrame:
    """Return versions that had not expired by the date `since`, or only open ones if it is None."""
    return versions.filter(col("valid_to").isNull() | (col("valid_to") > since))


def misfiled(fact_df: DataFrame, property_versions: DataFrame) -> DataFrame:
    """Return the grain keys of stored fact rows that now match a different property version."""
    mixed_df = fact_df.filter("mixed_property IS NOT NULL").selectExpr(
        *GRAIN, f"{PROPERTY.surrogate} AS filed_under", "mixed_property.*"
    )
    joined_df = as_of_join(
        mixed_df, property_versions, PROPERTY.matched_on, "anchor_ts", GRAIN
    )
    return joined_df.filter(
        coalesce_unknown_key(PROPERTY.surrogate) != col("filed_under")
    ).select(*GRAIN)


@cache
def _property_if_mixed() -> Column:
    max_values = [F.max(name).alias(name) for name in PROPERTY.matched_on]
    is_mixed = struct(*max_values) != F.max(struct(*PROPERTY.matched_on))
    lookup_key = struct(*max_values, anchor_time())
    return when(is_mixed, lookup_key).alias("mixed_property")


@cache
def _resolved_columns(dimensions: tuple[Dimension, ...]) -> list[Column]:
    columns = {}
    for dimension in dimensions:
        match_col = col(
            dimension.surrogate if dimension is not HOST else "host_valid_from"
        )
        columns[dimension.surrogate] = coalesce_unknown_key(dimension.surrogate)
        columns |= {
            name: when(match_col.isNotNull(), col(name))
            for name in dimension.matched_on
        }
    if HOST in dimensions:
        columns |= {
            name: col(name) for name in ("host_valid_from", "host_is_superhost")
        }

    areas_exist = col("anchor_ts") >= areas_valid_from()
    for role in _AREA_ROLES:
        for name in _AREA_COLUMNS:
            columns[f"{role}_{name}"] = when(areas_exist, col(f"{role}_{name}"))
        columns[f"{role}_lga_dim_id"] = coalesce_unknown_key(
            columns[f"{role}_lga_dim_id"]
        )
    is_primary = expr(
        "listing_is_primary IS NOT false AND host_is_primary IS NOT false"
    )
    return named(**columns, is_primary=is_primary)


def select_published_columns(fact_df: DataFrame) -> DataFrame:
    """Select the consumer-facing columns: the grain, five dimension keys and five measures."""
    return fact_df.select(*GRAIN, *FACT_KEYS, *MEASURES)


def enforce_strict_grain(fact_df: DataFrame) -> DataFrame:
    """Keep one row per listing and month, resolving each place to its smallest area code."""
    return fact_df.filter("is_primary")
