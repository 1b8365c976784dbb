"""Slowly changing dimensions: hosts, property configurations and neighbourhoods."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    desc,
    desc_nulls_first,
    lit,
    md5,
    upper,
)

from staylake.functions.columns import evaluate_once
from staylake.functions.keys import surrogate_key
from staylake.models.listings import filter_dated_rows
from staylake.operators.history import build_timestamp_versions
from staylake.operators.ranking import first_per_key, greatest_per_batch

# Defaults used in a property's natural key when the type, room type or capacity is null.
PROPERTY_KEY_DEFAULTS = {
    "property_type": "UNK",
    "room_type": "UNK",
    "accommodates": "0",
}


@dataclass(frozen=True)
class Dimension:
    """An SCD Type 2 dimension built from the observations.

    `derive_key` builds the natural `key` from the attributes when observations do not include one.
    Facts are joined to their dimension version on the `matched_on` columns.
    """

    table: str
    surrogate: str
    key: str
    attributes: tuple[str, ...]
    matched_on: tuple[str, ...]
    derive_key: Callable[[], Column] | None = None


def _property_key() -> Column:
    parts = (
        coalesce(col(name).cast("string"), lit(default))
        for name, default in PROPERTY_KEY_DEFAULTS.items()
    )
    return md5(concat_ws("|", *parts))


def _neighbourhood_key() -> Column:
    return md5(upper("listing_neighbourhood"))


HOST = Dimension(
    table="dim_host",
    surrogate="host_dim_id",
    key="host_id",
    attributes=("host_name", "host_since", "host_is_superhost", "host_neighbourhood"),
    matched_on=("host_id",),
)
PROPERTY = Dimension(
    table="dim_property",
    surrogate="property_dim_id",
    key="property_nk",
    attributes=tuple(PROPERTY_KEY_DEFAULTS),
    matched_on=tuple(PROPERTY_KEY_DEFAULTS),
    derive_key=_property_key,
)
NEIGHBOURHOOD = Dimension(
    table="dim_neighbourhood",
    surrogate="neighbourhood_dim_id",
    key="neigh_nk",
    attributes=("listing_neighbourhood",),
    matched_on=("listing_neighbourhood",),
    derive_key=_neighbourhood_key,
)
DIMENSIONS = (HOST, PROPERTY, NEIGHBOURHOOD)


def latest_first_order() -> list[Column]:
    """Return the sort order: `updated_at` descending (nulls first), then `listing_id` descending."""
    return [desc_nulls_first("updated_at"), desc("listing_id")]


def _get_latest_candidates(
    dimension: Dimension, observations: DataFrame, *group_cols: str
) -> DataFrame:
    """Reduce observations to a few candidates per key and `group_cols`, including the latest."""
    has_key = col(dimension.key).isNotNull()
    if not dimension.derive_key:
        return first_per_key(
            observations.filter(has_key),
            [dimension.key, *group_cols],
            latest_first_order(),
        )
    # Cardinality is low, so a hash aggregate leaves very few rows to compute keys for and sort.
    return (
        observations.groupBy(*dimension.attributes, "updated_at", *group_cols)
        .agg(F.max("listing_id").alias("listing_id"))
        .withColumn(dimension.key, evaluate_once(dimension.derive_key()))
        .filter(has_key)
    )


def get_latest_state(
    dimension: Dimension, observations: DataFrame, *group_cols: str
) -> DataFrame:
    """Return the attributes of the latest observation per key and `group_cols`.

    An observation with a null `updated_at` counts as the latest; ties go to the largest listing id.
    """
    latest = _get_latest_candidates(dimension, observations, *group_cols)
    if dimension.derive_key:
        latest = first_per_key(
            latest, [dimension.key, *group_cols], latest_first_order()
        )
    return latest.select(
        dimension.key, *dimension.attributes, "updated_at", *group_cols
    )


def build_scd2_history(
    dimension: Dimension,
    revisions: DataFrame,
    open_versions: DataFrame | None = None,
    stored: bool = False,
) -> DataFrame:
    """Build the SCD Type 2 history equivalent to snapshotting the dimension after each monthly file.

    `revisions` are the observation revisions loaded from those files. No other rows are needed: a
    row already present in the previous load cannot advance its key's timestamp. Any `open_versions`
    from an existing history are also returned, closed if superseded by a newer version.
    If the revisions are `stored`, and so cheap to scan for their source files, the host dimension
    needs one less shuffle.
    """
    columns = [dimension.key, *dimension.attributes, "valid_from"]
    partition_by_key_only = stored and not dimension.derive_key
    if partition_by_key_only:
        candidates = filter_dated_rows(revisions).filter(col(dimension.key).isNotNull())
    else:
        candidates = _get_latest_candidates(
            dimension, filter_dated_rows(revisions), "loaded_in"
        )
    with_valid_from = candidates.withColumnRenamed("updated_at", "valid_from")
    observations = with_valid_from.select(*columns, "loaded_in", "listing_id")
    if open_versions is not None:
        observations = observations.unionByName(
            open_versions.select(*columns), allowMissingColumns=True
        )
    if partition_by_key_only:
        order_cols = ["valid_from", "listing_id"]
        observations = greatest_per_batch(
            observations, dimension.key, "loaded_in", order_cols
        )
    versions = build_timestamp_versions(
        observations, dimension.key, "loaded_in", desc("listing_id")
    )
    return add_surrogate_key(dimension, versions.select(*columns, "valid_to"))


def add_surrogate_key(dimension: Dimension, versions: DataFrame) -> DataFrame:
    """Add the surrogate key as the first column of `versions`."""
    surrogate = surrogate_key(col(dimension.key), col("valid_from"))
    return versions.select(surrogate.alias(dimension.surrogate), "*")
