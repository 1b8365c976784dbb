"""Maintain the version history of areas across successive releases of a code list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    every,
    get,
    lit,
    nullif,
    posexplode,
    struct,
)

from staylake.functions.columns import named
from staylake.landing.deliveries import ARRIVAL_ORDER_COLUMNS, accepted, data_records
from staylake.landing.progress import incremental_transaction, get_latest_per_feed
from staylake.models.geography import areas_valid_from
from staylake.operators.joins import lookup_join
from staylake.operators.sequences import OrderedRows
from staylake.plans.warehouse import upsert_versions
from staylake.session import run_concurrently
from staylake.sources.raw import AREA_COLUMNS
from staylake.sources.scratch import materialize
from staylake.sources.store import TableStore

AREA_HISTORY = "area_release_history"
LAST_RELEASES = "last_area_releases"

_AREA_KEY = ("feed_id", "lga_code")


def merge_releases(store: TableStore, files: DataFrame) -> DataFrame:
    """Merge each feed's new releases into the history table and return it.

    Each release is a full snapshot. A version opens when a code appears and closes at the arrival
    of the first release without it. Snapshots have no update timestamp, so renames are not
    detected. Out-of-order releases are rejected; see `incremental_transaction`.
    """
    snapshots = accepted(files, "lga_codes").filter(
        col("header_cells") == len(AREA_COLUMNS)
    )
    with incremental_transaction(
        store,
        LAST_RELEASES,
        snapshots.select("feed_id", *ARRIVAL_ORDER_COLUMNS, "records"),
    ) as releases:
        releases = materialize(releases, "releases")
        versions = _build_versions(_detect_changes(releases))
        if AREA_HISTORY in store:
            open_versions = store.read(AREA_HISTORY, ["open"])
            versions = _restore_version_starts(
                versions, open_versions, store.read(LAST_RELEASES)
            )
        run_concurrently(
            store.spark,
            lambda: upsert_versions(store, AREA_HISTORY, versions),
            lambda: store.replace(LAST_RELEASES, get_latest_per_feed(releases)),
        )
    return store.read(AREA_HISTORY)


def _detect_changes(releases: DataFrame) -> DataFrame:
    """Return one row per code added (`appears`) or removed (`vanishes`) in each release.

    Each code emits a row for its own release and an expected row for the next. A code that has
    both rows for a release is unchanged and is filtered out.
    """
    release_key = struct(*ARRIVAL_ORDER_COLUMNS)
    with_next = OrderedRows.of(
        releases, ["feed_id"], ARRIVAL_ORDER_COLUMNS
    ).with_nearest("next", release_key, later=True)
    release_codes = data_records(
        with_next.rows, "feed_id", *ARRIVAL_ORDER_COLUMNS, "next"
    ).select(
        "feed_id",
        *(
            nullif(get("cells", i), lit("")).alias(name)
            for i, name in enumerate(AREA_COLUMNS)
        ),
        posexplode(array(release_key, "next")).alias("releases_ahead", "release"),
    )
    is_present = col("releases_ahead") == 0
    return (
        release_codes.filter("lga_code IS NOT NULL AND release IS NOT NULL")
        .groupBy(*_AREA_KEY, "release.arrived_at", "release.delivery_id")
        .agg(
            *named(
                appears=every(is_present),
                vanishes=every(~is_present),
                lga_name=F.min("lga_name"),
            )
        )
        .filter("appears OR vanishes")
    )


def _build_versions(changes: DataFrame) -> DataFrame:
    ordered = OrderedRows.of(changes, _AREA_KEY, ARRIVAL_ORDER_COLUMNS)
    with_valid_to = ordered.with_nearest("valid_to", col("arrived_at"), later=True)
    return with_valid_to.rows.filter("appears").select(
        *_AREA_KEY,
        col("delivery_id").alias("opened_by"),
        "lga_name",
        areas_valid_from().alias("valid_from"),
        "valid_to",
    )


def _restore_version_starts(
    versions: DataFrame, open_versions: DataFrame, last_releases: DataFrame
) -> DataFrame:
    """Restore the original `opened_by` and `lga_name` of versions open at the last stored release."""
    last_release_ids = last_releases.select("feed_id", "delivery_id")
    original_starts = lookup_join(
        open_versions, last_release_ids, {"feed_id": col("feed_id")}, ["lga_code"]
    ).select(
        *_AREA_KEY,
        col("delivery_id").alias("opened_by"),
        struct("opened_by", "lga_name").alias("start"),
    )
    resolved_start = coalesce("start", struct("opened_by", "lga_name"))
    return (
        versions.join(original_starts, [*_AREA_KEY, "opened_by"], "left")
        .withColumns({name: resolved_start[name] for name in ("opened_by", "lga_name")})
        .select(*versions.columns)
    )
