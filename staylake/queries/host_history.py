"""Alternative strategies for maintaining and querying host history."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from staylake.analytics import hosts
from staylake.models import listings
from staylake.models.dimensions import HOST, build_scd2_history
from staylake.operators.history import merge_unchanged_versions
from staylake.plans.snapshots import merge_host_snapshots, start_of_next_month
from staylake.plans.star import Star
from staylake.sources.raw import read_extracts
from staylake.sources.store import TableStore


def _build_host_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    file_rows = listings.clean_each_file(read_extracts(spark, data_dir))
    return build_scd2_history(HOST, listings.revisions(file_rows))


def host_history_hard_deletes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: Callable[[Column], Column] = start_of_next_month,
) -> DataFrame:
    """Build host history with each file as a full snapshot, closing missing hosts at `run_time`."""
    return merge_host_snapshots(
        TableStore(spark, output), read_extracts(spark, data_dir), run_time
    )


def host_history_changes_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact host history by merging consecutive versions with identical attributes."""
    return merge_unchanged_versions(
        _build_host_versions(spark, data_dir), HOST.key, HOST.attributes
    )


def host_history_current_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host version with previous and current values, for before-and-after reports."""
    return hosts.with_previous_and_current(_build_host_versions(spark, data_dir))


def superhost_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new hosts, superhost gains and losses, and relocations per month."""
    return hosts.count_host_transitions(_build_host_versions(spark, data_dir))


def observations_as_of_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each dated observation to the host version valid as of its scrape date."""
    star = Star.from_raw(spark, data_dir)
    return hosts.join_host_version_as_of(
        listings.standing(star.revisions), star.histories(HOST)[HOST]
    )
