"""Host history from full monthly snapshots, where a missing host is treated as deleted."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    array,
    array_position,
    col,
    get,
    lit,
    transform,
)

from staylake.functions.months import file_months
from staylake.models import listings
from staylake.models.dimensions import HOST, get_latest_state
from staylake.operators.history import build_snapshot_versions
from staylake.plans.applied import AppliedFiles, contents
from staylake.plans.warehouse import upsert_versions
from staylake.sources.store import TableStore

HOST_SNAPSHOTS = "host_snapshot_history"


def start_of_next_month(month: Column) -> Column:
    """Return midnight on the first day of the next month, the default run time for a file."""
    return add_months(month, 1).cast("timestamp_ntz")


def merge_host_snapshots(
    store: TableStore,
    extracts: DataFrame,
    run_time: Callable[[Column], Column] = start_of_next_month,
) -> DataFrame:
    """Merge any unapplied monthly files into the stored history and return the updated history.

    A host missing from a file has its version closed at `run_time(file month)`. Deriving this from
    the file rather than the system clock keeps reruns deterministic. Raises `OutOfOrderError` if a
    file is out of order or has changed since it was applied.
    """
    manifest = AppliedFiles(store, HOST_SNAPSHOTS)
    applied_files = list(manifest.contents)
    new_files = manifest.new_among(contents(extracts))
    all_files = [*applied_files, *new_files]
    file_names = lit(all_files).cast("array<string>")
    months = array(*file_months(all_files)).cast("array<date>")

    new_rows = listings.clean_each_file(
        extracts.filter(~col("source_file").isin(applied_files))
    )
    batch_number = array_position(months, col("loaded_in")).cast("int")
    observations = get_latest_state(
        HOST, listings.filter_dated_rows(new_rows), "loaded_in"
    ).select(
        "host_id",
        get(file_names, batch_number - 1).alias("opened_by"),
        *HOST.attributes,
        col("updated_at").alias("valid_from"),
        batch_number.alias("batch"),
    )
    if HOST_SNAPSHOTS in store:
        open_versions = store.read(HOST_SNAPSHOTS, ["open"]).withColumn(
            "batch", lit(len(applied_files))
        )
        observations = observations.unionByName(
            open_versions.select(*observations.columns)
        )

    observations = observations.withColumn(
        "next_run", get(transform(months, run_time), "batch")
    )
    with store.transaction():
        versions = build_snapshot_versions(observations, "host_id", "batch", "next_run")
        upsert_versions(store, HOST_SNAPSHOTS, versions)
        manifest.record(new_files)
    return store.read(HOST_SNAPSHOTS)
