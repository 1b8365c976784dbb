"""SCD Type 2 history: one row per version of an entity, valid from `valid_from` until `valid_to`.

An observation is an entity's state in one batch, with its event time in `valid_from`. These
operators take observations from any number of batches and return the same versions as merging the
batches sequentially. To extend a stored history, pass its open versions as the observations of a
batch that precedes the new ones.

All observations of a key are processed in one task, so first reduce each key to a few per batch.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lag,
    last,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    trunc,
    when,
)

from staylake.functions.columns import named


def _filter_advancing_timestamps(
    observations: DataFrame, batch_window: WindowSpec
) -> DataFrame:
    previous_max = F.max("valid_from").over(
        batch_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        observations.withColumn("_seen", previous_max)
        .filter(col("_seen").isNull() | (col("valid_from") > col("_seen")))
        .withColumn("valid_to", lead("valid_from").over(batch_window))
        .drop("_seen")
    )


def build_timestamp_versions(
    observations: DataFrame, key: str, batch_col: str, *tiebreakers: Column
) -> DataFrame:
    """Open a version whenever a key's timestamp exceeds all earlier ones, even if nothing changed.

    Only the latest observation in each batch is used, with ties resolved by `tiebreakers`. A null
    batch sorts first.
    """
    window = Window.partitionBy(key).orderBy(
        batch_col, desc("valid_from"), *tiebreakers
    )
    return _filter_advancing_timestamps(observations, window).drop(batch_col)


def build_snapshot_versions(
    observations: DataFrame, key: str, batch_col: str, next_run_col: str
) -> DataFrame:
    """Like `build_timestamp_versions`, but treat batches as full snapshots and close missing keys.

    `batch_col` must number the batches consecutively, with at most one observation per key and
    batch. `next_run_col` holds the run time of the following batch, or null for the last one.
    `end_reason` distinguishes 'replaced' versions from 'deleted' ones. A key that reappears opens a
    new version regardless of its timestamp.
    """
    island_id = col(batch_col) - row_number().over(
        Window.partitionBy(key).orderBy(batch_col)
    )
    island_window = Window.partitionBy(key, "_run").orderBy(batch_col)
    full_window = island_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    islands = observations.withColumn("_run", island_id)
    versions = _filter_advancing_timestamps(
        islands.withColumn("_missed_at", last(next_run_col).over(full_window)),
        island_window,
    )
    end_reason = when(col("valid_to").isNotNull(), "replaced").when(
        col("_missed_at").isNotNull(), "deleted"
    )
    end_columns = {
        "valid_to": coalesce("valid_to", "_missed_at"),
        "end_reason": end_reason,
    }
    return versions.withColumns(end_columns).drop(
        "_run", "_missed_at", batch_col, next_run_col
    )


def find_first_changed_month(before: DataFrame, after: DataFrame) -> str | None:
    """Return the first day of the earliest `valid_from` month in which the two histories differ.

    Months are compared by row count and two 64-bit checksums to avoid shuffling the versions.
    Returns None if the histories are identical.
    """
    # xxhash64 ignores nulls, so follow each column with a null indicator.
    hash_inputs = ", ".join(f"`{name}`, `{name}` IS NULL" for name in before.columns)
    metrics = [
        "1",
        *(
            f"cast(xxhash64({seed}, {hash_inputs}) AS decimal(20, 0))"
            for seed in (1, 2)
        ),
    ]
    differs = expr(" OR ".join(f"sum(_side * {metric}) != 0" for metric in metrics))
    combined = before.withColumn("_side", lit(-1)).unionByName(
        after.withColumn("_side", lit(1))
    )
    by_month = combined.groupBy(trunc("valid_from", "month").alias("month"))
    changed_months = by_month.agg(differs.alias("differs")).filter("differs")
    return changed_months.agg(F.min("month").cast("string")).first()[0]


def merge_unchanged_versions(
    versions: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Merge a key's consecutive versions with equal attributes; column `versions` counts them."""
    window = Window.partitionBy(key).orderBy("valid_from")
    state = struct(*attributes)
    flagged = versions.withColumn(
        "_changed", ~state.eqNullSafe(lag(state).over(window))
    )
    islands = flagged.withColumn("_run", count_if("_changed").over(window))
    merged = islands.groupBy(key, "_run", *attributes).agg(
        *named(
            valid_from=F.min("valid_from"),
            valid_to=max_by("valid_to", "valid_from"),
            versions=count("*").cast("int"),
        )
    )
    return merged.select(key, "valid_from", "valid_to", *attributes, "versions")
