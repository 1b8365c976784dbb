"""Left joins against stored lookup tables: broadcast for small tables, salted for large ones."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from math import ceil
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from staylake.operators import partitioning
from staylake.sources.files import iter_input_file_sizes

BROADCAST_LIMIT_SETTING = "spark.staylake.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 16 * 1024 * 1024
BROADCAST_ROW_LIMIT = 2_000_000

_COUNT_ROWS_ABOVE = 1024 * 1024
_SLICES_PER_PARTITION = 4
_BUCKETS_PER_SLICE = 32


def fits_broadcast(stored: DataFrame) -> bool:
    """Return whether a stored table, possibly filtered or projected, is small enough to broadcast."""
    limit_bytes = int(
        stored.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
    )
    total_bytes = 0
    for size in iter_input_file_sizes(stored):
        total_bytes += size
        if total_bytes > limit_bytes:
            return False
    if total_bytes > _COUNT_ROWS_ABOVE:
        # Parquet can compress many rows into a small file, so check the row count too.
        return stored.count() <= BROADCAST_ROW_LIMIT
    # Without input files the size is unknown, so don't broadcast.
    return total_bytes > 0


def broadcast_if_small(stored: DataFrame) -> DataFrame:
    """Add a broadcast hint if the stored table is small enough. Use only for unskewed join keys."""
    return broadcast(stored) if fits_broadcast(stored) else stored


def lookup_join(
    rows: DataFrame,
    stored: DataFrame,
    on: Mapping[str, Column],
    salt_cols: Sequence[str],
    condition: Column | None = None,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Left-join `stored`, adding its non-key columns.

    `on` maps each join key of `stored` to the matching expression over `rows`, and `condition` is
    an optional extra join predicate. If `stored` is too large to broadcast, hot keys (including
    null) are salted by `salt_cols` to spread them over several tasks. Hot keys are detected in
    `key_source`, a table with a similar key distribution that is cheaper to scan than `rows`.
    """
    if not fits_broadcast(stored):
        return salted_join(rows, stored, on, salt_cols, condition, key_source)
    key_aliases, conditions = _build_join_conditions(on, condition)
    lookup = broadcast(stored.withColumnsRenamed(key_aliases))
    return rows.join(lookup, reduce(and_, conditions), "left").drop(
        *key_aliases.values()
    )


def salted_join(
    rows: DataFrame,
    stored: DataFrame,
    on: Mapping[str, Column],
    salt_cols: Sequence[str],
    condition: Column | None = None,
    key_source: DataFrame | None = None,
    aggregates: Sequence[Column] = (),
    repartition: Callable[..., DataFrame] = partitioning.plain_repartition,
) -> DataFrame:
    """Like `lookup_join`, but never broadcast `stored`. Use when it is nearly as large as `rows`.

    With `aggregates`, rows are first aggregated by the join keys and `salt_cols`. The aggregation
    and the join share one shuffle, performed by `repartition`. The keys must then be plain columns.
    """
    key_aliases, conditions = _build_join_conditions(on, condition)
    lookup = stored.withColumnsRenamed(key_aliases)
    key_hash = xxhash64(*on.values())
    hot_buckets, num_buckets = _find_hot_buckets(
        rows if key_source is None else key_source, key_hash
    )
    num_salts = coalesce("_slices", lit(1))

    def add_salt(df: DataFrame, hash_expr: Column, salt: Column) -> DataFrame:
        bucketed = df.withColumn("_bucket", pmod(hash_expr, num_buckets)).join(
            hot_buckets, "_bucket", "left"
        )
        return bucketed.select(*df.columns, salt)

    left = add_salt(
        rows, key_hash, pmod(xxhash64(*salt_cols), num_salts).alias("_salt")
    )
    if aggregates:
        salted_keys = [*on.values(), "_salt"]
        left = (
            repartition(left, *salted_keys)
            .groupBy(*salted_keys, *salt_cols)
            .agg(*aggregates)
        )
    exploded_salt = explode(sequence(lit(0), num_salts - 1)).alias("_lookup_salt")
    right = add_salt(lookup, xxhash64(*key_aliases.values()), exploded_salt)
    conditions.append(col("_salt") == col("_lookup_salt"))
    joined = left.join(right, reduce(and_, conditions), "left")
    return joined.drop("_salt", "_lookup_salt", *key_aliases.values())


def _build_join_conditions(
    on: Mapping[str, Column], condition: Column | None
) -> tuple[dict, list[Column]]:
    """Return collision-free aliases for the lookup table's keys, and the join conditions."""
    key_aliases = {name: f"_lookup_{name}" for name in on}
    conditions = [col(key_aliases[name]) == value for name, value in on.items()]
    return key_aliases, conditions if condition is None else [*conditions, condition]


def _find_hot_buckets(rows: DataFrame, key_hash: Column) -> tuple[DataFrame, int]:
    """Return the skewed hash buckets with their salt counts (`_slices`), and the total bucket count.

    A bucket is skewed if it holds more than one slice (an equal share) of the rows. Skewed buckets
    cannot outnumber slices, so they are safe to broadcast. Counting per key would shuffle every
    key, only to avoid salting the few that share a bucket with a hot key.
    """
    row_count = rows.count()
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_slices = (
        max(shuffle_partitions, ceil(row_count / partitioning.ROWS_PER_TASK))
        * _SLICES_PER_PARTITION
    )
    rows_per_slice = max(row_count / num_slices, 1)
    num_buckets = num_slices * _BUCKETS_PER_SLICE
    bucket_counts = rows.groupBy(pmod(key_hash, num_buckets).alias("_bucket")).count()
    salt_counts = bucket_counts.select(
        "_bucket", F.ceil(col("count") / rows_per_slice).alias("_slices")
    )
    return broadcast(salt_counts.filter("_slices > 1")), num_buckets


def is_valid_at(timestamp: Column, valid_from: Column, valid_to: Column) -> Column:
    """Test whether `timestamp` is in [`valid_from`, `valid_to`). A null `valid_to` is open-ended."""
    return (valid_from <= timestamp) & (valid_to.isNull() | (timestamp < valid_to))


def as_of_join(
    rows: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    salt_cols: Sequence[str],
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Left-join each row to the stored version of its key that was valid at `timestamp_col`.

    Unmatched rows are kept with null version columns. Null keys never match.
    """
    is_valid = is_valid_at(col(timestamp_col), col("valid_from"), col("valid_to"))
    on = {key: col(key) for key in keys}
    return lookup_join(rows, versions, on, salt_cols, is_valid, key_source)
