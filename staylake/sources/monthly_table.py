"""A month-partitioned, merge-on-read table whose update cost scales with the changed rows.

Upserts to an existing month are appended as a *patch*, and readers filter out superseded rows for
the patched keys. Patches are compacted once they exceed a size or count threshold.
Neither reads nor compaction shuffle rows that are unaffected by a patch.
Rows known to be inserts skip the patch and are appended directly to the month's base partition.
"""

import hashlib
from collections.abc import Iterable, Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    expr,
    lit,
    trunc,
    when,
)

from staylake.operators.joins import broadcast_if_small, fits_broadcast
from staylake.operators.membership import flag_by_bloom_filter, split_by_bloom_filter
from staylake.sources.store import TableStore

UNDATED = "undated"

# Compact a month when its patches exceed both this fraction of its base size and this byte count.
COMPACTION_THRESHOLD = 0.25
COMPACT_AT_BYTES = 4 * 1024 * 1024
# Merge a month's patches into one when their count exceeds this limit.
MOST_PATCHES = 16

_PATCH_SUFFIX = "_patches"


def month_label(date_col: Column | str) -> Column:
    """Return a date's partition label: the first day of its month as a string, or `UNDATED`."""
    return coalesce(trunc(date_col, "month").cast("string"), lit(UNDATED))


class MonthlyTable:
    """A table in a `TableStore`, partitioned by the month of `date_col`.

    Rows with the same `keys` and month form a group and are replaced together. Each group must be
    small.
    """

    def __init__(
        self,
        store: TableStore,
        name: str,
        date_col: str,
        keys: Sequence[str] = ("listing_id",),
    ):
        self._store = store
        self._name = name
        self._day = date_col
        self._keys = [*keys, "_month"]
        self._is_small = lru_cache(maxsize=16)(fits_broadcast)

    @property
    def exists(self) -> bool:
        return self._name in self._store

    @property
    def months(self) -> list[str]:
        """Sorted month partition labels, with `UNDATED` last."""
        return [
            partition
            for partition in self._store.parts(self._name)
            if not partition.endswith(_PATCH_SUFFIX)
        ]

    def state(self, month: str) -> str:
        """Return a fingerprint that changes only when `month` is written to."""
        directories = self._store.folders(
            self._name, _include_patch_partitions([month])
        )
        return hashlib.sha256(" ".join(directories).encode()).hexdigest()[:16]

    def groups_of(self, rows: DataFrame) -> DataFrame:
        """Return the distinct group keys of `rows` in existing months, for use with `read`."""
        with_month_df = rows.withColumn("_month", month_label(self._day))
        return (
            with_month_df.filter(col("_month").isin(self.months))
            .select(self._keys)
            .distinct()
        )

    def held_among(self, groups: DataFrame, months: Iterable[str]) -> DataFrame:
        """Filter materialized `groups` to those present in `months`, scanning only key columns."""
        keys_df = self._store.read(
            self._name, _include_patch_partitions(months)
        ).select(self._keys)
        return keys_df.join(broadcast_if_small(groups), self._keys, "semi").distinct()

    def read(
        self, months: Iterable[str] | None = None, groups: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, optionally filtered by `months` and `groups`."""
        months = self.months if months is None else list(months)
        rows = self._store.read(self._name, _include_patch_partitions(months))
        if groups is not None:
            if fits_broadcast(groups):
                groups = broadcast(groups)
            else:
                rows, _ = split_by_bloom_filter(rows, groups, self._keys)
            rows = rows.join(groups, self._keys, "semi").select(rows.columns)
        return self._current(rows, months).drop("_month", "_write")

    def replace(self, rows: DataFrame, months: Iterable[str]) -> None:
        """Overwrite `months` with `rows`, which must not include any other existing month."""
        with self._store.transaction():
            self._rewrite(
                self._stamped(rows), col("_month"), _include_patch_partitions(months)
            )

    def upsert(
        self, rows: DataFrame, existing_groups: DataFrame | None = None
    ) -> tuple[list[str], DataFrame]:
        """Upsert `rows` by group and return the affected months and the written rows.

        If provided, `existing_groups` must include every incoming group already in the table.
        """
        month_col = col("_month")
        needs_patch = month_col.isin(self.months)
        with self._store.transaction():
            rows = self._stamped(rows)
            if existing_groups is not None:
                rows = flag_by_bloom_filter(rows, existing_groups, self._keys, "_held")
                needs_patch &= col("_held")
            partition_expr = when(
                needs_patch, concat(month_col, lit(_PATCH_SUFFIX))
            ).otherwise(month_col)
            partitions = self._store.rewrite(
                self._name, rows, partition_expr, [], label_only=["_held"]
            )
            written_df = self._store.read_last_write(self._name, partitions).drop(
                "_month", "_write"
            )
            months = [partition.removesuffix(_PATCH_SUFFIX) for partition in partitions]
            self._compact(
                [
                    month
                    for month, partition in zip(months, partitions)
                    if month != partition
                ]
            )
        return sorted(set(months)), written_df

    def _stamped(self, rows: DataFrame) -> DataFrame:
        counter_key = f"writes to {self._name}"
        sequence_number = self._store.notes[counter_key] = (
            self._store.notes.get(counter_key, 0) + 1
        )
        return rows.withColumns(
            {"_month": month_label(self._day), "_write": lit(f"{sequence_number:010}")}
        )

    def _rewrite(
        self, rows: DataFrame, partition_expr: Column, replacing: Iterable[str]
    ) -> list[str]:
        return self._store.rewrite(self._name, rows, partition_expr, replacing)

    def _current(self, rows: DataFrame, months: list[str]) -> DataFrame:
        patch_partitions = [month + _PATCH_SUFFIX for month in months]
        if not self._store.folders(self._name, patch_partitions):
            return rows
        patches_df = self._store.read(self._name, patch_partitions)
        patch_keys_df = patches_df.selectExpr(
            *(f"{name} AS _newer_{name}" for name in (*self._keys, "_write"))
        )
        keys_match = " AND ".join(f"{name} = _newer_{name}" for name in self._keys)
        is_superseded = expr(f"{keys_match} AND _write < _newer__write")
        if self._is_small(patches_df):
            return rows.join(broadcast(patch_keys_df), is_superseded, "anti")
        # Identify stale writes from keys alone, so current rows of patched groups also skip the shuffle.
        flagged_df = flag_by_bloom_filter(rows, patches_df, self._keys, "_patched")
        stale_df = flagged_df.filter("_patched").join(
            patch_keys_df, is_superseded, "semi"
        )
        flagged_df = flag_by_bloom_filter(
            flagged_df, stale_df, [*self._keys, "_write"], "_stale"
        )
        maybe_stale = col("_patched") & col("_stale")
        false_positives_df = flagged_df.filter(maybe_stale).join(
            patch_keys_df, is_superseded, "anti"
        )
        return (
            flagged_df.filter(~maybe_stale)
            .union(false_positives_df)
            .select(rows.columns)
        )

    def _compact(self, patched_months: list[str]) -> None:
        store, name = self._store, self._name
        for month in patched_months:
            patch_partitions = [month + _PATCH_SUFFIX]
            max_patch_bytes = max(
                COMPACTION_THRESHOLD * store.size(name, [month]), COMPACT_AT_BYTES
            )
            if store.size(name, patch_partitions) > max_patch_bytes:
                partitions = _include_patch_partitions([month])
            elif len(store.folders(name, patch_partitions)) > MOST_PATCHES:
                partitions = patch_partitions
            else:
                continue
            self._rewrite(
                self._current(store.read(name, partitions), [month]),
                lit(partitions[0]),
                partitions,
            )


def _include_patch_partitions(months: Iterable[str]) -> list[str]:
    return [
        partition for month in months for partition in (month, month + _PATCH_SUFFIX)
    ]
