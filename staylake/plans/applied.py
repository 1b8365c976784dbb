"""Track the monthly files applied to a history, along with their content fingerprints.

Files must be applied in chronological order. An unchanged file that is resubmitted is skipped. A
new file older than the last applied one, or a file that has changed since it was applied, is
rejected to prevent silent data loss.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from staylake.functions.months import (
    OutOfOrderError,
    extend_in_order,
    sort_monthly_files,
)
from staylake.models import listings
from staylake.sources.monthly_table import month_label
from staylake.sources.raw import LISTING_COLUMNS
from staylake.sources.store import TableStore


class Content(NamedTuple):
    """A file's fingerprint: its row count, an order-independent checksum and the months covered."""

    rows: int = 0
    digest: int = 0
    months: tuple[str, ...] = ()

    def repeats(self, other: "Content") -> bool:
        """Return whether both describe the same file, even if a batch held several copies of it."""
        return (
            self.months == other.months
            and self.digest * other.rows == other.digest * self.rows
        )


def contents(extracts: DataFrame) -> dict[str, Content]:
    """Compute the fingerprint of each monthly file in the raw extracts.

    Collects one row per monthly file and month, so the result is small enough for the driver.
    """
    # xxhash64 ignores nulls, so follow each column with a null indicator.
    hash_inputs = ", ".join(f"{name}, {name} IS NULL" for name in LISTING_COLUMNS)
    digest = expr(f"sum(cast(xxhash64({hash_inputs}) AS decimal(38, 0)))")
    month = month_label(listings.typed_columns()["scraped_date"])
    by_month = listings.filter_monthly_rows(extracts).groupBy("source_file", month)
    fingerprints: dict[str, Content] = {}
    for name, label, row_count, month_digest in sorted(
        by_month.agg(count("*"), digest).collect()
    ):
        acc = fingerprints.get(name, Content())
        fingerprints[name] = Content(
            acc.rows + row_count, acc.digest + int(month_digest), (*acc.months, label)
        )
    return fingerprints


def get_file_months(files: Mapping[str, Content]) -> list[str]:
    """Return the sorted, distinct months that the files cover."""
    return sorted({month for content in files.values() for month in content.months})


class AppliedFiles:
    """A manifest of applied files, stored in `store.notes` under `metadata_key`."""

    def __init__(self, store: TableStore, metadata_key: str):
        self._store, self._note = store, metadata_key

    @property
    def contents(self) -> dict[str, Content]:
        """The fingerprints of the applied files, oldest first."""
        manifest = self._store.notes.get(self._note, {})
        sorted_entries = (
            (name, *manifest[name]) for name in sort_monthly_files(manifest)
        )
        return {
            name: Content(row_count, digest, tuple(months))
            for name, row_count, digest, months in sorted_entries
        }

    def new_among(self, incoming: Mapping[str, Content]) -> dict[str, Content]:
        """Return the incoming files that have not been applied yet, oldest first.

        Raises `OutOfOrderError` if a file is out of order or has changed since it was applied.
        """
        applied = self.contents
        for name in sort_monthly_files(incoming):
            if name in applied and not incoming[name].repeats(applied[name]):
                raise OutOfOrderError(
                    f"{name} has changed since it was applied; backfill it"
                )
        ordered_files = extend_in_order(list(applied), incoming)
        return {name: incoming[name] for name in ordered_files if name not in applied}

    def record(self, files: Mapping[str, Content]) -> None:
        """Record the files as applied. Call this within the transaction that applies them."""
        self._store.notes[self._note] = self.contents | dict(files)
