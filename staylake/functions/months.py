"""Helpers for monthly extracts, which are named MM_YYYY.csv and applied in chronological order."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, lit, substring

# File name pattern for monthly extracts, and the extract used for the initial load.
MONTHLY_FILE = r"(0[1-9]|1[0-2])_[0-9]{4}\.csv"
BASELINE_FILE = "05_2020.csv"


class OutOfOrderError(ValueError):
    """Raised when a month arrives after a later one was applied, as history cannot be rewritten."""


def is_monthly_file(name: Column) -> Column:
    """Return whether the full file name matches the monthly extract pattern."""
    return name.rlike(rf"^{MONTHLY_FILE}\z")


def file_month(name: Column) -> Column:
    """Parse a monthly extract's file name into the first day of its month."""
    return concat(substring(name, 4, 4), lit("-"), substring(name, 1, 2)).try_cast(
        "date"
    )


def file_months(names: Iterable[str]) -> list[Column]:
    """Return the `file_month` date literals for file names known on the driver."""
    return [expr(f"DATE '{name[3:7]}-{name[:2]}-01'") for name in names]


def sort_monthly_files(names: Iterable[str]) -> list[str]:
    """Return the distinct monthly extracts in `names`, oldest first."""
    monthly_files = {name for name in names if re.fullmatch(MONTHLY_FILE, name)}
    return sorted(monthly_files, key=lambda name: (name[3:7], name[:2]))


def extend_in_order(applied: list[str], incoming: Iterable[str]) -> list[str]:
    """Return the applied files followed by the new ones, raising if a new one is out of order."""
    files = sort_monthly_files([*applied, *incoming])
    late_files = [name for name in files[: len(applied)] if name not in applied]
    if late_files:
        raise OutOfOrderError(
            f"{late_files[0]} is older than {applied[-1]}, which is already applied"
        )
    return files
