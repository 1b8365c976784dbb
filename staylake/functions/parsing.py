"""Parse raw strings into typed values. Invalid input returns null regardless of ANSI mode.

Each cast is guarded by a regex, because Spark's casts accept more than these formats allow (tabs
around a number, exponents, a bare year) and are slow to reject invalid input.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    nullif,
    regexp_replace,
    substring,
    trim,
    when,
)

# How the extracts encode missing values and boolean true.
MISSING_MARKER = "NaN"
TRUE_FLAGS = ("t", "T")

# Accepted number and date formats. Text after a date, such as a time of day, is ignored.
INTEGER_PATTERN = r"^ *[+-]?\d+ *\z"
DECIMAL_PATTERN = r"^ *[+-]?\d+(\.\d+)? *\z"
ISO_DATE_PATTERN = r"^\d{4}-\d\d-\d\d"
DAY_FIRST_DATE_PATTERN = r"^\d\d?/\d\d?/\d\d"


def parse_text(text: Column, missing: str = MISSING_MARKER) -> Column:
    """Trim surrounding spaces, returning null if the result equals the `missing` marker."""
    return nullif(trim(text), lit(missing))


def parse_flag(text: Column) -> Column:
    """Return true for exactly 't' or 'T', and false otherwise, including for null and 'true'."""
    return coalesce(text.isin(*TRUE_FLAGS), lit(False))


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse an optionally signed integer, returning null if it overflows `data_type`."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def parse_number(text: Column, data_type: str = "double") -> Column:
    """Parse a number with an optional sign and optional fractional part."""
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast(data_type))


def strip_non_numeric(text: Column) -> Column:
    """Keep only digits and decimal points, returning null if there are none."""
    return nullif(regexp_replace(text, r"[^\d.]+", ""), lit(""))


def parse_price(text: Column) -> Column:
    """Parse a price rounded to cents, ignoring currency symbols, separators, words and signs."""
    return strip_non_numeric(text).try_cast("decimal(10,2)")


def detect_date_format(text: Column) -> Column:
    """Classify a date string as 'iso', 'day_first' or 'other' based on its prefix."""
    return (
        when(text.rlike(ISO_DATE_PATTERN), "iso")
        .when(text.rlike(DAY_FIRST_DATE_PATTERN), "day_first")
        .otherwise("other")
    )


def parse_date(text: Column) -> Column:
    """Parse a leading YYYY-MM-DD or D/M/YYYY date, treating a two-digit year as 20YY.

    Returns null for invalid dates and for year 0, which Spark's calendar would otherwise allow.
    """

    def to_year_first(year_pattern: str, century: str) -> Column:
        return regexp_replace(
            text, rf"(?s)^(\d+)/(\d+)/({year_pattern}).*", f"{century}$3-$2-$1"
        )

    normalized = (
        when(text.rlike(rf"^(?!0000){ISO_DATE_PATTERN}"), substring(text, 1, 10))
        .when(
            text.rlike(rf"{DAY_FIRST_DATE_PATTERN}\d\d(?<!0000)"),
            to_year_first(r"\d{4}", ""),
        )
        .when(
            text.rlike(rf"{DAY_FIRST_DATE_PATTERN}(?!\d\d)"),
            to_year_first(r"\d\d", "20"),
        )
    )
    return normalized.try_cast("date")
