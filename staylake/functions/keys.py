"""Normalized join keys and surrogate keys for dimension versions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    md5,
    nullif,
    regexp_replace,
    trim,
    upper,
)

# Unknown member key, used in fact rows whose dimension key cannot be resolved.
UNKNOWN_KEY = "-1"


def place_key(name: Column) -> Column:
    """Normalize the case and whitespace of a place name. Accents are preserved."""
    return upper(regexp_replace(trim(name), r"\s+", " "))


def normalize_area_code(code: Column) -> Column:
    """Strip non-digits and leading zeros from a code, so that 'LGA01230' matches '1230'.

    The result stays a string so long codes cannot overflow. Returns null if there are no digits.
    """
    digits = regexp_replace(code, r"\D+", "")
    return nullif(regexp_replace(digits, r"^0+(?=\d)", ""), lit(""))


def surrogate_key(natural_key: Column, valid_from: Column) -> Column:
    """Return a dimension version's surrogate key, a hash that is stable across rebuilds."""
    return md5(concat(natural_key.cast("string"), lit("|"), valid_from.cast("string")))


def coalesce_unknown_key(key: Column | str) -> Column:
    """Replace a null key with the unknown member key."""
    return coalesce(key, lit(UNKNOWN_KEY))
