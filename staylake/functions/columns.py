"""Helpers for building select and aggregate expression lists."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def named(**columns: Column) -> list[Column]:
    """Alias each column to its keyword name, preserving argument order."""
    return [column.alias(name) for name, column in columns.items()]


def evaluate_once(column: Column) -> Column:
    """Prevent the optimizer from inlining an expensive expression into each filter and lambda."""
    return explode(array(column))
