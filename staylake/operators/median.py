"""Exact medians computed from a histogram, so that no task has to hold all of a group's rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def mark_median_values(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    frequency_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, holding `value_col` on a group's one or two middle rows and null elsewhere.

    `histogram` has one row per group and distinct value. The mean of `output_col` is the median.
    """
    window = Window.partitionBy(*keys).orderBy(value_col)
    weight = when(col(value_col).isNotNull(), col(frequency_col))
    cumulative_weight = F.sum(weight).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    total_weight = F.sum(weight).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    is_median_row = ((cumulative_weight - weight) * 2 <= total_weight) & (
        total_weight <= cumulative_weight * 2
    )
    return histogram.withColumn(output_col, when(is_median_row, col(value_col)))
