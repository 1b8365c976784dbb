"""Skew-tolerant window operations that avoid moving all of a key's rows into one task."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    last,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from staylake.sources.scratch import materialize


@dataclass(frozen=True)
class OrderedRows:
    """Rows split into evenly sized range partitions, so that a hot key spans many of them."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "OrderedRows":
        """Range-partition `rows`, scanning them twice.

        The `keys` and `order_by` columns must be non-null and unique in combination.
        """
        partitioned = rows.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
        # Materialize, since Spark would sample different range boundaries on each evaluation.
        return cls(materialize(partitioned, "ordered"), keys, order_by)

    @property
    def rows(self) -> DataFrame:
        """The rows with the columns added so far."""
        return self.sliced.drop("_slice")

    def with_nearest(
        self, output_col: str, value: Column, later: bool = False
    ) -> "OrderedRows":
        """Add the key's previous non-null `value`, or the next one if `later` is set.

        Searches the row's own partition first, then a summary with one row per key and partition.
        """
        direction, boundary_agg = (desc, min_by) if later else (asc, max_by)

        def nearest_non_null(
            partition_by: Sequence[str], order_by: Sequence[str]
        ) -> Column:
            window = Window.partitionBy(*partition_by).orderBy(
                *map(direction, order_by)
            )
            return last("_value", True).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )

        rows = self.sliced.withColumn("_value", value)
        slice_keys = [*self.keys, "_slice"]
        sort_key = when(col("_value").isNotNull(), struct(*self.order))
        boundary_values = rows.groupBy(*slice_keys).agg(
            boundary_agg("_value", sort_key).alias("_value")
        )
        fallbacks = boundary_values.select(
            *slice_keys, nearest_non_null(self.keys, ["_slice"]).alias("_beyond")
        )
        nearest_value = coalesce(nearest_non_null(slice_keys, self.order), "_beyond")
        result = (
            rows.join(fallbacks, slice_keys)
            .withColumn(output_col, nearest_value)
            .drop("_value", "_beyond")
        )
        return replace(self, sliced=result)

    def with_running_sums(self, **sum_cols: str) -> "OrderedRows":
        """Add running sums per key, including the current row, given as `output_col="input_col"`."""
        slice_keys = [*self.keys, "_slice"]
        across_slices = Window.partitionBy(*self.keys).orderBy("_slice")
        within_slice = Window.partitionBy(*slice_keys).orderBy(*self.order)
        slice_totals = self.sliced.groupBy(*slice_keys).agg(
            *(F.sum(c).alias(n) for n, c in sum_cols.items())
        )
        offsets = struct(
            *((F.sum(n).over(across_slices) - col(n)).alias(n) for n in sum_cols)
        )
        rows = self.sliced.join(
            slice_totals.select(*slice_keys, offsets.alias("_earlier")), slice_keys
        )
        running_sums = {
            n: col("_earlier")[n] + F.sum(c).over(within_slice)
            for n, c in sum_cols.items()
        }
        return replace(self, sliced=rows.withColumns(running_sums).drop("_earlier"))
