"""Top-N selection and deduplication per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    desc,
    inline,
    lit,
    struct,
    when,
)

# Maximum number of batches to pivot into a single row per key for the shuffle.
BATCHES_PER_ROW = 36


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `count` rows per key, numbered from 1 in `rank_col`.

    Spark applies a `row_number` limit both before and after the shuffle, so each map task emits at
    most `count` rows per key regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= count)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row according to `order_by`."""
    return top_per_key(rows, keys, order_by, 1, "_rank").drop("_rank")


def greatest_per_batch(
    rows: DataFrame, key: str, batch_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key and batch, keeping the greatest row by `order_by` (nulls sort lowest).

    Rows are reduced map-side, which avoids skew. With few batches, the shuffle is by key alone, so
    a later window over each key's batches needs no extra shuffle. Eagerly scans `rows` to find the
    distinct batches.
    """
    distinct_batches = (
        rows.select(batch_col).distinct().select(col(batch_col).cast("string"))
    )
    batch_labels = [label for (label,) in distinct_batches.take(BATCHES_PER_ROW + 1)]
    if not 0 < len(batch_labels) <= BATCHES_PER_ROW:
        return first_per_key(rows, [key, batch_col], [desc(name) for name in order_by])
    row_struct = struct(
        *order_by, *(name for name in rows.columns if name not in (key, *order_by))
    )
    batch_values = (
        lit(label).cast(rows.schema[batch_col].dataType)
        for label in sorted(batch_labels, key=str)
    )
    max_per_batch = [
        F.max(when(col(batch_col).eqNullSafe(value), row_struct))
        for value in batch_values
    ]
    pivoted = rows.groupBy(key).agg(array_compact(array(*max_per_batch)).alias("_rows"))
    return pivoted.select(key, inline("_rows")).select(rows.columns)
