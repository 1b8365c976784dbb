"""Repartitioning that reduces shuffle size and keeps partitions small enough to fit in memory.

Shuffle compression relies on similarity between adjacent rows, which drops as a table grows.
Frequent values are therefore dictionary-encoded, at a fixed cost per row. Rare values stay
unencoded, so the dictionaries remain small enough to broadcast and the encoding is lossless.
"""

from collections.abc import Sequence
from functools import partial
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
)

from staylake.session import run_concurrently
from staylake.sources.scratch import materialize

# Aggregating, joining and regrouping in one task takes about 1 KB of memory per row.
ROWS_PER_TASK = 500_000

# Four codes are packed into one 64-bit integer. Code 0 means the values are not encoded.
_CODE_BITS = 16
_CODE_MASK = (1 << _CODE_BITS) - 1


def compression_sort_key(*parts: str) -> Column:
    """Build a sort key that clusters rows by their leading `parts` to improve compression.

    Each part is a SQL column list. The key is a single integer, which sorts far faster than strings.
    """
    bits_per_part = 64 // max(len(parts), 2)
    hashes = (f"hash({part}) & {(1 << bits_per_part) - 1}L" for part in reversed(parts))
    return expr(
        " | ".join(
            f"shiftleft({hash_sql}, {bits_per_part * i})"
            for i, hash_sql in enumerate(hashes)
        )
    )


def plain_repartition(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by `keys`, letting Spark choose the number of partitions."""
    return rows.repartition(*keys)


def compact_repartition(
    rows: DataFrame,
    *keys: Column | str,
    stored: DataFrame,
    coded: Sequence[Sequence[str]],
) -> DataFrame:
    """Like `plain_repartition`, but dictionary-encode the shuffle and scale partitions by row count.

    `coded` lists up to four low-cardinality groups of non-key columns to encode. Value frequencies
    and the row count come from `stored`, a table with similar rows that is cheap to scan.
    """
    if len(coded) * _CODE_BITS > 64:
        raise ValueError(f"at most {64 // _CODE_BITS} groups of columns can be coded")
    spark = rows.sparkSession
    num_tasks = ceil(stored.count() / ROWS_PER_TASK)
    if num_tasks <= 1:
        return rows.repartition(*keys)
    dictionaries = run_concurrently(
        spark,
        *(partial(_build_encoding_dictionary, stored, columns) for columns in coded),
    )
    encoded = _dictionary_encode(rows, dictionaries)
    # Spark sizes tasks by compressed bytes and caps their number at the shuffle partition count.
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if num_tasks > min(shuffle_partitions, spark.sparkContext.defaultParallelism):
        return _dictionary_decode(encoded.repartition(num_tasks, *keys), dictionaries)
    return _dictionary_decode(encoded.repartition(*keys), dictionaries)


def _build_encoding_dictionary(stored: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Map the most frequent `_values` of `columns` to a `_code`, numbered from 1."""
    most_frequent = (
        stored.groupBy(*columns).count().orderBy(desc("count")).limit(_CODE_MASK)
    )
    code = (monotonically_increasing_id() + 1).alias("_code")
    dictionary = most_frequent.coalesce(1).select(
        struct(*columns).alias("_values"), code
    )
    # Materialize so that both sides of the shuffle and any retried task see the same codes.
    return broadcast(materialize(dictionary, "codes"))


def _dictionary_encode(rows: DataFrame, dictionaries: Sequence[DataFrame]) -> DataFrame:
    rows = rows.withColumn("_codes", lit(0).cast("bigint"))
    for i, dictionary in enumerate(dictionaries):
        columns = dictionary.schema["_values"].dataType.names
        joined = rows.join(dictionary, struct(*columns) == col("_values"), "left")
        unencoded_values = {
            name: when(col("_code").isNull(), col(name)) for name in columns
        }
        packed_codes = expr(f"_codes | shiftleft(coalesce(_code, 0), {i * _CODE_BITS})")
        rows = joined.withColumns(unencoded_values | {"_codes": packed_codes}).drop(
            *dictionary.columns
        )
    return rows


def _dictionary_decode(rows: DataFrame, dictionaries: Sequence[DataFrame]) -> DataFrame:
    for i, dictionary in enumerate(dictionaries):
        columns = dictionary.schema["_values"].dataType.names
        code = shiftright("_codes", i * _CODE_BITS).bitwiseAND(_CODE_MASK)
        joined = rows.join(dictionary, code == col("_code"), "left")
        decoded_values = {
            name: coalesce(col("_values")[name], name) for name in columns
        }
        rows = joined.withColumns(decoded_values).drop(*dictionary.columns)
    return rows.drop("_codes")
