"""Bloom filter membership tests that rule out non-matching rows, so only candidates are shuffled.

The filter has a bounded size, so it is safe to broadcast for any number of keys. It has no false
negatives, but its false positive rate rises as it fills, so an exact check must follow.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, coalesce, col, expr, lit

# Maximum number of 64-bit words in a filter, stored one per row.
BLOOM_FILTER_WORDS = 1 << 20


def split_by_bloom_filter(
    rows: DataFrame,
    keys: DataFrame,
    on: Sequence[str],
    num_words: int = BLOOM_FILTER_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those whose `on` columns may be in `keys` and those that cannot be.

    Matching is null-safe. The columns must have the same types on both sides.
    """
    flagged = flag_by_bloom_filter(rows, keys, on, "_possible", num_words)
    return tuple(
        flagged.filter(predicate).drop("_possible")
        for predicate in ("_possible", "NOT _possible")
    )


def flag_by_bloom_filter(
    rows: DataFrame,
    keys: DataFrame,
    on: Sequence[str],
    flag_col: str,
    num_words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Add `flag_col`, which is true for rows that may match `keys`. See `split_by_bloom_filter`."""
    word_index, mask = _bloom_word_and_mask(on, num_words)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    joined = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    might_contain = coalesce("_bits", lit(0)).bitwiseAND(mask) == mask
    return joined.select(*rows.columns, might_contain.alias(flag_col))


def _bloom_word_and_mask(on: Sequence[str], num_words: int) -> tuple[Column, Column]:
    """Return a key's word index and the mask of its three bits within that word."""
    hash_sql = f"xxhash64({', '.join(f'`{name}`' for name in on)})"
    bit_exprs = (
        f"shiftleft(1L, int(shiftright({hash_sql}, {offset}) & 63))"
        for offset in (46, 52, 58)
    )
    return expr(f"pmod({hash_sql}, {num_words})"), expr(" | ".join(bit_exprs))
