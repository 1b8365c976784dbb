"""Detection of hashes shared by multiple owners, with hundreds of hashes per document.

Nearly all hashes are unique, so they are shuffled in packed blocks and only the shared ones are
expanded into rows. To avoid skew from hot keys, each batch sends only a hash's minimum and maximum
owners to its shard. The other owners are already known to collide and go to salted groups.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from staylake.llm.arrays import pack, is_run_start, unpack
from staylake.llm.batches import map_partitions, slice_batches

KEYS_PER_SHARD = 1 << 19

_BLOCK_SCHEMA = "shard bigint, salt bigint, keys binary, owners binary, tags binary"


class KeyBatch(NamedTuple):
    """Parallel arrays of unsigned 64-bit keys, 64-bit owner ids and caller-defined 32-bit tags."""

    keys: np.ndarray
    owners: np.ndarray
    tags: np.ndarray


def find_shared_keys(
    df: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], KeyBatch],
    estimated_key_count: float,
) -> DataFrame:
    """Return `key`, `owner` and `tag` for keys with multiple owners; `first` flags the minimum owner.

    `extract_keys` receives slices of `df`, bounded by `text` size. `estimated_key_count` is roughly
    how many keys it returns in total. It only affects the shard count, and so the memory per task.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_shards = max(math.ceil(estimated_key_count / KEYS_PER_SHARD), parallelism)

    def shard_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in _buffer_keys(map(extract_keys, slice_batches(batches))):
            min_owner, max_owner = _owner_range(batch)
            is_resolved = (min_owner < batch.owners) & (batch.owners < max_owner)
            yield _encode_blocks(
                batch, np.flatnonzero(~is_resolved), num_shards, salt=None
            )
            yield _encode_blocks(
                batch,
                np.flatnonzero(is_resolved),
                num_shards,
                salt=int(batch.owners[0]),
            )

    by_shard = map_partitions(df, shard_keys, _BLOCK_SCHEMA).groupBy("shard", "salt")
    return by_shard.applyInArrow(
        _find_collisions, "key bigint, owner bigint, tag int, first boolean"
    )


def _buffer_keys(batches: Iterable[KeyBatch]) -> Iterator[KeyBatch]:
    buffer, key_count = [], 0
    for batch in batches:
        buffer.append(batch)
        key_count += len(batch.keys)
        if key_count >= KEYS_PER_SHARD:
            yield KeyBatch(*map(np.concatenate, zip(*buffer)))
            buffer, key_count = [], 0
    if key_count:
        yield KeyBatch(*map(np.concatenate, zip(*buffer)))


def _owner_range(batch: KeyBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum owner of each entry's key."""
    order = np.argsort(batch.keys)
    is_new_key = is_run_start(batch.keys[order])
    group_ids = np.empty(len(order), np.int64)
    group_ids[order] = np.cumsum(is_new_key) - 1
    owners = batch.owners[order]
    starts = np.flatnonzero(is_new_key)
    return (
        np.minimum.reduceat(owners, starts)[group_ids],
        np.maximum.reduceat(owners, starts)[group_ids],
    )


def _encode_blocks(
    batch: KeyBatch, indices: np.ndarray, num_shards: int, salt: int | None
) -> dict:
    shard_ids = (batch.keys[indices] % np.uint64(num_shards)).astype(
        np.min_scalar_type(num_shards)
    )
    # A stable sort keeps an owner's entries adjacent, so its id and tag compress to a few bits.
    order = np.argsort(shard_ids, kind="stable")
    shard_ids, indices = shard_ids[order], indices[order]
    starts = np.flatnonzero(is_run_start(shard_ids))
    offsets = np.append(starts, len(shard_ids))
    compress = zstandard.ZstdCompressor(level=1).compress
    columns = {"shard": shard_ids[starts], "salt": [salt] * len(starts)}
    for name, values in (
        ("owners", batch.owners),
        ("tags", batch.tags.astype(np.int32)),
    ):
        columns[name] = [
            compress(block.as_buffer()) for block in pack(values[indices], offsets)
        ]
    return columns | {"keys": pack(batch.keys[indices], offsets)}


def _decompress_column(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    decompress = zstandard.ZstdDecompressor().decompress
    return np.frombuffer(b"".join(map(decompress, column.to_pylist())), dtype)


def _find_collisions(blocks: pa.Table) -> pa.Table:
    keys, _ = unpack(blocks["keys"], np.int64)
    batch = KeyBatch(
        keys,
        _decompress_column(blocks["owners"], np.int64),
        _decompress_column(blocks["tags"], np.int32),
    )
    columns = {"key": batch.keys, "owner": batch.owners, "tag": batch.tags}
    if blocks["salt"][0].is_valid:
        return pa.table({**columns, "first": np.zeros(len(batch.keys), bool)})
    min_owner, max_owner = _owner_range(batch)
    return pa.table({**columns, "first": batch.owners == min_owner}).filter(
        min_owner != max_owner
    )
