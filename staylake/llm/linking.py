"""Build verified similarity edges from signature collisions without enumerating pairs per bucket.

Buckets with the same leader (best-connected node) are merged into a candidate group, identified by
the `family` column. Exact Jaccard similarity within a group is computed by matrix multiplication,
and each task emits only a spanning forest of the similar pairs.

Groups too large for one task are split into blocks, with the leader replicated to each. Nodes that
connect to the leader within their block are already in one component, so a large group of
near-duplicates takes linear time. Only unmatched nodes (flagged `stray`) are compared with the
remaining blocks, in tiles of two blocks each.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from staylake.llm.arrays import is_run_start, unpack
from staylake.llm.batches import map_partitions
from staylake.llm.collisions import KeyBatch, find_shared_keys
from staylake.llm.words import PackedHashSets
from staylake.operators.components import label_local_components
from staylake.operators.joins import broadcast_if_small, lookup_join, salted_join
from staylake.sources.scratch import materialize

SHINGLE_SET_SCHEMA = "node bigint, size bigint, shingles binary"

# Approximate maximum number of sets per block. Blocks hold fewer when the sets are large.
SETS_PER_BLOCK = 1024
_TYPICAL_SET_SIZE = 512
_MATRIX_CELLS = 1 << 21


def threshold_to_fraction(threshold: float) -> Fraction:
    """Validate a similarity threshold and convert it to the fraction matching its decimal value."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"a similarity threshold lies above 0 and up to 1, not at {threshold}"
        )
    return Fraction(threshold).limit_denominator(1_000_000)


def build_verified_edges(
    buckets: DataFrame,
    load_shingle_sets: Callable[[DataFrame], DataFrame],
    threshold: Fraction,
    sets_per_block: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Return edges (`a`, `b`) that put similar nodes sharing a bucket in the same component.

    Nodes are connected only if a path of similar pairs links them. `buckets` has columns `bucket`,
    `node` and `spare`, where each node must share more than `spare` buckets with any similar node.
    `load_shingle_sets` maps a materialized DataFrame of `node` values, possibly with duplicates, to
    their shingle sets (`SHINGLE_SET_SCHEMA`).
    """
    members = materialize(_build_candidate_groups(buckets), "families")
    sets = materialize(load_shingle_sets(members.select("node")), "sets")
    df = sets.join(broadcast_if_small(members), "node")
    large_groups = materialize(
        _count_blocks(df, sets_per_block, "blocks").filter("blocks > 1"), "crowded"
    )
    df = _with_candidate_group(df, large_groups).fillna({"blocks": 1})

    assigned_block = array(_block_id("blocks"))
    all_blocks = sequence(lit(0), col("blocks") - 1)
    tile_ids = when(col("node") == col("family"), all_blocks).otherwise(assigned_block)
    edges = materialize(_compare_in_tiles(df, tile_ids, threshold), "links")
    if not large_groups.isEmpty():
        large_group_nodes = (
            _with_candidate_group(edges, large_groups)
            .filter("blocks > 1")
            .drop("label")
            .distinct()
        )
        extra_edges = _compare_unmatched_nodes(
            materialize(large_group_nodes, "crowds"), sets, threshold, sets_per_block
        )
        edges = edges.unionByName(extra_edges)
    return edges.selectExpr("node AS a", "label AS b")


def count_similar_neighbours(
    sets: DataFrame, threshold: Fraction, sets_per_block: int = SETS_PER_BLOCK
) -> DataFrame:
    """For each `node`, sum the `weight` of the other similar nodes in its `family`.

    `sets` is a materialized DataFrame with `SHINGLE_SET_SCHEMA` plus `family` and `weight`. Every
    pair of blocks in a group is compared in a tile, so the cost is quadratic in the group size, but
    node pairs are never expanded into rows.
    """

    def count_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for table, tiles in _iter_complete_tiles(batches):
            side, weight = table["side"].to_numpy(), table["weight"].to_numpy()
            neighbour_counts = [
                (is_similar & (side[rows][band, None] != side[rows])) @ weight[rows]
                for rows, tile in tiles
                for band, is_similar in _iter_similarity_bands(tile, threshold)
            ]
            yield {"node": table["node"], "partners": np.concatenate(neighbour_counts)}

    df = _with_candidate_group(
        sets, materialize(_count_blocks(sets, sets_per_block, "blocks"), "blocks")
    )
    block_id = _block_id("blocks")
    num_blocks = col("blocks")
    tiled_df = df.withColumn(
        "tile", explode(_tile_ids(block_id, num_blocks, num_blocks))
    )
    # Count within-block pairs only in the diagonal tile, where the block is compared with itself.
    side = when(col("tile") == block_id * num_blocks + block_id, col("node")).otherwise(
        block_id
    )
    partial_counts = _map_tiles(
        tiled_df.withColumn("side", side),
        count_neighbours,
        "node bigint, partners bigint",
    )
    return partial_counts.groupBy("node").agg(F.sum("partners").alias("partners"))


def _build_candidate_groups(buckets: DataFrame) -> DataFrame:
    """Return (`family`, `node`) rows such that any two similar nodes in a bucket share a group."""
    buckets = materialize(buckets, "buckets")
    bucket_sizes = materialize(
        buckets.groupBy("bucket").agg(count("*").alias("size")), "bucket-sizes"
    )
    join_keys = {"bucket": col("bucket")}

    # Prefix filter: a similar pair keeps its smallest shared bucket when both nodes drop their
    # `spare` largest. This prunes buckets caused only by a common line or passage.
    largest_first = Window.partitionBy("node", "spare").orderBy(desc("size"), "bucket")
    filtered_buckets = (
        salted_join(buckets, bucket_sizes, join_keys, ["node"])
        .withColumn("weight", F.sum("size").over(Window.partitionBy("node")))
        .withColumn("place", row_number().over(largest_first))
        .filter("place > spare")
    )
    filtered_buckets = materialize(
        filtered_buckets.select("bucket", "node", "weight"), "telling-buckets"
    )

    leaders = filtered_buckets.groupBy("bucket").agg(
        F.max(struct("weight", "node")).alias("leader"), count("*").alias("size")
    )
    leaders = materialize(leaders.filter("size > 1").drop("size"), "leaders")
    node_leaders = salted_join(filtered_buckets, leaders, join_keys, ["node"]).select(
        "node", "leader"
    )
    node_leaders = materialize(
        node_leaders.filter("leader IS NOT NULL").distinct(), "followers"
    )

    # Reassign each leader's nodes to its own best leader, so most nodes belong to only one group.
    best_leaders = node_leaders.groupBy("node").agg(
        F.max("leader")["node"].alias("family")
    )
    best_leaders = materialize(
        best_leaders.withColumnRenamed("node", "head"), "best-leaders"
    )
    joined = lookup_join(
        node_leaders, best_leaders, {"head": col("leader.node")}, ["node"]
    )
    return joined.select(
        "family", explode(array("node", "family")).alias("node")
    ).distinct()


def _compare_unmatched_nodes(
    members: DataFrame, sets: DataFrame, threshold: Fraction, sets_per_block: int
) -> DataFrame:
    """Compare unmatched nodes in multi-block groups with each other and all other group members."""
    member_sets = sets.join(broadcast_if_small(members.select("node")), "node", "semi")
    candidates = members.join(
        _filter_by_shared_shingles(member_sets, threshold), "node", "semi"
    )
    df = sets.join(broadcast_if_small(materialize(candidates, "hopeful")), "node")
    block_counts = materialize(
        _count_blocks(df.filter("stray"), sets_per_block, "stray_blocks"), "strays"
    )
    df = _with_candidate_group(df, block_counts).filter("stray_blocks > 0")

    # Unmatched nodes fill the first blocks and are compared with every block. Matched nodes are
    # compared only with those first blocks.
    is_unmatched = col("stray")
    unmatched_blocks = col("stray_blocks")
    block_id = when(is_unmatched, _block_id("stray_blocks")).otherwise(
        unmatched_blocks + _block_id("blocks")
    )
    num_blocks = unmatched_blocks + when(is_unmatched, col("blocks")).otherwise(0)
    return _compare_in_tiles(
        df, _tile_ids(block_id, num_blocks, unmatched_blocks), threshold
    )


def _filter_by_shared_shingles(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return nodes that share enough shingles with all other nodes combined to reach `threshold`."""

    def extract_shingle_keys(batch: pa.RecordBatch) -> KeyBatch:
        batch_sets = PackedHashSets(*unpack(batch["text"], np.uint64))
        nodes = np.repeat(batch["node"].to_numpy(), batch_sets.sizes)
        return KeyBatch(
            batch_sets.hashes, nodes, np.repeat(batch_sets.sizes, batch_sets.sizes)
        )

    total_shingles = sets.agg(F.sum("size")).first()[0]
    shared = find_shared_keys(
        sets.selectExpr("node", "shingles AS text"),
        extract_shingle_keys,
        total_shingles,
    )
    counts = shared.groupBy("owner", col("tag").cast("bigint").alias("size")).count()
    has_min_overlap = (
        col("count") * threshold.denominator >= col("size") * threshold.numerator
    )
    return counts.filter(has_min_overlap).selectExpr("owner AS node")


def _count_blocks(df: DataFrame, sets_per_block: int, output_column: str) -> DataFrame:
    weighted_size = F.sum(1 + col("size") / _TYPICAL_SET_SIZE)
    # Cap the block count: two sets must share a task to be compared, however large they are.
    num_blocks = ceil(least(weighted_size / sets_per_block, count("*") / 2))
    return df.groupBy("family").agg(num_blocks.alias(output_column))


def _block_id(count_column: str) -> Column:
    return pmod(xxhash64("node"), col(count_column))


def _tile_ids(block_id: Column, num_blocks: Column, width: Column) -> Column:
    """Return the ids of the tiles pairing `block_id` with each of the first `num_blocks` blocks.

    The smaller block id of each pair must be less than `width`.
    """
    other_ids = sequence(lit(0), num_blocks - 1)
    return transform(
        other_ids,
        lambda other: greatest(block_id, other) * width + least(block_id, other),
    )


def _with_candidate_group(df: DataFrame, stored: DataFrame) -> DataFrame:
    return lookup_join(df, stored, {"family": col("family")}, ["node"])


def _compare_in_tiles(
    df: DataFrame, tile_ids: Column, threshold: Fraction
) -> DataFrame:
    """Replicate each set to its tiles and label it with its component's root node in each tile."""

    def label_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for table, tiles in _iter_complete_tiles(batches):
            group_ids = table["family"].to_numpy()
            nodes = table["node"].to_numpy()
            roots = np.concatenate(
                [
                    rows.start + _label_components(tile, threshold)
                    for rows, tile in tiles
                ]
            )
            is_unmatched = ~np.isin(roots, roots[nodes == group_ids])
            yield {
                "family": group_ids,
                "node": nodes,
                "label": nodes[roots],
                "stray": is_unmatched,
            }

    tiled_df = df.select("family", "node", "shingles", explode(tile_ids).alias("tile"))
    return _map_tiles(
        tiled_df, label_nodes, "family bigint, node bigint, label bigint, stray boolean"
    )


def _map_tiles(tiled_df: DataFrame, func: Callable, schema: str) -> DataFrame:
    sorted_df = tiled_df.repartition("family", "tile").sortWithinPartitions(
        "family", "tile", "node"
    )
    return map_partitions(sorted_df, func, schema)


def _iter_complete_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, Iterator[tuple[slice, PackedHashSets]]]]:
    """Regroup sorted batches into tables of complete tiles, with each tile's row slice and sets."""

    def iter_tiles(
        table: pa.Table, bounds: list[int]
    ) -> Iterator[tuple[slice, PackedHashSets]]:
        hashes, offsets = unpack(table["shingles"], np.uint64)
        for start, end in pairwise(bounds):
            tile_offsets = offsets[start : end + 1]
            yield slice(start, end), PackedHashSets(
                hashes[tile_offsets[0] : tile_offsets[-1]],
                tile_offsets - tile_offsets[0],
            )

    pending: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        bounds = np.flatnonzero(
            is_run_start(table["family"].to_numpy(), table["tile"].to_numpy())
        )
        if len(bounds) > 1:
            yield table.slice(0, bounds[-1]), iter_tiles(table, bounds.tolist())
        pending = table.slice(bounds[-1]).to_batches()
    if pending:
        table = pa.Table.from_batches(pending)
        yield table, iter_tiles(table, [0, len(table)])


def _iter_similarity_bands(
    sets: PackedHashSets, threshold: Fraction
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the pairwise `Jaccard >= threshold` mask in row bands. The diagonal is not meaningful."""
    sizes = sets.sizes
    intersections = _intersection_sizes(sets)
    step = max(_MATRIX_CELLS // 8 // len(sizes), 1)
    for band in (slice(start, start + step) for start in range(0, len(sizes), step)):
        intersection = intersections[band].astype(np.int64)
        union = sizes[band, None] + sizes - intersection
        yield band, intersection * threshold.denominator >= union * threshold.numerator


def _label_components(sets: PackedHashSets, threshold: Fraction) -> np.ndarray:
    """Label each set with the lowest index in its connected component of the similarity graph."""
    roots = np.arange(len(sets.sizes))
    for band, is_similar in _iter_similarity_bands(sets, threshold):
        pairs = np.argwhere(is_similar & (roots[band, None] != roots)) + [band.start, 0]
        roots = label_local_components(len(roots), roots[pairs])[roots]
    return roots


def _intersection_sizes(sets: PackedHashSets) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. The diagonal is not meaningful."""
    num_sets = len(sets.sizes)
    order = np.argsort(sets.hashes)
    is_first = is_run_start(sets.hashes[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    row = np.repeat(np.arange(num_sets), sets.sizes)[order[is_shared]]
    column = np.cumsum(is_first[is_shared]) - 1

    intersections = np.zeros((num_sets, num_sets), np.int32)
    width = max(_MATRIX_CELLS // num_sets, 1)
    for start, end in pairwise(
        [*np.flatnonzero(is_run_start(column // width)), len(column)]
    ):
        incidence = np.zeros((num_sets, column[end - 1] % width + 1), np.float32)
        incidence[row[start:end], column[start:end] % width] = 1
        intersections += (incidence @ incidence.T).astype(np.int32)
    return intersections
