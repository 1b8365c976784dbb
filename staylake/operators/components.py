"""Partition-aware connected components using alternating star steps (Kiveris et al., 2014).

Nodes are hash-partitioned, and every edge points from a `node` to a smaller `label`. Neither step
adds edges. Between steps, each partition links only one node per component to the component's root
(Park et al., 2016), so a component of any size stays distributed across all partitions.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    lit,
    pmod,
    xxhash64,
)

from staylake.sources.scratch import materialize
from staylake.workers import ship_package

EDGES_PER_PART = 500_000

_EDGE_SCHEMA = "node bigint, label bigint"


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a materialized table of each `node` and its component `label`.

    `edges` has the bigint columns `a` and `b`. The label is the component's smallest node.
    Self-loops and edges with a null endpoint are ignored. The number of iterations is logarithmic
    in the length of the longest path.
    """
    spark = edges.sparkSession
    ship_package(spark)
    edges = materialize(
        edges.filter("a != b").selectExpr("a AS node", "b AS label"), "edges"
    )
    num_partitions = max(
        math.ceil(edges.count() / EDGES_PER_PART), spark.sparkContext.defaultParallelism
    )

    def add_partition_ids(df: DataFrame) -> DataFrame:
        endpoints = ("node", "label")
        partition_ids = (
            pmod(xxhash64(c), lit(num_partitions)).alias(f"{c}_part") for c in endpoints
        )
        return df.select(*endpoints, *partition_ids)

    # Merge locally before the first shuffle to reduce skew from high-degree nodes.
    edges = add_partition_ids(edges).mapInArrow(
        _merge_components_per_batch, _EDGE_SCHEMA
    )
    while True:
        merged_df = (
            add_partition_ids(edges)
            .groupBy("node_part")
            .applyInArrow(_merge_components, _EDGE_SCHEMA)
        )
        edge_partitions = explode(array_distinct(array("node_part", "label_part")))
        grouped = (
            add_partition_ids(merged_df)
            .withColumn("part", edge_partitions)
            .groupBy("part")
        )
        labels_df = grouped.applyInArrow(
            _jump_pointers, f"{_EDGE_SCHEMA}, root bigint, settled boolean"
        )
        edges = materialize(labels_df, "labels")
        if not edges.filter(~col("settled")).count():
            return edges.selectExpr("node", "root AS label")


def label_local_components(num_nodes: int, endpoints: np.ndarray) -> np.ndarray:
    """Label each in-memory node with the smallest node connected to it by the `endpoints` pairs."""
    root = np.arange(num_nodes)
    while len(endpoints):
        np.minimum.at(root, endpoints.max(axis=1), endpoints.min(axis=1))
        root = _compress_paths(root)
        endpoints = root[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    return root


def _compress_paths(parent: np.ndarray) -> np.ndarray:
    while not np.array_equal(parent, parent[parent]):
        parent = parent[parent]
    return parent


def _index_edges(edges: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted nodes, their partition ids, and the edges as pairs of node indices."""
    pairs = np.column_stack([edges["node"], edges["label"]])
    nodes, first_idx, endpoints = np.unique(
        pairs.ravel(), return_index=True, return_inverse=True
    )
    partition_ids = np.column_stack([edges["node_part"], edges["label_part"]]).ravel()[
        first_idx
    ]
    return nodes, partition_ids, endpoints.reshape(-1, 2)


def _merge_components(edges: pa.Table) -> pa.Table:
    """Link nodes to the smallest connected node in their partition, and link those to the root."""
    nodes, partition_ids, endpoints = _index_edges(edges)
    node_idx = np.arange(len(nodes))
    root = label_local_components(len(nodes), endpoints)
    _, local_roots, group_idx = np.unique(
        partition_ids * len(nodes) + root, return_index=True, return_inverse=True
    )
    parent = np.where(local_roots[group_idx] == node_idx, root, local_roots[group_idx])
    return pa.table(
        {"node": nodes[parent != node_idx], "label": nodes[parent[parent != node_idx]]}
    )


def _merge_components_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _merge_components(pa.table(batch)).to_batches()


def _jump_pointers(edges: pa.Table) -> pa.Table:
    """Repoint each edge targeting this partition to `root`, the smallest node its target reaches.

    Local nodes advance only as far as the partition boundary, so that one boundary node represents
    the rest. The partition has converged (`settled`) if no local node has two parents and all edges
    from other partitions target roots. Once every partition has converged, `root` is the smallest
    node of the component.
    """
    nodes, partition_ids, endpoints = _index_edges(edges)
    is_local = partition_ids == edges["part"][0].as_py()
    child, target = np.divmod(
        np.unique(endpoints[:, 0] * len(nodes) + endpoints[:, 1]), len(nodes)
    )
    node_idx = np.arange(len(nodes))
    parent = np.arange(len(nodes))
    np.minimum.at(parent, child, target)
    is_root = parent == node_idx

    multi_parent_nodes = child[is_local[child] & (parent[child] != target)]
    child = child[is_local[target]]
    target = target[is_local[target]]
    converged = len(multi_parent_nodes) == 0 and bool(
        (is_local[child] | is_root[target]).all()
    )
    # Roots label themselves. One multi-parent node also gets a self-loop, so that the convergence
    # flag is emitted even if there are no other output rows.
    self_loops = np.concatenate(
        [np.flatnonzero(is_local & is_root), multi_parent_nodes[:1]]
    )
    child = np.concatenate([child, self_loops])
    target = np.concatenate([target, self_loops])
    root = _compress_paths(parent)[target]
    boundary = _compress_paths(np.where(is_local[parent], parent, node_idx))[target]
    label = np.where(is_local[child], boundary, root)
    columns = {"node": nodes[child], "label": nodes[label], "root": nodes[root]}
    return pa.table(columns | {"settled": np.full(len(child), converged)})
