"""Exact top-k search over integer vectors, with one KD-tree per shard.

Queries are grouped into blocks and run against the shards in rounds, each of which increases the
total number of shards searched eightfold. A query's k-th best result is its threshold for the next
round. This allows pruning from the root of each tree and limits the candidates that a round emits
to a small multiple of k.
"""

import heapq
import math
import pickle
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exists,
    explode,
    floor,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from staylake.llm.arrays import expand_indices
from staylake.sources.scratch import materialize
from staylake.workers import ship_package

LEAF_SIZE = 256

_QUERY_BATCH_SIZE = 512
_SHARD_GROWTH_FACTOR = 8
_INT64_INFO = np.iinfo(np.int64)


class InnerProduct:
    """Scores a point by its inner product with the query."""

    @staticmethod
    def scores(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        return queries @ points.T

    @staticmethod
    def bounds(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return each query's maximum score in a bounding box, attained at one of its corners."""
        return queries @ low + np.maximum(queries, 0) @ (high - low)


class Euclidean:
    """Scores a point by its negative squared distance from the query."""

    @staticmethod
    def scores(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        return (
            2 * queries @ points.T
            - (points**2).sum(axis=1)
            - (queries**2).sum(axis=1)[:, None]
        )

    @staticmethod
    def bounds(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return each query's maximum score in a bounding box, attained at the nearest point."""
        return -((queries - np.clip(queries, low, high)) ** 2).sum(axis=1)


Metric = type[InnerProduct] | type[Euclidean]


class TopKResults:
    """The running top-k results for each query, best first.

    A query's slots are initialised to its threshold: the score and id that a result must outrank.
    """

    def __init__(self, threshold_scores: np.ndarray, threshold_ids: np.ndarray, k: int):
        self.scores = np.repeat(threshold_scores[:, None], k, axis=1)
        self.ids = np.repeat(threshold_ids[:, None], k, axis=1)

    def beaten(
        self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the candidates that outrank their query's current k-th result."""
        kth_score = self.scores[query_idx, -1]
        kth_id = self.ids[query_idx, -1]
        return (scores > kth_score) | ((scores == kth_score) & (ids < kth_id))

    def add(self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge candidates into the top-k results; `query_idx` may contain duplicates."""
        k = self.ids.shape[1]
        affected = np.unique(query_idx)
        query_idx = np.concatenate([np.repeat(affected, k), query_idx])
        scores = np.concatenate([self.scores[affected].ravel(), scores])
        ids = np.concatenate([self.ids[affected].ravel(), ids])
        order = np.lexsort((ids, -scores, query_idx))
        top_k_idx = order[
            np.searchsorted(query_idx[order], affected)[:, None] + np.arange(k)
        ]
        self.scores[affected], self.ids[affected] = scores[top_k_idx], ids[top_k_idx]


class KDTree:
    """A KD-tree that recursively splits points at the median of their widest dimension.

    Node n has children 2n and 2n + 1. Each node stores the minimum bounding box of its points.
    """

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_rows: int = LEAF_SIZE):
        self.width = points.shape[1]
        self.largest = _max_abs_value(points)
        self._boxes = {}
        self._splits = {}
        self._leaves = {}
        stack = [(1, np.argsort(ids))]
        while stack:
            node, rows = stack.pop()
            node_points = points[rows]
            low = node_points.min(axis=0)
            high = node_points.max(axis=0)
            self._boxes[node] = low, high, ids[rows].min()
            if len(rows) <= leaf_rows:
                self._leaves[node] = ids[rows], _downcast_matrix(node_points)
                continue
            dimension = np.argmax(high / 2 - low / 2)
            mid = len(rows) // 2
            rows = rows[np.argsort(node_points[:, dimension], kind="stable")]
            self._splits[node] = dimension, points[rows[mid], dimension]
            stack += [(2 * node, rows[:mid]), (2 * node + 1, rows[mid:])]

    def search(
        self,
        queries: np.ndarray,
        query_ids: np.ndarray,
        top_k: TopKResults,
        metric: Metric,
    ) -> int:
        """Update `top_k` with this tree's points and return the number of scores computed.

        Nearby queries are batched and traverse the tree together in best-first order. A subtree is
        pruned for a query when its bounding box cannot improve on that query's k-th result.
        """
        n_scored = 0
        order = np.argsort(self._home_leaves(queries), kind="stable")
        for batch in np.array_split(order, math.ceil(len(order) / _QUERY_BATCH_SIZE)):
            frontier = [self._visit(1, batch, queries, metric)]
            while frontier:
                _, node, active, bounds = heapq.heappop(frontier)
                active = active[top_k.beaten(active, bounds, self._boxes[node][2])]
                if not len(active):
                    continue
                if node in self._splits:
                    for child in (2 * node, 2 * node + 1):
                        heapq.heappush(
                            frontier, self._visit(child, active, queries, metric)
                        )
                    continue
                ids, points = self._leaves[node]
                scores = metric.scores(queries[active], points.astype(queries.dtype))
                is_candidate = top_k.beaten(active[:, None], scores, ids) & (
                    query_ids[active, None] != ids
                )
                query_idx, point_idx = np.nonzero(is_candidate)
                top_k.add(
                    active[query_idx], scores[query_idx, point_idx], ids[point_idx]
                )
                n_scored += scores.size
        return n_scored

    def _visit(
        self, node: int, active: np.ndarray, queries: np.ndarray, metric: Metric
    ) -> tuple:
        low, high, _ = self._boxes[node]
        bounds = metric.bounds(
            queries[active], low.astype(queries.dtype), high.astype(queries.dtype)
        )
        return -bounds.max(), node, active, bounds

    def _home_leaves(self, queries: np.ndarray) -> np.ndarray:
        node_ids = np.ones(len(queries), np.int64)
        for node, (dimension, median) in sorted(self._splits.items()):
            query_idx = np.flatnonzero(node_ids == node)
            node_ids[query_idx] = 2 * node + (queries[query_idx, dimension] >= median)
        return node_ids


def quantize_vector(vector_col: str, scale: float) -> Column:
    """Quantize each component x to floor(scale * x); null or non-finite components become null."""

    def quantize_component(value: Column) -> Column:
        value = value.cast("double")
        return when(F.abs(value) < math.inf, floor(value * scale))

    return transform(vector_col, quantize_component)


def find_top_k_neighbours(
    points: DataFrame,
    queries: DataFrame,
    k: int,
    metric: Metric = InnerProduct,
    shard_rows: int = 1 << 16,
    block_rows: int = 1 << 14,
) -> DataFrame:
    """Return each query's top `k` neighbours as `query_id`, `rank`, `vec_id`, `score`.

    Both inputs have `vec_id` and an integer array `vector`; other columns are ignored. A query never
    matches its own id. Ties go to the smaller id, and a query with fewer than `k` candidates returns
    them all. Rows with a null id, vector or component are dropped. Rows are deduplicated by id,
    keeping the smallest vector. Shorter vectors are zero-padded. Scores are exact within the int64
    range and are clamped to it. If either input is empty, so is the result.

    A task holds one shard of about `shard_rows` points and one block of about `block_rows` queries.
    """
    spark = points.sparkSession
    ship_package(spark)
    points, queries = materialize(_clean_vectors(points), "points"), materialize(
        _clean_vectors(queries), "queries"
    )
    (n_points, point_width), (n_queries, query_width) = (
        df.agg(count("*"), F.max(size("vector"))).first() for df in (points, queries)
    )
    width = max(point_width or 1, query_width or 1)
    parallelism = spark.sparkContext.defaultParallelism
    n_shards = max(math.ceil(n_points / shard_rows), parallelism)
    n_blocks = max(math.ceil(n_queries / block_rows), 1)

    def build_tree(table: pa.Table) -> KDTree:
        return KDTree(table["vec_id"].to_numpy(), _to_matrix(table["vector"], width))

    def build_query_block(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
        return table.select(["vec_id", "bar", "bar_id"]), _downcast_matrix(
            _to_matrix(table["vector"], width)
        )

    def search_shard(tree_table: pa.Table, block_table: pa.Table) -> pa.Table:
        if not (len(tree_table) and len(block_table)):
            return _build_results_table(*np.zeros((3, 0), np.int64))
        return _search_tree(
            _unpickle_content(tree_table), *_unpickle_content(block_table), k, metric
        )

    trees = materialize(
        _build_pickled_groups(points, n_shards, "shard", build_tree), "trees"
    )
    schema = "query_id bigint, vec_id bigint, score bigint"
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    top_k = spark.createDataFrame([], f"{schema}, rank int").limit(0)
    next_shard = 0
    while next_shard < n_shards:
        shard_range = (
            next_shard,
            min(max(next_shard * _SHARD_GROWTH_FACTOR, 1), n_shards) - 1,
        )
        thresholds = top_k.filter(col("rank") == k).toDF(
            "vec_id", "bar_id", "bar", "rank"
        )
        query_blocks = _build_pickled_groups(
            queries.join(thresholds, "vec_id", "left"),
            n_blocks,
            "block",
            build_query_block,
        )
        left = _replicate_rows(
            trees.filter(col("shard").between(*shard_range)), "block", 0, n_blocks - 1
        )
        right = _replicate_rows(query_blocks, "shard", *shard_range)
        cogrouped = left.groupBy("shard", "block").cogroup(
            right.groupBy("shard", "block")
        )
        candidates = cogrouped.applyInArrow(search_shard, schema).union(
            top_k.drop("rank")
        )
        ranked = candidates.withColumn("rank", row_number().over(rank_window))
        top_k = materialize(ranked.filter(col("rank") <= k), "best")
        next_shard = shard_range[1] + 1
    return top_k.select("query_id", "rank", "vec_id", "score")


def _clean_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(col("vec_id").cast("bigint"), col("vector").cast("array<bigint>"))
    valid = typed.dropna().filter(~exists("vector", isnull))
    return valid.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _build_pickled_groups(
    df: DataFrame, n_groups: int, group_col: str, build: Callable[[pa.Table], object]
) -> DataFrame:
    """Hash-partition rows by id and pickle each group's `build` result into a `content` column."""

    def serialize_group(group: pa.Table) -> pa.Table:
        return pa.table(
            {group_col: group[group_col][:1], "content": [pickle.dumps(build(group))]}
        )

    grouped = df.withColumn(group_col, pmod(xxhash64("vec_id"), lit(n_groups))).groupBy(
        group_col
    )
    return grouped.applyInArrow(serialize_group, f"{group_col} bigint, content binary")


def _replicate_rows(df: DataFrame, group_col: str, first: int, last: int) -> DataFrame:
    group_ids = sequence(lit(first).cast("bigint"), lit(last).cast("bigint"))
    # These rows are few but expensive to process, so Spark must not coalesce their partitions.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn(group_col, explode(group_ids)).repartition(
        n_partitions, "shard", "block"
    )


def _unpickle_content(table: pa.Table):
    return pickle.loads(table["content"][0].as_py())


def _search_tree(
    tree: KDTree, queries: pa.Table, vectors: np.ndarray, k: int, metric: Metric
) -> pa.Table:
    # Doubles represent integers exactly up to 2**53. Long doubles are slower but cover all 64 bits.
    score_bound = tree.width * (tree.largest + _max_abs_value(vectors)) ** 2
    dtype = np.float64 if score_bound < 2**53 else np.longdouble
    threshold_scores = queries["bar"].fill_null(0).to_numpy().astype(dtype)
    threshold_scores[queries["bar"].is_null().to_numpy()] = -np.inf
    threshold_ids = queries["bar_id"].fill_null(0).to_numpy()
    query_ids = queries["vec_id"].to_numpy()

    top_k = TopKResults(threshold_scores, threshold_ids, k)
    tree.search(vectors.astype(dtype), query_ids, top_k, metric)
    is_hit = (top_k.scores != threshold_scores[:, None]) | (
        top_k.ids != threshold_ids[:, None]
    )
    scores = np.clip(
        top_k.scores[is_hit], dtype(_INT64_INFO.min), dtype(_INT64_INFO.max)
    ).astype(np.int64)
    return _build_results_table(
        query_ids[np.nonzero(is_hit)[0]], top_k.ids[is_hit], scores
    )


def _build_results_table(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray
) -> pa.Table:
    return pa.table({"query_id": query_ids, "vec_id": ids, "score": scores})


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[expand_indices(pc.list_value_length(vectors).to_numpy())] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _max_abs_value(matrix: np.ndarray) -> int:
    return max(int(matrix.max()), -int(matrix.min()))


def _downcast_matrix(matrix: np.ndarray) -> np.ndarray:
    return matrix.astype(
        np.min_scalar_type(max(-_max_abs_value(matrix) - 1, _INT64_INFO.min))
    )
