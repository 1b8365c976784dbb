"""Tests comparing k-d tree vector search with brute-force scoring."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from staylake.llm import queries
from staylake.llm.statements import TOP_INNER_PRODUCTS_SQL
from staylake.llm.vector_search import (
    TopKResults,
    Euclidean,
    InnerProduct,
    KDTree,
    quantize_vector,
    find_top_k_neighbours,
)
from tests.llm.corpus import add_conflicting_columns
from tests.support import assert_matches_sql, to_tuples

REFERENCE_SCORERS = {
    InnerProduct: lambda q, p: sum(a * b for a, b in zip(q, p)),
    Euclidean: lambda q, p: -sum((a - b) ** 2 for a, b in zip(q, p)),
}


def make_vectors_df(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, vector array<long>")
    )


def brute_force_top_k(points, query_points, k, metric):
    return sorted(
        (query_id, rank, point_id, -neg_score)
        for query_id, q in query_points
        for rank, (neg_score, point_id) in enumerate(
            sorted(
                (-REFERENCE_SCORERS[metric](q, p), n)
                for n, p in points
                if n != query_id
            )[:k],
            1,
        )
    )


@pytest.mark.parametrize("metric", [InnerProduct, Euclidean])
def test_kd_tree_is_exact_and_prunes_most_points_in_low_dimensions(metric):
    points = np.random.default_rng(10).integers(-1000, 1000, (20_000, 3))
    ids = np.arange(len(points))
    query_points = points[:50].astype(float)
    top_k = TopKResults(np.full(50, -np.inf), np.zeros(50, int), k=5)
    num_scored = KDTree(ids, points, leaf_rows=32).search(
        query_points, ids[:50], top_k, metric
    )
    scores = metric.scores(query_points, points.astype(float))
    scores[ids[:50], ids[:50]] = -np.inf
    assert (top_k.ids == np.argsort(-scores, axis=1, kind="stable")[:, :5]).all()
    assert num_scored < scores.size / 10


@pytest.mark.parametrize("metric", [InnerProduct, Euclidean])
def test_top_k_is_exact_with_ties_across_shards_and_blocks(spark, metric):
    rng = np.random.default_rng(11)
    points = list(
        enumerate(rng.integers(-2, 3, (600, 4)).tolist() + [[2, 2, 0, 1]] * 300, -450)
    )
    df = make_vectors_df(spark, points)
    result_df = find_top_k_neighbours(
        df, df.filter("vec_id % 20 = 0"), 7, metric, shard_rows=70, block_rows=20
    )
    query_points = [point for point in points if point[0] % 20 == 0]
    assert sorted(to_tuples(result_df)) == brute_force_top_k(
        points, query_points, 7, metric
    )


def test_ignores_invalid_and_duplicate_rows_and_keeps_large_scores_exact(spark):
    valid_rows = [
        (0, [3_000_000_001, 1]),
        (1, [3_000_000_003, 2]),
        (2, [5]),
        (3, []),
        (4, [1, 1]),
    ]
    ignored_rows = [(4, [1, 1]), (4, [9, 9]), (5, None), (6, [1, None]), (None, [7, 7])]
    df = make_vectors_df(spark, valid_rows + ignored_rows)
    assert sorted(to_tuples(find_top_k_neighbours(df, df, 20))) == brute_force_top_k(
        valid_rows, valid_rows, 20, InnerProduct
    )


def test_quantize_floors_components_and_nulls_non_finite_values(spark):
    values = [0.5, -0.001, math.nan, math.inf, -math.inf, None, 1e30]
    df = spark.range(1).select(lit(values).cast("array<float>").alias("v"))
    assert df.select(quantize_vector("v", 64)).first()[0] == [
        32,
        -1,
        *[None] * 4,
        2**63 - 1,
    ]


def test_empty_points_or_queries_return_empty_result(spark):
    empty_df = make_vectors_df(spark, [])
    single_row_df = make_vectors_df(spark, [(1, [1])])
    assert (
        find_top_k_neighbours(empty_df, single_row_df, 3).isEmpty()
        and find_top_k_neighbours(single_row_df, empty_df, 3).isEmpty()
    )


def test_nearest_vectors_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.01"
    assert_matches_sql(
        queries.nearest_vectors(spark, str(data_dir)), TOP_INNER_PRODUCTS_SQL, data_dir
    )
