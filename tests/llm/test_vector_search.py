"""Tests for KD-tree vector search, checked against brute-force pairwise scoring."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from groundsill.llm.vector_search import KdTree, quantise, top_inner_products


def table(spark, rows):
    colliding_columns = dict.fromkeys(["score", "rank", "shard", "query_id"], lit("x"))
    return spark.createDataFrame(
        rows, "vec_id bigint, vector array<bigint>"
    ).withColumns(colliding_columns)


def brute_force_top_k(vectors, queries, k):
    def score(a, b):
        return max(-(2**63), min(2**63 - 1, sum(x * y for x, y in zip(a, b))))

    return sorted(
        (query_id, rank, vec_id, -neg_score)
        for query_id, query in queries
        for rank, (neg_score, vec_id) in enumerate(
            sorted((-score(query, v), i) for i, v in vectors if i != query_id)[:k], 1
        )
    )


def search(spark, vectors, queries, k=5, **options):
    return sorted(
        map(
            tuple,
            top_inner_products(
                table(spark, vectors), table(spark, queries), k, **options
            ).collect(),
        )
    )


@pytest.mark.parametrize(("width", "reach"), [(3, 2), (24, 100)])
def test_matches_brute_force_across_shards_and_blocks_with_ties_and_duplicates(
    spark, width, reach
):
    points = np.random.default_rng(width).integers(-reach, reach + 1, (600, width))
    points[::3], points[10] = points[0], 0
    vectors = list(zip(range(-300, 300), points.tolist()))
    actual = search(
        spark, vectors, vectors[::10], shard_rows=100, block_rows=25, leaf_size=4
    )
    assert actual == brute_force_top_k(vectors, vectors[::10], 5)


def test_handles_edge_cases_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, [3]),
        (3, []),
        (4, [-1, 5, 7]),
        (5, [2**62, 1]),
        (6, [2**62, 2]),
        (7, [-(2**63)]),
    ]
    edge_case_rows = [
        (None, [9, 9]),
        (8, None),
        (9, [1, None]),
        (1, [1, 2]),
        (2, [4, 4]),
    ]
    assert search(
        spark,
        valid_rows + edge_case_rows,
        valid_rows + edge_case_rows,
        k=10,
        leaf_size=1,
    ) == brute_force_top_k(valid_rows, valid_rows, 10)


def test_empty_vectors_or_queries_return_no_rows(spark):
    assert search(spark, [], [(1, [1])]) == search(spark, [(1, [1])], []) == []


def test_bounding_boxes_and_propagated_threshold_prune_leaves():
    points = np.random.default_rng(0).integers(-1_000, 1_000, (4_096, 3)).astype(float)
    tree = KdTree(np.arange(4_096), points, leaf_size=16)
    query = np.array([3.0, -2.0, 1.0])
    top_k = tree.search(query, 5, skip_id=-1)
    assert (
        top_k == sorted(zip(-(points @ query), range(4_096)))[:5]
        and tree.leaves_opened <= 8
    )
    tree.leaves_opened = 0
    assert (
        tree.search(query, 5, skip_id=-1, bar=(-6_001, 0)) == []
        and tree.leaves_opened == 0
    )


def test_search_over_identical_vectors_visits_one_leaf():
    tree = KdTree(np.arange(4_096)[::-1], np.ones((4_096, 8)), leaf_size=16)
    assert (
        tree.search(np.ones(8), 3, skip_id=1) == [(-8, 0), (-8, 2), (-8, 3)]
        and tree.leaves_opened == 1
    )


def test_quantise_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    rows = [
        ([0.5, -0.001, 1e300],),
        ([],),
        (None,),
        ([None],),
        ([float("nan")],),
        ([1.0, float("-inf")],),
    ]
    vectors = (
        spark.createDataFrame(rows, "x array<double>")
        .select(quantise(col("x"), 256))
        .collect()
    )
    assert [row[0] for row in vectors] == [
        [128, -1, 2**63 - 1],
        [],
        None,
        None,
        None,
        None,
    ]
