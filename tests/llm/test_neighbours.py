"""Tests for nearest-neighbour search against a brute-force inner product matrix."""

import logging
import math
import re

import numpy as np
import pytest

from touchline.llm.neighbours import find_nearest_neighbours


def table(spark, rows):
    vectors_df = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>"
    ).coalesce(2)
    return vectors_df.selectExpr("*", "0 AS id", "0 AS vector", "0 AS score")


def test_recall_with_varying_norms_and_one_third_duplicates(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(3000, 24)) * rng.uniform(0.5, 2, (3000, 1))
    matrix[::3] = matrix[0]
    vectors_df = table(spark, list(enumerate(matrix.tolist())))
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    neighbours_df = find_nearest_neighbours(
        vectors_df, queries_df, 10, sample_queries=50, tile_rows=700
    )
    rows = sorted(neighbours_df.collect())
    scores = np.einsum("id,jd->ij", matrix, matrix)
    np.fill_diagonal(scores, -np.inf)
    exact_neighbours = np.argsort(-scores, axis=1, kind="stable")[:, :10]
    assert [row[:2] for row in rows] == [
        (q, r) for q in range(0, 3000, 20) for r in range(1, 11)
    ]
    assert (
        np.mean([row.vec_id in exact_neighbours[row.query_id] for row in rows]) >= 0.9
    )
    exact_scores = [scores[row.query_id, row.vec_id] for row in rows]
    assert [row.score for row in rows] == pytest.approx(exact_scores, rel=1e-12)
    assert rows == sorted(rows, key=lambda row: (row.query_id, -row.score, row.vec_id))


def generate_clustered_vectors(count):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(count // 50, 32)).repeat(50, axis=0)
    matrix += 0.15 * rng.normal(size=matrix.shape)
    return rng.permutation(matrix / np.linalg.norm(matrix, axis=1, keepdims=True))


def find_exact_neighbours(matrix, k):
    scores = matrix[::20] @ matrix.T
    scores[np.arange(len(scores)), np.arange(0, len(matrix), 20)] = -np.inf
    return np.argsort(-scores, axis=1, kind="stable")[:, :k]


def test_large_norm_outliers_do_not_cause_full_scan(spark, caplog):
    matrix = generate_clustered_vectors(10_000)
    matrix[1:6] *= [[1.5], [2], [10], [10], [1000]]
    vectors_df = table(spark, list(enumerate(matrix.tolist())))
    with caplog.at_level(logging.INFO, "touchline.llm.neighbours"):
        rows = find_nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id % 20 = 0"), 20
        ).collect()
    exact_neighbours = find_exact_neighbours(matrix, 20)
    assert (
        np.mean([row.vec_id in exact_neighbours[row.query_id // 20] for row in rows])
        >= 0.9
    )
    assert float(re.search(r"scores ([\d.]+)% of the rows", caplog.text)[1]) < 10


def test_target_recall_of_one_returns_exact_neighbours(spark):
    matrix = generate_clustered_vectors(2000)
    vectors_df = table(spark, list(enumerate(matrix.tolist())))
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), 5, 1, tile_rows=300
    )
    assert [row.vec_id for row in sorted(neighbours_df.collect())] == list(
        find_exact_neighbours(matrix, 5).flat
    )


def test_vectors_of_different_dimensions_are_searched_separately(spark):
    rows = [
        *enumerate(generate_clustered_vectors(600).tolist()),
        (1000, [1.0, 2.0]),
        (1001, [3.0, 4.0]),
    ]
    neighbours_df = find_nearest_neighbours(
        table(spark, rows), table(spark, rows[::600]), 2
    )
    assert [row[:2] for row in sorted(neighbours_df.collect())] == [
        (0, 1),
        (0, 2),
        (1000, 1),
    ]
    assert max(neighbours_df.collect()) == (1000, 1, 1001, 11.0)


def test_large_duplicate_group_avoids_pairwise_comparison(spark):
    embedding_expr = "if(id = 7, array(-1D, 0D), array(1D, 2D)) AS embedding"
    vectors_df = spark.range(200_000).selectExpr("id AS vec_id", embedding_expr)
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), 3, tile_rows=1000
    )
    expected = [
        (q, r, r - (q > 0), 5.0) for q in range(0, 200_000, 20) for r in (1, 2, 3)
    ]
    assert sorted(neighbours_df.collect()) == expected


def test_ignores_invalid_vectors_and_returns_all_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [2.0, 1.0]),
        (2, [2.0, -1.0]),
        (3, [-1.0, 0.0]),
        (3, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [9.0, 9.0, 9.0],
    ]
    vectors_df = table(
        spark, [*valid_rows, (None, [5.0, 5.0]), *enumerate(invalid_vectors, 10)]
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id >= 10"), 20
    )
    assert sorted(neighbours_df.collect()) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_empty_result_when_no_neighbours_exist(spark, rows):
    neighbours_df = find_nearest_neighbours(table(spark, rows), table(spark, rows), 5)
    assert neighbours_df.collect() == [] and neighbours_df.columns == [
        "query_id",
        "rank",
        "vec_id",
        "score",
    ]
