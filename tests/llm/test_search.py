"""Tests for exact and approximate vector search against a brute-force reference."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import numpy as np
import pytest

from tallyhouse.llm import neighbours, queries
from tallyhouse.llm.exact_search import (
    ColumnarVectors,
    quantize,
    find_pairs_above_threshold,
    top_inner_products,
)
from tallyhouse.llm.kmeans_tree import KMeansTree
from tallyhouse.runtime.tables import create_literal_df
from tests.support import assert_rows_equal

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def make_invalid_vectors(dim: int) -> list[tuple]:
    invalid_vectors = [
        None,
        [],
        [1.0],
        *[[value] + [1.0] * (dim - 1) for value in (None, math.nan, -math.inf, 1e300)],
    ]
    return [*enumerate(invalid_vectors, 9_000), (None, [1.0] * dim)]


def brute_force_knn(
    points: np.ndarray, query_ids: range, k: int, cost_fn
) -> list[tuple]:
    results = []
    for query_id in query_ids:
        candidates = sorted(
            (cost, vec_id)
            for vec_id, cost in enumerate(cost_fn(points, points[query_id]).tolist())
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, cost)
            for rank, (cost, vec_id) in enumerate(candidates[:k], 1)
        ]
    return results


def distance(points: np.ndarray, query: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(points - query).sum(axis=1))


@pytest.mark.parametrize("floor", [-1e9, 0, 400, 900])
def test_pruning_keeps_all_pairs_above_threshold(floor):
    query_vectors, vectors = np.split(
        np.random.default_rng(0).integers(-9, 10, (530, 61)).astype(float), [30]
    )
    query_ids, vec_ids, scores = find_pairs_above_threshold(
        ColumnarVectors.of(query_vectors),
        ColumnarVectors.of(vectors),
        np.full(30, float(floor)),
    )
    products = query_vectors @ vectors.T
    assert np.array_equal(
        [query_ids, vec_ids], np.nonzero(products > floor)
    ) and np.array_equal(scores, products[query_ids, vec_ids])


@pytest.mark.parametrize("scale", [2, 10**8])
def test_exact_search_across_blocks_with_ties_and_invalid_vectors(spark, scale):
    points = np.random.default_rng(1).normal(size=(300, 11))
    points[::3], points[7] = points[0], 0
    rows = [
        *enumerate(points.tolist()),
        (4, points[4].tolist()),
        *make_invalid_vectors(11),
    ]
    vectors_df = create_literal_df(spark, rows, VECTOR_SCHEMA).selectExpr(
        "*", "1 AS id", "2 AS vector", "3 AS score"
    )
    vectors_df = vectors_df.withColumn("embedding", quantize("embedding", scale))
    expected = brute_force_knn(
        np.floor(scale * points).astype(np.int64),
        range(0, 300, 2),
        5,
        lambda vectors, query: -vectors @ query,
    )
    actual_df = top_inner_products(
        vectors_df, vectors_df.filter("vec_id % 2 = 0"), 5, block_rows=100
    )
    assert_rows_equal(actual_df, [(*fields, -cost) for *fields, cost in expected])


def test_exact_search_matches_reference_sql(spark, sample):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{sample.path('embeddings')}'"
        )
        expected = connection.sql(
            Path(__file__).with_name("embedding_top_products.sql").read_text()
        ).fetchall()
    assert_rows_equal(queries.embedding_top_products(spark, sample.folder), expected)


def test_best_bin_first_visits_each_leaf_once_and_nearby_leaves_early():
    points = np.random.default_rng(2).normal(size=(2_000, 3))
    tree = KMeansTree.fit(points, branching=4, leaf_points=10)
    leaves = tree.leaves_of(points)
    visit_orders = [list(tree.best_bin_first(point)) for point in points[:50]]
    assert sorted(visit_orders[0]) == [
        node
        for node, child_count in enumerate(np.diff(tree.first_child))
        if not child_count
    ]
    assert (
        len(visit_orders[0]) > 100
        and np.median([order.index(leaf) for order, leaf in zip(visit_orders, leaves)])
        <= 1
    )


def test_calibrated_search_meets_recall_without_full_scan(spark):
    points = np.random.default_rng(3).normal(size=(3_000, 12))
    points[::3] = points[0]
    vectors_df = create_literal_df(
        spark, [*enumerate(points.tolist()), *make_invalid_vectors(12)], VECTOR_SCHEMA
    ).selectExpr("*", "1 AS leaf")
    valid_vectors = neighbours.filter_valid_vectors(vectors_df, "vec_id", "embedding")
    query_vectors = neighbours.filter_valid_vectors(
        vectors_df.filter("vec_id % 5 = 0"), "vec_id", "embedding", 12
    )
    index = neighbours.build_index(
        valid_vectors, branching=8, leaf_points=8, sample_values=12_000, block_rows=400
    )
    num_probes = neighbours.calibrate_probes(
        index, query_vectors, 10, 0.95, sample_size=100
    ).visits
    actual = sorted(
        map(tuple, neighbours.search(index, query_vectors, 10, num_probes).collect())
    )

    expected = brute_force_knn(points, range(0, 3_000, 5), 10, distance)
    assert (
        index.rows.count == 3_000
        and max(map(len, index.blocks.values())) > 1
        and num_probes < len(index.blocks) / 2
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected] and actual[
        :10
    ] == expected[:10]
    assert len(
        {(q, v) for q, _, v, _ in actual} & {(q, v) for q, _, v, _ in expected}
    ) >= 0.92 * len(expected)
    assert [row[3] for row in actual] == pytest.approx(
        [math.dist(points[q], points[v]) for q, _, v, _ in actual], 1e-14
    )


def test_returns_all_valid_neighbours_when_fewer_than_k(spark):
    rows = [
        (0, [1e9, 1.0]),
        (0, [1e9, 1.0]),
        (1, [1e9, 1.5]),
        (2, [1e9, 0.5]),
        (3, [0.0, -0.0]),
        *make_invalid_vectors(2),
    ]
    vectors_df = create_literal_df(spark, rows, VECTOR_SCHEMA)
    assert_rows_equal(
        neighbours.nearest_neighbours(vectors_df, vectors_df.filter("vec_id = 0"), 10),
        [(0, 1, 1, 0.5), (0, 2, 2, 0.5)],
    )


@pytest.mark.parametrize("search", [neighbours.nearest_neighbours, top_inner_products])
def test_empty_input_returns_no_rows(spark, search):
    empty_df = create_literal_df(spark, [], VECTOR_SCHEMA)
    assert search(empty_df, empty_df, 3).collect() == []
