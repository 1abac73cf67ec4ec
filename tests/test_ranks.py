"""Test distributed ranks, quantiles and row numbering against in-memory sorting with NumPy."""

from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as search_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.operators import ranks
from tallyhouse.operators.ordering import (
    with_global_row_number,
    with_global_lag,
    with_range_buckets,
)
from tallyhouse.operators.quantiles import (
    box_plot_stats,
    describe,
    per_mille_quantiles,
    quantiles,
)
from tallyhouse.runtime.tables import create_literal_df
from tests.support import as_tuples, assert_rows_equal

RNG = np.random.default_rng(1)
SAMPLE_COLUMNS = {
    "continuous": RNG.normal(0, 15, 1500),
    "tied": RNG.poisson(4, 1500) - 2.0,
    "hot": np.concatenate([np.full(600, 70.0), RNG.normal(70, 0.01, 900)]),
    "neighbouring": 1e9 + np.spacing(1e9) * RNG.integers(0, 400, 1000),
    "extreme": np.array([-1.7e308, -5e-324, -0.0, 0.0, 5e-324, 1e-310, 1.0, 1.7e308]),
    None: np.array([3.0]),
}


@pytest.fixture
def values(spark):
    rows = [
        (name, x)
        for name, column in SAMPLE_COLUMNS.items()
        for x in [*column, None, math.nan, math.inf]
    ]
    return create_literal_df(spark, rows, "name string, x double").repartition(5)


@pytest.fixture(
    params=[ranks.SORTED_CELL_ROWS, 1],
    ids=["cells sorted at once", "cells split to the last level"],
)
def cell_limit(request, monkeypatch):
    monkeypatch.setattr(ranks, "SORTED_CELL_ROWS", request.param)


@pytest.mark.usefixtures("cell_limit")
def test_value_ranks_match_full_sort(values):
    expected = []
    for name, column in SAMPLE_COLUMNS.items():
        distinct_values, counts = np.unique(column, return_counts=True)
        for x, count, last_rank in zip(
            distinct_values.tolist(), counts.tolist(), np.cumsum(counts).tolist()
        ):
            expected.append((name, x, last_rank - count + 1, last_rank, len(column)))
    assert_rows_equal(
        ranks.compute_value_ranks(values, "x", ["name"]), expected, rel=0, tolerance=0
    )


@pytest.mark.usefixtures("cell_limit")
@pytest.mark.parametrize("many_groups", [False, True])
def test_quantiles_match_numpy(values, many_groups):
    probabilities = {
        "least": 0.0,
        "low": 0.025,
        "third": 1 / 3,
        "median": 0.5,
        "high": 0.99,
        "most": 1.0,
    }
    expected = [
        (name, len(x), *np.quantile(x, list(probabilities.values())).tolist())
        for name, x in SAMPLE_COLUMNS.items()
    ]
    assert_rows_equal(
        quantiles(values, "x", probabilities, ["name"], many_groups),
        expected,
        rel=1e-13,
        tolerance=1e-300,
    )


def test_all_per_mille_quantiles_match_numpy(values):
    probabilities = np.arange(1001) / 1000
    non_extreme = {name: x for name, x in SAMPLE_COLUMNS.items() if name != "extreme"}
    expected = [
        (name, *point, len(x))
        for name, x in non_extreme.items()
        for point in enumerate(np.quantile(x, probabilities))
    ]
    assert_rows_equal(
        per_mille_quantiles(values.filter("NOT name <=> 'extreme'"), "x", by=["name"]),
        expected,
    )


@search_settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(-(2**63), 2**63 - 1), min_size=1, max_size=30))
def test_integers_are_ranked_exactly_beyond_double_precision(spark, numbers):
    numbers = [*numbers, *[number // 2 * 2 for number in numbers]]
    ranks_df = ranks.compute_value_ranks(
        create_literal_df(spark, [(number,) for number in numbers], "x bigint"), "x"
    )
    assert_rows_equal(
        ranks.explode_rank_ranges(ranks_df).select("rank_no", "value"),
        enumerate(sorted(numbers), start=1),
    )


def test_lookup_ranks_returns_value_for_every_rank(spark, values):
    index = ranks.build_rank_index(ranks.compute_value_ranks(values, "x", ["name"]))
    expected = [
        (name, len(x), rank, v)
        for name, x in SAMPLE_COLUMNS.items()
        for rank, v in enumerate(sorted(x.tolist()), 1)
    ]
    requests_df = create_literal_df(
        spark, [row[:3] for row in expected], "name string, n bigint, wanted bigint"
    )
    result_df = ranks.lookup_ranks(requests_df, "wanted", index, ["name"])
    assert_rows_equal(
        result_df.select("name", "n", "wanted", "value"), expected, rel=0, tolerance=0
    )


def test_ungrouped_summary_statistics(spark):
    df = create_literal_df(spark, [(1,), (2,), (3,), (10,)], "x int")
    assert_rows_equal(
        describe(df, "x"), [(4, 4.0, 4.082483, 1.0, 1.75, 2.5, 4.75, 10.0)], rel=1e-6
    )
    assert_rows_equal(box_plot_stats(df, "x"), [(4, 1.75, 2.5, 4.75, 1, 3, 1)])
    assert_rows_equal(describe(df.limit(0), "x"), [(0, *[None] * 7)])


def test_quantile_probability_above_one_raises(values):
    with pytest.raises(ValueError, match="between 0 and 1"):
        quantiles(values, "x", {"p90": 90})


def test_global_row_number_spreads_duplicate_rows_across_tasks(spark):
    df = spark.range(0, 9000, 1, 1).select(
        F.when(F.col("id") % 3 > 0, 4500).otherwise(F.col("id")).alias("x")
    )
    numbered_df = with_global_row_number(df, [F.asc("x")])
    assert_rows_equal(
        numbered_df, enumerate(sorted(x for (x,) in as_tuples(df)), start=1)
    )
    assert (
        max(spark.read.parquet(file).count() for file in numbered_df.inputFiles())
        < 9000 / 4
    )


def test_range_buckets_isolate_hot_key(values):
    bucketed_df = with_range_buckets(
        values.filter("name = 'hot' AND x < 100"), "x", pieces=20
    )
    buckets = as_tuples(
        bucketed_df.groupBy("piece")
        .agg(F.min("x"), F.max("x"), F.count("*"))
        .orderBy("piece")
    )
    assert [
        (low, high) for _, low, high, row_count in buckets if row_count > 1500 / 10
    ] == [(70.0, 70.0)]
    assert all(
        previous[2] < current[1] for previous, current in zip(buckets, buckets[1:])
    )


def test_global_lag_crosses_bucket_boundaries(spark):
    df = spark.range(500).select(
        (F.col("id") * 7 - 900).alias("key"),
        F.nullif(F.col("id") % 5, F.lit(0)).alias("x"),
    )
    sorted_rows = sorted(as_tuples(df))
    expected = [
        (*row, previous)
        for row, previous in zip(sorted_rows, [None, *[x for _, x in sorted_rows]])
    ]
    assert_rows_equal(with_global_lag(df.repartition(3), "key", "x"), expected)
