"""Test Q-Q points and normality tests against reference implementations on sorted arrays."""

from __future__ import annotations

import math
from collections import Counter
from statistics import NormalDist

import numpy as np
import pytest
from numpy.polynomial.polynomial import polyval
from pyspark.sql import functions as F

from tallyhouse.operators import normality
from tallyhouse.operators.normality import (
    geometric_qq,
    ks_normality_test,
    normal_qq,
    sampled_shapiro_test,
)
from tallyhouse.plans.deliveries import shape
from tallyhouse.plans.measurements.distribution import monthly_shapiro_screen
from tallyhouse.runtime.tables import create_literal_df
from tests.support import TIMED_ORDERS_SQL, assert_rows_equal, ks_distance

ARM_TIMES_SQL = f"SELECT experiment_group, delivery_time FROM {TIMED_ORDERS_SQL}"


def reference_ks_test(times_by_arm):
    for arm, times in times_by_arm.items():
        n, ranks = len(times), np.arange(1, len(times) + 1)
        for name, distribution in (
            ("standard", NormalDist()),
            ("fitted", NormalDist(times.mean(), times.std())),
        ):
            cdf = np.array([distribution.cdf(time) for time in np.sort(times)])
            ks_statistic = max((ranks / n - cdf).max(), (cdf - (ranks - 1) / n).max())
            p_value = sum(
                2 * (-1) ** (k - 1) * math.exp(-2 * k * k * n * ks_statistic**2)
                for k in range(1, 200)
            )
            yield arm, name, n, ks_statistic, p_value


def reference_shapiro_wilk(values):
    n = len(values)
    scores = np.array(
        [NormalDist().inv_cdf((rank - 0.375) / (n + 0.25)) for rank in range(1, n + 1)]
    )
    corrections = [
        polyval(n**-0.5, coeffs)
        for coeffs in (
            normality.SECOND_WEIGHT_COEFFS,
            normality.OUTERMOST_WEIGHT_COEFFS,
        )
    ]
    outer_weights = scores[-2:] / np.linalg.norm(scores) + corrections
    inner_weights = (
        scores[2:-2]
        / np.linalg.norm(scores[2:-2])
        * math.sqrt(1 - 2 * outer_weights @ outer_weights)
    )
    return (
        np.corrcoef(
            np.concatenate([-outer_weights[::-1], inner_weights, outer_weights]), values
        )[0, 1]
        ** 2
    )


def test_delivery_normal_qq(spark, tables):
    expected = []
    for arm, times in tables.groups(ARM_TIMES_SQL).items():
        n = len(times)
        inner_positions = [(rank - 0.3175) / (n + 0.365) for rank in range(2, n)]
        scores = [
            NormalDist().inv_cdf(position)
            for position in [1 - 0.5 ** (1 / n), *inner_positions, 0.5 ** (1 / n)]
        ]
        fit_stats = *np.polyfit(scores, times, 1), np.corrcoef(scores, times)[0, 1]
        expected += [
            (arm, rank, *point, *fit_stats)
            for rank, point in enumerate(zip(times, scores), start=1)
        ]
    assert_rows_equal(shape.delivery_normal_qq(spark, tables.folder), expected)


def test_undefined_qq_fit_and_ks_statistics_are_null(spark):
    df = create_literal_df(
        spark, [("one", 0.0), *[("flat", 0.0)] * 4], "g string, x double"
    )
    qq_fit_df = (
        normal_qq(df, "x", ["g"])
        .select("g", "slope", "intercept", "correlation")
        .distinct()
    )
    assert_rows_equal(qq_fit_df, [("one", None, None, None), ("flat", 0.0, 0.0, None)])
    ks_df = ks_normality_test(df.where("g = 'flat'"), "x")
    assert_rows_equal(
        ks_df, [("standard", 4, 0.5, 0.27), ("fitted", 4, None, None)], tolerance=1e-6
    )


def test_geometric_qq_with_custom_success_probability(spark):
    scores = [
        next(k for k in range(1, 99) if 1 - 0.8**k >= rank / 54)
        for rank in range(1, 54)
    ]
    result_df = geometric_qq(spark.range(53), "id", success=0.2).select(
        "per_mille", "theoretical_quantile"
    )
    assert_rows_equal(result_df, enumerate(np.quantile(scores, np.arange(1001) / 1000)))


def test_delivery_ks_normality(spark, tables):
    assert_rows_equal(
        shape.delivery_ks_normality(spark, tables.folder),
        reference_ks_test(tables.groups(ARM_TIMES_SQL)),
    )


def test_jittered_ks_normality(spark, tables):
    orders = (
        shape.delivery_jitter(spark, tables.folder)
        .toPandas()
        .dropna(subset="jittered_time")
    )
    times_by_arm = {
        arm: group.jittered_time.to_numpy()
        for arm, group in orders.groupby("experiment_group")
    }
    expected = reference_ks_test(
        {arm: times_by_arm[arm] for arm in ("control", "test") if arm in times_by_arm}
    )
    assert_rows_equal(shape.jittered_ks_normality(spark, tables.folder), expected)


def test_shapiro_wilk_matches_roystons_published_example(spark):
    values = [
        0.139,
        0.157,
        0.175,
        0.256,
        0.344,
        0.413,
        0.503,
        0.577,
        0.614,
        0.655,
        0.954,
        1.392,
        1.557,
    ]
    values += [
        1.648,
        1.690,
        1.994,
        2.174,
        2.206,
        3.245,
        3.510,
        3.571,
        4.354,
        4.980,
        6.084,
        8.351,
    ]
    rows = [
        *[("example", x) for x in values],
        *[("flat", 0.1)] * 12,
        *[("short", x) for x in values[:11]],
    ]
    result_df = sampled_shapiro_test(
        create_literal_df(spark, rows, "g string, x double"), "x", ["g"]
    ).drop("sample_values")
    assert_rows_equal(
        result_df,
        [("example", 25, 0.83467, 0.000914, True), ("flat", 12, None, None, None)],
        tolerance=5e-6,
    )


def test_shapiro_wilk_p_values_of_normal_groups_are_uniform(spark):
    df = spark.range(40_000, numPartitions=4).select(
        (F.col("id") % 400).alias("g"), F.randn(3).alias("x")
    )
    p_values = sampled_shapiro_test(df, "x", ["g"], size=60).toPandas().p_value
    assert len(p_values) == 400 and ks_distance(p_values, np.linspace(0, 1, 1001)) < 0.1


def test_monthly_shapiro_screen(spark, tables):
    values_by_month = tables.groups(
        "SELECT date_trunc('month', measured_at)::DATE, numeric_value FROM measurements"
        " WHERE measured_at IS NOT NULL AND isfinite(numeric_value)"
    )
    rows = monthly_shapiro_screen(spark, tables.folder).collect()
    assert_rows_equal(
        [row[:2] for row in rows],
        [(month, len(x)) for month, x in values_by_month.items() if len(x) >= 12],
    )
    for row in rows:
        assert len(row.sample_values) == min(
            1000, row.row_count
        ) and row.sample_values == sorted(row.sample_values)
        assert Counter(row.sample_values) <= Counter(
            values_by_month[row.month_start].tolist()
        )
        assert row.w_statistic == pytest.approx(
            reference_shapiro_wilk(row.sample_values), abs=1e-9
        )
        assert row.reject == (row.p_value < 0.05)
