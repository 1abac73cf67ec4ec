"""Test the three-arm experiments and distribution diagnostics against NumPy."""

from __future__ import annotations

import hashlib
from statistics import NormalDist

import numpy as np
import pytest

from tallyhouse.plans.cars.exploration import car_robust_feature_densities
from tallyhouse.plans.measurements import experiment
from tallyhouse.plans.measurements.distribution import measurement_normality_check
from tallyhouse.plans.product.experiment import feed_ctr_experiment
from tests.support import assert_rows_equal, ks_distance

Z_CRITICAL = NormalDist().inv_cdf(0.975)
CLEANED_MEASUREMENTS_SQL = (
    "FROM (SELECT DISTINCT * FROM measurements)"
    " WHERE isfinite(numeric_value) AND coalesce(hour(measured_at), 0) NOT BETWEEN 1 AND 3"
)


def group_by_arm(rows) -> dict[int, np.ndarray]:
    buckets = np.array(
        [
            int(hashlib.md5(f"{row[0]}-exp_mess_1".encode()).hexdigest(), 16) % 4
            for row in rows
        ]
    )
    return {
        arm: np.array([row[1:] for row in rows])[
            np.where(buckets == 1, 0, buckets) == arm
        ]
        for arm in (0, 2, 3)
    }


def outcomes(tables, effect: float) -> dict[int, np.ndarray]:
    rows = tables.rows(
        f"SELECT user_id, numeric_value {CLEANED_MEASUREMENTS_SQL} AND user_id IS NOT NULL"
    )
    return {
        arm: values[:, 0] + effect * (arm == 2)
        for arm, values in group_by_arm(rows).items()
    }


def test_feed_ctr_experiment(spark, sample):
    users = sample.rows(
        "SELECT user_id, count_if(action_name = 'view')::INT, count_if(action_name = 'like')::INT FROM feed_actions"
        " WHERE user_id IS NOT NULL AND action_name IN ('view', 'like') GROUP BY 1"
    )
    arm_stats = []
    for arm, user_counts in group_by_arm(users).items():
        views, likes = user_counts.sum(axis=0).tolist()
        std_error = (
            np.sqrt(
                len(user_counts) * np.var(user_counts @ [-likes / views, 1], ddof=1)
            )
            / views
        )
        arm_stats.append(
            (arm, len(user_counts), views, likes, likes / views, std_error)
        )
    expected = [(*arm_stats[0], *[None] * 5)]
    for row in arm_stats[1:]:
        ctr_diff = row[4] - arm_stats[0][4]
        margin = Z_CRITICAL * np.hypot(row[5], arm_stats[0][5])
        expected.append(
            (
                *row,
                ctr_diff,
                ctr_diff / arm_stats[0][4],
                ctr_diff - margin,
                ctr_diff + margin,
                bool(abs(ctr_diff) > margin),
            )
        )
    assert_rows_equal(feed_ctr_experiment(spark, sample.folder), expected)


def test_run_bayesian_experiment(spark, sample, tmp_path):
    result_df = experiment.run_bayesian_experiment(
        spark, sample.path("measurements"), str(tmp_path), effect=0.0
    )
    rows = sorted(result_df.collect())
    arms = outcomes(sample, 0)
    means, std_errors = np.array(
        [
            (values.mean(), values.std(ddof=1) / len(values) ** 0.5)
            for values in arms.values()
        ]
    ).T
    assert_rows_equal(
        [row[:4] for row in rows], zip(arms, map(len, arms.values()), means, std_errors)
    )
    draws = np.random.default_rng(0).normal(means, std_errors, (2_000_000, 3))
    assert [row.prob_best for row in rows] == pytest.approx(
        np.bincount(draws.argmax(axis=1)) / len(draws), abs=0.002
    )
    assert rows[0][5:] == (None,) * 5
    for row, diff, std_error in zip(
        rows[1:], means[1:] - means[0], np.hypot(std_errors[1:], std_errors[0])
    ):
        prob_beats_control = NormalDist().cdf(diff / std_error)
        assert row[5:] == pytest.approx(
            (
                diff,
                diff / means[0],
                diff - Z_CRITICAL * std_error,
                diff + Z_CRITICAL * std_error,
                prob_beats_control,
            )
        )


def test_equal_size_samples_detect_injected_effect(spark, sample):
    arms = outcomes(sample, 2)
    pairs = sorted(
        experiment.planted_effect_sample_test(spark, sample.folder).collect()
    )
    assert [row[:4] for row in pairs] == [
        (0, 2, 1500, 1500),
        (0, 3, 1500, 1500),
        (2, 3, 1500, 1500),
    ]
    pooled_variance = np.mean(
        [
            np.var(values, ddof=1)
            for values in (pairs[0].sample_a, pairs[0].sample_b, pairs[1].sample_b)
        ]
    )
    for row in pairs:
        assert (
            np.isin(row.sample_b, arms[row.arm_b]).all()
            and ks_distance(row.sample_a, arms[row.arm_a]) < 0.07
        )
        assert row.mean_diff == pytest.approx(
            np.mean(row.sample_b) - np.mean(row.sample_a)
        )
        # 3.315 is the tabulated 5% critical value of the studentized range for three groups.
        assert row.ci_high - row.mean_diff == pytest.approx(
            3.315 * np.sqrt(pooled_variance / 1500), rel=1e-3
        )


def test_measurement_normality_check(spark, sample):
    values = sample.values(f"SELECT numeric_value {CLEANED_MEASUREMENTS_SQL}")
    (row,) = measurement_normality_check(spark, sample.folder).collect()
    q1, median, q3 = np.quantile(values, [0.25, 0.5, 0.75])
    inliers = values[np.abs(values - (q1 + q3) / 2) <= 2 * (q3 - q1)]
    assert row[:7] == pytest.approx(
        (
            len(values),
            q1,
            median,
            q3,
            min(inliers),
            max(inliers),
            len(values) - len(inliers),
        )
    )
    assert (
        len(row.sample_values) == 1000 and ks_distance(row.sample_values, values) < 0.08
    )
    assert 0.98 < row.w_statistic < 1 and row.reject == (row.p_value < 0.05)


def test_car_robust_feature_densities(spark, sample):
    curves = car_robust_feature_densities(spark, sample.folder).toPandas()
    raw = sample.values("SELECT horsepower FROM cars WHERE isfinite(horsepower)")
    scaled = (raw - np.median(raw)) / np.ptp(np.quantile(raw, [0.25, 0.75]))
    bandwidth = scaled.std(ddof=1) * len(raw) ** -0.2
    x = np.linspace(scaled.min() - 3 * bandwidth, scaled.max() + 3 * bandwidth, 200)
    density = np.exp(-(((x[:, None] - scaled) / bandwidth) ** 2) / 2).mean(axis=1) / (
        bandwidth * np.sqrt(2 * np.pi)
    )
    horsepower_curve = curves.query("feature == 'horsepower'").sort_values("point_no")
    assert len(curves) == 16 * 200 and set(horsepower_curve.n) == {len(raw)}
    assert np.allclose(horsepower_curve.x, x) and np.allclose(
        horsepower_curve.bandwidth, bandwidth
    )
    assert np.allclose(horsepower_curve.density, density, atol=0.002 * density.max())


def test_analyses_handle_empty_input(spark, empty):
    for analysis in (
        feed_ctr_experiment,
        experiment.measurement_bayesian_experiment,
        car_robust_feature_densities,
    ):
        assert_rows_equal(analysis(spark, empty.folder), [])
    assert_rows_equal(experiment.planted_effect_sample_test(spark, empty.folder), [])
    assert_rows_equal(
        measurement_normality_check(spark, empty.folder),
        [(0, *[None] * 5, 0, [], None, None, None)],
    )
