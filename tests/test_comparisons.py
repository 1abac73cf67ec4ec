"""Check hypothesis tests for means and variances against textbook formulas computed in NumPy."""

from __future__ import annotations

import math
from itertools import combinations
from statistics import NormalDist

import numpy as np
import pytest

from tallyhouse.operators import comparisons
from tallyhouse.operators.comparisons import (
    group_moments,
    levene_and_anova,
    tukey_kramer_test,
)
from tallyhouse.plans.deliveries.effects import (
    bayesian_uplift,
    delivery_levene_and_anova,
    delivery_tukey_pairs,
)
from tallyhouse.plans.measurements.experiment import (
    equal_size_arm_pairs,
    equal_size_group_sample,
    measurement_split_experiment,
)
from tallyhouse.runtime.tables import create_literal_df
from tests.support import TIMED_ORDERS_SQL, assert_rows_equal

DISTRICT_TIMES_SQL = f"SELECT district, experiment_group, delivery_time FROM {TIMED_ORDERS_SQL} AND district IS NOT NULL"
TREATMENT_OUTCOMES_SQL = """
    SELECT coalesce(nullif(('0x' || right(md5(user_id || '-exp_mess_1'), 1))::INT % 4, 1), 0) AS arm,
           numeric_value + if(arm = 2, 2, 0)
    FROM (SELECT DISTINCT * FROM measurements)
    WHERE user_id IS NOT NULL AND isfinite(numeric_value) AND coalesce(hour(measured_at), 0) NOT IN (1, 2, 3)
"""


def reference_f_test(samples):
    pooled = np.concatenate(samples)
    dof_between = len(samples) - 1
    dof_within = len(pooled) - len(samples)
    ss_between = sum(len(x) * (x.mean() - pooled.mean()) ** 2 for x in samples)
    ss_within = sum(len(x) * x.var() for x in samples)
    # SS_between / SS_total follows a beta distribution; substituting sin(angle)**2 for it makes the density smooth.
    angles = np.linspace(0, math.pi / 2, 400_001)
    density = np.sin(angles) ** (dof_between - 1) * np.cos(angles) ** (dof_within - 1)
    cumulative_mass = np.concatenate([[0], np.cumsum(density[1:] + density[:-1])])
    p_value = (
        1
        - np.interp(
            math.atan(math.sqrt(ss_between / ss_within)), angles, cumulative_mass
        )
        / cumulative_mass[-1]
    )
    return (
        dof_between,
        dof_within,
        float(ss_between / dof_between / (ss_within / dof_within)),
        float(p_value),
    )


def abs_deviations_from_median(samples):
    return [np.abs(x - np.median(x)) for x in samples]


def reference_tukey_pairs(groups):
    """Yield each pair's names, sizes, mean difference, uplift, standard error, q, p-value and 5% critical value.

    The p-value and critical value are estimated by Monte Carlo simulation.
    """
    if len(groups) < 2:
        return
    dof = sum(map(len, groups.values())) - len(groups)
    pooled_variance = sum(len(x) * x.var() for x in groups.values()) / dof
    rng = np.random.default_rng(0)
    ranges = np.ptp(rng.normal(size=(len(groups), 2_000_000)), axis=0)
    ranges /= np.sqrt(rng.chisquare(dof, len(ranges)) / dof)
    q_critical = float(np.quantile(ranges, 0.95))
    for (name_a, a), (name_b, b) in combinations(sorted(groups.items()), 2):
        mean_diff = float(b.mean() - a.mean())
        std_error = math.sqrt(pooled_variance / 2 * (1 / len(a) + 1 / len(b)))
        q = abs(mean_diff) / std_error
        yield name_a, name_b, len(a), len(
            b
        ), mean_diff, mean_diff / a.mean(), std_error, q, (
            ranges > q
        ).mean(), q_critical


def assert_arm_pairs(result_df, arms):
    pairs = list(reference_tukey_pairs(arms))
    exact_columns = [
        "arm_a",
        "arm_b",
        "n_a",
        "n_b",
        "mean_diff",
        "uplift",
        "q_statistic",
    ]
    assert_rows_equal(
        result_df.select(*exact_columns), [(*pair[:6], pair[7]) for pair in pairs]
    )
    assert_rows_equal(
        result_df.select("arm_a", "arm_b", "p_adjusted"),
        [(*p[:2], p[8]) for p in pairs],
        tolerance=1e-3,
    )
    assert all(row.reject == (row.p_adjusted < 0.05) for row in result_df.collect())


def test_levene_and_tukey_on_three_small_groups(spark):
    samples = {1: (1, 2, 3), 2: (2, 4, 6), 3: (1, 5, 9)}
    df = create_literal_df(
        spark, [(group, x) for group, xs in samples.items() for x in xs], "g int, x int"
    )
    levene_df = levene_and_anova(df, "x", "g").where("test_name = 'levene'")
    assert_rows_equal(
        levene_df, [("levene", 2, 6, 4 / 3, 0.331816, False)], tolerance=1e-6
    )
    pairs_df = tukey_kramer_test(group_moments(df, "x", ["g"]), "g").select(
        "group_a", "group_b", "mean_diff", "q_statistic"
    )
    assert_rows_equal(
        pairs_df,
        [(1, 2, 2.0, 1.309307), (1, 3, 3.0, 1.963961), (2, 3, 1.0, 0.654654)],
        tolerance=1e-6,
    )


@pytest.mark.parametrize("copies", [1, 7], ids=["one row each", "no variance"])
def test_statistics_are_null_without_within_group_variance(spark, copies):
    df = create_literal_df(
        spark, [("a", 0.1), ("b", 0.7)] * copies, "g string, x double"
    ).repartition(3)
    expected = [
        (name, 1, 2 * copies - 2, None, None, None) for name in ("anova", "levene")
    ]
    assert_rows_equal(levene_and_anova(df, "x", "g"), expected)
    assert_rows_equal(
        tukey_kramer_test(group_moments(df, "x", ["g"]), "g"),
        [("a", "b", copies, copies, 0.6, 6.0, *[None] * 6)],
    )


def test_single_group_returns_null_statistics_and_no_pairs(spark):
    df = create_literal_df(
        spark, [("a", 1.0), ("a", 2.0), ("a", 4.0)], "g string, x double"
    )
    assert_rows_equal(
        levene_and_anova(df, "x", "g"),
        [(name, 0, 2, None, None, None) for name in ("anova", "levene")],
    )
    assert_rows_equal(tukey_kramer_test(group_moments(df, "x", ["g"]), "g"), [])


def test_tukey_kramer_handles_many_groups(spark):
    moments_df = spark.range(10_050).selectExpr(
        "id", "2L AS n", "double(id) AS mean", "1D AS variance"
    )
    pairs_df = (
        comparisons.tukey_kramer_test(moments_df, "id")
        .where("group_a = 10047")
        .select("group_b", "mean_diff")
    )
    assert_rows_equal(pairs_df, [(10_048, 1.0), (10_049, 2.0)])


def test_delivery_levene_and_anova(spark, tables):
    groups = tables.groups(DISTRICT_TIMES_SQL)
    expected = []
    for arm in {arm for _, arm in groups}:
        samples = [times for key, times in groups.items() if key[1] == arm]
        for name, result in (
            ("anova", reference_f_test(samples)),
            ("levene", reference_f_test(abs_deviations_from_median(samples))),
        ):
            expected.append((arm, name, *result, result[-1] < 0.05))
    assert_rows_equal(
        delivery_levene_and_anova(spark, tables.folder), expected, tolerance=1e-7
    )


def test_delivery_tukey_pairs(spark, tables):
    groups = {
        "/".join(key): times for key, times in tables.groups(DISTRICT_TIMES_SQL).items()
    }
    rows = sorted(delivery_tukey_pairs(spark, tables.folder).collect())
    pairs = list(reference_tukey_pairs(groups))
    assert_rows_equal(
        [row[:7] for row in rows], [(*pair[:5], *pair[6:8]) for pair in pairs]
    )
    for row, (*_, p_value, q_critical) in zip(rows, pairs):
        assert row.p_adjusted == pytest.approx(p_value, abs=1e-3)
        ci_half_widths = [row.mean_diff - row.ci_low, row.ci_high - row.mean_diff]
        assert ci_half_widths == pytest.approx(
            [q_critical * row.std_error] * 2, rel=1e-3
        )
        assert row.reject == (row.ci_low > 0 or row.ci_high < 0)


def test_bayesian_uplift(spark, tables):
    groups = tables.groups(DISTRICT_TIMES_SQL)
    expected = []
    for district in {district for district, _ in groups}:
        control, test = (groups.get((district, arm), ()) for arm in ("control", "test"))
        if min(len(control), len(test)) >= 2:
            mean_diff = test.mean() - control.mean()
            posterior_std = math.sqrt(
                sum(x.var(ddof=1) / len(x) for x in (control, test) if np.ptp(x))
            )
            interval = [
                mean_diff + sign * 1.959963984540054 * posterior_std for sign in (-1, 1)
            ]
            prob_faster = (
                NormalDist(mean_diff, posterior_std).cdf(0) if posterior_std else None
            )
            estimates = (
                control.mean(),
                test.mean(),
                mean_diff,
                mean_diff / control.mean(),
            )
            expected.append(
                (district, *estimates, posterior_std, *interval, prob_faster)
            )
    assert_rows_equal(bayesian_uplift(spark, tables.folder), expected)


def test_measurement_split_experiment(spark, tables):
    result_df = measurement_split_experiment(spark, tables.folder)
    arms = tables.groups(TREATMENT_OUTCOMES_SQL)
    assert_arm_pairs(result_df, arms)
    if arms:
        levene_w = reference_f_test(abs_deviations_from_median(arms.values()))[2]
        required_sample_size = math.floor(
            2 * 2.8015852181129683**2 * arms[2].var() / 1.5**2
        )
        assert_rows_equal(
            result_df.select("levene_w", "needed_n").distinct(),
            [(levene_w, required_sample_size)],
        )


def test_equal_size_arm_pairs(spark, tables):
    sampled = (
        equal_size_group_sample(spark, tables.folder)
        .select("arm", "numeric_value")
        .toPandas()
    )
    arms = {arm: rows.numeric_value.to_numpy() for arm, rows in sampled.groupby("arm")}
    assert_arm_pairs(equal_size_arm_pairs(spark, tables.folder), arms)
