"""Test the power curve against a Monte Carlo simulation that explicitly draws samples and bootstrap resamples."""

from __future__ import annotations

import numpy as np
import pytest

from tallyhouse.operators.power import quantile_power_curve
from tallyhouse.plans.deliveries.design import delivery_power_curve
from tallyhouse.runtime.tables import create_literal_df

SCHEMA = "arm string, x double"


def simulate_bootstrap_intervals(control, test, sample_size, trials, replicates):
    rng = np.random.default_rng(sample_size)

    def bootstrap_p90(values):
        return np.quantile(
            rng.choice(rng.choice(values, sample_size), (replicates, sample_size)),
            0.9,
            axis=1,
        )

    return np.array(
        [
            np.quantile(bootstrap_p90(test) - bootstrap_p90(control), [0.025, 0.975])
            for _ in range(trials)
        ]
    ).T


@pytest.mark.parametrize("digits", [0, 6], ids=["tied", "continuous"])
def test_power_and_interval_width_match_simulation(spark, digits):
    control, test = (
        np.random.default_rng(0).normal([[40], [37]], 5, (2, 2000)).round(digits)
    )
    df = create_literal_df(
        spark,
        [*[("control", x) for x in control], *[("test", x) for x in test]],
        SCHEMA,
    )
    curve = sorted(
        quantile_power_curve(df, "x", "arm", [1, 30, 120], replicates=200).collect()
    )
    assert [row.sample_size for row in curve] == [1, 30, 120]
    for sample_size, power, width in curve:
        low, high = simulate_bootstrap_intervals(control, test, sample_size, 1000, 200)
        assert power == pytest.approx(np.mean((low > 0) | (high < 0)), abs=0.07)
        assert width == pytest.approx(
            np.mean(high - low), abs=5 * np.std(high - low) / np.sqrt(1000)
        )


def test_power_curve_depends_on_seed_but_not_row_order(spark):
    df = create_literal_df(
        spark, [(arm, x / 7) for arm in ("control", "test") for x in range(300)], SCHEMA
    )

    def compute_curve(input_df, seed):
        return quantile_power_curve(
            input_df, "x", "arm", [50], trials=40, replicates=50, seed=seed
        ).collect()

    assert (
        compute_curve(df.repartition(5), 1)
        == compute_curve(df, 1)
        != compute_curve(df, 2)
    )
    assert compute_curve(df.filter("arm = 'test'"), 1) == []


def test_delivery_power_curve(spark, tables):
    rows = sorted(delivery_power_curve(spark, tables.folder, trials=100).collect())
    has_orders = tables.rows("SELECT count(*) > 0 FROM deliveries") == [(True,)]
    assert [row.sample_size for row in rows] == (
        [100, 200, 500, 1000, 10_000] if has_orders else []
    )
    required_size = min(
        (row.sample_size for row in rows if row.power >= 0.8), default=None
    )
    assert all(
        row.needed_n == required_size and row.mean_width <= rows[0].mean_width
        for row in rows
    )
