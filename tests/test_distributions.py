"""Test histograms, kernel density estimates and distribution fits against NumPy and known distributions."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tallyhouse.operators.family_search import (
    LOG_DENSITY_BY_FAMILY,
    fit_distribution_families,
)
from tallyhouse.operators.fitting import rank_standard_distributions
from tallyhouse.operators.histograms import kernel_density_curve, histogram
from tallyhouse.plans.cars.exploration import car_scaling_density
from tallyhouse.plans.measurements import distribution
from tallyhouse.plans.retail.revenue import (
    daily_revenue_drilldown,
    quarterly_revenue_density,
)
from tallyhouse.runtime.tables import create_literal_df
from tests.support import assert_rows_equal, get_reference_sql_path

FINITE_VALUES_SQL = (
    "SELECT numeric_value FROM measurements WHERE isfinite(numeric_value)"
)


def assert_density(curve, values):
    if len(set(values)) < 2:
        assert curve.empty
        return
    curve = curve.sort_values("point_no")
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    x = np.linspace(values.min() - 3 * bandwidth, values.max() + 3 * bandwidth, 200)
    expected = (
        np.exp(-(((x[:, None] - values) / bandwidth) ** 2) / 2).mean(axis=1)
        / bandwidth
        / math.sqrt(2 * math.pi)
    )
    assert list(curve.point_no) == list(range(200))
    assert np.allclose(curve.x, x) and np.allclose(curve.bandwidth, bandwidth)
    assert np.abs(curve.density - expected).max() < 0.001 * expected.max()


def estimate_gamma_shape(values):
    """Find the gamma shape MLE by bisection on the score, approximating digamma by a finite difference of lgamma."""
    low = 1e-4
    high = 1e5
    log_mean_ratio = math.log(values.mean()) - np.log(values).mean()
    for _ in range(80):
        shape = math.sqrt(low * high)
        digamma = (math.lgamma(shape * 1.00001) - math.lgamma(shape * 0.99999)) / (
            shape * 0.00002
        )
        low, high = (
            (shape, high)
            if math.log(shape) - digamma > log_mean_ratio
            else (low, shape)
        )
    return shape


def reference_distribution_fits(values):
    if len(set(values)) < 2:
        return []
    observed, edges = np.histogram(values, 100, density=True)
    x = (edges[1:] + edges[:-1]) / 2
    log_values = np.log(values)
    shape = estimate_gamma_shape(values)
    scale = values.mean() / shape

    def normal_pdf(points, sample):
        return (
            np.exp(-(((points - sample.mean()) / sample.std()) ** 2) / 2)
            / sample.std()
            / math.sqrt(2 * math.pi)
        )

    fits = [
        ("normal", values.mean(), values.std(), normal_pdf(x, values)),
        (
            "lognormal",
            log_values.mean(),
            log_values.std(),
            normal_pdf(np.log(x), log_values) / x,
        ),
        (
            "gamma",
            shape,
            scale,
            (x / scale) ** (shape - 1) * np.exp(-x / scale) / math.gamma(shape) / scale,
        ),
    ]
    ranked_fits = sorted(
        ((*fit[:3], np.sum((observed - fit[3]) ** 2)) for fit in fits),
        key=lambda fit: fit[3],
    )
    return [(*fit, rank) for rank, fit in enumerate(ranked_fits, start=1)]


def test_histogram_edges(spark):
    df = create_literal_df(spark, [(1,), (2,), (3,), (10,)], "x int")
    assert_rows_equal(
        histogram(df, "x", 3), [(0, 1.0, 4.0, 3), (1, 4.0, 7.0, 0), (2, 7.0, 10.0, 1)]
    )
    assert_rows_equal(
        histogram(df, "x", 2, limits=(0, 4)), [(0, 0.0, 2.0, 1), (1, 2.0, 4.0, 2)]
    )
    assert_rows_equal(
        histogram(df.where("x = 2"), "x", 2), [(0, 2.0, 2.0, 1), (1, 2.0, 2.0, 0)]
    )


def test_measurement_density_curve(spark, tables):
    assert_density(
        distribution.measurement_density_curve(spark, tables.folder).toPandas(),
        tables.values(FINITE_VALUES_SQL),
    )


def test_density_curves_handle_extreme_outliers_and_few_distinct_values(spark):
    samples = {
        "outliers": np.append(
            np.random.default_rng(0).normal(size=30_000), [-3e8, 1e9]
        ),
        "two": np.array([1.0, 2.0]),
        "flat": np.full(9, 0.1),
    }
    df = create_literal_df(
        spark,
        [(group, x) for group, values in samples.items() for x in values],
        "g string, v double",
    )
    curves = kernel_density_curve(df, "v", by=["g"]).toPandas()
    for group, values in samples.items():
        assert_density(curves[curves.g == group], values)


def test_quarterly_revenue_density(spark, tables):
    daily_sql = get_reference_sql_path(daily_revenue_drilldown).read_text()
    weekly_revenue = tables.groups(
        f"SELECT quarter_no, sum(revenue)::DOUBLE FROM ({daily_sql}) GROUP BY quarter_no, iso_week"
    )
    curves = quarterly_revenue_density(spark, tables.folder).toPandas()
    for quarter in range(1, 5):
        assert_density(
            curves[curves.quarter_no == quarter], weekly_revenue.get(quarter, ())
        )


def test_car_scaling_density(spark, tables):
    x = tables.values("SELECT enginesize FROM cars WHERE isfinite(enginesize)")
    curves = car_scaling_density(spark, tables.folder).toPandas()
    assert len(curves) == (800 if len(x) else 0)
    if len(x):
        scaled = {
            "raw_value": x,
            "robust_scaled": (x - np.median(x)) / np.ptp(np.quantile(x, [0.25, 0.75])),
            "standard_scaled": (x - x.mean()) / x.std(),
            "minmax_scaled": (x - x.min()) / np.ptp(x),
        }
        for name, values in scaled.items():
            assert_density(curves[curves.scaling == name], values)


def test_distribution_fit_ranking(spark, tables):
    expected = reference_distribution_fits(
        tables.values(f"{FINITE_VALUES_SQL} AND numeric_value > 0")
    )
    assert_rows_equal(
        distribution.distribution_fit_ranking(spark, tables.folder),
        expected,
        rel=1e-6,
        tolerance=0,
    )


def test_standard_distributions_are_fitted_per_group(spark):
    samples = {
        shape: np.random.default_rng(0).gamma(shape, 3, 2000)
        for shape in (0.05, 1.0, 90.0)
    }
    samples[0.0] = np.full(5, 2.0)
    df = create_literal_df(
        spark,
        [(group, x) for group, values in samples.items() for x in values],
        "g double, x double",
    )
    expected = [
        (group, *fit)
        for group, values in samples.items()
        for fit in reference_distribution_fits(values)
    ]
    assert_rows_equal(
        rank_standard_distributions(df, "x", ["g"]), expected, rel=1e-6, tolerance=0
    )


def log_density(family, x, location, scale, k):
    z = (x - location) / scale
    standard_log_pdfs = {
        "cauchy": lambda: -np.log(np.pi) - np.log1p(z * z),
        "chi_squared": lambda: (k / 2 - 1) * np.log(z)
        - z / 2
        - k / 2 * math.log(2)
        - math.lgamma(k / 2),
        "exponential": lambda: -z,
        "exponential_power": lambda: np.log(k * z ** (k - 1)) + 1 + z**k - np.exp(z**k),
        "gamma": lambda: (k - 1) * np.log(z) - z - math.lgamma(k),
        "lognormal": lambda: -np.log(z) ** 2 / (2 * k * k)
        - np.log(k * z * math.sqrt(2 * math.pi)),
        "normal": lambda: -(z * z + math.log(2 * math.pi)) / 2,
        "power_law": lambda: np.log(k * z ** (k - 1)),
        "rayleigh": lambda: np.log(z) - z * z / 2,
        "uniform": lambda: 0 * z,
    }
    return standard_log_pdfs[family]() - math.log(scale)


def test_heavy_tailed_sample_is_identified_as_lognormal(spark):
    values = np.random.default_rng(5).lognormal(0, 2, 20_000)
    best_fit = (
        fit_distribution_families(
            create_literal_df(spark, zip(values), "x double"), "x"
        )
        .where("rank_no = 1")
        .first()
    )
    assert (best_fit.family, best_fit.converged, best_fit.shape) == (
        "lognormal",
        True,
        pytest.approx(2, rel=0.02),
    )


@pytest.mark.parametrize("name", LOG_DENSITY_BY_FAMILY)
def test_family_search_fits_at_least_as_well_as_true_distribution(spark, name):
    rng = np.random.default_rng(4)
    n = 5000
    shape = 0.6 if name == "lognormal" else 3.0
    standard_sample = {
        "cauchy": rng.standard_cauchy(n),
        "chi_squared": rng.chisquare(shape, n),
        "exponential": rng.exponential(size=n),
        "exponential_power": np.log1p(rng.exponential(size=n)) ** (1 / shape),
        "gamma": rng.gamma(shape, size=n),
        "lognormal": rng.lognormal(0, shape, n),
        "normal": rng.normal(size=n),
        "power_law": rng.power(shape, n),
        "rayleigh": rng.rayleigh(size=n),
        "uniform": rng.uniform(size=n),
    }[name]
    values = -40 + 7 * standard_sample
    fits = {
        row.family: row
        for row in fit_distribution_families(
            create_literal_df(spark, zip(values), "x double"), "x"
        ).collect()
    }
    fit = fits[name]
    assert fit.log_likelihood > log_density(name, values, -40, 7, shape).sum() - 0.5
    assert fit.log_likelihood > max(row.log_likelihood for row in fits.values()) - 5
    assert (fit.location, fit.scale) == pytest.approx((-40, 7), abs=0.7)
    has_shape_param = name in (
        "chi_squared",
        "exponential_power",
        "gamma",
        "lognormal",
        "power_law",
    )
    assert fit.converged and fit.shape == (
        pytest.approx(shape, rel=0.1) if has_shape_param else None
    )


def test_common_distribution_search(spark, tables):
    values = tables.values(FINITE_VALUES_SQL)
    rows = sorted(
        distribution.common_distribution_search(spark, tables.folder).collect()
    )
    assert sorted(row.family for row in rows) == (
        sorted(LOG_DENSITY_BY_FAMILY) if len(values) else []
    )
    assert [row.aic for row in rows] == sorted(row.aic for row in rows)
    for row in rows:
        observed, edges = np.histogram(values, 100, density=True)
        params = row.location, row.scale, row.shape
        fitted = np.exp(log_density(row.family, (edges[1:] + edges[:-1]) / 2, *params))
        assert row.squared_error == pytest.approx(np.sum((observed - fitted) ** 2))
        assert row.log_likelihood == pytest.approx(
            log_density(row.family, values, *params).sum()
        )
    fits = {row.family: row for row in rows}
    if fits:
        assert (fits["normal"].location, fits["normal"].scale) == pytest.approx(
            (values.mean(), values.std()), 1e-12
        )
        # With a free scale, gamma and chi-squared are the same family, so both fits must reach the same likelihood.
        assert fits["gamma"].log_likelihood == pytest.approx(
            fits["chi_squared"].log_likelihood, abs=0.05
        )
