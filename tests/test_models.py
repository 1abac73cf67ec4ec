"""Test features and models against NumPy on the full feature matrix, and on cars held out from training."""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from tallyhouse.operators.residuals import residual_diagnostics
from tallyhouse.plans.cars import structure
from tallyhouse.plans.cars import residuals as checks
from tallyhouse.plans.cars.records import (
    CATEGORICAL_COLUMNS,
    MEASURE_COLUMNS,
    NUMBER_WORDS,
    NUMERIC_COLUMNS,
)
from tests.support import assert_rows_equal, write_tables


def load_decoded_cars(tables) -> pd.DataFrame:
    cars = tables.query("FROM cars ORDER BY car_id").to_pandas().set_index("car_id")
    cars[[*MEASURE_COLUMNS, "price"]] = cars[[*MEASURE_COLUMNS, "price"]].replace(
        [np.inf, -np.inf], np.nan
    )
    decoded_columns = {
        column: cars[column].map(mapping) for column, mapping in NUMBER_WORDS.items()
    }
    return cars.assign(
        **decoded_columns,
        maker=cars.carname.map(lambda name: name.lower().split(" ")[0], "ignore"),
    )


def load_complete_cars(tables) -> pd.DataFrame:
    return load_decoded_cars(tables).dropna(subset=[*NUMERIC_COLUMNS, "price"])


def encode(cars: pd.DataFrame, train_cars: pd.DataFrame) -> pd.DataFrame:
    x_train = train_cars[NUMERIC_COLUMNS]
    scaled = (cars[NUMERIC_COLUMNS] - x_train.median()) / (
        x_train.quantile(0.75) - x_train.quantile(0.25)
    ).replace(0, 1)
    one_hot = {
        f"{c}_{level}": cars[c] == level
        for c in CATEGORICAL_COLUMNS
        for level in train_cars[c].dropna().unique()
    }
    return pd.concat(
        [scaled, pd.DataFrame(dict(sorted(one_hot.items())))], axis=1
    ).astype(float)


def reference_ridge_fit(x, y, penalty=0.9):
    x, y = np.asarray(x), np.asarray(y)
    augmented = np.vstack([x - x.mean(axis=0), np.sqrt(penalty) * np.eye(x.shape[1])])
    weights = np.linalg.lstsq(
        augmented, np.append(y - y.mean(), np.zeros(x.shape[1])), rcond=1e-11
    )[0]
    return y.mean() - x.mean(axis=0) @ weights, weights


def residuals(x, y):
    intercept, weights = reference_ridge_fit(x, y, penalty=0)
    return np.asarray(y) - intercept - np.asarray(x) @ weights


def components(x, variance_threshold=0.99):
    _, singular_values, axes = np.linalg.svd(x - x.mean(), full_matrices=False)
    n_components = (
        np.searchsorted(
            np.cumsum(singular_values**2) / np.sum(singular_values**2),
            variance_threshold,
        )
        + 1
    )
    return axes[:n_components].T, singular_values[:n_components] ** 2 / (len(x) - 1)


def huber_objective(errors, weights, scale):
    z = np.abs(errors) / scale
    return (
        np.sum(scale + scale * np.where(z <= 1.35, z * z, 2.7 * z - 1.35**2))
        + 1e-4 * weights @ weights
    )


def minimize_huber_objective(x, y):
    """Return the minimum of the Huber objective, computed by iteratively reweighted least squares."""
    design = np.column_stack([np.ones(len(x)), x])
    errors = y - np.median(y)
    scale = errors.std()
    penalty = 1e-4 * np.diag([0, *np.ones(x.shape[1])])
    for _ in range(300):
        weights = np.minimum(1, 1.35 * scale / np.maximum(np.abs(errors), 1e-9)) / scale
        solution = np.linalg.solve(
            design.T * weights @ design + penalty, design.T * weights @ y
        )
        errors = y - design @ solution
        scale = np.sqrt(np.mean(np.minimum(errors**2, (1.35 * scale) ** 2)))
    return huber_objective(errors, solution[1:], scale)


def scores(df: pd.DataFrame, prediction_col: str) -> tuple:
    mse = np.mean((df.price - df[prediction_col]) ** 2)
    return len(df), np.sqrt(mse), 1 - mse / df.price.var(ddof=0)


@pytest.fixture(params=["sample", "awkward"])
def filled(request):
    return request.getfixturevalue(request.param)


def test_ridge_and_vif_handle_high_cardinality_makers(spark, sample, tmp_path):
    base_rows = sample.query("FROM cars ORDER BY car_id").to_pylist()
    rows = [
        (
            base_rows[n % len(base_rows)] | {"car_id": n, "carname": f"m{n % 5_200} x"}
        ).values()
        for n in range(21_000)
    ]
    tables = write_tables(tmp_path, {"cars": rows})
    cars = load_complete_cars(tables)
    coefs = pd.Series(
        dict(structure.car_price_ridge_factors(spark, tables.folder).collect())
    )
    x = encode(cars, cars.assign(maker=None))
    makers = "maker_" + cars.maker
    errors = (
        cars.price
        - coefs["intercept"]
        - x @ coefs[x.columns]
        - coefs[makers].to_numpy()
    )
    # The gradient is zero at the optimum, so X^T * residuals equals penalty * weights.
    xt_errors = pd.concat([errors @ x, errors.groupby(makers).sum()])
    assert makers.nunique() > 5_000 and np.allclose(
        xt_errors, 0.9 * coefs[xt_errors.index], atol=1e-3
    )
    assert structure.car_feature_vif(spark, tables.folder).count() == len(xt_errors)


def test_residual_bands_autocorrelation_and_normality(spark, awkward):
    cars = load_decoded_cars(awkward).dropna(subset=[*MEASURE_COLUMNS, "price"])
    e = residuals(cars[MEASURE_COLUMNS], cars.price)
    n = len(cars)
    normal = NormalDist()
    bound = normal.inv_cdf(0.975) / n**0.5
    acf_by_lag = {lag: e[lag:] @ e[:-lag] / (e @ e) for lag in range(1, 41)}
    expected = [
        (lag, n - lag, acf, bound, bool(abs(acf) > bound))
        for lag, acf in acf_by_lag.items()
    ]
    assert_rows_equal(
        checks.car_residual_autocorrelation(spark, awkward.folder),
        expected,
        tolerance=1e-7,
    )

    z = np.sort(e) / e.std()
    ranks = np.arange(1, n + 1)
    skew = np.mean(z**3)
    excess_kurtosis = np.mean(z**4) - 3
    cdf = np.vectorize(normal.cdf)(z)
    positions = [
        1 - 0.5 ** (1 / n),
        *((ranks - 0.3175) / (n + 0.365))[1:-1],
        0.5 ** (1 / n),
    ]
    jarque_bera = n / 6 * (skew**2 + excess_kurtosis**2 / 4)
    ks_statistic = np.maximum(ranks / n - cdf, cdf - (ranks - 1) / n).max()
    qq_correlation = np.corrcoef(z, np.vectorize(normal.inv_cdf)(positions))[0, 1]
    expected = [
        (
            n,
            skew,
            excess_kurtosis,
            jarque_bera,
            bool(jarque_bera > 5.9915),
            ks_statistic,
            qq_correlation,
        )
    ]
    assert_rows_equal(
        checks.car_residual_normality(spark, awkward.folder), expected, rel=1e-6
    )

    sorted_cars = cars.assign(e=e, fitted=(cars.price - e).round(6)).sort_values(
        "fitted", kind="stable"
    )
    expected = [
        (
            int(band),
            len(group),
            *group.fitted.agg(["min", "max", "mean"]),
            group.price.mean(),
            group.e.mean(),
            np.std(group.e),
        )
        for band, group in sorted_cars.groupby(20 * (ranks - 1) // n)
    ]
    assert_rows_equal(
        checks.car_residuals_by_prediction(spark, awkward.folder),
        expected,
        tolerance=1e-4,
    )


def test_car_feature_vif(spark, filled):
    x = encode(load_complete_cars(filled), load_complete_cars(filled))
    expected = []
    for name in x:
        unexplained = (
            residuals(x.drop(columns=name), x[name]).var() / x[name].var(ddof=0)
            if x[name].nunique() > 1
            else 0
        )
        expected.append(
            (name, None, True, True)
            if unexplained < 1e-9
            else (name, 1 / unexplained, False, bool(1 / unexplained > 5))
        )
    assert_rows_equal(
        structure.car_feature_vif(spark, filled.folder), expected, rel=1e-7
    )


def test_principal_components(spark, filled, tmp_path):
    x = encode(load_complete_cars(filled), load_complete_cars(filled))
    _, variances = components(x)
    variance_ratios = variances / x.var().sum()
    expected = [
        (n, *stats, x.shape[1])
        for n, stats in enumerate(
            zip(variances, variance_ratios, variance_ratios.cumsum()), 1
        )
    ]
    assert_rows_equal(
        structure.run_principal_components(spark, filled.path("cars"), str(tmp_path)),
        expected,
    )

    weights = pd.read_parquet(tmp_path / "weights").pivot(
        index="feature", columns="component", values="weight"
    )
    stored_scores = np.stack(
        pd.read_parquet(tmp_path / "scores").set_index("car_id").scores.loc[x.index]
    )
    assert np.allclose(stored_scores, (x - x.mean()) @ weights)
    assert np.allclose(np.cov(stored_scores.T), np.diag(variances))


def test_ridge_coefficients_and_predictions(spark, filled):
    train_cars = load_complete_cars(filled)
    x = encode(train_cars, train_cars)
    intercept, weights = reference_ridge_fit(x, train_cars.price)
    expected_coefs = [("intercept", intercept), *zip(x.columns, weights)]
    assert_rows_equal(
        structure.car_price_ridge_factors(spark, filled.folder),
        expected_coefs,
        tolerance=1e-6,
    )

    unpriced_cars = (
        load_decoded_cars(filled).dropna(subset=NUMERIC_COLUMNS).drop(train_cars.index)
    )
    expected = (intercept + encode(unpriced_cars, train_cars) @ weights).items()
    assert len(unpriced_cars) > 0
    assert_rows_equal(structure.unpriced_car_estimates(spark, filled.folder), expected)


def test_car_residual_diagnostics(spark, filled):
    cars = load_decoded_cars(filled).dropna(subset=[*MEASURE_COLUMNS, "price"])
    e = residuals(cars[MEASURE_COLUMNS], cars.price)
    sorted_cars = cars.sort_values("enginesize", kind="stable")
    halves = sorted_cars.iloc[: len(cars) // 2], sorted_cars.iloc[len(cars) // 2 :]
    lower_mse, upper_mse = (
        np.sum(residuals(half[MEASURE_COLUMNS], half.price) ** 2) / (len(half) - 15)
        for half in halves
    )
    fit_stats = (
        len(cars),
        np.sqrt(np.mean(e**2)),
        1 - e.var() / cars.price.var(ddof=0),
        0.0,
        0.0,
    )
    autocorrelation = np.sum(np.diff(e) ** 2) / (e @ e), e[1:] @ e[:-1] / (e @ e)
    heteroscedasticity = (
        len(cars) * (1 - residuals(cars[MEASURE_COLUMNS], e**2).var() / np.var(e**2)),
        upper_mse / lower_mse,
    )
    assert_rows_equal(
        structure.car_residual_diagnostics(spark, filled.folder),
        [(*fit_stats, *autocorrelation, *heteroscedasticity)],
        tolerance=1e-7,
    )


def test_diagnostics_are_null_for_perfect_fit(spark):
    df = spark.range(60).selectExpr(
        "id", "sin(id) AS a", "2 * a AS twice", "1D AS one", "0.3 + 7 * a AS y"
    )
    result_df = residual_diagnostics(
        df, ["a", "twice", "one"], "y", "id", suspect="one"
    )
    assert_rows_equal(result_df, [(60, 0.0, 1.0, 0.0, *[None] * 5)])


def test_diagnostics_are_null_for_empty_input(spark, empty):
    assert_rows_equal(
        structure.car_residual_diagnostics(spark, empty.folder), [(0, *[None] * 8)]
    )
    assert_rows_equal(
        checks.car_residual_normality(spark, empty.folder), [(0, *[None] * 6)]
    )
