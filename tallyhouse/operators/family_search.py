"""Find which of ten common distribution families best fits a column.

Each family has location and scale parameters, and some also have a shape. All are fitted by maximum likelihood on the
full dataset. Three have closed-form estimates, and five more do for a fixed location. The remaining parameters are
found with a few Newton iterations, each of which evaluates all families in a single Spark aggregation.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Generator, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tallyhouse.functions.distributions import log_gamma
from tallyhouse.functions.numeric import nested_literal, is_finite
from tallyhouse.operators.fitting import (
    DIGAMMA_SERIES_COEFFS,
    RECURRENCE_STEPS,
    SHAPE_ITERATIONS,
)
from tallyhouse.operators.histograms import histogram
from tallyhouse.runtime.workspace import stage

MAX_ITERATIONS = 40
# Convergence tolerances on a step's predicted log-likelihood gain: in total, and per row to allow for rounding error.
TOTAL_GAIN, ROW_GAIN = 1e-3, 1e-9
FINITE_DIFFERENCE_STEP = 1e-3
# Log-scale bounds on how many standard deviations below the minimum value the support may start.
# Outside these bounds the likelihood is unbounded or flat.
LOG_GAP_BOUNDS = (math.log(1e-9), math.log(1e3))
LOG_SQRT_2PI = math.log(2 * math.pi) / 2
DISTRIBUTION_SCHEMA = "family string, location double, scale double, shape double"


class FittedDistribution(NamedTuple):
    """A distribution's family and parameters, with its mean log-likelihood per row in ``fit``."""

    family: str
    location: float
    scale: float
    shape: float | None = None
    fit: float = math.nan


def fit_distribution_families(
    df: DataFrame, value_col: str, bins: int = 100
) -> DataFrame:
    """Fit every family and return one row for each, ranked by ``aic`` and with a ``converged`` flag.

    ``log_likelihood``, ``aic`` and ``bic`` are computed over all ``n`` finite values, and ``squared_error`` against
    their histogram. The result is empty if there are fewer than two distinct values.
    """
    values_df = stage(
        df.filter(is_finite(value_col)).select(
            F.col(value_col).cast("double").alias("x")
        ),
        "values",
    )
    stats = values_df.selectExpr(
        "count(x) n", "min(x) low", "max(x) high", "avg(x) mean", "stddev_pop(x) spread"
    ).first()
    fits = (
        _fit_all_families(values_df, stats)
        if stats.n and stats.low < stats.high
        else []
    )
    fit_records = [
        {**dist._asdict(), "converged": converged} for dist, converged in fits
    ]
    bins_df = histogram(values_df, "x", bins).select(
        F.inline(
            nested_literal(
                fit_records,
                f"array<struct<{DISTRIBUTION_SCHEMA}, fit double, converged boolean>>",
            )
        ),
        ((F.col("bin_low") + F.col("bin_high")) / 2).alias("x"),
        F.try_divide("count", (F.col("bin_high") - F.col("bin_low")) * stats.n).alias(
            "observed"
        ),
    )
    errors_df = bins_df.withColumn(
        "error", F.col("observed") - F.exp(_log_density(LOG_DENSITY_BY_FAMILY))
    )
    distribution_cols = ["family", "location", "scale", "shape"]
    scored_df = errors_df.groupBy(*distribution_cols, "fit", "converged").agg(
        F.sum(F.col("error") ** 2).alias("squared_error")
    )
    num_params = 2 + F.col("shape").isNotNull().cast("int")
    log_likelihood = F.col("fit") * stats.n
    aic = 2 * num_params - 2 * log_likelihood
    return scored_df.select(
        F.row_number().over(Window.orderBy(aic, "family")).alias("rank_no"),
        *distribution_cols,
        "squared_error",
        log_likelihood.alias("log_likelihood"),
        aic.alias("aic"),
        (F.log(F.lit(stats.n)) * num_params - 2 * log_likelihood).alias("bic"),
        F.lit(stats.n).cast("long").alias("n"),
        "converged",
    )


def _gamma_log_density(z: Column, shape: Column) -> Column:
    return (shape - 1) * F.log(z) - z - log_gamma(shape)


# Each family's log density in standard form, valid only within its support.
LOG_DENSITY_BY_FAMILY: dict[str, Callable[[Column, Column], Column]] = {
    "cauchy": lambda z, _: -F.log(math.pi * (1 + z * z)),
    "chi_squared": lambda z, k: _gamma_log_density(z / 2, k / 2) - math.log(2),
    "exponential": lambda z, _: -z,
    "exponential_power": lambda z, k: F.log(k)
    + (k - 1) * F.log(z)
    + z**k
    - F.expm1(z**k),
    "gamma": _gamma_log_density,
    "lognormal": lambda z, k: -((F.log(z) / k) ** 2) / 2 - F.log(k * z) - LOG_SQRT_2PI,
    "normal": lambda z, _: -z * z / 2 - LOG_SQRT_2PI,
    "power_law": lambda z, k: F.log(k) + (k - 1) * F.log(z),
    "rayleigh": lambda z, _: F.log(z) - z * z / 2,
    "uniform": lambda z, _: F.lit(0.0),
}
# Number of parameters optimised numerically per family. Where it is one, the others are derived from log moments.
SEARCH_DIMENSIONS = {
    "gamma": 1,
    "lognormal": 1,
    "power_law": 1,
    "rayleigh": 1,
    "cauchy": 2,
    "exponential_power": 3,
}


def _log_density(families: Sequence[str]) -> Column:
    z = (F.col("x") - F.col("location")) / F.col("scale")
    cases = [
        F.when(F.col("family") == name, LOG_DENSITY_BY_FAMILY[name](z, F.col("shape")))
        for name in families
    ]
    return F.coalesce(*cases) - F.log("scale")


def _fit_all_families(
    values_df: DataFrame, stats: Row
) -> list[tuple[FittedDistribution, bool]]:
    """Return each family's best fit and whether its optimisation converged."""
    tolerance = max(TOTAL_GAIN / stats.n, ROW_GAIN)
    optimisers = {
        name: _newton_maximise(num_dims, tolerance)
        for name, num_dims in SEARCH_DIMENSIONS.items()
    }
    pending_points = {name: next(optimiser) for name, optimiser in optimisers.items()}
    best_fits = {}
    for _ in range(MAX_ITERATIONS):
        candidates = [
            _build_candidate(name, point, stats)
            for name, points in pending_points.items()
            for point in points
        ]
        fits = [
            _fit_from_moments(candidate, *moments, stats)
            for candidate, moments in zip(
                candidates, _evaluate_candidates(values_df, candidates)
            )
        ]
        for name in list(pending_points):
            family_fits = [dist for dist in fits if dist.family == name]
            best_fits[name] = max(
                best_fits.get(name, family_fits[0]),
                family_fits[0],
                key=lambda dist: dist.fit,
            )
            pending_points[name] = optimisers[name].send(
                [dist.fit for dist in family_fits]
            )
        if not (
            pending_points := {
                name: points for name, points in pending_points.items() if points
            }
        ):
            break

    exponential_scale = stats.mean - stats.low
    value_range = stats.high - stats.low
    gamma = best_fits["gamma"]
    closed_form_fits = [
        FittedDistribution(
            "normal",
            stats.mean,
            stats.spread,
            fit=-math.log(stats.spread) - LOG_SQRT_2PI - 0.5,
        ),
        FittedDistribution(
            "exponential",
            stats.low,
            exponential_scale,
            fit=-math.log(exponential_scale) - 1,
        ),
        FittedDistribution(
            "uniform", stats.low, value_range, fit=-math.log(value_range)
        ),
    ]
    chi_squared = gamma._replace(
        family="chi_squared", scale=gamma.scale / 2, shape=2 * gamma.shape
    )
    optimised_fits = [
        (dist, name not in pending_points)
        for name, dist in [*best_fits.items(), ("gamma", chi_squared)]
    ]
    return [(dist, True) for dist in closed_form_fits] + optimised_fits


def _evaluate_candidates(
    values_df: DataFrame, candidates: Sequence[FittedDistribution]
) -> list[tuple[float, float]]:
    """Return the mean and variance of each candidate's log density, or of ``log(z)`` for one-dimensional searches."""
    multi_dim_families = [
        name for name, num_dims in SEARCH_DIMENSIONS.items() if num_dims > 1
    ]
    log_z = F.log((F.col("x") - F.col("location")) / F.col("scale"))
    term = F.when(
        F.col("family").isin(multi_dim_families), _log_density(multi_dim_families)
    ).otherwise(log_z)
    candidate_records = [
        {**candidate._asdict(), "fit": None, "number": index}
        for index, candidate in enumerate(candidates)
    ]
    exploded_df = values_df.select(
        "x",
        F.inline(
            nested_literal(
                candidate_records, f"array<struct<{DISTRIBUTION_SCHEMA}, number int>>"
            )
        ),
    )
    moments_df = (
        exploded_df.select("number", term.alias("term"))
        .groupBy("number")
        .agg(F.avg("term"), F.var_pop("term"))
    )
    return [row[1:] for row in sorted(moments_df.collect())]


def _build_candidate(family: str, point: np.ndarray, stats: Row) -> FittedDistribution:
    """Map a point in the search space to a candidate distribution.

    The parameterisation keeps the coordinates weakly coupled and all values within the support.
    """
    if family == "cauchy":
        return FittedDistribution(
            family,
            stats.mean + stats.spread * math.exp(point[0]) * point[1],
            stats.spread * math.exp(point[0]),
        )
    location = stats.low - max(
        stats.spread * math.exp(point[0]), 4 * math.ulp(stats.low)
    )
    if family != "exponential_power":
        return FittedDistribution(family, location, stats.mean - location)
    shape = math.exp(point[1]) / math.log(
        (stats.high - location) / (stats.mean - location)
    )
    return FittedDistribution(
        family,
        location,
        (stats.high - location) * math.exp(np.clip(-point[2] / shape, -300, 300)),
        shape,
    )


def _fit_from_moments(
    candidate: FittedDistribution, mean: float, variance: float, stats: Row
) -> FittedDistribution:
    """Return the best fit at the candidate's location, using the moments computed for that candidate."""
    family, location, candidate_scale = candidate[:3]
    mean_log = math.log(candidate_scale) + mean
    if family == "lognormal":
        shape = math.sqrt(variance)
        return FittedDistribution(
            family,
            location,
            math.exp(mean_log),
            shape,
            -mean_log - math.log(shape) - LOG_SQRT_2PI - 0.5,
        )
    if family == "rayleigh":
        scale = math.hypot(candidate_scale, stats.spread) / math.sqrt(2)
        return FittedDistribution(
            family, location, scale, None, mean_log - 2 * math.log(scale) - 1
        )
    if family == "power_law":
        shape = 1 / (math.log((stats.high - location) / candidate_scale) - mean)
        return FittedDistribution(
            family,
            location,
            stats.high - location,
            shape,
            math.log(shape) - 1 - mean_log,
        )
    if family == "gamma":
        shape = _solve_gamma_shape(-mean)
        stirling_approx = math.log(shape) / 2 - LOG_SQRT_2PI - 1 / (12 * shape)
        shape_term = (
            stirling_approx
            if shape > 1000
            else shape * (math.log(shape) - 1) - math.lgamma(shape)
        )
        return FittedDistribution(
            family,
            location,
            candidate_scale / shape,
            shape,
            shape_term + shape * mean - mean_log,
        )
    return candidate._replace(fit=mean)


def _solve_gamma_shape(log_mean_ratio: float) -> float:
    """Solve log(a) - digamma(a) = ``log_mean_ratio`` for the gamma shape a."""
    shape = 0.5 / log_mean_ratio
    for _ in range(SHAPE_ITERATIONS):
        series = np.polynomial.polynomial.polyval(
            1 / (shape + RECURRENCE_STEPS), DIGAMMA_SERIES_COEFFS
        )
        recurrence_sum = sum(1 / (shape + step) for step in range(RECURRENCE_STEPS))
        shape *= (
            series + recurrence_sum - math.log1p(RECURRENCE_STEPS / shape)
        ) / log_mean_ratio
    return float(shape)


def _newton_maximise(
    num_dims: int, tolerance: float
) -> Generator[list[np.ndarray], list[float], None]:
    """Maximise the log-likelihood using damped Newton steps with finite-difference derivatives.

    Yields the points to evaluate next and receives their log-likelihoods. Yields an empty list on convergence.
    """
    axis_steps = FINITE_DIFFERENCE_STEP * np.eye(num_dims)
    axis_pairs = list(combinations(range(num_dims), 2))
    offsets = [
        np.zeros(num_dims),
        *axis_steps,
        *-axis_steps,
        *[
            sign * (axis_steps[i] + axis_steps[j])
            for i, j in axis_pairs
            for sign in (1, -1)
        ],
    ]
    proposal, best_log_likelihood, trust_radius = np.zeros(num_dims), -math.inf, 0.5
    while True:
        log_likelihoods = np.array((yield [proposal + offset for offset in offsets]))
        if (
            np.isfinite(log_likelihoods).all()
            and log_likelihoods[0] > best_log_likelihood
        ):
            best_point = proposal
            best_log_likelihood = log_likelihoods[0]
            trust_radius = min(2 * trust_radius, 8)
            forward_diffs, backward_diffs, cross_diffs = np.split(
                log_likelihoods[1:] - best_log_likelihood, [num_dims, 2 * num_dims]
            )
            gradient = (forward_diffs - backward_diffs) / (2 * FINITE_DIFFERENCE_STEP)
            second_diffs = np.diag(forward_diffs + backward_diffs)
            for (i, j), cross_sum in zip(
                axis_pairs, cross_diffs.reshape(-1, 2).sum(axis=1)
            ):
                second_diffs[i, j] = second_diffs[j, i] = (
                    cross_sum - second_diffs[i, i] - second_diffs[j, j]
                ) / 2
            if best_point[0] == LOG_GAP_BOUNDS[int(gradient[0] > 0)]:
                gradient[0] = second_diffs[0, 1:] = second_diffs[1:, 0] = 0
        else:
            trust_radius = np.linalg.norm(proposal - best_point) / 4
        eigenvalues, eigenvectors = np.linalg.eigh(
            second_diffs / FINITE_DIFFERENCE_STEP**2
        )
        step = eigenvectors @ np.clip(
            gradient @ eigenvectors / (np.abs(eigenvalues) + 1e-12),
            -trust_radius,
            trust_radius,
        )
        proposal = best_point + step
        proposal[0] = np.clip(proposal[0], *LOG_GAP_BOUNDS)
        if gradient @ step < tolerance:
            yield []
