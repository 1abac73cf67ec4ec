"""Residual diagnostics for checking the assumptions of a least-squares fit."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.distributions import normal_cdf, two_sided_z
from tallyhouse.operators.covariance import Moments, measure_moments
from tallyhouse.operators.normality import normal_qq
from tallyhouse.operators.ordering import (
    asc_nulls_last_keys,
    with_global_row_number,
    with_global_lag,
)
from tallyhouse.operators.ranks import compute_value_ranks
from tallyhouse.operators.regression import LinearModel, fit_ridge, unexplained_squares
from tallyhouse.runtime.session import run_concurrently
from tallyhouse.runtime.workspace import stage

# A fit counts as perfect if its residual sum of squares (RSS) is at most this fraction of the sum of squared labels.
PERFECT_FIT_TOLERANCE = 1e-12
SERIES_BLOCK_SIZE = 4096


@dataclass(frozen=True)
class Residuals:
    """A fit's ``n`` rows with ``fitted`` and ``residual`` columns. ``squares`` is the RSS, or None for a perfect fit."""

    rows: DataFrame
    n: int
    squares: float | None


def least_squares_residuals(
    df: DataFrame, features: Sequence[str], label: str, key: str
) -> Residuals:
    """Regress ``label`` on finite double ``features`` with an intercept and return the residuals."""
    model = fit_ridge(
        measure_moments(df, F.array(*features, label), len(features) + 1), penalty=0
    )
    fitted_df = df.select(key, label, _predict(features, model).alias("fitted"))
    residuals_df = stage(
        fitted_df.withColumn("residual", F.col(label) - F.col("fitted")), "residuals"
    )
    n, rss, label_sum_squares = residuals_df.agg(
        F.count("*"), *[F.sum(F.col(name) ** 2) for name in ("residual", label)]
    ).first()
    return Residuals(
        residuals_df,
        n,
        rss if n and rss > PERFECT_FIT_TOLERANCE * label_sum_squares else None,
    )


def autocorrelations(residuals: Residuals, key: str, max_lag: int) -> DataFrame:
    """Compute the residual autocorrelation at each lag, ordered by ``key``. Returns no rows for a perfect fit.

    The series is partitioned into overlapping blocks, each of which includes the preceding ``max_lag`` rows.
    """
    series_df = with_global_row_number(
        residuals.rows.select(key, "residual"), asc_nulls_last_keys(key)
    ).filter(F.lit(bool(residuals.squares)))
    position = F.col("position_no")
    block = F.col("_block")
    primary_block = F.floor(position / SERIES_BLOCK_SIZE)
    blocks_df = series_df.withColumn(
        "_block",
        F.explode(
            F.sequence(primary_block, F.floor((position + max_lag) / SERIES_BLOCK_SIZE))
        ),
    )
    preceding_residuals = F.collect_list("residual").over(
        Window.partitionBy(block).orderBy(position).rowsBetween(-max_lag, -1)
    )
    lagged_df = blocks_df.withColumn("_before", F.reverse(preceding_residuals)).filter(
        block == primary_block
    )
    autocorrelation = F.sum(F.col("residual") * F.col("col")) / F.lit(residuals.squares)
    threshold = F.lit(two_sided_z(0.95) / math.sqrt(max(residuals.n, 1)))
    grouped_by_lag = lagged_df.select("residual", F.posexplode("_before")).groupBy(
        (F.col("pos") + 1).alias("lag_no")
    )
    return grouped_by_lag.agg(
        F.count("*").alias("pair_count"),
        autocorrelation.alias("autocorrelation"),
        threshold.alias("threshold"),
        (F.abs(autocorrelation) > threshold).alias("significant"),
    )


def residual_normality(residuals: Residuals, alpha: float = 0.05) -> DataFrame:
    """Return one row with the Jarque-Bera test, KS statistic and Q-Q correlation, all null for a perfect fit."""
    n = max(residuals.n, 1)
    z = F.col("_z")
    rank = F.col("rank_no")
    cdf = F.col("_cdf")
    points_df = normal_qq(residuals.rows, "residual").filter(
        F.lit(bool(residuals.squares))
    )
    standardized_df = points_df.withColumn(
        "_z", F.col("observed") / math.sqrt((residuals.squares or 1) / n)
    )
    skewness = F.avg(z**3)
    excess_kurtosis = F.avg(z**4) - 3
    jarque_bera = n / 6 * (skewness**2 + excess_kurtosis**2 / 4)
    return standardized_df.withColumn("_cdf", normal_cdf(z)).agg(
        F.lit(residuals.n).cast("long").alias("n"),
        skewness.alias("skewness"),
        excess_kurtosis.alias("excess_kurtosis"),
        jarque_bera.alias("jarque_bera"),
        (jarque_bera > -2 * math.log(alpha)).alias("reject"),
        F.max(F.greatest(rank / n - cdf, cdf - (rank - 1) / n)).alias("d_statistic"),
        F.max("correlation").alias("qq_correlation"),
    )


def residual_diagnostics(
    df: DataFrame, features: Sequence[str], label: str, key: str, suspect: str
) -> DataFrame:
    """Regress ``label`` on finite double ``features`` by least squares and return one row of residual diagnostics.

    ``residual_mean`` and ``max_feature_corr`` should be 0. ``durbin_watson`` and ``autocorrelation`` compare
    consecutive rows ordered by the unique ``key``. ``breusch_pagan`` increases when the error variance depends on
    the features. ``goldfeld_quandt`` is the ratio of the error variances of the upper and lower halves of
    the rows, split on the ``suspect`` feature. Undefined statistics, such as after a perfect fit, are null.
    """
    num_features = len(features)
    in_lower_half = _is_in_lower_half(df, suspect, key)
    half_dfs = [df.filter(in_lower_half), df.filter(~in_lower_half)]
    jobs = [
        partial(measure_moments, half_df, F.array(*features, label), num_features + 1)
        for half_df in half_dfs
    ]
    lower_moments, upper_moments = run_concurrently(df.sparkSession, jobs)
    total_moments = lower_moments + upper_moments

    model = fit_ridge(total_moments, penalty=0)
    fitted = _predict(features, model)
    error = F.col("_error")
    residuals_df = df.withColumn(
        "_error",
        F.col(label) - fitted if unexplained_squares(total_moments) else F.lit(0.0),
    )
    error_moments = measure_moments(
        residuals_df, F.array(*features, error, error * error), num_features + 2
    )

    def double_literal(value: float | None) -> Column:
        return F.lit(value).cast("double")

    rss = F.sum(error * error)
    return with_global_lag(residuals_df.select(key, error), key, "_error").agg(
        F.count("*").alias("n"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        (
            1 - F.try_divide(rss, double_literal(float(total_moments.scatter[-1, -1])))
        ).alias("r2"),
        F.avg(error).alias("residual_mean"),
        double_literal(
            _max_abs_correlation(error_moments.select(range(num_features + 1)))
        ).alias("max_feature_corr"),
        F.try_divide(F.sum((error - F.col("previous")) ** 2), rss).alias(
            "durbin_watson"
        ),
        F.try_divide(F.sum(error * F.col("previous")), rss).alias("autocorrelation"),
        double_literal(
            _breusch_pagan(
                error_moments.select([*range(num_features), num_features + 1])
            )
        ).alias("breusch_pagan"),
        double_literal(_goldfeld_quandt(lower_moments, upper_moments)).alias(
            "goldfeld_quandt"
        ),
    )


def _predict(features: Sequence[str], model: LinearModel) -> Column:
    return sum(
        (F.col(name) * float(w) for name, w in zip(features, model.weights)),
        F.lit(model.intercept),
    )


def _is_in_lower_half(df: DataFrame, value: str, key: str) -> Column:
    """Build a predicate for the first floor(n / 2) rows ordered by ``value`` and ``key``, without a global sort."""

    def contains_rank(rank: Column) -> Column:
        return rank.between(F.col("first_rank"), F.col("last_rank"))

    median_row = compute_value_ranks(
        df, value, wanted=contains_rank(F.floor(F.col("n") / 2))
    ).first()
    if median_row is None:
        return F.lit(False)
    is_tied = F.col(value) == median_row.value
    cutoff_row = compute_value_ranks(
        df.filter(is_tied),
        key,
        wanted=contains_rank(F.lit(median_row.n // 2 - median_row.first_rank + 1)),
    ).first()
    return (F.col(value) < median_row.value) | (
        is_tied & (F.col(key) <= cutoff_row.value)
    )


def _max_abs_correlation(moments: Moments) -> float | None:
    """Return the largest absolute correlation between the last column and any other column."""
    norms = np.sqrt(np.diag(moments.scatter)[:-1]) * math.sqrt(moments.scatter[-1, -1])
    correlations = np.abs(moments.scatter[:-1, -1][norms > 0]) / norms[norms > 0]
    return float(correlations.max()) if correlations.size else None


def _breusch_pagan(squared_error_moments: Moments) -> float | None:
    total_sum_squares = float(squared_error_moments.scatter[-1, -1])
    return (
        squared_error_moments.n
        * (1 - unexplained_squares(squared_error_moments) / total_sum_squares)
        if total_sum_squares
        else None
    )


def _goldfeld_quandt(lower: Moments, upper: Moments) -> float | None:
    num_params = len(lower.mean)
    if lower.n <= num_params or not unexplained_squares(lower):
        return None
    lower_variance, upper_variance = (
        unexplained_squares(half) / (half.n - num_params) for half in (lower, upper)
    )
    return upper_variance / lower_variance
