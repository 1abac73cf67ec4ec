"""Fit normal, log-normal and gamma distributions by maximum likelihood, and rank the fits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.distributions import log_gamma, normal_pdf
from tallyhouse.functions.numeric import is_finite, evaluate_polynomial
from tallyhouse.operators.histograms import histogram
from tallyhouse.operators.joins import join_lookup

PARAMETER_COLUMNS = {
    "normal": ("_mean", "_deviation"),
    "lognormal": ("_log_mean", "_log_deviation"),
    "gamma": ("_shape", "_scale"),
}

# Coefficients of the asymptotic series of log(a) - digamma(a) in 1 / a, constant term first. The series is
# accurate to 13 digits once the digamma recurrence has shifted a up by RECURRENCE_STEPS.
DIGAMMA_SERIES_COEFFS = (
    0.0,
    1 / 2,
    1 / 12,
    0.0,
    -1 / 120,
    0.0,
    1 / 252,
    0.0,
    -1 / 240,
    0.0,
    1 / 132,
)
RECURRENCE_STEPS = 12
# Each iteration reduces the error in the gamma shape at least fivefold.
SHAPE_ITERATIONS = 25


def rank_standard_distributions(
    df: DataFrame, value_col: str, by: Sequence[str] = (), bins: int = 100
) -> DataFrame:
    """Fit three distributions to each group's positive values and rank them by squared error against the histogram.

    ``param_a`` and ``param_b`` are the mean and standard deviation for 'normal', those of the logarithms for
    'lognormal', and shape and scale for 'gamma'. ``squared_error`` sums the squared differences between the
    observed and fitted densities at the bin centres. Groups with fewer than two distinct values are omitted.
    """
    values_df = df.filter(is_finite(value_col) & (F.col(value_col) > 0)).select(
        *by, F.col(value_col).cast("double")
    )
    bins_with_params_df = join_lookup(
        histogram(values_df, value_col, bins, by),
        _fit_distributions(values_df, value_col, by),
        by,
    )
    distributions = [
        F.struct(
            F.lit(family).alias("family"),
            F.col(a).alias("param_a"),
            F.col(b).alias("param_b"),
        )
        for family, (a, b) in PARAMETER_COLUMNS.items()
    ]
    observed_density = F.col("count") * bins / (F.col("_n") * F.col("_range"))
    errors_df = (
        bins_with_params_df.select("*", F.inline(F.array(*distributions)))
        .withColumn(
            "_error",
            observed_density - _density((F.col("bin_low") + F.col("bin_high")) / 2),
        )
        .groupBy(*by, "family", "param_a", "param_b")
        .agg(F.sum(F.col("_error") ** 2).alias("squared_error"))
    )
    rank_window = Window.partitionBy(*by).orderBy("squared_error", "family")
    return errors_df.withColumn("rank_no", F.row_number().over(rank_window))


def _fit_distributions(
    values_df: DataFrame, value_col: str, by: Sequence[str]
) -> DataFrame:
    """Return the parameters of all three distributions, one row per group with at least two distinct values."""
    moments_df = values_df.groupBy(*by).agg(
        F.count("*").alias("_n"),
        (F.max(value_col) - F.min(value_col)).alias("_range"),
        F.avg(value_col).alias("_mean"),
        F.stddev_pop(value_col).alias("_deviation"),
        F.avg(F.log(value_col)).alias("_log_mean"),
        F.stddev_pop(F.log(value_col)).alias("_log_deviation"),
    )
    with_shape_df = moments_df.filter(F.col("_range") > 0).withColumn(
        "_shape", _solve_gamma_shape()
    )
    return with_shape_df.withColumn("_scale", F.col("_mean") / F.col("_shape"))


def _density(x: Column) -> Column:
    family = F.col("family")
    a = F.col("param_a")
    b = F.nullifzero("param_b")
    return (
        F.when(family == "normal", normal_pdf((x - a) / b) / b)
        .when(family == "lognormal", normal_pdf((F.log(x) - a) / b) / (b * x))
        .otherwise(F.exp(a * F.log(x / b) - x / b - log_gamma(a)) / x)
    )


def _solve_gamma_shape() -> Column:
    """Solve the likelihood equation log(a) - digamma(a) = log(mean) - mean(log) for the gamma shape a."""
    # For near-constant values the difference of logarithms is lost to rounding, so use its limit instead.
    low_variance_limit = F.greatest(F.col("_log_deviation") ** 2 / 2, F.lit(1e-30))
    log_mean_ratio = F.when(low_variance_limit < 1e-12, low_variance_limit).otherwise(
        F.log("_mean") - F.col("_log_mean")
    )

    def update_shape(shape: Column, _: Column) -> Column:
        series = evaluate_polynomial(
            1 / (shape + RECURRENCE_STEPS), DIGAMMA_SERIES_COEFFS
        )
        recurrence_sum = sum(1 / (shape + step) for step in range(RECURRENCE_STEPS))
        return (
            shape
            * (series + recurrence_sum - F.log1p(RECURRENCE_STEPS / shape))
            / log_mean_ratio
        )

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(SHAPE_ITERATIONS)),
        0.5 / log_mean_ratio,
        update_shape,
    )
