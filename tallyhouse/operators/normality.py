"""Distribution checks for a column: Q-Q points and the Kolmogorov-Smirnov and Shapiro-Wilk tests."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.distributions import (
    kolmogorov_sf,
    normal_cdf,
    with_normal_quantile,
)
from tallyhouse.functions.numeric import (
    is_finite,
    mean,
    evaluate_polynomial,
    population_variance,
)
from tallyhouse.operators.comparisons import group_moments
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.quantiles import QuantilePosition, per_mille_quantiles
from tallyhouse.operators.ranks import explode_rank_ranges, compute_value_ranks
from tallyhouse.operators.sampling import sample_rows

# Polynomial coefficients from Royston (1995), constant term first: corrections to the two outermost weights in
# 1 / sqrt(n), and the mean and log standard deviation of log(1 - W) in log(n). Valid for 12 to 5,000 values.
OUTERMOST_WEIGHT_COEFFS = (0.0, 0.221157, -0.147981, -2.07119, 4.434685, -2.706056)
SECOND_WEIGHT_COEFFS = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
NULL_MEAN_COEFFS = (-1.5861, -0.31082, -0.083751, 0.0038915)
NULL_LOG_STDDEV_COEFFS = (-0.4803, -0.082676, 0.0030302)
SHAPIRO_SAMPLE_SIZES = range(12, 5001)


def normal_qq(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute normal Q-Q points using Filliben plotting positions, and fit a line through them.

    Returns ``rank_no``, ``observed`` and ``theoretical``, with the group's ``slope``, ``intercept`` and
    ``correlation`` on each row, null where they are undefined.
    """
    rank = F.col("rank_no")
    n = F.col("n")
    x = F.col("theoretical")
    y = F.col("observed")
    max_position = F.pow(0.5, 1 / n)
    position = (
        F.when(rank == n, max_position)
        .when(rank == 1, 1 - max_position)
        .otherwise((rank - 0.3175) / (n + 0.365))
    )
    ranked_df = explode_rank_ranges(compute_value_ranks(df, value, by)).withColumn(
        "_position", position
    )
    scored_df = with_normal_quantile(ranked_df, "theoretical", F.col("_position"))
    points_df = scored_df.select(
        *by, rank, F.col("value").cast("double").alias("observed"), "theoretical"
    )
    covariance = F.when(F.min(y) == F.max(y), 0.0).otherwise(F.covar_pop(x, y))
    slope = F.try_divide(covariance, population_variance(x))
    fit_df = points_df.groupBy(*by).agg(
        slope.alias("slope"),
        (mean(y) - slope * mean(x)).alias("intercept"),
        F.try_divide(
            covariance, F.sqrt(population_variance(x) * population_variance(y))
        ).alias("correlation"),
    )
    return join_lookup(points_df, fit_df, by)


def geometric_qq(
    df: DataFrame, value: str, by: Sequence[str] = (), success: float = 0.5
) -> DataFrame:
    """Compute per-mille Q-Q points for discrete data against a geometric distribution.

    The i-th of n theoretical scores is the geometric quantile at i / (n + 1). Scores are monotonic in i, so
    each of their quantiles is interpolated from two scores without materializing the rest.
    """
    n = F.col("n")

    def geometric_score(rank: Column) -> Column:
        trials = F.round(F.log((n + 1 - rank) / (n + 1)) / math.log(1 - success))
        needs_extra_trial = F.pow(1 - success, trials) * (n + 1) > n + 1 - rank
        return trials + needs_extra_trial.cast("int")

    position = QuantilePosition(F.col("per_mille"), 1000, n)
    return per_mille_quantiles(df, value, by=by).select(
        *by,
        "per_mille",
        F.col("quantile").alias("sample_quantile"),
        position.interpolate(
            geometric_score(position.lower_rank), geometric_score(position.upper_rank)
        ).alias("theoretical_quantile"),
    )


def ks_normality_test(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Run a two-sided Kolmogorov-Smirnov test against the 'standard' and 'fitted' normal distributions.

    The ``law`` column identifies the distribution, and the p-value is asymptotic. For the fitted distribution it
    is conservative, since the parameters are estimated from the same rows, and null if all values are equal.
    """
    x, n = F.col("value").cast("double"), F.col("n")
    ranks_df = join_lookup(
        compute_value_ranks(df, value, by), group_moments(df, value, by).drop("n"), by
    )
    z = F.when(F.col("law") == "standard", x).otherwise(
        F.try_divide(x - F.col("mean"), F.sqrt("variance"))
    )
    cdf = F.col("_cdf")
    distance = F.greatest(
        F.col("last_rank") / n - cdf, cdf - (F.col("first_rank") - 1) / n
    )
    stats_df = (
        ranks_df.withColumn("law", F.explode(F.lit(["standard", "fitted"])))
        .withColumn("_cdf", normal_cdf(z))
        .groupBy(*by, "law", "n")
        .agg(F.max(distance).alias("d_statistic"))
    )
    return stats_df.withColumn(
        "p_value", kolmogorov_sf(F.sqrt(n) * F.col("d_statistic"))
    )


def sampled_shapiro_test(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    size: int = 1000,
    seed: int = 17,
    alpha: float = 0.05,
) -> DataFrame:
    """Run the Shapiro-Wilk test on a random sample of ``size`` values from each group with at least 12 values.

    Without sampling, a large group would be rejected for the slightest departure from normality. Returns the
    group's ``row_count``, the sorted ``sample_values``, ``w_statistic``, ``p_value`` and ``reject``.
    """
    if size not in SHAPIRO_SAMPLE_SIZES:
        raise ValueError(
            f"the test is defined for samples of 12 to 5,000 values, not {size}"
        )
    values_df = df.filter(is_finite(value)).select(*by, F.col(value).cast("double"))
    counts_df = values_df.groupBy(*by).agg(F.count("*").alias("row_count"))
    samples_df = (
        join_lookup(
            sample_rows(values_df, size, by, seed),
            counts_df.filter(F.col("row_count") >= SHAPIRO_SAMPLE_SIZES.start),
            by,
        )
        .groupBy(*by, "row_count")
        .agg(F.sort_array(F.collect_list(value)).alias("_sample"))
    )
    stats_df = _shapiro_w(samples_df, [*by, "row_count"])
    log_n = F.log(F.size("sample_values"))
    w = F.col("w_statistic")
    z = (F.log(1 - w) - evaluate_polynomial(log_n, NULL_MEAN_COEFFS)) / F.exp(
        evaluate_polynomial(log_n, NULL_LOG_STDDEV_COEFFS)
    )
    p_value = F.when(w >= 1, 1.0).otherwise(normal_cdf(-z))
    return stats_df.withColumn("p_value", p_value).withColumn(
        "reject", F.col("p_value") < alpha
    )


def _shapiro_w(samples_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute W for each sorted sample. Weights are normal scores, with the outer two in each tail corrected."""
    n = F.col("_n")
    index = F.col("_index")
    x = F.col("_x")
    score = F.col("_score")
    scored_df = (
        samples_df.select(
            *keys,
            F.size("_sample").alias("_n"),
            F.posexplode("_sample").alias("_index", "_x"),
        )
        .withColumn("_position", (index + 0.625) / (n + 0.25))
        .transform(with_normal_quantile, "_score", F.col("_position"))
    )
    depth = F.least(index, n - 1 - index)
    sums_df = scored_df.groupBy(*keys, n).agg(
        F.sort_array(F.collect_list(x)).alias("sample_values"),
        (population_variance(x) * n).alias("_squares"),
        F.sqrt(F.sum(score * score)).alias("_norm"),
        F.sqrt(F.sum(F.when(depth > 1, score * score))).alias("_inner_norm"),
        F.sum(F.when(depth > 1, score * x)).alias("_inner_product"),
        *[F.max(F.when(depth == d, score)).alias(f"_score_{d}") for d in (0, 1)],
        *[
            F.sum(F.when(depth == d, F.signum(score) * x)).alias(f"_range_{d}")
            for d in (0, 1)
        ],
    )
    outermost_weight = F.col("_score_0") / F.col("_norm") + evaluate_polynomial(
        1 / F.sqrt(n), OUTERMOST_WEIGHT_COEFFS
    )
    second_weight = F.col("_score_1") / F.col("_norm") + evaluate_polynomial(
        1 / F.sqrt(n), SECOND_WEIGHT_COEFFS
    )
    inner_scale = F.sqrt(
        1 - 2 * outermost_weight**2 - 2 * second_weight**2
    ) / F.col("_inner_norm")
    weighted_sum = (
        outermost_weight * F.col("_range_0")
        + second_weight * F.col("_range_1")
        + inner_scale * F.col("_inner_product")
    )
    return sums_df.select(
        *keys,
        "sample_values",
        F.try_divide(weighted_sum**2, "_squares").alias("w_statistic"),
    )
