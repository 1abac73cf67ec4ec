"""Tail probabilities and quantiles used by the statistical tests.

Spark SQL has no built-in special functions, but ships with Apache Commons Math, which ``try_reflect``
calls inside the JVM.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence
from functools import reduce
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Numerator and denominator coefficients of Wichura's (1988) algorithm AS 241, constant term first: for the
# central region of the normal distribution, for tails down to about 1e-11, and for the far tails.
CENTRAL_QUANTILE_COEFFS = (
    (
        3.387132872796366608,
        133.14166789178437745,
        1971.5909503065514427,
        13731.693765509461125,
        45921.953931549871457,
        67265.770927008700853,
        33430.575583588128105,
        2509.0809287301226727,
    ),
    (
        1.0,
        42.313330701600911252,
        687.1870074920579083,
        5394.1960214247511077,
        21213.794301586595867,
        39307.89580009271061,
        28729.085735721942674,
        5226.495278852854561,
    ),
)
TAIL_QUANTILE_COEFFS = (
    (
        1.42343711074968357734,
        4.6303378461565452959,
        5.7694972214606914055,
        3.64784832476320460504,
        1.27045825245236838258,
        0.24178072517745061177,
        0.0227238449892691845833,
        7.7454501427834140764e-4,
    ),
    (
        1.0,
        2.05319162663775882187,
        1.6763848301838038494,
        0.68976733498510000455,
        0.14810397642748007459,
        0.0151986665636164571966,
        5.475938084995344946e-4,
        1.05075007164441684324e-9,
    ),
)
FAR_TAIL_QUANTILE_COEFFS = (
    (
        6.6579046435011037772,
        5.4637849111641143699,
        1.7848265399172913358,
        0.29656057182850489123,
        0.026532189526576123093,
        0.0012426609473880784386,
        2.71155556874348757815e-5,
        2.01033439929228813265e-7,
    ),
    (
        1.0,
        0.59983220655588793769,
        0.13692988092273580531,
        0.0148753612908506148525,
        7.868691311456132591e-4,
        1.8463183175100546818e-5,
        1.4215117583164458887e-7,
        2.04426310338993978564e-15,
    ),
)

# Hart's (1968) rational approximation of the normal tail divided by exp(-z^2/2), constant term first. For larger
# |z|, Laplace's continued fraction with CONTINUED_FRACTION_TERMS terms is used instead.
NORMAL_CDF_COEFFS = (
    (
        220.2068679123761,
        221.2135961699311,
        112.0792914978709,
        33.91286607838300,
        6.373962203531650,
        0.7003830644436881,
        0.03526249659989109,
    ),
    (
        440.4137358247522,
        793.8265125199484,
        637.3336333788311,
        296.5642487796737,
        86.78073220294608,
        16.06417757920695,
        1.755667163182642,
        0.08838834764831844,
    ),
)
CONTINUED_FRACTION_TERMS = 50

# Beyond this many degrees of freedom the F distribution matches its limit to nine digits, and the beta function
# would only lose precision.
ASYMPTOTIC_DEGREES_OF_FREEDOM = 1e9


def two_sided_z(confidence_level: float) -> float:
    """Return the two-sided critical z-value for ``confidence_level``."""
    return NormalDist().inv_cdf((1 + confidence_level) / 2)


def _call_special_function(qualified_name: str, *args: Column) -> Column:
    class_name, method_name = qualified_name.split(".")
    double_args = [arg.cast("double") for arg in args]
    result = F.try_reflect(
        F.lit(f"org.apache.commons.math3.special.{class_name}"),
        F.lit(method_name),
        *double_args,
    )
    return result.cast("double")


def log_gamma(x: Column) -> Column:
    """Return the natural logarithm of the gamma function."""
    return _call_special_function("Gamma.logGamma", x)


def normal_cdf(z: Column) -> Column:
    """Return the standard normal CDF, accurate to about twelve digits even in the far tails."""
    x = F.abs(z)
    numerator, denominator = (_horner(x, coeffs) for coeffs in NORMAL_CDF_COEFFS)
    continued_fraction = F.aggregate(
        F.sequence(F.lit(CONTINUED_FRACTION_TERMS), F.lit(1)),
        x.cast("double"),
        lambda acc, k: x + k / acc,
    )
    tail_prob = F.exp(-x * x / 2) * F.when(x < 3, numerator / denominator).otherwise(
        1 / (continued_fraction * math.sqrt(2 * math.pi))
    )
    return F.abs((z > 0).cast("double") - tail_prob)


def normal_pdf(z: Column) -> Column:
    """Return the standard normal density."""
    return F.exp(-z * z / 2) / math.sqrt(2 * math.pi)


def with_normal_quantile(df: DataFrame, name: str, p: Column) -> DataFrame:
    """Add the standard normal quantile of ``p`` in (0, 1) as the column ``name``, accurate to about 16 digits.

    The first projection selects the argument and coefficients for the region containing ``p``. The second then
    evaluates a single rational function, which keeps the generated code small enough for the JVM to compile.
    """

    def build_region_params(x: Column, factor: Column, region_coeffs: tuple) -> Column:
        flat_coeffs = F.lit([*region_coeffs[0], *region_coeffs[1]])
        return F.struct(
            x.alias("x"), factor.alias("factor"), flat_coeffs.alias("terms")
        )

    offset = p - 0.5
    tail_arg = F.sqrt(-F.log(F.least(p, 1 - p)))
    region_params = (
        F.when(
            F.abs(offset) <= 0.425,
            build_region_params(
                0.425**2 - offset * offset, offset, CENTRAL_QUANTILE_COEFFS
            ),
        )
        .when(
            tail_arg <= 5,
            build_region_params(tail_arg - 1.6, F.signum(offset), TAIL_QUANTILE_COEFFS),
        )
        .otherwise(
            build_region_params(
                tail_arg - 5, F.signum(offset), FAR_TAIL_QUANTILE_COEFFS
            )
        )
    )
    params_col = F.col(name)
    num_coeffs = len(CENTRAL_QUANTILE_COEFFS[0])
    coeffs = [F.get(params_col["terms"], i) for i in range(2 * num_coeffs)]
    numerator, denominator = (
        _horner(params_col["x"], poly)
        for poly in (coeffs[:num_coeffs], coeffs[num_coeffs:])
    )
    return df.withColumn(name, region_params).withColumn(
        name, params_col["factor"] * (numerator / denominator)
    )


def _horner(x: Column, coeffs: Sequence) -> Column:
    return reduce(lambda acc, coeff: acc * x + coeff, reversed(coeffs))


def f_sf(statistic: Column, df_between: Column, df_within: Column) -> Column:
    """Return the survival function of the F distribution with the given degrees of freedom at ``statistic``."""
    df_within = F.least(df_within, F.lit(ASYMPTOTIC_DEGREES_OF_FREEDOM))
    beta_arg = F.try_divide(df_within, df_within + df_between * statistic)
    return _call_special_function(
        "Beta.regularizedBeta", beta_arg, df_within / 2, df_between / 2
    )


def kolmogorov_sf(x: Column) -> Column:
    """Return the survival function of the limiting Kolmogorov distribution, using the faster-converging series."""
    alternating_series = sum(
        2 * (-1) ** (k - 1) * F.exp(-2 * k * k * x * x) for k in range(1, 5)
    )
    theta_series = sum(F.exp(-((k * math.pi) ** 2) / (8 * x * x)) for k in (1, 3, 5))
    return (
        F.when(x >= 1, alternating_series)
        .when(x > 0, 1 - math.sqrt(2 * math.pi) / x * theta_series)
        .when(x <= 0, 1.0)
    )


def studentized_range_sf(q: Column, num_groups: int, dof: int) -> Column:
    """Return the probability that the studentized range of ``num_groups`` means exceeds ``q``."""

    @F.pandas_udf("double")
    def sf_udf(values: pd.Series) -> pd.Series:
        return pd.Series(_studentized_range_sf(values.to_numpy(float), num_groups, dof))

    return sf_udf(q)


def studentized_range_critical_value(alpha: float, num_groups: int, dof: int) -> float:
    """Return the value that the studentized range exceeds with probability ``alpha``."""
    log_q_grid = np.linspace(math.log(1e-2), math.log(1e5), 8000)
    tail_probs = _studentized_range_sf(np.exp(log_q_grid), num_groups, dof)
    return math.exp(np.interp(-alpha, -tail_probs, log_q_grid))


def _studentized_range_sf(q: np.ndarray, num_groups: int, dof: int) -> np.ndarray:
    """Integrate the survival function of the normal range over the distribution of the sample standard deviation."""
    step, num_steps = 1 / 512, 16 * 512
    z = np.arange(-8 * 512, 24 * 512) * step
    cdf = np.vectorize(NormalDist().cdf)(z)
    min_indices = np.arange(0, num_steps, 64)
    widths = np.arange(num_steps)
    prob_within_range = (cdf[min_indices + widths[:, None]] - cdf[min_indices]) ** (
        num_groups - 1
    )
    range_cdf = prob_within_range @ np.exp(-z[min_indices] ** 2 / 2)
    range_sf = 1 - range_cdf / range_cdf[-1]

    log_stddev = np.linspace(
        -6 / math.sqrt(dof) - 18 / dof, 6 / math.sqrt(dof + 4), 400
    )
    weights = np.exp(dof * (log_stddev - np.expm1(2 * log_stddev) / 2))
    return sum(
        weight * np.interp(q * stddev, widths * step, range_sf)
        for stddev, weight in zip(np.exp(log_stddev), weights / weights.sum())
    ).clip(0, 1)
