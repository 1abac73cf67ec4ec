"""Exact, linearly interpolated quantiles and the summary statistics built on them.

The quantile at probability p is at the 0-based position p * (n - 1) of a group's sorted values.
Positions use integer arithmetic, so a quantile that falls on a value is exactly that value. Nulls,
NaN and infinities are ignored.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.distributions import two_sided_z
from tallyhouse.functions.numeric import (
    is_finite,
    mean,
    population_variance,
    sample_variance,
)
from tallyhouse.operators.joins import join_lookup, null_safe_join, combine_single_rows
from tallyhouse.operators.ranks import compute_value_ranks

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


@dataclass(frozen=True)
class QuantilePosition:
    """The position of the ``steps / scale`` quantile among ``n`` sorted values."""

    steps: Column | int
    scale: int
    n: Column

    @classmethod
    def at(cls, probability: float, n: Column) -> QuantilePosition:
        """The position of a probability between 0 and 1."""
        if not 0 <= probability <= 1:
            raise ValueError(
                f"a probability must lie between 0 and 1, not {probability}"
            )
        ratio = Fraction(probability).limit_denominator(1_000_000)
        return cls(ratio.numerator, ratio.denominator, n)

    @property
    def lower_rank(self) -> Column:
        """The 1-based rank at or just below the position."""
        return F.call_function("div", (self.n - 1) * self.steps, F.lit(self.scale)) + 1

    @property
    def upper_rank(self) -> Column:
        """The 1-based rank at or just above the position."""
        return (
            F.call_function(
                "div", (self.n - 1) * self.steps + (self.scale - 1), F.lit(self.scale)
            )
            + 1
        )

    @property
    def touches_run(self) -> Column:
        """Whether a row's rank range contains ``lower_rank`` or ``upper_rank``."""
        return (F.col("first_rank") <= self.upper_rank) & (
            F.col("last_rank") >= self.lower_rank
        )

    def interpolate(self, lower: Column, upper: Column) -> Column:
        """Interpolate the quantile between the values at ``lower_rank`` and ``upper_rank``."""
        lower = lower.cast("double")
        upper = upper.cast("double")
        return lower + (upper - lower) * (
            (self.n - 1) * self.steps % self.scale / self.scale
        )

    def from_runs(self) -> Column:
        """Return the quantile as an aggregate over rank ranges that cover ``lower_rank`` and ``upper_rank``."""
        adjacent_value = F.when(self.touches_run, F.col("value"))
        return QuantilePosition(self.steps, self.scale, F.max(self.n)).interpolate(
            F.min(adjacent_value), F.max(adjacent_value)
        )


def quantiles(
    df: DataFrame,
    value: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
    many_groups: bool = False,
) -> DataFrame:
    """Return the count ``n`` and one quantile column per named probability for each non-empty group."""
    positions = {
        name: QuantilePosition.at(p, F.col("n")) for name, p in probabilities.items()
    }
    rank_filter = reduce(
        operator.or_, [position.touches_run for position in positions.values()]
    )
    quantile_exprs = [
        position.from_runs().alias(name) for name, position in positions.items()
    ]
    ranks_df = compute_value_ranks(df, value, by, rank_filter, many_groups)
    return ranks_df.groupBy(*by).agg(
        F.zeroifnull(F.max("n")).alias("n"), *quantile_exprs
    )


def per_mille_quantiles(
    df: DataFrame,
    value: str,
    per_mille: Sequence[int] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``quantile`` and ``n`` for each non-empty group and ``per_mille`` (by default, all of 0 to 1000)."""

    def position_at(steps: Column) -> QuantilePosition:
        return QuantilePosition(steps, 1000, F.col("n"))

    def is_match(steps: Column) -> Column:
        is_requested = F.lit(True) if per_mille is None else steps.isin(*per_mille)
        return is_requested & position_at(steps).touches_run

    # A rank range can only contain the few quantiles near its own ranks, so only those candidates are checked.
    steps_per_rank = 1000 / F.greatest(F.col("n") - 1, F.lit(1))
    min_step = F.greatest(
        F.floor((F.col("first_rank") - 2) * steps_per_rank), F.lit(0)
    ).cast("int")
    max_step = F.least(F.ceil(F.col("last_rank") * steps_per_rank), F.lit(1000)).cast(
        "int"
    )
    matched_steps = F.filter(F.sequence(min_step, max_step), is_match)
    ranks_df = compute_value_ranks(df, value, by, F.size(matched_steps) > 0).withColumn(
        "per_mille", F.explode(matched_steps)
    )
    quantile = position_at(F.col("per_mille")).interpolate(
        F.min("value"), F.max("value")
    )
    quantiles_df = ranks_df.groupBy(*by, "per_mille", "n").agg(
        quantile.alias("quantile")
    )
    return quantiles_df.select(*by, "per_mille", "quantile", "n")


def describe(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the count, mean, sample standard deviation, minimum, quartiles and maximum per group."""
    x = F.col(value).cast("double")
    moments_df = (
        df.filter(is_finite(value))
        .groupBy(*by)
        .agg(
            mean(x).alias("mean"),
            F.sqrt(sample_variance(x)).alias("stddev"),
            F.min(x).alias("minimum"),
            F.max(x).alias("maximum"),
        )
    )
    stats_df = _join_group_stats(moments_df, quantiles(df, value, QUARTILES, by), by)
    return stats_df.select(*by, "n", "mean", "stddev", "minimum", *QUARTILES, "maximum")


def central_ranges(
    df: DataFrame, value: str, by: Sequence[str] = (), level: float = 0.95
) -> DataFrame:
    """Compute quantile-based and normal-approximation intervals intended to cover ``level`` of the values.

    Both describe the spread of the data, not the uncertainty of its mean. They agree for near-normal data.
    """
    half_width = two_sided_z(level) * F.sqrt(population_variance(value))
    normal_bounds_df = (
        df.filter(is_finite(value))
        .groupBy(*by)
        .agg(
            (mean(value) - half_width).alias("normal_low"),
            (mean(value) + half_width).alias("normal_high"),
        )
    )
    probabilities = {"quantile_low": (1 - level) / 2, "quantile_high": (1 + level) / 2}
    return _join_group_stats(
        quantiles(df, value, probabilities, by).drop("n"), normal_bounds_df, by
    )


def box_plot_stats(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    iqr_multiplier: float = 1.5,
    small_groups: bool = False,
) -> DataFrame:
    """Compute box plot statistics per group: ``n``, the quartiles, both whiskers and the outlier count.

    A whisker is the furthest value within ``iqr_multiplier`` interquartile ranges of the box. Set ``small_groups``
    only if every group is bounded in size, such as daily totals, since each is then processed in a single task.
    """
    x = F.col(value)
    values_df = df.select(*by, value).filter(is_finite(value))
    if small_groups:
        group_window = Window.partitionBy(*by)
        with_quartiles_df = values_df.withColumns(
            {
                name: F.percentile(x, p).over(group_window)
                for name, p in QUARTILES.items()
            }
        )
    else:
        with_quartiles_df = join_lookup(
            values_df, quantiles(values_df, value, QUARTILES, by).drop("n"), by
        )
    fence_offset = iqr_multiplier * (F.col("q3") - F.col("q1"))
    is_inlier = x.between(F.col("q1") - fence_offset, F.col("q3") + fence_offset)
    stats_df = with_quartiles_df.groupBy(*by, *QUARTILES).agg(
        F.count("*").alias("n"),
        F.min(F.when(is_inlier, x)).alias("whisker_low"),
        F.max(F.when(is_inlier, x)).alias("whisker_high"),
        F.count_if(~is_inlier).alias("outliers"),
    )
    return stats_df.select(
        *by, "n", *QUARTILES, "whisker_low", "whisker_high", "outliers"
    )


def _join_group_stats(
    left: DataFrame, right: DataFrame, by: Sequence[str]
) -> DataFrame:
    return null_safe_join(left, right, by) if by else combine_single_rows(left, right)
