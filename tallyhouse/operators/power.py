"""Power analysis for the bootstrap quantile test, using trials simulated by sampling from each experiment arm.

A trial's bootstrap replicates only read a short slice of its sorted sample. Only that slice is drawn, from the exact
distribution of consecutive order statistics, and looked up by rank, so samples and resamples are never materialized.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.randomness import seed_from_keys
from tallyhouse.operators.quantiles import QuantilePosition
from tallyhouse.operators.ranks import (
    build_rank_index,
    lookup_ranks,
    compute_value_ranks,
)
from tallyhouse.runtime.session import get_parallelism


def quantile_power_curve(
    df: DataFrame,
    value: str,
    arm: str,
    sample_sizes: Sequence[int],
    control: str | int = "control",
    test: str | int = "test",
    probability: float = 0.9,
    trials: int = 1000,
    replicates: int = 1000,
    alpha: float = 0.05,
    seed: int = 0,
) -> DataFrame:
    """Estimate the ``power`` and the confidence intervals' ``mean_width`` for each ``sample_size``.

    Power is the fraction of trials whose interval excludes zero. Each trial samples ``sample_size`` finite values
    from each arm with replacement. Returns no rows if either arm is empty.
    """
    arms_df = df.filter(F.col(arm).isin(control, test)).select(
        arm, F.col(value).cast("double")
    )
    replicates_df = _trial_replicates(
        arms_df, value, arm, sample_sizes, probability, trials, replicates, seed
    )
    arm_stats = [
        F.first(F.when(F.col(arm) == name, F.col("statistics")), ignorenulls=True)
        for name in (test, control)
    ]
    sorted_diffs = F.sort_array(
        F.zip_with(*arm_stats, lambda test_stat, control_stat: test_stat - control_stat)
    )
    trials_df = (
        replicates_df.groupBy("sample_size", "trial")
        .agg(sorted_diffs.alias("differences"))
        .dropna()
    )

    def confidence_bound(q: float) -> Column:
        position = QuantilePosition.at(q, F.lit(replicates))
        ranks = position.lower_rank, position.upper_rank
        return position.interpolate(*[F.col("differences")[rank - 1] for rank in ranks])

    ci_low = confidence_bound(alpha / 2)
    ci_high = confidence_bound(1 - alpha / 2)
    # Sum the widths in sorted order so that floating-point rounding does not depend on the partitioning.
    total_width = F.aggregate(
        F.sort_array(F.collect_list(ci_high - ci_low)),
        F.lit(0.0),
        lambda acc, width: acc + width,
    )
    return trials_df.groupBy("sample_size").agg(
        (F.count_if((ci_low > 0) | (ci_high < 0)) / trials).alias("power"),
        (total_width / trials).alias("mean_width"),
    )


def _trial_replicates(
    df: DataFrame,
    value: str,
    arm: str,
    sample_sizes: Sequence[int],
    probability: float,
    trials: int,
    replicates: int,
    seed: int,
) -> DataFrame:
    """Return the bootstrap replicates of the quantile as ``statistics``, per ``sample_size``, ``trial`` and arm."""
    rank_index = build_rank_index(compute_value_ranks(df, value, [arm]))
    keys = ["sample_size", "trial", arm]
    sample_size = F.col("sample_size").cast("long")
    trials_df = (
        rank_index.frame.select(arm, "n")
        .distinct()
        .withColumn("sample_size", F.explode(F.lit(sorted(set(sample_sizes)))))
        .withColumn("trial", F.explode(F.sequence(F.lit(1), F.lit(trials))))
        .repartition(get_parallelism(df.sparkSession), "trial")
    )
    position = QuantilePosition.at(probability, sample_size)
    # A trial is determined by its keys, so its resamples are drawn twice rather than carried through the lookup join.
    trial_params = F.array(
        position.lower_rank, sample_size, seed_from_keys(*keys, seed=seed)
    )
    draw_order_stats, bootstrap_quantiles = _make_trial_samplers(replicates)
    draws_df = trials_df.withColumn("_share", F.explode(draw_order_stats(trial_params)))
    requests_df = draws_df.withColumn(
        "_rank", F.greatest(F.ceil(F.col("_share") * F.col("n")), F.lit(1))
    )
    values_df = lookup_ranks(requests_df, "_rank", rank_index, [arm])
    slices_df = values_df.groupBy(*keys).agg(
        F.sort_array(F.collect_list("value")).alias("_stretch")
    )
    weight = position.interpolate(F.lit(0), F.lit(1))
    repartitioned_df = slices_df.repartition(
        get_parallelism(df.sparkSession), "sample_size", "trial"
    )
    return repartitioned_df.select(
        *keys, bootstrap_quantiles(trial_params, "_stretch", weight).alias("statistics")
    )


def _make_trial_samplers(
    replicates: int,
) -> tuple[Callable[..., Column], Callable[..., Column]]:
    """Build the sampling and resampling UDFs. Both take a trial as [quantile's lower rank, sample size, seed]."""

    def draw_resample_ranks(rank: int, sample_size: int, seed: int) -> np.ndarray:
        """Draw, for each resample, the ranks in the sorted sample of the two values that bracket its quantile."""
        rng = np.random.default_rng([seed, 0])
        lower = rng.beta(rank, sample_size - rank + 1, replicates)
        gap = rng.beta(1, sample_size - rank, replicates) if rank < sample_size else 0
        return (
            np.ceil(np.array([lower, lower + (1 - lower) * gap]) * sample_size)
            .clip(1, sample_size)
            .astype(np.int64)
        )

    @F.arrow_udf("array<double>")
    def draw_order_stats(trials: pa.Array) -> pa.Array:
        """Draw the uniform order statistics spanning the resample ranks, using normalized gamma spacings."""
        order_stats = []
        for rank, sample_size, seed in trials.to_pylist():
            ranks = draw_resample_ranks(rank, sample_size, seed)
            shapes = [ranks.min(), *[1] * np.ptp(ranks), sample_size - ranks.max() + 1]
            cumulative_sums = np.random.default_rng([seed, 1]).gamma(shapes).cumsum()
            order_stats.append(cumulative_sums[:-1] / cumulative_sums[-1])
        return pa.array(order_stats, pa.list_(pa.float64()))

    @F.arrow_udf("array<double>")
    def bootstrap_quantiles(
        trials: pa.Array, sample_slices: pa.Array, weights: pa.Array
    ) -> pa.Array:
        statistics = []
        for trial, sample_slice, weight in zip(
            trials.to_pylist(), sample_slices, weights.to_pylist()
        ):
            ranks = draw_resample_ranks(*trial)
            lower, upper = sample_slice.values.to_numpy()[ranks - ranks.min()]
            statistics.append(lower + (upper - lower) * weight)
        return pa.array(statistics, pa.list_(pa.float64()))

    return draw_order_stats, bootstrap_quantiles
