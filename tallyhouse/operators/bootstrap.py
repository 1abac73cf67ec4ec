"""Bootstrap confidence intervals for quantiles, without materialising the resamples.

Sampling a row with replacement is equivalent to drawing a uniform number and taking the value at that fraction
of the sorted rows. A resample's quantile depends only on two adjacent order statistics, whose joint distribution
is known, so each replicate needs just two random ranks and two lookups. It has exactly the same distribution as
the quantile of a full resample, and its cost is independent of both the resample size and the table size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.randomness import (
    adjacent_uniform_order_statistics,
    seed_from_keys,
)
from tallyhouse.operators.quantiles import QuantilePosition
from tallyhouse.operators.ranks import (
    build_rank_index,
    lookup_ranks,
    compute_value_ranks,
)
from tallyhouse.runtime.session import get_parallelism

# Only values near the quantile are ranked. By the Dvoretzky-Kiefer-Wolfowitz inequality, the quantile of m
# draws deviates by more than this many times n / sqrt(m) ranks with a probability below 1e-21.
RANK_WINDOW_SIGMAS = 6


def quantile_replicates(
    df: DataFrame,
    value_col: str,
    by: Sequence[str] = (),
    probability: float = 0.9,
    replicates: int = 1000,
    draws: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return one row per group and ``replicate``, with the bootstrapped quantile in ``statistic``.

    Each replicate samples ``draws`` values with replacement, defaulting to the group size. A fixed ``draws``
    gives the variability of a sample of that size, which understates the uncertainty for smaller groups. The
    group size ``n`` and the observed quantile ``estimate`` are repeated on every row of the group.
    """
    n = F.col("n")
    sample_size = n if draws is None else F.lit(draws).cast("long")
    min_rank = F.greatest(
        F.floor(n * (probability - RANK_WINDOW_SIGMAS / F.sqrt(sample_size))), F.lit(1)
    )
    max_rank = F.least(
        F.ceil(n * (probability + RANK_WINDOW_SIGMAS / F.sqrt(sample_size))) + 1, n
    )
    rank_index = build_rank_index(
        compute_value_ranks(
            df,
            value_col,
            by,
            (F.col("last_rank") >= min_rank) & (F.col("first_rank") <= max_rank),
        )
    )

    estimates_df = rank_index.frame.groupBy(*by, "n").agg(
        QuantilePosition.at(probability, n).from_runs().alias("estimate")
    )
    if by:
        estimates_df = estimates_df.repartition(get_parallelism(df.sparkSession), by[0])
    position = QuantilePosition.at(probability, sample_size)
    order_stats = adjacent_uniform_order_statistics(
        position.lower_rank, sample_size, replicates, seed_from_keys(*by, seed=seed)
    )
    replicates_df = estimates_df.select(
        "*", F.posexplode(order_stats).alias("_index", "_shares")
    )
    for side in ("lower", "upper"):
        rank = F.least(
            F.greatest(F.ceil(F.col("_shares")[side] * n), min_rank), max_rank
        )
        matched_df = lookup_ranks(
            replicates_df.withColumn("_rank", rank), "_rank", rank_index, by
        )
        replicates_df = matched_df.select(
            *replicates_df.columns, F.col("value").alias(f"_{side}")
        )
    statistic = position.interpolate(F.col("_lower"), F.col("_upper"))
    return replicates_df.select(
        *by,
        "n",
        "estimate",
        (F.col("_index") + 1).alias("replicate"),
        statistic.alias("statistic"),
    )


def percentile_interval(statistic_col: str, alpha: float = 0.05) -> list[Column]:
    """Return aggregates for ``ci_low`` and ``ci_high``, which bound the central ``1 - alpha`` of the replicates."""
    bounds = F.percentile(statistic_col, [alpha / 2, 1 - alpha / 2])
    return [bounds[0].alias("ci_low"), bounds[1].alias("ci_high")]


def quantile_ab_test(
    df: DataFrame,
    value_col: str,
    arm_col: str,
    control: str | int = "control",
    test: str | int = "test",
    by: Sequence[str] = (),
    probability: float = 0.9,
    replicates: int = 1000,
    draws: int | None = None,
    alpha: float = 0.05,
    seed: int = 0,
) -> DataFrame:
    """Return each group's arm sizes and quantiles, the ``effect`` (test minus control) and its confidence interval.

    ``has_effect`` is true when the interval excludes zero. Results that depend on an empty arm
    are null.
    """
    arms = {"control": control, "test": test}
    replicates_df = quantile_replicates(
        df, value_col, [*by, arm_col], probability, replicates, draws, seed
    )

    def get_arm_value(role: str, col_name: str) -> Column:
        return F.max(F.when(F.col(arm_col) == arms[role], F.col(col_name)))

    differences_df = replicates_df.groupBy(*by, "replicate").agg(
        *[get_arm_value(role, "n").alias(f"n_{role}") for role in arms],
        *[get_arm_value(role, "estimate").alias(f"quantile_{role}") for role in arms],
        (
            get_arm_value("test", "statistic") - get_arm_value("control", "statistic")
        ).alias("difference"),
    )
    intervals_df = differences_df.groupBy(*by).agg(
        *[F.zeroifnull(F.max(f"n_{role}")).alias(f"n_{role}") for role in arms],
        *[F.max(f"quantile_{role}").alias(f"quantile_{role}") for role in arms],
        (F.max("quantile_test") - F.max("quantile_control")).alias("effect"),
        *percentile_interval("difference", alpha),
    )
    return intervals_df.withColumn(
        "has_effect", (F.col("ci_low") > 0) | (F.col("ci_high") < 0)
    )
