"""Counts and quantiles from mergeable sketches and bitmaps, which scan the input once and shuffle only summaries."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import nested_literal, is_finite, alias_columns
from tallyhouse.operators.ranks import with_rank_ranges
from tallyhouse.operators.reshaping import unpivot_columns

# 2**15 registers give a standard error of 0.6%.
HLL_BITS = 15
# Each group's quantile sketches are merged in this many shards before the final aggregation.
QUANTILE_SHARDS = 32


def approx_rolling_distinct(
    df: DataFrame, member: str, day: str, windows: dict[str, int]
) -> DataFrame:
    """Estimate the distinct ``member`` count over each named trailing window of days, for every day with members."""
    daily_sketches_df = (
        df.filter(F.col(member).isNotNull())
        .groupBy(F.col(day).alias("_seen"))
        .agg(F.hll_sketch_agg(member, HLL_BITS).alias("_members"))
    )
    age_days = F.col("_age")
    exploded_df = daily_sketches_df.withColumn(
        "_age", F.explode(F.sequence(F.lit(0), F.lit(max(windows.values()) - 1)))
    )
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(age_days < window_days, F.col("_members")))
        ).alias(name)
        for name, window_days in windows.items()
    ]
    merged_df = exploded_df.groupBy(F.date_add("_seen", age_days).alias(day)).agg(
        F.min(age_days).alias("_age"), *estimates
    )
    return merged_df.filter(age_days == 0).drop("_age")


def weekly_turnover(df: DataFrame, member: str, week: str) -> DataFrame:
    """Count ``members`` per week and ``status`` ('new', 'retained' or 'gone'). Member IDs must be integers.

    Each week's members form a bitmap with one 64-bit word per row. Unlike sampling, this is exact even when one
    status has three members and another has millions. With dense IDs it shuffles up to 64 times less than raw IDs.
    """
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.col(member).bitwiseAND(63).cast("int")
    )
    grouped_by_word = df.filter(F.col(member).isNotNull()).groupBy(
        week, F.shiftright(member, 6).alias("_word")
    )
    lagged_df = grouped_by_word.agg(F.bit_or(bit_mask).alias("_bits")).withColumn(
        "_lag", F.explode(F.lit([0, 7]))
    )
    current_bits, previous_bits = (
        F.zeroifnull(F.bit_or(F.when(F.col("_lag") == lag, F.col("_bits"))))
        for lag in (0, 7)
    )
    retained_bits = current_bits.bitwiseAND(previous_bits)
    status_bits = {
        "new": current_bits.bitwiseXOR(retained_bits),
        "retained": retained_bits,
        "gone": previous_bits.bitwiseXOR(retained_bits),
    }
    bitmaps_df = lagged_df.groupBy(F.date_add(week, "_lag").alias(week), "_word").agg(
        *alias_columns(status_bits)
    )
    grouped_by_status = unpivot_columns(
        bitmaps_df, list(status_bits), "status", "_bits", [week]
    ).groupBy(week, "status")
    return grouped_by_status.agg(F.sum(F.bit_count("_bits")).alias("members")).filter(
        "members > 0"
    )


def approx_percentiles(
    df: DataFrame,
    value: str,
    percents: Sequence[int],
    by: Sequence[str] = (),
    rank_error: float = 0.001,
) -> DataFrame:
    """Return the exact ``n`` and an ``estimate`` within ``rank_error * n`` ranks for each group and ``percent``.

    Sketches are merged in two stages. Each shard of input partitions is summarized by evenly spaced quantiles,
    weighted by its row count. The sketches use a quarter of the error budget, and the spacing uses half.
    """
    num_quantiles = math.ceil(2 / rank_error)
    x = F.col(value).cast("double")
    probabilities = nested_literal(
        [(i + 1) / num_quantiles for i in range(num_quantiles)], "array<double>"
    )
    sharded_df = df.filter(is_finite(value)).withColumn(
        "_shard", F.spark_partition_id() % QUANTILE_SHARDS
    )
    shard_quantiles = F.percentile_approx(
        x, probabilities, round(4 / rank_error)
    ).alias("_marks")
    sketches_df = sharded_df.groupBy(*by, "_shard").agg(
        F.count("*").alias("_rows"), shard_quantiles
    )
    grouped_by_estimate = sketches_df.withColumn(
        "estimate", F.explode("_marks")
    ).groupBy(*by, "estimate")
    # Each quantile is weighted by its shard's full row count, so these ranks are inflated by a factor of `num_quantiles`.
    ranks_df = with_rank_ranges(
        grouped_by_estimate.agg(F.sum("_rows").alias("count")), by, ["estimate"]
    )
    candidates_df = ranks_df.withColumn("percent", F.explode(F.lit(list(percents))))
    matched_df = candidates_df.filter(
        "greatest((percent * n + 99) div 100, 1) BETWEEN first_rank AND last_rank"
    )
    return matched_df.select(
        *by, "percent", F.expr(f"n div {num_quantiles} AS n"), "estimate"
    )
