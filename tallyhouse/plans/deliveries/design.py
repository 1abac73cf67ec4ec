"""Experiment design checks: arm balance, sample sizes and false-positive rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.distributions import two_sided_z
from tallyhouse.functions.numeric import mean, population_variance
from tallyhouse.operators.bootstrap import quantile_ab_test
from tallyhouse.operators.cleaning import nullify_non_finite
from tallyhouse.operators.comparisons import (
    group_moments,
    mean_difference,
    repeated_splits,
    sample_size_for_mean,
    sample_size_for_proportion,
    with_false_positive_rate,
)
from tallyhouse.operators.power import quantile_power_curve
from tallyhouse.plans.deliveries.orders import (
    CONTROL,
    TEST,
    TIME_COLUMN,
    filter_district_orders,
    filter_timed_orders,
    filter_experiment_orders,
)
from tallyhouse.sources.datasets import DELIVERIES

TRIAL_SAMPLE_SIZES = (100, 200, 500, 1000, 10_000)


def summarize_arms(deliveries_df: DataFrame, *by: str) -> DataFrame:
    """Compute each arm's order count and the count, mean and population standard deviation of its finite times."""
    return (
        nullify_non_finite(filter_experiment_orders(deliveries_df))
        .groupBy(*by, "arm")
        .agg(
            F.count("*").alias("order_count"),
            F.count(TIME_COLUMN).alias("timed_count"),
            mean(TIME_COLUMN).alias("mean_time"),
            F.sqrt(population_variance(TIME_COLUMN)).alias("stddev_time"),
        )
    )


def delivery_arm_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize both arms in each district, including the absolute difference between their order counts."""
    next_arm_count = F.lead("order_count").over(
        Window.partitionBy("district").orderBy("arm")
    )
    summary_df = summarize_arms(DELIVERIES.load(spark, data_dir), "district")
    return summary_df.withColumn(
        "size_gap", F.abs(F.col("order_count") - next_arm_count)
    )


def mean_sample_size(
    spark: SparkSession, data_dir: str, effect_minutes: float = 1.5
) -> DataFrame:
    """Compute the sample size per district and arm to detect a mean shift of ``effect_minutes`` with 80% power."""
    orders_df = filter_district_orders(DELIVERIES.load(spark, data_dir))
    moments_df = group_moments(orders_df, TIME_COLUMN, ["district", "arm"]).drop("mean")
    sample_sizes_df = moments_df.withColumn(
        "needed_n", sample_size_for_mean(F.col("variance"), effect_minutes)
    )
    return sample_sizes_df.withColumn("enough", F.col("n") >= F.col("needed_n"))


def proportion_sample_size(
    spark: SparkSession, data_dir: str, slow_threshold: float = 45.0
) -> DataFrame:
    """Compute the sample size per district and arm to estimate the slow-delivery rate within one percentage point."""
    proportions_df = (
        filter_district_orders(DELIVERIES.load(spark, data_dir))
        .groupBy("district", "arm")
        .agg(
            F.count("*").alias("n"),
            F.avg((F.col(TIME_COLUMN) > slow_threshold).cast("int")).alias(
                "slow_share"
            ),
        )
    )
    sample_sizes_df = proportions_df.withColumn(
        "needed_n", sample_size_for_proportion(F.col("slow_share"))
    )
    return sample_sizes_df.withColumn("enough", F.col("n") >= F.col("needed_n"))


def delivery_power_curve(
    spark: SparkSession,
    data_dir: str,
    target_power: float = 0.8,
    trials: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Estimate the p90 test's power and interval width by sample size, and the smallest size meeting the target."""
    orders_df = filter_timed_orders(DELIVERIES.load(spark, data_dir))
    curve_df = quantile_power_curve(
        orders_df,
        TIME_COLUMN,
        "arm",
        TRIAL_SAMPLE_SIZES,
        CONTROL,
        TEST,
        trials=trials,
        seed=seed,
    )
    sufficient_size = F.when(F.col("power") >= target_power, F.col("sample_size"))
    return curve_df.withColumn(
        "needed_n", F.min(sufficient_size).over(Window.partitionBy())
    )


def _split_control_arm(spark: SparkSession, data_dir: str, splits: int) -> DataFrame:
    orders_df = filter_timed_orders(DELIVERIES.load(spark, data_dir))
    return repeated_splits(
        orders_df.filter(F.col("arm") == CONTROL), "order_id", TIME_COLUMN, splits
    )


def aa_false_positive_check(
    spark: SparkSession, data_dir: str, splits: int = 1000
) -> DataFrame:
    """Run an A/A z-test of means on repeated hash splits of the control arm. About 5% should reject."""
    moments_df = group_moments(
        _split_control_arm(spark, data_dir, splits), TIME_COLUMN, ["split_no", "side"]
    )
    z = F.try_divide("mean_diff", "std_error")
    results_df = mean_difference(moments_df, "side", 0, 1, ["split_no"]).select(
        "split_no",
        F.col("n_control").alias("n_0"),
        F.col("n_test").alias("n_1"),
        z.alias("z_statistic"),
        (F.abs(z) > two_sided_z(0.95)).alias("reject"),
    )
    return with_false_positive_rate(results_df, splits).fillna(
        {"n_0": 0, "n_1": 0, "reject": False}
    )


def aa_bootstrap_check(
    spark: SparkSession, data_dir: str, splits: int = 1000, seed: int = 0
) -> DataFrame:
    """Run an A/A bootstrap test of the 90th percentile on repeated hash splits of the control arm.

    At most about 5% should reject; tied delivery times make the test more conservative.
    """
    splits_df = _split_control_arm(spark, data_dir, splits)
    tests_df = quantile_ab_test(
        splits_df, TIME_COLUMN, "side", 0, 1, ["split_no"], seed=seed
    )
    results_df = tests_df.select(
        "split_no", "effect", "ci_low", "ci_high", F.col("has_effect").alias("reject")
    )
    return with_false_positive_rate(results_df, splits)
