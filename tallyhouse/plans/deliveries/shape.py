"""Distribution checks on delivery times, to determine whether tests that assume normality are valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.randomness import add_jitter
from tallyhouse.operators.cleaning import nullify_non_finite
from tallyhouse.operators.histograms import histogram
from tallyhouse.operators.normality import geometric_qq, ks_normality_test, normal_qq
from tallyhouse.operators.quantiles import box_plot_stats
from tallyhouse.plans.deliveries.orders import (
    TIME_COLUMN,
    filter_district_orders,
    filter_timed_orders,
    filter_experiment_orders,
)
from tallyhouse.sources.datasets import DELIVERIES


def delivery_histograms(
    spark: SparkSession, data_dir: str, bins: int = 10
) -> DataFrame:
    """Compute a histogram of delivery times for each arm and district."""
    orders_df = filter_district_orders(DELIVERIES.load(spark, data_dir))
    histogram_df = histogram(orders_df, TIME_COLUMN, bins, ["arm", "district"])
    return histogram_df.withColumnRenamed("count", "order_count")


def delivery_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each arm's delivery times."""
    orders_df = filter_timed_orders(DELIVERIES.load(spark, data_dir))
    return box_plot_stats(orders_df, TIME_COLUMN, ["arm"])


def delivery_jitter(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Add up to half a minute of jitter to each order's whole-minute time. Duplicate orders get the same jitter."""
    jittered_time = add_jitter(TIME_COLUMN, F.col("order_id"), seed=seed).alias(
        "jittered_time"
    )
    orders_df = nullify_non_finite(DELIVERIES.load(spark, data_dir))
    return orders_df.select(
        "order_id", "district", "experiment_group", TIME_COLUMN, jittered_time
    )


def delivery_normal_qq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the normal Q-Q plot points and fitted line for each arm's delivery times."""
    orders_df = filter_timed_orders(DELIVERIES.load(spark, data_dir))
    return normal_qq(orders_df, TIME_COLUMN, ["arm"])


def delivery_geometric_qq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each arm's per-mille quantiles with a geometric distribution, a Q-Q plot suited to discrete data."""
    orders_df = filter_timed_orders(DELIVERIES.load(spark, data_dir))
    return geometric_qq(orders_df, TIME_COLUMN, ["arm"])


def delivery_ks_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Kolmogorov-Smirnov test on each arm against the standard normal and a fitted normal distribution."""
    orders_df = filter_timed_orders(DELIVERIES.load(spark, data_dir))
    return ks_normality_test(orders_df, TIME_COLUMN, ["arm"])


def jittered_ks_normality(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Run the Kolmogorov-Smirnov test on jittered times, so rounding to minutes alone cannot cause a rejection."""
    return ks_normality_test(
        filter_experiment_orders(delivery_jitter(spark, data_dir, seed)),
        "jittered_time",
        ["arm"],
    )
