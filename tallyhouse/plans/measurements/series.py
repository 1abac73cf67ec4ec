"""Measurement time series. Duplicates are counted, null timestamps are excluded, and only finite values are averaged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import is_finite
from tallyhouse.operators.cleaning import nullify_non_finite
from tallyhouse.operators.timeseries import (
    fill_gaps,
    filter_latest_periods,
    period_medians,
    resample,
    rolling_time_mean,
    seasonal_profile,
    trailing_mean,
)
from tallyhouse.sources.datasets import MEASUREMENTS

TIME, VALUE = "measured_at", "numeric_value"


def _load_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    return nullify_non_finite(MEASUREMENTS.load(spark, data_dir))


def _period_aggregates() -> dict[str, Column]:
    return {
        "row_count": F.count("*"),
        "distinct_strings": F.count_distinct("string_value"),
        "mean_value": F.avg(VALUE),
    }


def measurement_hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly row count, distinct tag count, mean and exact median, gap-filled from first to last hour."""
    measurements = _load_measurements(spark, data_dir)
    hourly_df = resample(measurements, TIME, "hour", _period_aggregates()).join(
        period_medians(measurements, TIME, VALUE, "hour"), "period", "left"
    )
    filled_df = fill_gaps(hourly_df, "hour", zeros=["row_count", "distinct_strings"])
    return filled_df.withColumnsRenamed(
        {"period": "hour_start", "median": "median_value"}
    )


def measurement_daily_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily distinct counts per column, the daily total and its three-day trailing mean."""
    aggregates = {
        "distinct_numbers": F.count_distinct(VALUE),
        "distinct_strings": F.count_distinct("string_value"),
        "distinct_users": F.count_distinct("user_id"),
        "total": F.sum(VALUE),
    }
    daily_df = fill_gaps(
        resample(_load_measurements(spark, data_dir), TIME, "day", aggregates),
        "day",
        zeros=list(aggregates),
    )
    return daily_df.withColumn(
        "total_mean_3d", trailing_mean("total", ["period"], 3)
    ).withColumnRenamed("period", "day")


def measurement_monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gap-filled count and mean per calendar month, keyed by month-end date."""
    monthly_df = resample(
        _load_measurements(spark, data_dir),
        TIME,
        "month",
        {"n": F.count(VALUE), "mean_value": F.avg(VALUE)},
    )
    return fill_gaps(monthly_df, "month", zeros=["n"]).select(
        F.last_day("period").alias("month_end"), "n", "mean_value"
    )


def measurement_seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile seasonality: row count, distinct tag count and mean by hour of day, day of month and month of year."""
    return seasonal_profile(
        _load_measurements(spark, data_dir), TIME, _period_aggregates()
    )


def latest_hourly_medians(
    spark: SparkSession, data_dir: str, hours: int = 10
) -> DataFrame:
    """Return the exact median, rounded to two decimals, for each of the latest ``hours`` hours with data."""
    recent_df = filter_latest_periods(
        MEASUREMENTS.load(spark, data_dir).filter(is_finite(VALUE)), TIME, "hour", hours
    )
    medians_df = period_medians(recent_df, TIME, VALUE, "hour")
    return medians_df.select(
        F.col("period").alias("hour_start"), F.round("median", 2).alias("median_value")
    )


def evening_hour_means(spark: SparkSession, data_dir: str, hours: int = 5) -> DataFrame:
    """Return the mean across all dates, rounded to two decimals, for each of the last ``hours`` hours of day with data."""
    measurements = MEASUREMENTS.load(spark, data_dir).filter(
        F.isnotnull(TIME) & is_finite(VALUE)
    )
    means_df = measurements.groupBy(F.hour(TIME).alias("hour_of_day")).agg(
        F.round(F.avg(VALUE), 2).alias("mean_value")
    )
    return means_df.orderBy(F.desc("hour_of_day")).limit(hours)


def measurement_rolling_day_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measurement with the count and mean over its trailing 24-hour window."""
    return rolling_time_mean(
        MEASUREMENTS.load(spark, data_dir).select(TIME, VALUE), TIME, VALUE
    )
