"""Audience analyses: active users, retention, churn and engagement anomalies."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import alias_columns
from tallyhouse.functions.times import day_of, in_lookback_window, week_start
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.sketches import approx_rolling_distinct, weekly_turnover
from tallyhouse.operators.timeseries import flag_baseline_anomalies
from tallyhouse.plans.product import metrics
from tallyhouse.plans.product.metrics import REPORT_DATE, REPORT_TIME
from tallyhouse.sources.datasets import FEED_ACTIONS, MESSAGE_ACTIONS


def user_weekly_status(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Classify each feed user as new, retained or churned per week. This table backs the retention chart."""
    feed = metrics.filter_events_as_of(FEED_ACTIONS.load(spark, data_dir), now)
    return metrics.classify_weekly_retention(
        metrics.aggregate_user_weeks(metrics.select_user_activity(feed)),
        now.date(),
        keep="user_id",
    )


def weekly_retention(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Return exact weekly counts of new, retained and churned feed users. Churned counts are negative."""
    feed = metrics.filter_events_as_of(FEED_ACTIONS.load(spark, data_dir), now)
    return metrics.retention(
        metrics.compute_cohort_sizes(metrics.select_user_activity(feed)), now.date()
    )


def estimate_retention(activity_df: DataFrame, as_of: date) -> DataFrame:
    """Estimate :func:`~tallyhouse.plans.product.metrics.retention` from weekly bitmaps, avoiding a sort by user."""
    turnover_df = weekly_turnover(
        activity_df.withColumn("week_start", week_start("day")), "user_id", "week_start"
    )
    user_estimate = metrics.negate_churned_count(F.col("members")).alias(
        "user_estimate"
    )
    return turnover_df.filter(F.col("week_start") <= as_of).select(
        "week_start", "status", user_estimate
    )


def approx_weekly_retention(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Estimate weekly counts of new, retained and churned feed users. Churned counts are negative."""
    feed = metrics.filter_events_as_of(FEED_ACTIONS.load(spark, data_dir), now)
    return estimate_retention(metrics.select_user_activity(feed), now.date())


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's DAU, WAU and MAU across both services, using rolling 1, 7 and 30-day windows."""
    activity_df = union_all(
        metrics.select_user_activity(dataset.load(spark, data_dir))
        for dataset in (FEED_ACTIONS, MESSAGE_ACTIONS)
    )
    return approx_rolling_distinct(
        activity_df, "user_id", "day", {"dau": 1, "wau": 7, "mau": 30}
    )


def exclusive_service_users(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE, days: int = 7
) -> DataFrame:
    """For each recent day, count feed users who never send messages and senders who never use the feed."""

    def count_exclusive_users(
        events: DataFrame, other_events: DataFrame, audience: str
    ) -> DataFrame:
        recent_df = metrics.select_user_activity(
            events.filter(in_lookback_window("event_time", as_of, days))
        ).distinct()
        exclusive_df = recent_df.join(
            other_events.select("user_id").distinct(), "user_id", "left_anti"
        )
        return exclusive_df.groupBy("day").agg(
            F.lit(audience).alias("audience"), F.count("*").alias("user_count")
        )

    feed = FEED_ACTIONS.load(spark, data_dir)
    messages = MESSAGE_ACTIONS.load(spark, data_dir)
    return count_exclusive_users(feed, messages, "feed_only").unionByName(
        count_exclusive_users(messages, feed, "messages_only")
    )


def service_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the daily metrics of both services. A service with no events on a day has nulls, not zeros."""
    user_days_df = (
        FEED_ACTIONS.load(spark, data_dir)
        .groupBy("user_id", day_of("event_time").alias("day"))
        .agg(*alias_columns(metrics.engagement_aggregates()))
        .withColumn("first_day", F.min("day").over(Window.partitionBy("user_id")))
    )
    daily_feed_df = user_days_df.groupBy("day").agg(
        F.sum("views").alias("views"),
        F.sum("likes").alias("likes"),
        F.count("user_id").alias("feed_users"),
        F.count(F.when(F.col("day") == F.col("first_day"), F.col("user_id"))).alias(
            "new_feed_users"
        ),
    )
    message_aggregates = {
        **metrics.message_traffic_aggregates(),
        "senders": F.count_distinct("user_id"),
    }
    return daily_feed_df.join(
        metrics.aggregate_by_day(
            MESSAGE_ACTIONS.load(spark, data_dir), message_aggregates
        ),
        "day",
        "full",
    )


def ctr_alerts(spark: SparkSession, data_dir: str, lookback: int = 7) -> DataFrame:
    """Return the daily click-through rate, flagged when outside the baseline interval of preceding days with views."""
    daily_df = metrics.aggregate_by_day(
        FEED_ACTIONS.load(spark, data_dir), metrics.engagement_aggregates()
    )
    ctr_df = daily_df.filter(F.col("views") > 0).withColumn(
        "ctr", metrics.click_through_rate()
    )
    return flag_baseline_anomalies(ctr_df, "ctr", "day", lookback=lookback)
