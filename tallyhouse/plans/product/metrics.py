"""Product metric definitions shared by the reports, analyses and streaming jobs.

Duplicate events are counted, strings are matched exactly, and a user is a distinct non-null ``user_id``.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import alias_columns
from tallyhouse.functions.times import (
    day_of,
    hour_start,
    in_lookback_window,
    timestamp_literal,
    week_start,
)

# Default as-of time for the analyses.
REPORT_TIME = datetime(2025, 3, 12, 11)
REPORT_DATE = REPORT_TIME.date()


def engagement_aggregates() -> dict[str, Column]:
    """Return aggregates that count ``views`` and ``likes`` in feed events."""
    action = F.col("action_name")
    return {
        "views": F.count_if(action == "view"),
        "likes": F.count_if(action == "like"),
    }


def feed_activity_aggregates() -> dict[str, Column]:
    """Return aggregates that count feed events with a user ID (``user_events``) and a post ID (``post_events``)."""
    return {"user_events": F.count("user_id"), "post_events": F.count("post_id")}


def message_traffic_aggregates() -> dict[str, Column]:
    """Return aggregates that count messages with a non-null sender (``sent``) and receiver (``received``)."""
    return {"sent": F.count("user_id"), "received": F.count("receiver_id")}


def click_through_rate() -> Column:
    """Return likes divided by views, or null when there are no views."""
    return F.try_divide("likes", "views")


def filter_events_as_of(events: DataFrame, now: datetime) -> DataFrame:
    """Filter to events at or before ``now``, so that past reports can be recomputed."""
    return events.filter(F.col("event_time") <= timestamp_literal(now))


def filter_since_yesterday(events: DataFrame, now: datetime) -> DataFrame:
    """Filter to events from the start of yesterday through ``now``."""
    return filter_events_as_of(events, now).filter(
        F.col("event_time") >= timestamp_literal(now.date() - timedelta(1))
    )


def aggregate_by_day(events: DataFrame, aggregates: dict[str, Column]) -> DataFrame:
    """Aggregate events by the ``day`` of their event time."""
    return events.groupBy(day_of("event_time").alias("day")).agg(
        *alias_columns(aggregates)
    )


def daily_kpis(feed: DataFrame) -> DataFrame:
    """Compute daily ``views``, ``likes``, active users (``dau``) and click-through rate (``ctr``)."""
    daily_df = aggregate_by_day(
        feed, {**engagement_aggregates(), "dau": F.count_distinct("user_id")}
    )
    return daily_df.withColumn("ctr", click_through_rate())


def hourly_feed_activity(feed: DataFrame) -> DataFrame:
    """Compute :func:`feed_activity_aggregates` per hour, action and operating system."""
    grouped = feed.groupBy(
        hour_start("event_time").alias("hour_start"), "action_name", "os"
    )
    return grouped.agg(*alias_columns(feed_activity_aggregates()))


def hourly_senders(messages: DataFrame) -> DataFrame:
    """Count distinct ``senders`` per hour and operating system."""
    grouped = messages.groupBy(hour_start("event_time").alias("hour_start"), "os")
    return grouped.agg(F.count_distinct("user_id").alias("senders"))


def select_user_activity(events: DataFrame) -> DataFrame:
    """Select ``user_id`` and ``day``, the only columns audience metrics need, from events with a user ID."""
    return events.filter(F.isnotnull("user_id")).select(
        "user_id", day_of("event_time").alias("day")
    )


def aggregate_user_weeks(activity_df: DataFrame) -> DataFrame:
    """Aggregate to one row per user and active week, which bounds each window partition by the number of weeks.

    ``weekdays`` is a bitmask of active days, with Monday as the lowest bit. ``is_first`` flags the user's
    first week, ``stayed`` means the previous week was active, and ``leaves`` means the next week is not.
    """
    week = F.col("week_start")
    user_window = Window.partitionBy("user_id").orderBy(week)
    previous_week = F.lag(week).over(user_window)
    next_week = F.lead(week).over(user_window)
    day_bit = F.call_function("shiftleft", F.lit(1), F.weekday("day"))
    user_weeks_df = activity_df.groupBy(
        "user_id", week_start("day").alias("week_start")
    ).agg(F.bit_or(day_bit).alias("weekdays"))
    return user_weeks_df.withColumns(
        {
            "is_first": previous_week.isNull(),
            "stayed": previous_week.eqNullSafe(F.date_sub(week, 7)),
            "leaves": ~next_week.eqNullSafe(F.date_add(week, 7)),
        }
    )


def compute_cohort_sizes(activity_df: DataFrame) -> DataFrame:
    """Count ``users`` per week and activity pattern from :func:`aggregate_user_weeks`, listing the active ``days``.

    The result has fewer than a thousand rows per week regardless of the number of users, and every audience
    metric can be derived from it exactly.
    """
    grouped = aggregate_user_weeks(activity_df).groupBy(
        "week_start", "weekdays", "is_first", "stayed", "leaves"
    )
    week_dates = F.sequence("week_start", F.date_add("week_start", 6))
    active_days = F.filter(
        week_dates, lambda day: F.getbit("weekdays", F.weekday(day)) == 1
    )
    return grouped.agg(F.count("*").alias("users")).withColumn("days", active_days)


def count_daily_active_users(
    cohort_sizes: DataFrame, as_of: date, days: int
) -> DataFrame:
    """Count active ``users`` for each of the ``days`` days before ``as_of``."""
    return _sum_users_by_day(
        cohort_sizes.withColumn("day", F.explode("days")), as_of, days
    )


def new_users(cohort_sizes: DataFrame, as_of: date, days: int) -> DataFrame:
    """Count first-time ``users`` for each of the ``days`` days before ``as_of``."""
    return _sum_users_by_day(
        cohort_sizes.filter("is_first").withColumn("day", F.array_min("days")),
        as_of,
        days,
    )


def _sum_users_by_day(cohort_days_df: DataFrame, as_of: date, days: int) -> DataFrame:
    return (
        cohort_days_df.filter(in_lookback_window("day", as_of, days))
        .groupBy("day")
        .agg(F.sum("users").alias("users"))
    )


def count_weekly_active_users(
    cohort_sizes: DataFrame, as_of: date, days: int
) -> DataFrame:
    """Count active ``users`` per week over the ``days`` days before ``as_of``. The first and last weeks may be partial."""
    recent_cohorts_df = cohort_sizes.filter(
        F.exists("days", lambda day: in_lookback_window(day, as_of, days))
    )
    return recent_cohorts_df.groupBy("week_start").agg(F.sum("users").alias("users"))


def classify_weekly_retention(
    weekly_df: DataFrame, as_of: date, keep: str
) -> DataFrame:
    """Assign a retention ``status`` for each week up to and including the week of ``as_of``.

    Takes the output of :func:`aggregate_user_weeks` or :func:`compute_cohort_sizes`. A user is 'retained' if
    active in both the current and previous week, 'new' if only in the current week (including returning
    users), and 'gone' (churned) if only in the previous week. The column named by ``keep`` is passed through.
    """
    week = F.col("week_start")
    statuses = F.array(
        F.struct(
            week, F.when(F.col("stayed"), "retained").otherwise("new").alias("status")
        ),
        F.struct(
            F.date_add(week, 7).alias("week_start"),
            F.when(F.col("leaves"), "gone").alias("status"),
        ),
    )
    return weekly_df.select(keep, F.inline(statuses)).filter(
        F.isnotnull("status") & (week <= as_of)
    )


def negate_churned_count(user_count: Column) -> Column:
    """Negate the user count where the status is 'gone', so that charts plot churn below the axis."""
    return F.when(F.col("status") == "gone", -user_count).otherwise(user_count)


def retention(cohort_sizes: DataFrame, as_of: date) -> DataFrame:
    """Return the exact count of ``users`` per week and status. Churned counts are negative."""
    grouped = classify_weekly_retention(cohort_sizes, as_of, keep="users").groupBy(
        "week_start", "status"
    )
    return grouped.agg(negate_churned_count(F.sum("users")).alias("users"))
