"""Scheduled reports. A scheduler calls a ``run_*`` function once per run, and may safely retry it.

If no date or time is given, a report uses the current time in the session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import in_lookback_window, timestamp_literal
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.product import metrics
from tallyhouse.plans.product.metrics import REPORT_DATE, REPORT_TIME
from tallyhouse.runtime.session import get_session_time, run_concurrently
from tallyhouse.runtime.tables import (
    read_parquet_or_empty,
    replace_partitions,
    replace_table,
)
from tallyhouse.runtime.workspace import checkpoint, create_scratch_folder
from tallyhouse.sources.datasets import (
    FEED_ACTIONS,
    MESSAGE_ACTIONS,
    DaysReader,
    Source,
)
from tallyhouse.sources.writers import write_report

# Markdown chat message template for the daily brief. Placeholders: date, views, likes, DAU and CTR.
BRIEF_TEMPLATE = "METRICS FOR LAST DAY\nKey metrics for *%s*\nViews - %s\nLikes - %s\nDAU - %s\nCTR - %s"
TREND_DAYS = 7
# Default schedule replayed by daily_kpi_refresh: business days up to the report date, at the same hour.
REFRESH_TIMES = tuple(REPORT_TIME - timedelta(days) for days in (5, 2, 1, 0))


def format_brief_message() -> Column:
    """Format a row of daily KPIs as the brief's message. CTR uses decimal division so rounding ties are exact."""
    ctr = F.try_divide(
        F.col("likes").cast("decimal(19,0)"), F.col("views").cast("decimal(19,0)")
    )
    formatted_ctr = F.coalesce(F.bround(ctr, 5).cast("string"), F.lit("n/a"))
    formatted_counts = [F.format_number(name, 0) for name in ("views", "likes", "dau")]
    return F.format_string(
        BRIEF_TEMPLATE, F.col("day").cast("string"), *formatted_counts, formatted_ctr
    )


def read_last_week(spark: SparkSession, source: Source | str, as_of: date) -> DataFrame:
    """Read the feed events for the seven days before ``as_of``.

    Spark cannot skip Parquet row groups on a TIMESTAMP_NTZ filter, so only a ``daily`` source avoids a full scan.
    """
    feed = FEED_ACTIONS.read(
        spark, source, days=in_lookback_window("day", as_of, TREND_DAYS)
    )
    return feed.filter(in_lookback_window("event_time", as_of, TREND_DAYS))


def run_daily_brief(
    spark: SparkSession, source: Source | str, folder: str, as_of: date | None = None
) -> DataFrame:
    """Write the KPIs for the seven days before ``as_of``, and a message summarizing yesterday's.

    The ``trend`` and ``message`` tables are written to ``<folder>/as_of=<date>``, so a rerun overwrites only
    that date's brief. Returns the trend, with the message on yesterday's row.
    """
    as_of = as_of or get_session_time(spark).date()
    trend_df = checkpoint(metrics.daily_kpis(read_last_week(spark, source, as_of)))
    brief_df = trend_df.withColumn(
        "message", F.when(F.col("day") == as_of - timedelta(1), format_brief_message())
    )
    message_df = brief_df.filter(F.isnotnull("message")).select("day", "message")
    write_report(f"{folder}/as_of={as_of}", {"trend": trend_df, "message": message_df})
    return brief_df


def compute_business_metrics(
    feed: DaysReader, messages: DaysReader, now: datetime
) -> dict[str, DataFrame]:
    """Compute the twelve business report metrics, each with ``period_start``, ``segment`` and ``amount``.

    Lookback windows end yesterday, and hourly metrics run from the start of yesterday to ``now``. The feed
    history is scanned once to build a small cohort table, from which all five audience metrics are derived.
    Metrics over recent days push their date filter down to the source.
    """
    today = now.date()
    through_today = F.col("day") <= today
    since_yesterday = F.col("day").between(today - timedelta(1), today)
    history_df = metrics.filter_events_as_of(feed(through_today), now)
    cohort_sizes, hourly_df, traffic_df = run_concurrently(
        history_df.sparkSession,
        [
            lambda: checkpoint(
                metrics.compute_cohort_sizes(metrics.select_user_activity(history_df))
            ),
            lambda: checkpoint(
                metrics.hourly_feed_activity(
                    metrics.filter_since_yesterday(feed(since_yesterday), now)
                )
            ),
            lambda: checkpoint(
                metrics.aggregate_by_day(
                    metrics.filter_events_as_of(messages(through_today), now),
                    metrics.message_traffic_aggregates(),
                )
            ),
        ],
    )
    views_df = hourly_df.filter(F.col("action_name") == "view")
    last_week_messages = messages(in_lookback_window("day", today, 7)).filter(
        in_lookback_window("event_time", today, 7)
    )
    tables = {
        "dau": metrics.count_daily_active_users(cohort_sizes, today, days=30),
        "wau": metrics.count_weekly_active_users(cohort_sizes, today, days=60),
        "retention": metrics.retention(cohort_sizes, today),
        "feed_users": metrics.count_daily_active_users(cohort_sizes, today, days=7),
        "message_users": metrics.aggregate_by_day(
            last_week_messages, {"users": F.count_distinct("user_id")}
        ),
        "new_users": metrics.new_users(cohort_sizes, today, days=7),
        "views_by_os": views_df.groupBy("hour_start", "os").sum("user_events"),
        "post_events": hourly_df.groupBy("hour_start").sum("post_events"),
        "actions": hourly_df.groupBy("hour_start", "action_name").sum("user_events"),
        "senders_by_os": metrics.hourly_senders(
            metrics.filter_since_yesterday(messages(since_yesterday), now)
        ),
        "sent": traffic_df.select("day", "sent"),
        "received": traffic_df.select("day", "received"),
    }
    return {name: _normalize_metric(metric_df) for name, metric_df in tables.items()}


def _normalize_metric(metric_df: DataFrame) -> DataFrame:
    """Convert a (period, optional segment, amount) table to the report schema, dropping zero amounts."""
    period_column, *segment_columns, amount_column = metric_df.columns
    return metric_df.filter(F.col(amount_column) != 0).select(
        F.col(period_column).cast("timestamp_ntz").alias("period_start"),
        (F.col(*segment_columns) if segment_columns else F.lit(None))
        .cast("string")
        .alias("segment"),
        F.col(amount_column).alias("amount"),
    )


def run_business_report(
    spark: SparkSession,
    feed: Source | str,
    messages: Source | str,
    folder: str,
    now: datetime | None = None,
) -> DataFrame:
    """Write each metric from :func:`compute_business_metrics` to ``<folder>/run_date=<date>/metric=<name>``.

    All metrics are committed in a single write, so a rerun or restart overwrites that date's entire report
    without affecting other dates. Returns all metrics in one table.
    """
    now = now or get_session_time(spark)
    tables = compute_business_metrics(
        FEED_ACTIONS.reader(spark, feed), MESSAGE_ACTIONS.reader(spark, messages), now
    )
    report_df = union_all(
        metric_df.select(F.lit(name).alias("metric"), "*")
        for name, metric_df in tables.items()
    )
    return replace_table(report_df, f"{folder}/run_date={now.date()}", ["metric"])


def run_kpi_refresh(
    spark: SparkSession, source: Source | str, folder: str, now: datetime | None = None
) -> DataFrame:
    """Recompute the past seven days of the KPI table in ``folder`` from the rows loaded by ``now``.

    Late-arriving rows are picked up for a week, and older partitions are left unchanged. Each daily partition
    is computed from the source alone, so runs are idempotent and safe to retry. Returns the full table.
    """
    now = now or get_session_time(spark)
    loaded_df = read_last_week(spark, source, now.date()).filter(
        F.col("loaded_at") <= timestamp_literal(now)
    )
    kpis_df = metrics.daily_kpis(loaded_df).withColumn(
        "refreshed_on", F.lit(now.date())
    )
    replace_partitions(kpis_df, folder, ["day"])
    return read_parquet_or_empty(spark, folder, kpis_df.schema)


def daily_brief_report(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return views, likes, active users and click-through rate for the last seven days, with yesterday's message."""
    return run_daily_brief(
        spark,
        FEED_ACTIONS.path(data_dir),
        create_scratch_folder(spark, "daily-brief"),
        as_of,
    )


def business_report(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Return twelve audience, retention and activity metrics for the feed and messenger, in long format."""
    feed = FEED_ACTIONS.path(data_dir)
    messages = MESSAGE_ACTIONS.path(data_dir)
    return run_business_report(
        spark, feed, messages, create_scratch_folder(spark, "business-report"), now
    )


def daily_kpi_refresh(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime] = REFRESH_TIMES
) -> DataFrame:
    """Replay a series of scheduled refreshes and return the final KPI table, with each day's last refresh date."""
    folder = create_scratch_folder(spark, "daily-kpis")
    return [
        run_kpi_refresh(spark, FEED_ACTIONS.path(data_dir), folder, now)
        for now in run_times
    ][-1]
