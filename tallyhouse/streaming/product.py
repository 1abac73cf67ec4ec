"""Streaming metrics for the feed and the messenger.

Each ``start_*`` function takes a stream and a directory for its table and checkpoint. Each ``stream_*`` function
replays a stored dataset through one of them and returns the final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import day_of, hour_start, month_start
from tallyhouse.plans.product import metrics
from tallyhouse.runtime.workspace import checkpoint, create_scratch_folder
from tallyhouse.sources.datasets import FEED_ACTIONS, MESSAGE_ACTIONS
from tallyhouse.sources.keyed_table import KeyedTable
from tallyhouse.streaming.inputs import replay_as_stream
from tallyhouse.streaming.upkeep import (
    StreamingTableJob,
    start_upsert_stream,
    aggregate_stream,
    start,
)


def start_hourly_feed_activity(
    feed: DataFrame, folder: str, every: str | None = None, lateness: str | None = None
) -> StreamingTableJob:
    """Maintain counts of events with a user and events with a post, per hour, action and operating system."""
    keys = ["hour_start", "action_name", "os"]
    with_hour = feed.withColumn("hour_start", hour_start("event_time"))
    return start_upsert_stream(
        aggregate_stream(
            with_hour, keys, metrics.feed_activity_aggregates(), {}, lateness
        ),
        keys,
        folder,
        every,
    )


def start_daily_kpis(
    feed: DataFrame, folder: str, every: str | None = None, lateness: str | None = None
) -> StreamingTableJob:
    """Maintain daily views, likes, exact active user counts and click-through rate."""
    with_day = feed.withColumn("day", day_of("event_time"))
    kpis = aggregate_stream(
        with_day, ["day"], metrics.engagement_aggregates(), {"dau": "user_id"}, lateness
    )
    return start_upsert_stream(
        kpis.withColumn("ctr", metrics.click_through_rate()),
        ["day"],
        folder,
        every,
        month_start,
    )


def start_hourly_senders(
    messages: DataFrame,
    folder: str,
    every: str | None = None,
    lateness: str | None = None,
) -> StreamingTableJob:
    """Maintain counts of distinct senders and of messages sent and received, per hour and operating system."""
    keys = ["hour_start", "os"]
    with_hour = messages.withColumn("hour_start", hour_start("event_time"))
    traffic = aggregate_stream(
        with_hour,
        keys,
        metrics.message_traffic_aggregates(),
        {"senders": "user_id"},
        lateness,
    )
    return start_upsert_stream(
        traffic.select(*keys, "senders", "sent", "received"), keys, folder, every
    )


def start_first_days(
    feed: DataFrame, folder: str, every: str | None = None
) -> StreamingTableJob:
    """Maintain each user's ``first_day``, updating it when a late event has an earlier date.

    The state store tracks each user's earliest day, and only users whose earliest day changed are upserted.
    A micro-batch with no such changes therefore does not read the target table.
    """
    # The batch timestamp is stable across retries and distinguishes days set in this batch from those set earlier.
    activity = metrics.select_user_activity(feed).withColumn(
        "batch", F.unix_micros(F.current_timestamp())
    )
    earliest = F.min(F.struct("day", "batch"))
    is_changed = earliest["batch"] == F.max("batch")
    users = activity.groupBy("user_id").agg(
        earliest["day"].alias("first_day"), is_changed.alias("changed")
    )
    table = KeyedTable(
        f"{folder}/table",
        users.drop("changed").schema,
        ["user_id"],
        "first_day",
        month_start,
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        changed_df = checkpoint(batch_df.filter("changed").drop("changed"))
        if not changed_df.isEmpty():
            table.upsert(changed_df, keep_earliest=True)

    writer = users.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return StreamingTableJob(
        [start(feed.sparkSession, writer, f"{folder}/checkpoint", every)], table
    )


def stream_hourly_feed_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return hourly activity by action and operating system."""
    feed = replay_as_stream(spark, FEED_ACTIONS, FEED_ACTIONS.path(data_dir))
    return (
        start_hourly_feed_activity(
            feed, create_scratch_folder(spark, "hourly-feed-activity")
        )
        .wait()
        .read(spark)
    )


def stream_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return daily views, likes, active users and click-through rate."""
    feed = replay_as_stream(spark, FEED_ACTIONS, FEED_ACTIONS.path(data_dir))
    return (
        start_daily_kpis(feed, create_scratch_folder(spark, "daily-kpis"))
        .wait()
        .read(spark)
    )


def stream_hourly_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all messages and return hourly sender and message counts by operating system."""
    messages = replay_as_stream(spark, MESSAGE_ACTIONS, MESSAGE_ACTIONS.path(data_dir))
    return (
        start_hourly_senders(messages, create_scratch_folder(spark, "hourly-senders"))
        .wait()
        .read(spark)
    )


def stream_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return the number of new users per day."""
    feed = replay_as_stream(spark, FEED_ACTIONS, FEED_ACTIONS.path(data_dir))
    users = (
        start_first_days(feed, create_scratch_folder(spark, "first-days"))
        .wait()
        .read(spark)
    )
    return users.groupBy(F.col("first_day").alias("day")).agg(
        F.count("*").alias("new_users")
    )
