"""Prepare feed events: partition by day, deduplicate redeliveries, and assign users to experiment arms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.cleaning import deduplicate_by_key
from tallyhouse.operators.sampling import DEFAULT_SALT, assign_arms
from tallyhouse.runtime.tables import replace_table
from tallyhouse.runtime.workspace import create_scratch_folder
from tallyhouse.sources.datasets import FEED_ACTIONS, Source
from tallyhouse.sources.writers import write_by_day, write_report


def run_feed_layout(
    spark: SparkSession, source: Source | str, folder: str
) -> DataFrame:
    """Write the feed to ``<folder>/days`` as a ``daily`` source, so weekly reports can use partition pruning."""
    return write_by_day(
        FEED_ACTIONS.read(spark, source), "event_time", f"{folder}/days"
    )


def feed_keep_first_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate feed events, keeping the earliest loaded row with its delivery count in ``copies``."""
    key_columns = ["user_id", "post_id", "action_name", "event_time"]
    return deduplicate_by_key(
        FEED_ACTIONS.load(spark, data_dir), key_columns, order=["loaded_at", "os"]
    )


def run_user_assignment(
    spark: SparkSession,
    source: Source | str,
    folder: str,
    salt: str = DEFAULT_SALT,
    buckets: int = 4,
) -> DataFrame:
    """Write and return each feed user's hash bucket, arm and row count.

    Also writes user and row counts per bucket and per arm, because a few very active users can skew row
    counts even when the arms are balanced by user count.
    """
    feed = FEED_ACTIONS.read(spark, source).filter(F.isnotnull("user_id"))
    users_df = assign_arms(
        feed.groupBy("user_id").agg(F.count("*").alias("row_count")),
        "user_id",
        salt,
        buckets,
    )
    assignments_df = replace_table(
        users_df.select("user_id", "bucket", "arm", "row_count"), f"{folder}/users"
    )
    size_aggregates = F.count("*").alias("user_count"), F.sum("row_count").alias(
        "row_count"
    )
    write_report(
        folder,
        {
            f"{group_column}_sizes": assignments_df.groupBy(group_column).agg(
                *size_aggregates
            )
            for group_column in ("bucket", "arm")
        },
    )
    return assignments_df


def user_hash_assignment(
    spark: SparkSession, data_dir: str, salt: str = DEFAULT_SALT, buckets: int = 4
) -> DataFrame:
    """Return each feed user's deterministic experiment bucket and arm in a 50/25/25 split."""
    return run_user_assignment(
        spark,
        FEED_ACTIONS.path(data_dir),
        create_scratch_folder(spark, "assignment"),
        salt,
        buckets,
    )
