"""Entry point for running a streaming job on a directory of incoming Parquet event files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.datasets import FEED_ACTIONS, MEASUREMENTS, MESSAGE_ACTIONS
from tallyhouse.streaming import measurements, product
from tallyhouse.streaming.inputs import FILES_PER_BATCH, read_parquet_stream

STREAMS = {
    "hourly_feed_activity": (FEED_ACTIONS, product.start_hourly_feed_activity),
    "daily_kpis": (FEED_ACTIONS, product.start_daily_kpis),
    "first_days": (FEED_ACTIONS, product.start_first_days),
    "hourly_senders": (MESSAGE_ACTIONS, product.start_hourly_senders),
    "measurement_metrics": (MEASUREMENTS, measurements.start_measurement_metrics),
}


def run_stream(
    spark: SparkSession,
    name: str,
    events: str,
    folder: str,
    every: str | None = None,
    lateness: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update a streaming table from the files that arrive in the ``events`` directory.

    ``name`` is hourly_feed_activity, daily_kpis, hourly_senders, first_days or measurement_metrics. The first
    three accept ``lateness``, a watermark delay such as "14 days" after which a period is finalized. If the
    trigger interval ``every`` is set, such as "5 minutes", the job runs until stopped. Otherwise it processes
    the files that have arrived since its last run and returns the table.
    """
    if name not in STREAMS:
        raise ValueError(f"name must be one of {', '.join(STREAMS)}, not {name!r}")
    dataset, start_job = STREAMS[name]
    watermark_kwargs = {"lateness": lateness} if lateness else {}
    return (
        start_job(
            read_parquet_stream(spark, dataset, events, files_per_batch),
            folder,
            every,
            **watermark_kwargs,
        )
        .wait()
        .read(spark)
    )
