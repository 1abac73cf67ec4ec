"""Streaming cleaning and daily aggregation of measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import day_of, month_start
from tallyhouse.operators.cleaning import drop_rows_in_hour_range, nullify_non_finite
from tallyhouse.runtime.workspace import create_scratch_folder
from tallyhouse.sources.datasets import MEASUREMENTS
from tallyhouse.streaming.inputs import replay_as_stream, read_parquet_stream
from tallyhouse.streaming.upkeep import (
    StreamingTableJob,
    start_upsert_stream,
    aggregate_stream,
    start,
    deduplicate_within_arrow_batches,
)


def start_measurement_metrics(
    measurements: DataFrame, folder: str, every: str | None = None
) -> StreamingTableJob:
    """Write cleaned, deduplicated rows to ``<folder>/cleaned`` and maintain a table of their daily metrics.

    Cleaning replaces non-finite numbers with null and drops rows with no timestamp, rows in hours 1 to 3,
    and duplicates regardless of how far apart they arrive. A second query streams the cleaned rows and
    maintains ``row_count``, ``distinct_strings`` and ``mean_value`` per day.
    """
    filtered = drop_rows_in_hour_range(
        nullify_non_finite(measurements), "measured_at"
    ).filter(F.isnotnull("measured_at"))
    # The state store compares keys as bytes, so add 0.0 to normalize -0.0 to 0.0.
    cleaned = deduplicate_within_arrow_batches(
        filtered.withColumn("numeric_value", F.col("numeric_value") + 0.0)
    ).dropDuplicates()
    writer = cleaned.writeStream.format("parquet").option("path", f"{folder}/cleaned")
    cleaning_query = start(
        measurements.sparkSession, writer, f"{folder}/cleaning-checkpoint", every
    )
    if every is None:
        cleaning_query.awaitTermination()

    cleaned_stream = read_parquet_stream(
        measurements.sparkSession, MEASUREMENTS, f"{folder}/cleaned"
    )
    aggregated = aggregate_stream(
        cleaned_stream.withColumn("day", day_of("measured_at")),
        ["day"],
        {"row_count": F.count("measured_at"), "mean_value": F.avg("numeric_value")},
        {"distinct_strings": "string_value"},
    )
    daily_metrics = aggregated.select(
        "day", "row_count", "distinct_strings", "mean_value"
    )
    upsert_job = start_upsert_stream(daily_metrics, ["day"], folder, every, month_start)
    return StreamingTableJob([cleaning_query, *upsert_job.queries], upsert_job.table)


def stream_measurement_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all measurements and return the daily count, distinct string count and mean of the cleaned rows."""
    measurements = replay_as_stream(spark, MEASUREMENTS, MEASUREMENTS.path(data_dir))
    return (
        start_measurement_metrics(
            measurements, create_scratch_folder(spark, "measurement-metrics")
        )
        .wait()
        .read(spark)
    )
