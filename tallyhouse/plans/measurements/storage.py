"""Ingest and export measurements, and partition them for time-series jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.cleaning import nullify_non_finite
from tallyhouse.runtime.workspace import create_scratch_folder
from tallyhouse.sources.datasets import MEASUREMENT_FILES, MEASUREMENTS, Source
from tallyhouse.sources.file_loads import load_new_files, unpack_files
from tallyhouse.sources.measurement_uploads import MEASUREMENT_UPLOAD_FORMAT
from tallyhouse.sources.writers import write_by_day, write_json_records

EXPORT_SCHEMA = "`numeric` double, `date` string, `string` string"


def run_upload_load(spark: SparkSession, landing: str, folder: str) -> DataFrame:
    """Incrementally load uploaded JSON files, quarantining bad records and files. Returns records from all loads."""
    return load_new_files(spark, landing, folder, MEASUREMENT_UPLOAD_FORMAT)


def run_json_export(
    spark: SparkSession,
    source: Source | str,
    folder: str,
    records_per_file: int = 100_000,
) -> DataFrame:
    """Export all measurements, excluding user IDs, to ``<folder>/records`` and return the export as read back.

    Overwrites the previous export. JSON cannot represent NaN or infinity, so these are exported as null.
    """
    column_mapping = MEASUREMENTS.names_in_files
    records_df = (
        nullify_non_finite(MEASUREMENTS.read(spark, source))
        .select(*column_mapping)
        .withColumnsRenamed(dict(column_mapping))
    )
    write_json_records(records_df, f"{folder}/records", records_per_file)
    exported_df = spark.read.schema(EXPORT_SCHEMA).json(
        f"{folder}/records", mode="FAILFAST"
    )
    return exported_df.toDF("numeric_value", "date_text", "string_value")


def run_day_layout(spark: SparkSession, source: Source | str, folder: str) -> DataFrame:
    """Write all measurements to ``<folder>/days``, partitioned by day and sorted by time, and return a manifest."""
    partitioned_df = write_by_day(
        MEASUREMENTS.read(spark, source), "measured_at", f"{folder}/days"
    )
    return partitioned_df.groupBy("day").agg(
        F.count("*").alias("row_count"),
        F.min("measured_at").alias("first_time"),
        F.max("measured_at").alias("last_time"),
    )


def measurement_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack and ingest the archived uploads, returning typed records with invalid fields and files flagged."""
    landing = create_scratch_folder(spark, "uploads")
    unpack_files(MEASUREMENT_FILES.load(spark, data_dir), landing)
    return run_upload_load(
        spark, landing, create_scratch_folder(spark, "uploaded-measurements")
    )


def measurement_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all measurements after a round trip through a JSON export."""
    return run_json_export(
        spark, MEASUREMENTS.path(data_dir), create_scratch_folder(spark, "json-export")
    )


def measurement_day_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the measurements by day and return each partition's row count and time range."""
    return run_day_layout(
        spark, MEASUREMENTS.path(data_dir), create_scratch_folder(spark, "day-layout")
    )
