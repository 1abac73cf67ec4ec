"""Streaming readers for datasets."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.runtime.workspace import create_scratch_folder
from tallyhouse.sources.datasets import Dataset

FILES_PER_BATCH = 1000
# Cap the file size of replay copies so that each micro-batch of a large table has enough files for many tasks.
MAX_ROWS_PER_FILE = 500_000


def read_parquet_stream(
    spark: SparkSession,
    dataset: Dataset,
    path: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a directory, using the dataset's declared schema."""
    return (
        spark.readStream.schema(dataset.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def replay_as_stream(
    spark: SparkSession, dataset: Dataset, path: str, num_batches: int = 3
) -> DataFrame:
    """Replay a table in about ``num_batches`` micro-batches (more if it is large) to backfill a streaming job.

    The file source reads whole files, so a table with too few files is first copied into smaller ones.
    """
    df = dataset.read(spark, path)
    if len(df.inputFiles()) < num_batches:
        path = create_scratch_folder(spark, f"{dataset.name}-replay")
        rows_per_file = min(math.ceil(df.count() / num_batches), MAX_ROWS_PER_FILE)
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(path, mode="append")
        df = spark.read.schema(dataset.schema).parquet(path)
    files_per_batch = max(1, round(len(df.inputFiles()) / num_batches))
    return read_parquet_stream(
        spark, dataset, path, min(files_per_batch, FILES_PER_BATCH)
    )
