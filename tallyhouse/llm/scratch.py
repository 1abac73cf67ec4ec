"""Staging for a job's many narrow intermediate tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.runtime.workspace import stage

ROWS_PER_FILE = 50_000

StagingWriter = Callable[[DataFrame, str], DataFrame]


def make_staging_writer(spark: SparkSession, num_rows: int) -> StagingWriter:
    """Return a writer that stages tables, coalesced to a file count based on the input row count and available cores.

    The session's shuffle partition count is tuned for text data. Narrow id tables would be written as that many
    small files, each of which costs more to create and commit than to write.
    """
    num_files = max(spark.sparkContext.defaultParallelism, num_rows // ROWS_PER_FILE)
    return lambda df, name: stage(df.coalesce(num_files), name)
