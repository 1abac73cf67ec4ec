"""Checkpointing and staging of intermediate results so that they survive executor loss.

All data is written under the shared directory configured by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tallyhouse.functions.numeric import alias_columns
from tallyhouse.runtime import folders
from tallyhouse.runtime.tables import replace_table

FIELD_BYTES = 16


def get_workspace_folder(spark: SparkSession) -> str:
    """Return this application's subdirectory of the cluster checkpoint directory, setting it up if needed.

    If no checkpoint directory is configured, only local mode falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and not (
        current_dir
        and current_dir.startswith(f"{folders.qualify_path(spark, configured_dir)}/")
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, name: str) -> str:
    """Create an empty scratch directory in the shared workspace that is deleted when the application exits."""
    return folders.create_temp_folder(spark, get_workspace_folder(spark), name)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint an aggregated DataFrame to avoid recomputing it when a plan reuses it."""
    get_workspace_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, name: str) -> DataFrame:
    """Materialize a row-level DataFrame as Parquet so that downstream reads benefit from column pruning."""
    return replace_table(df, create_scratch_folder(df.sparkSession, name))


@dataclass(frozen=True)
class Snapshot:
    """A checkpointed DataFrame with its estimated size and the metrics observed while writing it."""

    frame: DataFrame
    size_bytes: int
    figures: Mapping[str, Any]

    def narrow(self, transform: Callable[[DataFrame], DataFrame]) -> Snapshot:
        """Return a copy with a filter or projection applied. ``size_bytes`` is kept as an upper bound."""
        return replace(self, frame=transform(self.frame))


def snapshot(df: DataFrame, **figures: Column) -> Snapshot:
    """Checkpoint a DataFrame, collecting its estimated size and the given aggregate metrics in the same pass."""
    observation = Observation()
    total_bytes = F.sum(_estimate_row_bytes(df.schema)).alias("_size_bytes")
    checkpointed = checkpoint(
        df.observe(observation, total_bytes, *alias_columns(figures))
    )
    metrics = dict(observation.get)
    return Snapshot(checkpointed, metrics.pop("_size_bytes") or 0, metrics)


def _estimate_row_bytes(schema: StructType) -> Column:
    row_bytes = F.lit(FIELD_BYTES * len(schema)).cast("long")
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += F.zeroifnull(F.octet_length(field.name))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            # Scale by 4: the smallest element takes two characters as JSON but eight bytes in memory.
            row_bytes += 4 * F.zeroifnull(F.octet_length(F.to_json(field.name))).cast(
                "long"
            )
    return row_bytes
