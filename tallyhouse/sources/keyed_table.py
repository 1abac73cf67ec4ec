"""Upserts into a plain Parquet table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tallyhouse.functions.times import day_of
from tallyhouse.operators.joins import join_lookup, null_safe_join
from tallyhouse.runtime import folders
from tallyhouse.runtime.tables import (
    read_parquet_or_empty,
    replace_partitions,
    replace_table,
)
from tallyhouse.runtime.workspace import snapshot

PARTITION_COLUMN = "stored_period"


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer table with one row per key, stored under ``<folder>/rows``.

    A row's partition is the ``period`` of its non-null ``dated_by`` column at the time it was first inserted,
    and an upsert rewrites only the affected partitions. These are fully staged before they replace the
    existing ones, so an interrupted upsert loses no data: the next upsert finishes publishing it.
    Partitions are daily by default; monthly partitions give better file sizes for low-volume tables.
    """

    folder: str
    schema: StructType
    keys: Sequence[str]
    dated_by: str
    period: Callable[[str], Column] = day_of

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table without its partition column."""
        return self._read(spark, "rows").drop(PARTITION_COLUMN)

    def upsert(self, updates: DataFrame, keep_earliest: bool = False) -> None:
        """Insert or replace rows by key. The operation is idempotent.

        With ``keep_earliest``, an existing row is replaced only by one with an earlier ``dated_by``.
        """
        spark = updates.sparkSession
        if folders.is_flag_set(spark, self._flag):
            self._publish(spark)
        stored = self._read(spark, "rows")
        incoming = snapshot(
            self._place(updates, stored, keep_earliest),
            periods=F.collect_set(F.unix_date(PARTITION_COLUMN)),
        )
        if not incoming.figures["periods"]:
            return
        affected_partitions = stored.filter(
            F.unix_date(PARTITION_COLUMN).isin(list(incoming.figures["periods"]))
        )
        merged = join_lookup(
            affected_partitions, incoming, self.keys, "left_anti"
        ).unionByName(incoming.frame)
        replace_table(
            merged.repartitionByRange(PARTITION_COLUMN, *self.keys),
            f"{self.folder}/next",
        )
        folders.set_flag(spark, self._flag, True)
        self._publish(spark)

    @property
    def _flag(self) -> str:
        return f"{self.folder}/publishing"

    def _read(self, spark: SparkSession, part: str) -> DataFrame:
        schema = StructType([*self.schema, StructField(PARTITION_COLUMN, DateType())])
        return read_parquet_or_empty(spark, f"{self.folder}/{part}", schema)

    def _place(
        self, updates: DataFrame, stored: DataFrame, keep_earliest: bool
    ) -> DataFrame:
        if self.dated_by in self.keys:
            return updates.withColumn(PARTITION_COLUMN, self.period(self.dated_by))
        partition_lookup = stored.select(
            *self.keys, F.col(self.dated_by).alias("_stored"), PARTITION_COLUMN
        )
        joined = null_safe_join(updates, partition_lookup, self.keys, "left")
        if keep_earliest:
            joined = joined.filter(
                F.isnull("_stored") | (F.col(self.dated_by) < F.col("_stored"))
            )
        return joined.withColumn(
            PARTITION_COLUMN, F.coalesce(PARTITION_COLUMN, self.period(self.dated_by))
        ).drop("_stored")

    def _publish(self, spark: SparkSession) -> None:
        replace_partitions(
            self._read(spark, "next"), f"{self.folder}/rows", [PARTITION_COLUMN]
        )
        folders.set_flag(spark, self._flag, False)
