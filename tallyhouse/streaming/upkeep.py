"""Exact streaming aggregations and helpers for upserting their results into a table.

By default there is no watermark: a row counts toward its event-time period however late it arrives, and the state
store keeps one entry per period and distinct value indefinitely. Set ``lateness`` to evict state for old periods.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.functions.numeric import alias_columns
from tallyhouse.functions.times import day_of, epoch_micros
from tallyhouse.operators.joins import union_all
from tallyhouse.runtime.session import settings
from tallyhouse.sources.keyed_table import KeyedTable

# Exact distinct counts need one state entry per value, so keep the state off the JVM heap.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamingTableJob:
    """A set of streaming queries and the target table they maintain."""

    queries: Sequence[StreamingQuery]
    table: KeyedTable

    def wait(self) -> KeyedTable:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                continue
        finally:
            self.stop()
        return self.table

    def stop(self) -> None:
        """Stop the queries. Restarting the job with the same directory resumes from its checkpoints."""
        for query in self.queries:
            query.stop()


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_path: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query with trigger interval ``every``, such as ``"5 minutes"``; if unset, process the backlog and stop."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with settings(spark, ROCKSDB_STATE_STORE_CONF):
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )


def deduplicate_within_arrow_batches(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch.

    On a stream, ``dropDuplicates`` shuffles every row, sending all duplicates of a hot key to a single task.
    Apply this step first to reduce that skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct_rows = (
                pa.Table.from_batches([batch])
                .group_by(batch.column_names, use_threads=False)
                .aggregate([])
            )
            yield from distinct_rows.cast(batch.schema).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema)


def aggregate_stream(
    stream: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    distinct_cols: Mapping[str, str],
    lateness: str | None = None,
) -> DataFrame:
    """Group by ``keys`` and compute ``aggregates`` plus exact non-null distinct counts for ``distinct_cols``.

    Streams do not support ``count_distinct``, so the first occurrence of each value becomes a marker row that is
    unioned with the events and counted. Markers are null in all other non-key columns, so aggregates must ignore nulls.

    The first key must be the period start. With a ``lateness`` such as ``"14 days"``, a period is finalized once
    one starting that much later has been seen: its state is evicted and further late rows for it are dropped.
    """

    def with_event_time(df: DataFrame) -> DataFrame:
        df = df.withColumn(
            "_clock",
            F.timestamp_micros(epoch_micros(F.col(keys[0]).cast("timestamp_ntz"))),
        )
        return df.withWatermark("_clock", lateness) if lateness else df

    def build_distinct_markers(name: str, column: str) -> DataFrame:
        values_df = stream.filter(F.isnotnull(column)).select(
            *keys, F.col(column).alias(f"_new_{name}")
        )
        return with_event_time(
            deduplicate_within_arrow_batches(values_df)
        ).dropDuplicates()

    with_markers = union_all(
        [
            with_event_time(stream),
            *[
                build_distinct_markers(name, column)
                for name, column in distinct_cols.items()
            ],
        ]
    )
    distinct_counts = [F.count(f"_new_{name}").alias(name) for name in distinct_cols]
    return (
        with_markers.groupBy(*keys, "_clock")
        .agg(*alias_columns(aggregates), *distinct_counts)
        .drop("_clock")
    )


def start_upsert_stream(
    metrics: DataFrame,
    keys: Sequence[str],
    folder: str,
    every: str | None,
    period: Callable[[str], Column] = day_of,
) -> StreamingTableJob:
    """Start a query that upserts the rows updated in each micro-batch. The first key must be the row's period.

    Rows hold running totals rather than increments, so reprocessing a batch after a restart is idempotent.
    """
    table = KeyedTable(f"{folder}/table", metrics.schema, keys, keys[0], period)
    writer = metrics.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )
    return StreamingTableJob(
        [start(metrics.sparkSession, writer, f"{folder}/checkpoint", every)], table
    )
