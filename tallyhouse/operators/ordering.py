"""Sorting, row numbering and pagination without moving a whole table into a single partition."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.ranks import with_rank_ranges
from tallyhouse.operators.salting import repartition_by_salted_range
from tallyhouse.runtime.session import get_parallelism
from tallyhouse.runtime.workspace import stage

RANGE_BUCKETS_PER_TASK = 8
MAX_RANGE_BUCKETS = 16_384


def asc_nulls_last_keys(*columns: str) -> list[Column]:
    """Return ascending sort keys with nulls last."""
    return [F.col(name).asc_nulls_last() for name in columns]


def top_k_rows(df: DataFrame, sort_keys: Sequence[Column], k: int) -> DataFrame:
    """Return the first ``k`` rows in sort order, with a 1-based ``rank_no``. Each task keeps only ``k`` rows."""
    top_df = df.orderBy(*sort_keys).limit(k)
    return top_df.select(
        F.row_number().over(Window.orderBy(*sort_keys)).alias("rank_no"), *df.columns
    )


def top_k_by_column(
    df: DataFrame, column: str, k: int, largest: bool = True
) -> DataFrame:
    """Return the ``k`` rows with the largest or smallest non-null ``column``, breaking ties on the other columns.

    A single-column scan finds the k-th value first, so the full-row scan can use it to skip most of the table.
    """
    value = F.col(column)
    sort_key = value.desc() if largest else value.asc()
    top_values = df.filter(value.isNotNull()).select(value).orderBy(sort_key).take(k)
    cutoff = F.lit(top_values[-1][0] if top_values else None).cast(
        df.schema[column].dataType
    )
    return top_k_rows(
        df.filter(value >= cutoff if largest else value <= cutoff),
        [sort_key, *asc_nulls_last_keys(*df.columns)],
        k,
    )


def with_global_row_number(df: DataFrame, sort_keys: Sequence[Column]) -> DataFrame:
    """Add ``position_no``, a consecutive 1-based row number in global sort order.

    Each range partition is sorted and numbered locally, then offset by the row counts of the preceding
    partitions. Salting spreads heavily duplicated rows across partitions.
    """
    id_columns = {
        "_range": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    sorted_df = stage(
        repartition_by_salted_range(df, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(id_columns),
        "sorted",
    )
    counts_df = sorted_df.groupBy("_range").agg(
        F.count("*").alias("count"), F.min("_serial").alias("_first_serial")
    )
    offset = (F.col("first_rank") - F.col("_first_serial")).alias("_shift")
    joined_df = join_lookup(
        sorted_df,
        with_rank_ranges(counts_df, [], ["_range"]).select("_range", offset),
        ["_range"],
    )
    return joined_df.select(
        (F.col("_serial") + F.col("_shift")).alias("position_no"), *df.columns
    )


def slice_rows(
    numbered_df: DataFrame, offset: int = 0, length: int | None = None
) -> DataFrame:
    """Skip ``offset`` rows by ``position_no`` and return the next ``length`` in order, or all the rest unsorted."""
    position = F.col("position_no")
    remaining_df = numbered_df.filter(position > offset)
    return (
        remaining_df
        if length is None
        else remaining_df.filter(position <= offset + length).orderBy(position)
    )


def with_range_buckets(df: DataFrame, key: str, pieces: int | None = None) -> DataFrame:
    """Add ``piece``, a bucket ID that splits a finite numeric key into ordered ranges with similar row counts.

    Each boundary value gets its own bucket, which isolates hot keys with several buckets' worth of rows.
    The boundaries are literals in the query plan, so bucket assignment is deterministic across retries.
    """
    pieces = pieces or min(
        RANGE_BUCKETS_PER_TASK * get_parallelism(df.sparkSession), MAX_RANGE_BUCKETS
    )
    boundaries = df.approxQuantile(
        key, [step / pieces for step in range(1, pieces + 1)], 0.25 / pieces
    ) or [0.0]
    splits = sorted(
        {
            -math.inf,
            *boundaries,
            *(math.nextafter(boundary, math.inf) for boundary in boundaries),
            math.inf,
        }
    )
    bucketed_df = Bucketizer(splits=splits, inputCol=key, outputCol="piece").transform(
        df
    )
    return bucketed_df.withColumn("piece", F.col("piece").cast("int"))


def with_global_lag(df: DataFrame, key: str, value: str) -> DataFrame:
    """Add ``previous``, the lag of ``value`` over the whole table ordered by ``key``.

    The key must be numeric and unique. Each range bucket is a separate window partition, and its first row
    takes the last value of the preceding bucket.
    """
    bucketed_df = with_range_buckets(df, key)
    last_values_df = bucketed_df.groupBy("piece").agg(
        F.max_by(value, key).alias("_last")
    )
    carryover_df = last_values_df.select(
        "piece", F.lag("_last").over(Window.orderBy("piece")).alias("_carried")
    )
    bucket_window = Window.partitionBy("piece").orderBy(key)
    previous = F.when(
        F.row_number().over(bucket_window) == 1, F.col("_carried")
    ).otherwise(F.lag(value).over(bucket_window))
    return join_lookup(bucketed_df, carryover_df, ["piece"]).select(
        *df.columns, previous.alias("previous")
    )
