"""Row salting, so that a shuffle can spread duplicate rows and skewed keys across partitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.runtime.session import get_parallelism


def with_row_salt(df: DataFrame, salt_col: str) -> DataFrame:
    """Add a salt column that is unique per row, even among duplicates.

    Each partition is sorted before it is numbered, as Spark does for round-robin repartitioning. A retried
    task therefore assigns the same salts even if its rows arrive in a different order.
    """
    return df.sortWithinPartitions(F.xxhash64(*df.columns)).withColumn(
        salt_col, F.monotonically_increasing_id()
    )


def repartition_by_salted_range(df: DataFrame, *sort_keys: Column | str) -> DataFrame:
    """Range-partition rows into partitions of similar size, splitting tied rows across partitions where needed."""
    return (
        with_row_salt(df, "_tie")
        .repartitionByRange(get_parallelism(df.sparkSession), *sort_keys, "_tie")
        .drop("_tie")
    )
