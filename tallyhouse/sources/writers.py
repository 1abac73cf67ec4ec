"""Writers for reports, day-partitioned tables and exports. Each overwrites its previous output."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.functions.times import day_of
from tallyhouse.operators.salting import repartition_by_salted_range
from tallyhouse.runtime.session import run_concurrently
from tallyhouse.runtime.tables import replace_table

JSON_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def write_report(folder: str, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Write each table to ``<folder>/<name>`` and return the written tables by name."""
    spark = next(iter(tables.values())).sparkSession
    write_tasks = [
        partial(replace_table, df, f"{folder}/{name}") for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, write_tasks)))


def write_by_day(df: DataFrame, time_col: str, path: str) -> DataFrame:
    """Write rows partitioned by day, with each file sorted by time, and return the written table.

    Salted range partitioning balances rows across tasks, so a skewed day or timestamp is written by many tasks.
    """
    repartitioned = repartition_by_salted_range(df, time_col).withColumn(
        "day", day_of(time_col)
    )
    return replace_table(
        repartitioned.sortWithinPartitions("day", time_col), path, ["day"]
    )


def write_json_records(
    df: DataFrame, path: str, records_per_file: int = 100_000
) -> None:
    """Export rows as JSON Lines, keeping null fields and truncating timestamps to seconds."""
    options = {
        "maxRecordsPerFile": records_per_file,
        "ignoreNullFields": False,
        "timestampNTZFormat": JSON_TIME_FORMAT,
    }
    df.write.options(**options).json(path, mode="overwrite")
