"""Helpers for creating and configuring a SparkSession and running job steps on it concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every Column operation doubles the time spent building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_CONCURRENT_STEPS = 8


def build_session(
    app_name: str = "tallyhouse",
    master: str | None = None,
    extra_conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession with the library defaults. Resource sizing is left to the cluster config."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config values, restoring the originals on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_session_time(spark: SparkSession) -> datetime:
    """Return the current timestamp in the session time zone."""
    return spark.sql("SELECT localtimestamp()").first()[0]


def get_parallelism(spark: SparkSession) -> int:
    """Return the target task count for a shuffle stage: the larger of default parallelism and shuffle partitions."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent steps in a thread pool so that small stages do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
