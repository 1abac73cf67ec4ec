"""Tests that results are deterministic when partitions are recomputed after executor loss."""

from __future__ import annotations

import pytest

from tallyhouse import catalog
from tallyhouse.operators.salting import with_row_salt
from tallyhouse.runtime.tables import create_literal_df
from tests.support import assert_rows_equal


def simulate_executor_loss(spark) -> None:
    """Drop all shuffle outputs and cached blocks to simulate losing every executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in spark._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


def test_salts_are_independent_of_input_row_order(spark):
    rows = [(i % 7,) for i in range(100)]
    forward_df, reversed_df = (
        with_row_salt(create_literal_df(spark, data, "x int"), "salt")
        for data in (rows, rows[::-1])
    )
    assert forward_df.select("salt").distinct().count() == len(rows)
    assert_rows_equal(forward_df.repartition("salt"), reversed_df.repartition("salt"))


@pytest.mark.parametrize(
    "name",
    [
        "retail_sorted_listing",
        "measurement_ecdf",
        "measurement_rolling_day_mean",
        "measurement_random_sample",
        "bootstrap_quantile_replicates",
        "delivery_normal_qq",
    ],
)
def test_result_is_unchanged_after_executor_loss(spark, awkward, name):
    result_df = catalog.discover_analyses()[name](spark, awkward.folder)
    expected = result_df.collect()
    simulate_executor_loss(spark)
    assert_rows_equal(result_df.collect(), expected)
