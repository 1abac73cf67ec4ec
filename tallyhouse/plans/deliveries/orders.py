"""Filters that select the orders included in the experiment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import is_finite

TIME_COLUMN = "delivery_time"
CONTROL, TEST = "control", "test"


def is_in_experiment() -> Column:
    """Return a predicate that is true when the order's group is exactly 'control' or 'test'."""
    return F.isnotnull("experiment_group") & F.col("experiment_group").isin(
        CONTROL, TEST
    )


def filter_experiment_orders(deliveries_df: DataFrame) -> DataFrame:
    """Keep control and test orders, renaming ``experiment_group`` to ``arm``."""
    return deliveries_df.filter(is_in_experiment()).withColumnRenamed(
        "experiment_group", "arm"
    )


def filter_timed_orders(deliveries_df: DataFrame) -> DataFrame:
    """Keep control and test orders that have a finite delivery time."""
    return filter_experiment_orders(deliveries_df).filter(is_finite(TIME_COLUMN))


def filter_district_orders(deliveries_df: DataFrame) -> DataFrame:
    """Keep the orders from :func:`filter_timed_orders` that have a non-null district."""
    return filter_timed_orders(deliveries_df).filter(F.isnotnull("district"))
