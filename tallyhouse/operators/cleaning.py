"""Remove incomplete, duplicate and out-of-hours rows."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import finite_or_null, is_finite
from tallyhouse.operators.reshaping import get_columns_by_type


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null in every floating-point column."""
    return df.withColumns(
        {
            name: finite_or_null(name)
            for name in get_columns_by_type(df, "double", "float")
        }
    )


def has_required_values(df: DataFrame, required_cols: Sequence[str]) -> Column:
    """Return a predicate that is true unless a required column is null, a blank string or a non-finite number."""
    validators = {
        "string": lambda name: F.trim(name) != "",
        "double": is_finite,
        "float": is_finite,
    }
    not_null_checks = [F.isnotnull(name) for name in required_cols]
    value_checks = [
        validators[dtype](name)
        for name, dtype in df.dtypes
        if name in required_cols and dtype in validators
    ]
    return reduce(operator.and_, not_null_checks + value_checks)


def drop_empty_rows(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null, blank or non-finite value in any required column."""
    return df.filter(has_required_values(df, required_cols))


def in_hour_range(timestamp_col: str, start_hour: int = 1, end_hour: int = 3) -> Column:
    """Return whether the hour is between ``start_hour`` and ``end_hour`` inclusive; false for null timestamps."""
    return F.coalesce(F.hour(timestamp_col).between(start_hour, end_hour), F.lit(False))


def drop_rows_in_hour_range(
    df: DataFrame, timestamp_col: str, start_hour: int = 1, end_hour: int = 3
) -> DataFrame:
    """Drop rows whose hour of day is in the inclusive range. Rows with a null timestamp are kept."""
    return df.filter(~in_hour_range(timestamp_col, start_hour, end_hour))


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the first row per key in ascending ``order`` (nulls last), with the key's row count in ``copies``.

    Uses an aggregate rather than a window so that heavily duplicated keys are partially aggregated before the
    shuffle. The remaining columns break ties, which makes the result independent of input row order.
    """
    sort_cols = [*order, *[name for name in df.columns if name not in (*keys, *order)]]
    sort_key = F.struct(
        *[
            field
            for name in sort_cols
            for field in (F.isnull(name).alias(f"_no_{name}"), name)
        ]
    )
    deduplicated_df = df.groupBy(*keys).agg(
        F.min(sort_key).alias("_first"), F.count("*").alias("copies")
    )
    return deduplicated_df.select(
        *[name if name in keys else f"_first.{name}" for name in df.columns], "copies"
    )
