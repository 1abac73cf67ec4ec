"""Column selection, renaming, and unpivoting so that a single aggregation can cover many columns."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Lowercase the column names and replace non-alphanumeric characters with underscores."""
    return df.toDF(*[re.sub(r"\W", "_", name.lower()) for name in df.columns])


def get_columns_by_type(df: DataFrame, *dtypes: str) -> list[str]:
    """Return the names of columns with the given types, such as ``"double"`` or ``"string"``, in schema order."""
    return [name for name, dtype in df.dtypes if dtype in dtypes]


def unpivot_columns(
    df: DataFrame,
    columns: Sequence[str] | Mapping[str, Column],
    name: str,
    value: str = "value",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot columns or named expressions to long format, dropping null values."""
    expressions = (
        columns
        if isinstance(columns, Mapping)
        else {column: F.col(column) for column in columns}
    )
    pairs = [
        F.struct(F.lit(label).alias(name), column.alias(value))
        for label, column in expressions.items()
    ]
    return df.select(*keep, F.inline(F.array(*pairs))).filter(F.col(value).isNotNull())
