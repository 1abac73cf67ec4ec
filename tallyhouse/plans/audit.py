"""Data profiling and quality checks that apply to any table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tallyhouse.operators.profiling import (
    column_profile,
    duplicate_audit,
    most_frequent,
)
from tallyhouse.operators.quantiles import describe
from tallyhouse.operators.reshaping import unpivot_columns, normalize_column_names
from tallyhouse.sources import datasets
from tallyhouse.sources.datasets import Source
from tallyhouse.sources.writers import write_report

AUDITED_DATASETS = (
    datasets.FEED_ACTIONS,
    datasets.MESSAGE_ACTIONS,
    datasets.RETAIL_LINES,
    datasets.MEASUREMENTS,
    datasets.DELIVERIES,
    datasets.CARS,
)


def run_table_profile(
    spark: SparkSession, source: Source | str, output_dir: str
) -> DataFrame:
    """Profile a table that has no declared schema, and return the column profile.

    Writes ``columns`` (null and distinct counts), ``repeats`` (row and duplicate counts), ``modes`` (each
    column's most frequent value) and ``numbers`` (summary statistics of the numeric columns, if any).
    """
    df = normalize_column_names(Source.of(source).read(spark))
    string_cols = {name: F.col(name).cast("string") for name in df.columns}
    numeric_cols = {
        f.name: F.col(f.name).cast("double")
        for f in df.schema
        if isinstance(f.dataType, NumericType)
    }
    tables = {
        "columns": column_profile(df),
        "repeats": duplicate_audit({"source": df}).drop("table_name"),
        "modes": most_frequent(
            unpivot_columns(df, string_cols, "column_name"), "value", ["column_name"]
        ),
    }
    if numeric_cols:
        tables["numbers"] = describe(
            unpivot_columns(df, numeric_cols, "column_name"), "value", ["column_name"]
        )
    return write_report(output_dir, tables)["columns"]


def duplicate_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and duplicate rows in each source table."""
    return duplicate_audit(
        {dataset.name: dataset.load(spark, data_dir) for dataset in AUDITED_DATASETS}
    )
