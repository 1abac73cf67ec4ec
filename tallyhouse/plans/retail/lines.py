"""Invoice line ingestion and enrichment, plus column expressions shared by the retail analyses.

Lines have no primary key, so they are never deduplicated. Strings are compared without trimming or case folding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import calendar_fields, day_of, parse_us_timestamp
from tallyhouse.runtime.tables import replace_table
from tallyhouse.runtime.workspace import create_scratch_folder
from tallyhouse.sources.datasets import RETAIL_FILES, RETAIL_LINES, Source
from tallyhouse.sources.file_loads import load_new_files, unpack_files
from tallyhouse.sources.till_exports import TILL_EXPORT_FORMAT

# Invoice number prefixes for sales and standard cancellations.
SALE_PREFIX, CANCELLATION_PREFIX = "5", "C"


def is_cancelled() -> Column:
    """Return true if ``invoice_no`` does not start with the sale prefix, or null if ``invoice_no`` is null."""
    return ~F.col("invoice_no").startswith(SALE_PREFIX)


def is_anonymous() -> Column:
    """Return true if ``customer_id`` is null."""
    return F.isnull("customer_id")


def line_revenue() -> Column:
    """Multiply quantity by unit price using exact decimal arithmetic. Cancellations have negative revenue."""
    return F.col("quantity").cast("decimal(19,0)") * F.col("unit_price")


def total_revenue() -> Column:
    """Sum line revenue, treating lines with a null quantity or price as zero."""
    return F.zeroifnull(F.sum(line_revenue()))


def invoice_day() -> Column:
    """Parse ``invoice_date`` to a date, returning null if it is not a valid timestamp."""
    return day_of(parse_us_timestamp("invoice_date"))


def aggregate_daily_totals(lines: DataFrame) -> DataFrame:
    """Aggregate ``line_count`` and ``revenue`` by day and add calendar fields. Undated lines have a null ``day``.

    This is the base aggregate for the revenue analyses, so downstream steps process one row per calendar day.
    """
    grouped = lines.groupBy(invoice_day().alias("day"))
    totals = grouped.agg(
        F.count("*").alias("line_count"), total_revenue().alias("revenue")
    )
    return totals.withColumns(calendar_fields("day"))


def enrich_lines(lines: DataFrame) -> DataFrame:
    """Add revenue and calendar fields. Null customer IDs are filled with 0 and flagged by ``is_anonymous``."""
    return lines.select(
        "invoice_no",
        "stock_code",
        "quantity",
        "unit_price",
        F.zeroifnull("customer_id").alias("customer_id"),
        is_anonymous().alias("is_anonymous"),
        "country",
        line_revenue().alias("revenue"),
        invoice_day().alias("day"),
    ).withColumns(calendar_fields("day"))


def run_revenue_table(
    spark: SparkSession, source: Source | str, folder: str
) -> DataFrame:
    """Overwrite the ``lines`` table with the output of :func:`enrich_lines` and return it."""
    return replace_table(
        enrich_lines(RETAIL_LINES.read(spark, source)), f"{folder}/lines"
    )


def run_till_load(spark: SparkSession, landing: str, folder: str) -> DataFrame:
    """Incrementally load till CSV exports, quarantining malformed rows. Return the rows from all loads so far."""
    return load_new_files(spark, landing, folder, TILL_EXPORT_FORMAT)


def retail_revenue_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all invoice lines with revenue and calendar fields added and null customer IDs filled."""
    return run_revenue_table(
        spark,
        RETAIL_LINES.path(data_dir),
        create_scratch_folder(spark, "revenue-table"),
    )


def retail_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack and load the archived till exports. Each row is parsed to typed columns or rejected with its raw text."""
    landing_dir = create_scratch_folder(spark, "till-exports")
    unpack_files(RETAIL_FILES.load(spark, data_dir), landing_dir)
    return run_till_load(spark, landing_dir, create_scratch_folder(spark, "till-lines"))
