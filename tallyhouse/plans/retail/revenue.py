"""Revenue by calendar period. Cancellations are included; lines without a valid date are excluded.

Weeks are keyed by calendar year and ISO week number. Quarters and months are aggregated across all years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.times import week_start
from tallyhouse.operators.histograms import kernel_density_curve
from tallyhouse.operators.quantiles import box_plot_stats
from tallyhouse.operators.timeseries import trailing_mean
from tallyhouse.plans.retail.lines import (
    aggregate_daily_totals,
    invoice_day,
    is_anonymous,
    line_revenue,
)
from tallyhouse.runtime.workspace import checkpoint
from tallyhouse.sources.datasets import RETAIL_LINES


def _load_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the totals for each day that has invoice lines.

    Null dates are filtered after the checkpoint to prevent predicate pushdown into the scan, which would
    parse every date twice.
    """
    return checkpoint(
        aggregate_daily_totals(RETAIL_LINES.load(spark, data_dir))
    ).filter(F.isnotnull("day"))


def roll_up_revenue(daily_totals: DataFrame, *group_cols: str) -> DataFrame:
    """Sum daily revenue by the given calendar columns."""
    return daily_totals.groupBy(*group_cols).agg(F.sum("revenue").alias("revenue"))


def weekly_revenue_trend(
    spark: SparkSession, data_dir: str, window_weeks: int = 4, by_monday: bool = False
) -> DataFrame:
    """Compute weekly revenue and its rolling mean over the last ``window_weeks`` weeks that have data.

    Early January dates can fall in ISO week 52 or 53 and are then grouped with the end of their calendar year.
    Set ``by_monday`` to group by week start date instead, so that no week is split at a year boundary.
    """
    week_keys = ["week_start"] if by_monday else ["calendar_year", "iso_week"]
    weekly = roll_up_revenue(
        _load_daily_totals(spark, data_dir).withColumn("week_start", week_start("day")),
        *week_keys,
    )
    return weekly.withColumn(
        "rolling_mean", trailing_mean("revenue", week_keys, window_weeks)
    )


def weekday_revenue_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line count, trading days and revenue for all seven weekdays, zero-filling those without data."""
    weekdays = spark.range(7, numPartitions=1).select(
        F.col("id").cast("int").alias("weekday_no")
    )
    return (
        _load_daily_totals(spark, data_dir)
        .unionByName(weekdays, allowMissingColumns=True)
        .groupBy("weekday_no")
        .agg(
            F.zeroifnull(F.sum("line_count")).alias("line_count"),
            F.count("day").alias("trading_days"),
            F.zeroifnull(F.sum("revenue")).alias("revenue"),
        )
    )


def quarterly_revenue_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each quarter's revenue and weekly box plot statistics. Weeks spanning two quarters are split."""
    daily_totals = _load_daily_totals(spark, data_dir)
    stats = box_plot_stats(
        roll_up_revenue(daily_totals, "quarter_no", "iso_week"),
        "revenue",
        ["quarter_no"],
        small_groups=True,
    )
    return roll_up_revenue(daily_totals, "quarter_no").join(
        stats.withColumnRenamed("n", "week_count"), "quarter_no"
    )


def quarterly_revenue_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the kernel density of weekly revenue per quarter, to show distribution shapes that box plots hide."""
    weekly = roll_up_revenue(
        _load_daily_totals(spark, data_dir), "quarter_no", "iso_week"
    )
    return kernel_density_curve(weekly, "revenue", by=["quarter_no"])


def weekday_quarter_revenue_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of daily revenue by weekday and quarter."""
    stats = box_plot_stats(
        _load_daily_totals(spark, data_dir),
        "revenue",
        ["weekday_no", "quarter_no"],
        small_groups=True,
    )
    return stats.withColumnRenamed("n", "day_count")


def daily_revenue_drilldown(
    spark: SparkSession,
    data_dir: str,
    year: int | None = None,
    quarter: int | None = None,
    week: int | None = None,
) -> DataFrame:
    """Return daily revenue with its week's total within the quarter, optionally filtered by year, quarter or week."""
    period_filters = {"calendar_year": year, "quarter_no": quarter, "iso_week": week}
    daily_totals = _load_daily_totals(spark, data_dir)
    for column, value in period_filters.items():
        if value is not None:
            daily_totals = daily_totals.filter(F.col(column) == value)
    week_revenue = F.sum("revenue").over(Window.partitionBy(*period_filters))
    return daily_totals.select(
        "day", *period_filters, "revenue", week_revenue.alias("week_revenue")
    )


def quarter_split_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-quarter totals for weeks with sales in two quarters, as each quarter understates these weeks."""
    week_window = Window.partitionBy("week_start")
    week_quarter_totals = (
        _load_daily_totals(spark, data_dir)
        .groupBy(week_start("day").alias("week_start"), "quarter_no")
        .agg(F.count("*").alias("trading_days"), F.sum("revenue").alias("revenue"))
        .withColumns(
            {
                "week_revenue": F.sum("revenue").over(week_window),
                "sides": F.count("*").over(week_window),
            }
        )
    )
    return week_quarter_totals.filter(F.col("sides") == 2).drop("sides")


def monthly_retail_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer, line and product counts, anonymous share, mean line revenue and lines per customer.

    ``lines_per_customer`` divides all lines with an invoice number by known customers, so anonymous lines inflate it.
    """
    customer_count = F.count_distinct("customer_id")
    line_count = F.count("invoice_no")
    mean_revenue = F.try_divide(
        F.sum(line_revenue()).cast("double"), F.count(line_revenue())
    )
    return (
        RETAIL_LINES.load(spark, data_dir)
        .groupBy(F.month(invoice_day()).alias("month_no"))
        .agg(
            customer_count.alias("customers"),
            F.avg(is_anonymous().cast("int")).alias("anonymous_share"),
            line_count.alias("invoice_lines"),
            mean_revenue.alias("mean_line_revenue"),
            F.try_divide(line_count, customer_count).alias("lines_per_customer"),
            F.count_distinct("stock_code").alias("products"),
        )
        .filter(F.isnotnull("month_no"))
    )
