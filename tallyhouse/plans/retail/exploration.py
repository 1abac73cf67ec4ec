"""Exploratory analysis of invoice lines: missing customer IDs, cancellations and country breakdowns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import alias_columns
from tallyhouse.operators.joins import combine_single_rows
from tallyhouse.operators.profiling import column_profile, null_profile, top_shares
from tallyhouse.operators.quantiles import describe, quantiles
from tallyhouse.operators.reshaping import unpivot_columns
from tallyhouse.plans.retail.lines import (
    CANCELLATION_PREFIX,
    aggregate_daily_totals,
    is_anonymous,
    is_cancelled,
)
from tallyhouse.plans.retail.revenue import roll_up_revenue
from tallyhouse.runtime.session import run_concurrently
from tallyhouse.runtime.tables import create_literal_df
from tallyhouse.runtime.workspace import checkpoint, create_scratch_folder
from tallyhouse.sources.datasets import RETAIL_LINES, Source
from tallyhouse.sources.writers import write_report

UNKNOWN_COUNTRY = "Unspecified"

CANCELLATIONS_BY_COUNTRY_SQL = """
    SELECT country, line_count, cancelled_count, cancelled_count / line_count AS cancelled_share
    FROM (SELECT country, count(*) AS line_count FROM retail_lines GROUP BY country)
    JOIN (SELECT country, count(*) AS cancelled_count FROM cancelled_lines GROUP BY country) USING (country)
"""


def register_views(lines: DataFrame) -> None:
    """Register the temp views ``retail_lines`` (all lines) and ``cancelled_lines`` (cancellations only)."""
    lines.createOrReplaceTempView("retail_lines")
    lines.filter(is_cancelled()).createOrReplaceTempView("cancelled_lines")


def count_lines_by_country(lines: DataFrame) -> DataFrame:
    """Count total, cancelled and anonymous lines per country. Lines with a null country form their own group."""
    return lines.groupBy("country").agg(
        F.count("*").alias("line_count"),
        F.count_if(is_cancelled()).alias("cancelled_lines"),
        F.count_if(is_anonymous()).alias("anonymous_lines"),
    )


def run_retail_exploration(
    spark: SparkSession, source: Source | str, output_dir: str
) -> DataFrame:
    """Write the exploration report, overwriting any previous one, and return its single-row ``findings`` table.

    The report also includes null counts per column, line counts per country, and revenue by week, weekday, month
    and quarter. The temp views from :func:`register_views` remain registered for ad hoc SQL queries.
    """
    lines = RETAIL_LINES.read(spark, source)
    register_views(lines)
    country_counts, daily_totals, price_p99, quantity_p95 = run_concurrently(
        spark,
        [
            lambda: checkpoint(count_lines_by_country(lines)),
            lambda: checkpoint(aggregate_daily_totals(lines)),
            lambda: quantiles(lines, "unit_price", {"price_p99": 0.99}).drop("n"),
            lambda: quantiles(lines, "quantity", {"quantity_p95": 0.95}).drop("n"),
        ],
    )
    dated_totals = daily_totals.filter(F.isnotnull("day"))
    tables = {
        "findings": _summarize_findings(
            lines,
            country_counts,
            daily_totals,
            combine_single_rows(price_p99, quantity_p95),
        ),
        "nulls": null_profile(lines),
        "countries": country_counts,
        "revenue_by_week": roll_up_revenue(dated_totals, "calendar_year", "iso_week"),
        "revenue_by_weekday": roll_up_revenue(dated_totals, "weekday_no"),
        "revenue_by_month": roll_up_revenue(dated_totals, "month_no"),
        "revenue_by_quarter": roll_up_revenue(dated_totals, "quarter_no"),
    }
    return write_report(output_dir, tables)["findings"]


def _summarize_findings(
    lines: DataFrame,
    country_counts: DataFrame,
    daily_totals: DataFrame,
    percentiles: DataFrame,
) -> DataFrame:
    def sum_or_zero(column: str, condition: Column | None = None) -> Column:
        return F.zeroifnull(
            F.sum(column if condition is None else F.when(condition, F.col(column)))
        )

    id_columns = {
        "invoices": "invoice_no",
        "products": "stock_code",
        "customers": "customer_id",
    }
    has_country = F.isnotnull("country")
    country_aggs = {
        "line_count": sum_or_zero("line_count"),
        "countries": F.count("country"),
        "located": sum_or_zero("line_count", has_country),
        "anonymous": sum_or_zero("anonymous_lines"),
        "anonymous_unspecified": sum_or_zero(
            "anonymous_lines", F.col("country") == UNKNOWN_COUNTRY
        ),
        "cancelled": sum_or_zero("cancelled_lines"),
        "cancelling_countries": F.count_if(
            has_country & (F.col("cancelled_lines") > 0)
        ),
    }
    daily_aggs = {
        "revenue": sum_or_zero("revenue"),
        "trading_days": F.count("day"),
        "undated_lines": sum_or_zero("line_count", F.isnull("day")),
    }
    top_ten_countries = (
        country_counts.filter(has_country).orderBy(F.desc("line_count")).limit(10)
    )
    return combine_single_rows(
        lines.agg(
            *[
                F.count_distinct(column).alias(name)
                for name, column in id_columns.items()
            ]
        ),
        country_counts.agg(*alias_columns(country_aggs)),
        top_ten_countries.agg(sum_or_zero("line_count").alias("top_ten")),
        daily_totals.agg(*alias_columns(daily_aggs)),
        percentiles,
    ).select(
        "line_count",
        *id_columns,
        "countries",
        F.try_divide("anonymous", "line_count").alias("anonymous_share"),
        "anonymous_unspecified",
        F.try_divide("cancelled", "line_count").alias("cancelled_share"),
        "cancelling_countries",
        F.try_divide("top_ten", "located").alias("top10_country_share"),
        *percentiles.columns,
        *daily_aggs,
    )


def retail_exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all invoice lines: counts, anonymous and cancelled shares, tail percentiles and revenue."""
    return run_retail_exploration(
        spark,
        RETAIL_LINES.path(data_dir),
        create_scratch_folder(spark, "retail-exploration"),
    )


def retail_sql(
    spark: SparkSession, data_dir: str, sql: str = CANCELLATIONS_BY_COUNTRY_SQL
) -> DataFrame:
    """Run a SQL query against ``retail_lines`` and ``cancelled_lines``. Defaults to cancellation rates by country."""
    register_views(RETAIL_LINES.load(spark, data_dir))
    return spark.sql(sql)


def retail_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's data type and its null, distinct and duplicate value counts."""
    return column_profile(RETAIL_LINES.load(spark, data_dir))


def known_vs_anonymous_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantity and price summary statistics for all lines, known customers and anonymous customers.

    Use this to check whether excluding anonymous lines would bias an analysis.
    """
    keys = ["segment", "measure"]
    measures = ("quantity", "unit_price")
    segments = F.array(
        F.lit("all"), F.when(is_anonymous(), "anonymous").otherwise("known")
    )
    lines = RETAIL_LINES.load(spark, data_dir).withColumn(
        "segment", F.explode(segments)
    )
    unpivoted = unpivot_columns(
        lines,
        {name: F.col(name).cast("double") for name in measures},
        "measure",
        keep=["segment"],
    )
    expected_keys = [
        (segment, measure)
        for segment in ("all", "known", "anonymous")
        for measure in measures
    ]
    all_groups = create_literal_df(
        spark, expected_keys, "segment string, measure string"
    )
    return all_groups.join(describe(unpivoted, "value", keys), keys, "left").fillna(
        {"n": 0}
    )


def cancellation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cancelled lines, split by whether they have the standard cancellation prefix."""
    has_cancellation_prefix = F.col("invoice_no").startswith(CANCELLATION_PREFIX)
    return RETAIL_LINES.load(spark, data_dir).agg(
        F.count("*").alias("line_count"),
        F.count_if(is_cancelled()).alias("cancelled_lines"),
        F.count_if(has_cancellation_prefix).alias("c_lines"),
        F.count_if(is_cancelled() & ~has_cancellation_prefix).alias("other_lines"),
        F.count_if(F.isnull("invoice_no")).alias("unnumbered_lines"),
        F.try_divide(F.count_if(is_cancelled()), F.count("*")).alias("cancelled_share"),
    )


def countries_without_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return countries with no cancellations, with line counts to show whether low volume explains it."""
    counts = count_lines_by_country(RETAIL_LINES.load(spark, data_dir))
    return counts.filter(
        F.isnotnull("country") & (F.col("cancelled_lines") == 0)
    ).select("country", "line_count")


def top_countries(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the top ``k`` countries by line count, with their share of all lines with a non-null country."""
    counts = count_lines_by_country(RETAIL_LINES.load(spark, data_dir)).filter(
        F.isnotnull("country")
    )
    return top_shares(counts, "country", "line_count", k).withColumnRenamed(
        "share", "line_share"
    )
