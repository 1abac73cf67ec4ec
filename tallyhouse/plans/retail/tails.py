"""Long-tail analysis of price and quantity, including outlier invoice lines and products."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.histograms import histogram
from tallyhouse.operators.joins import join_lookup, combine_single_rows, union_all
from tallyhouse.operators.ordering import (
    asc_nulls_last_keys,
    top_k_by_column,
    with_global_row_number,
    slice_rows,
    top_k_rows,
)
from tallyhouse.operators.profiling import most_frequent
from tallyhouse.operators.quantiles import box_plot_stats, quantiles
from tallyhouse.operators.reshaping import unpivot_columns
from tallyhouse.operators.sketches import approx_percentiles
from tallyhouse.runtime.tables import create_literal_df
from tallyhouse.runtime.workspace import checkpoint
from tallyhouse.sources.datasets import RETAIL_LINES

# Upper bounds for typical values: roughly the 99th percentile of price and the 95th percentile of quantity.
USUAL_PRICE, USUAL_QUANTITY = 18, 29
# Output columns for line listings, in tie-breaking order.
OUTPUT_COLUMNS = (
    "invoice_no",
    "stock_code",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
)


def price_tail_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile lines priced above the 99th percentile: count, count priced below 25, product count and modal price."""
    price = F.col("unit_price")
    lines = RETAIL_LINES.load(spark, data_dir)
    threshold = F.lit(quantiles(lines, "unit_price", {"p99": 0.99}).first().p99).cast(
        "double"
    )
    tail_counts = checkpoint(
        lines.filter(price > threshold).groupBy(price, "stock_code").count()
    )
    summary = tail_counts.agg(
        threshold.alias("price_p99"),
        F.zeroifnull(F.sum("count")).alias("tail_lines"),
        F.zeroifnull(F.sum(F.when(price < 25, F.col("count")))).alias("lines_below_25"),
        F.count_distinct("stock_code").alias("tail_products"),
    )
    return combine_single_rows(
        summary,
        most_frequent(tail_counts, "unit_price", weight="count").toDF("modal_price"),
    )


def price_band_profile(
    spark: SparkSession, data_dir: str, thresholds: Sequence[int] = (1000, 5000)
) -> DataFrame:
    """Collect the distinct stock codes and quantities of lines priced above each threshold."""
    price = F.col("unit_price")
    banded_lines = (
        RETAIL_LINES.load(spark, data_dir)
        .filter(price > min(thresholds))
        .withColumn("threshold", F.explode(F.lit(list(thresholds))))
        .filter(price > F.col("threshold"))
    )
    # Deduplicate across the cluster first, so the task collecting each band receives only distinct values.
    grouping_sets = [("threshold", "stock_code"), ("threshold", "quantity")]
    distinct_values = banded_lines.groupingSets(
        grouping_sets, "threshold", "stock_code", "quantity"
    ).count()
    all_bands = create_literal_df(
        spark, [(threshold,) for threshold in thresholds], "threshold int"
    )
    return (
        union_all([distinct_values, all_bands])
        .groupBy("threshold")
        .agg(
            F.count("stock_code").alias("code_count"),
            F.sort_array(F.collect_list("stock_code")).alias("stock_codes"),
            F.count("quantity").alias("quantity_count"),
            F.sort_array(F.collect_list("quantity")).alias("quantities"),
        )
    )


def price_band_counts(
    spark: SparkSession, data_dir: str, thresholds: Sequence[int] = (1000, 5000)
) -> DataFrame:
    """Count lines priced above each threshold by stock code and by quantity, in long format to avoid large arrays.

    Each row has either ``stock_code`` or ``quantity`` set; the other is null.
    """
    lines = RETAIL_LINES.load(spark, data_dir).filter(
        F.col("unit_price") > min(thresholds)
    )
    return (
        lines.withColumn("threshold", F.explode(F.lit(sorted(set(thresholds)))))
        .filter(F.col("unit_price") > F.col("threshold"))
        .groupingSets(
            [("threshold", "stock_code"), ("threshold", "quantity")],
            "threshold",
            "stock_code",
            "quantity",
        )
        .agg(F.count("*").alias("line_count"))
        .dropna(how="all", subset=["stock_code", "quantity"])
    )


def tail_only_product_prices(
    spark: SparkSession,
    data_dir: str,
    lower_bound: float = USUAL_PRICE,
    upper_bound: float = 999.999,
) -> DataFrame:
    """Return products whose minimum price is strictly between the bounds, with an array of all their line prices.

    Lines are pre-aggregated by product and price, and only qualifying products are expanded into arrays.
    """
    lines = RETAIL_LINES.load(spark, data_dir).dropna(
        subset=["stock_code", "unit_price"]
    )
    price_counts = checkpoint(lines.groupBy("stock_code", "unit_price").count())
    min_prices = price_counts.groupBy("stock_code").agg(
        F.min("unit_price").alias("cheapest")
    )
    tail_products = min_prices.filter(
        (F.col("cheapest") > lower_bound) & (F.col("cheapest") < upper_bound)
    )
    sorted_counts = F.sort_array(F.collect_list(F.struct("unit_price", "count")))
    prices = F.flatten(
        F.transform(
            sorted_counts,
            lambda x: F.array_repeat(x["unit_price"], x["count"].cast("int")),
        )
    )
    return (
        join_lookup(price_counts, tail_products, ["stock_code"], "left_semi")
        .groupBy("stock_code")
        .agg(F.count("*").alias("distinct_prices"), prices.alias("prices"))
    )


def product_price_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines by product and price, in long format to avoid large per-product arrays."""
    lines = RETAIL_LINES.load(spark, data_dir).dropna(
        subset=["stock_code", "unit_price"]
    )
    counts = checkpoint(
        lines.groupBy("stock_code", "unit_price").agg(F.count("*").alias("line_count"))
    )
    return join_lookup(
        counts,
        counts.groupBy("stock_code").agg(F.count("*").alias("distinct_prices")),
        ["stock_code"],
    )


def extreme_retail_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice lines with the five lowest quantities, the highest quantity and the ten highest prices."""
    lines = RETAIL_LINES.load(spark, data_dir).select(*OUTPUT_COLUMNS)
    rankings = {
        "lowest_quantity": top_k_by_column(lines, "quantity", 5, largest=False),
        "highest_quantity": top_k_by_column(lines, "quantity", 1),
        "highest_price": top_k_by_column(lines, "unit_price", 10),
    }
    return union_all(
        df.select(F.lit(name).alias("list_name"), "*") for name, df in rankings.items()
    )


def retail_sorted_listing(
    spark: SparkSession,
    data_dir: str,
    offset: int = 0,
    length: int | None = None,
    last: int | None = None,
) -> DataFrame:
    """Assign global row numbers to the lines by descending quantity, for pagination.

    ``offset`` skips leading rows and ``length`` limits the row count. ``last`` returns the last N rows instead.
    """
    lines = RETAIL_LINES.load(spark, data_dir).select(*OUTPUT_COLUMNS)
    tiebreakers = [column for column in OUTPUT_COLUMNS if column != "quantity"]
    order_by = [F.desc_nulls_last("quantity"), *asc_nulls_last_keys(*tiebreakers)]
    if last is not None:
        last_rows = top_k_rows(
            lines,
            [F.asc_nulls_first("quantity"), *map(F.desc_nulls_first, tiebreakers)],
            last,
        )
        position = lines.count() + 1 - F.col("rank_no").cast("long")
        return last_rows.select(position.alias("position_no"), *OUTPUT_COLUMNS).orderBy(
            "position_no"
        )
    if length is not None and offset == 0:
        return top_k_rows(lines, order_by, length).select(
            F.col("rank_no").cast("long").alias("position_no"), *OUTPUT_COLUMNS
        )
    return slice_rows(with_global_row_number(lines, order_by), offset, length)


def retail_long_tail_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of log quantity, typical quantities and high prices to make the long tails readable."""
    quantity = F.col("quantity").cast("double")
    price = F.col("unit_price").cast("double")
    series = {
        "log_quantity": F.when(quantity > 0, F.log(quantity)),
        "usual_quantity": F.when(
            (quantity > 0) & (quantity < USUAL_QUANTITY), quantity
        ),
        "tail_price": F.when(price > USUAL_PRICE, price),
    }
    num_bins = F.when(F.col("series") == "tail_price", 25).otherwise(20)
    unpivoted = unpivot_columns(RETAIL_LINES.load(spark, data_dir), series, "series")
    return histogram(unpivoted, "value", num_bins, ["series"]).withColumnRenamed(
        "count", "line_count"
    )


def retail_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for all prices, positive quantities and those below ``USUAL_QUANTITY``."""
    quantity = F.col("quantity").cast("double")
    series = {
        "unit_price": F.col("unit_price").cast("double"),
        "sold_quantity": F.when(quantity > 0, quantity),
        "usual_quantity": F.when(
            (quantity > 0) & (quantity < USUAL_QUANTITY), quantity
        ),
    }
    return box_plot_stats(
        unpivot_columns(RETAIL_LINES.load(spark, data_dir), series, "series"),
        "value",
        ["series"],
    )


def approx_retail_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the quartiles and tail percentiles of price and quantity per country, within 0.1% rank error."""
    lines = RETAIL_LINES.load(spark, data_dir).filter(F.isnotnull("country"))
    measures = {name: F.col(name).cast("double") for name in ("unit_price", "quantity")}
    unpivoted = unpivot_columns(lines, measures, "measure", keep=["country"])
    return approx_percentiles(
        unpivoted, "value", (25, 50, 75, 95, 99), ["country", "measure"]
    )
