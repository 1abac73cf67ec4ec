"""Exploratory analysis of car measures. Each uses all its finite values, even if other columns are missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.features import with_scalings
from tallyhouse.operators.histograms import kernel_density_curve, grid_counts, histogram
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.quantiles import QUARTILES, box_plot_stats, quantiles
from tallyhouse.operators.reshaping import get_columns_by_type, unpivot_columns
from tallyhouse.plans.cars.records import (
    KEY,
    MEASURE_COLUMNS,
    NUMERIC_COLUMNS,
    PRICE,
    decode,
)
from tallyhouse.sources.datasets import CARS


def car_histograms(spark: SparkSession, data_dir: str, bins: int = 25) -> DataFrame:
    """Compute a histogram of every double column."""
    cars_df = CARS.load(spark, data_dir)
    values_df = unpivot_columns(
        cars_df, get_columns_by_type(cars_df, "double"), "column_name"
    )
    return histogram(values_df, "value", bins, ["column_name"]).withColumnRenamed(
        "count", "car_count"
    )


def car_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for every measure to identify outliers."""
    return box_plot_stats(
        unpivot_columns(CARS.load(spark, data_dir), MEASURE_COLUMNS, "feature"),
        "value",
        ["feature"],
    )


def car_feature_price_grid(
    spark: SparkSession, data_dir: str, bins: int = 10
) -> DataFrame:
    """Compute a 2D histogram of each measure against price, as an alternative to a scatter plot."""
    points_df = unpivot_columns(
        CARS.load(spark, data_dir), MEASURE_COLUMNS, "feature", keep=[PRICE]
    )
    grid_df = grid_counts(points_df, "value", PRICE, bins, ["feature"])
    return grid_df.toDF("feature", "feature_bin", "price_bin", "car_count")


def car_feature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply robust, standard and min-max scaling to every measure of every car."""
    values_df = unpivot_columns(
        CARS.load(spark, data_dir), MEASURE_COLUMNS, "feature", "raw_value", keep=[KEY]
    )
    return with_scalings(values_df, "raw_value", ["feature"])


def car_scaling_density(
    spark: SparkSession, data_dir: str, measure_col: str = "enginesize"
) -> DataFrame:
    """Estimate the density of one measure before and after each scaling method, to help choose between them."""
    scaled_df = with_scalings(
        CARS.load(spark, data_dir).select(measure_col).toDF("raw_value"), "raw_value"
    )
    return kernel_density_curve(
        unpivot_columns(scaled_df, scaled_df.columns, "scaling"),
        "value",
        by=["scaling"],
    )


def car_robust_feature_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the densities of all sixteen numeric features after robust scaling, to compare them on one axis.

    The density estimate is scale-equivariant, so it is computed on the raw values and rescaled afterwards.
    """
    numeric_cols = {name: F.col(name).cast("double") for name in NUMERIC_COLUMNS}
    values_df = unpivot_columns(
        decode(CARS.load(spark, data_dir)), numeric_cols, "feature"
    )
    density_df = kernel_density_curve(values_df, "value", by=["feature"])
    scale = F.coalesce(F.nullifzero(F.col("q3") - F.col("q1")), F.lit(1.0))
    return join_lookup(
        density_df, quantiles(values_df, "value", QUARTILES, ["feature"]), ["feature"]
    ).select(
        "feature",
        "point_no",
        "n",
        ((F.col("x") - F.col("median")) / scale).alias("x"),
        (F.col("bandwidth") / scale).alias("bandwidth"),
        (F.col("density") * scale).alias("density"),
    )
