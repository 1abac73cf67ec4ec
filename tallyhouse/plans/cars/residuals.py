"""Residual checks of the assumptions behind the intervals of an OLS model of price on the fourteen measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import population_variance
from tallyhouse.operators.cleaning import drop_empty_rows
from tallyhouse.operators.ordering import asc_nulls_last_keys, with_global_row_number
from tallyhouse.operators.residuals import (
    Residuals,
    autocorrelations,
    least_squares_residuals,
    residual_normality,
)
from tallyhouse.plans.cars.records import KEY, MEASURE_COLUMNS, PRICE
from tallyhouse.runtime.tables import replace_table
from tallyhouse.runtime.workspace import create_scratch_folder
from tallyhouse.sources.datasets import CARS, Source


def _compute_residuals(cars_df: DataFrame) -> Residuals:
    return least_squares_residuals(
        drop_empty_rows(cars_df, [PRICE, *MEASURE_COLUMNS]), MEASURE_COLUMNS, PRICE, KEY
    )


def run_residual_bands(
    spark: SparkSession, source: Source | str, output_dir: str, num_bands: int = 20
) -> DataFrame:
    """Write each car's price, fitted price and residual, and return a summary per quantile band of fitted price."""
    residuals = _compute_residuals(CARS.read(spark, source))
    ranked_df = with_global_row_number(
        replace_table(residuals.rows, f"{output_dir}/residuals"),
        asc_nulls_last_keys("fitted", KEY),
    )
    band = F.expr(f"int({num_bands} * (position_no - 1) div {max(residuals.n, 1)})")
    return ranked_df.groupBy(band.alias("band")).agg(
        F.count("*").alias("car_count"),
        F.min("fitted").alias("prediction_low"),
        F.max("fitted").alias("prediction_high"),
        F.avg("fitted").alias("mean_prediction"),
        F.avg(PRICE).alias("mean_price"),
        F.avg("residual").alias("mean_residual"),
        F.sqrt(population_variance("residual")).alias("stddev_residual"),
    )


def car_residuals_by_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize residuals and prices in twenty prediction bands to reveal nonlinearity and heteroscedasticity."""
    return run_residual_bands(
        spark, CARS.path(data_dir), create_scratch_folder(spark, "residual-bands")
    )


def car_residual_autocorrelation(
    spark: SparkSession, data_dir: str, max_lag: int = 40
) -> DataFrame:
    """Compute the residual autocorrelation at lags up to ``max_lag``, with cars ordered by ID."""
    return autocorrelations(
        _compute_residuals(CARS.load(spark, data_dir)), KEY, max_lag
    )


def car_residual_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the residuals for normality using their moments, Kolmogorov-Smirnov distance and Q-Q line."""
    return residual_normality(_compute_residuals(CARS.load(spark, data_dir)))
