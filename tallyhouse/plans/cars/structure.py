"""Multicollinearity, PCA and price regression on complete car records. Each analysis needs only covariances."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.cleaning import drop_empty_rows, has_required_values
from tallyhouse.operators.covariance import principal_components
from tallyhouse.operators.features import FeatureEncoder
from tallyhouse.operators.indicators import LevelMoments, project, variance_inflation
from tallyhouse.operators.regression import LinearModel, fit_ridge_with_levels
from tallyhouse.operators.residuals import residual_diagnostics
from tallyhouse.plans.cars.records import (
    KEY,
    MEASURE_COLUMNS,
    NUMERIC_COLUMNS,
    PRICE,
    decode,
    fit_encoder,
    filter_complete_cars,
)
from tallyhouse.runtime.tables import create_literal_df
from tallyhouse.runtime.workspace import create_scratch_folder, stage
from tallyhouse.sources.datasets import CARS, Source
from tallyhouse.sources.writers import write_report

HIGH_VIF_THRESHOLD = 5


def _encode_features(cars_df: DataFrame) -> tuple[FeatureEncoder, DataFrame]:
    complete_df = filter_complete_cars(cars_df)
    encoder = fit_encoder(complete_df)
    return encoder, stage(encoder.encode(complete_df, [KEY, PRICE]), "encoded-cars")


def car_feature_vif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's variance inflation factor. It is infinite for all levels of a fully encoded category."""
    encoder, encoded_df = _encode_features(CARS.load(spark, data_dir))
    moments = LevelMoments.measure(encoded_df, "features", encoder.layout)
    feature_vifs = (
        zip(encoder.names, variance_inflation(moments).tolist())
        if moments.dense.n
        else ()
    )
    rows = [
        (
            name,
            None if math.isinf(vif) else vif,
            math.isinf(vif),
            vif > HIGH_VIF_THRESHOLD,
        )
        for name, vif in feature_vifs
    ]
    return create_literal_df(
        spark, rows, "feature string, vif double, is_infinite boolean, is_high boolean"
    )


def run_principal_components(
    spark: SparkSession,
    source: Source | str,
    output_dir: str,
    variance_threshold: float = 0.99,
) -> DataFrame:
    """Reduce the features to the fewest principal components that explain ``variance_threshold`` of the variance.

    Writes the ``components``, their ``weights`` per feature and each car's centred ``scores``, and returns the
    components.
    """
    encoder, encoded_df = _encode_features(CARS.read(spark, source))
    moments = LevelMoments.measure(encoded_df, "features", encoder.layout).full(
        encoder.layout.dense
    )
    projection, variances = principal_components(moments, variance_threshold)
    variance_ratios = variances * (moments.n - 1) / np.trace(moments.scatter)
    component_rows = [
        (component_no, *stats, len(encoder.names))
        for component_no, stats in enumerate(
            zip(variances, variance_ratios, np.cumsum(variance_ratios)), start=1
        )
    ]
    axes_df = create_literal_df(
        spark,
        zip(encoder.names, projection.axes),
        "feature string, weights array<double>",
    )
    weights_df = axes_df.select("feature", F.posexplode("weights"))
    schema = "component int, variance double, variance_share double, cumulative_share double, feature_count int"
    tables = {
        "components": create_literal_df(spark, component_rows, schema),
        "weights": weights_df.select(
            (F.col("pos") + 1).alias("component"),
            "feature",
            F.col("col").alias("weight"),
        ),
        "scores": encoded_df.select(
            KEY,
            project(projection, "features", encoder.layout)["dense"].alias("scores"),
        ),
    }
    return write_report(output_dir, tables)["components"]


def run_price_factors(
    spark: SparkSession, source: Source | str, output_dir: str, penalty: float = 0.9
) -> DataFrame:
    """Fit a ridge regression of price on all complete car records, and return its coefficients.

    A numeric feature's coefficient is the change in price per interquartile range. Writes the ``encoder`` and
    ``coefficients`` tables, which are all that :func:`predict_car_prices` needs.
    """
    encoder, encoded_df = _encode_features(CARS.read(spark, source))
    moments = LevelMoments.measure(encoded_df, "features", encoder.layout, PRICE)
    model = fit_ridge_with_levels(moments, penalty)
    feature_weights = zip(encoder.names, [*model.weights, *model.level_weights])
    coefficients = (
        [("intercept", model.intercept), *feature_weights] if moments.dense.n else []
    )
    tables = {
        "coefficients": create_literal_df(
            spark, coefficients, "term string, coefficient double"
        ),
        "encoder": encoder.to_table(spark),
    }
    return write_report(output_dir, tables)["coefficients"]


def predict_car_prices(cars_df: DataFrame, model_dir: str) -> DataFrame:
    """Use a saved ridge model to predict ``estimated_price`` for each car with all sixteen numeric features."""
    spark = cars_df.sparkSession
    encoder = FeatureEncoder.from_table(spark.read.parquet(f"{model_dir}/encoder"))
    coefficients = dict(spark.read.parquet(f"{model_dir}/coefficients").collect())
    if not coefficients:
        return create_literal_df(spark, [], f"{KEY} bigint, estimated_price double")
    model = LinearModel(
        coefficients["intercept"],
        *np.split(
            [coefficients[name] for name in encoder.names], [encoder.layout.dense]
        ),
    )
    encoded_df = encoder.encode(
        drop_empty_rows(decode(cars_df), NUMERIC_COLUMNS), [KEY]
    )
    return model.predict(encoded_df, output="estimated_price").drop("features")


def car_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fewest principal components that explain 99% of the feature variance."""
    return run_principal_components(
        spark, CARS.path(data_dir), create_scratch_folder(spark, "car-components")
    )


def car_price_ridge_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of a ridge regression of price on the features."""
    return run_price_factors(
        spark, CARS.path(data_dir), create_scratch_folder(spark, "price-factors")
    )


def unpriced_car_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate missing car prices with a ridge model trained on the cars that have a price."""
    model_dir = create_scratch_folder(spark, "price-factors")
    cars_df = CARS.load(spark, data_dir)
    run_price_factors(spark, CARS.path(data_dir), model_dir)
    return predict_car_prices(
        cars_df.filter(~has_required_values(cars_df, [PRICE])), model_dir
    )


def car_residual_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check a linear model of price on the measures for zero-mean, homoscedastic and uncorrelated residuals."""
    cars_df = drop_empty_rows(CARS.load(spark, data_dir), [PRICE, *MEASURE_COLUMNS])
    return residual_diagnostics(
        cars_df, MEASURE_COLUMNS, PRICE, KEY, suspect="enginesize"
    )
