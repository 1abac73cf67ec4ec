"""Preprocessing of raw car records into model inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import finite_or_null
from tallyhouse.functions.text import first_word, map_values
from tallyhouse.operators.cleaning import drop_empty_rows, has_required_values
from tallyhouse.operators.features import FeatureEncoder
from tallyhouse.operators.sampling import train_test_split
from tallyhouse.runtime.workspace import create_scratch_folder
from tallyhouse.sources.datasets import CARS, Source
from tallyhouse.sources.writers import write_report

KEY, PRICE = "car_id", "price"
MEASURE_COLUMNS = [
    name for name, dtype in CARS.columns.items() if dtype == "double" and name != PRICE
]
# The source data spells out door and cylinder counts as words.
NUMBER_WORDS = {
    "doornumber": {"two": 2, "four": 4},
    "cylindernumber": {
        "two": 2,
        "three": 3,
        "four": 4,
        "five": 5,
        "six": 6,
        "eight": 8,
        "twelve": 12,
    },
}
NUMERIC_COLUMNS = [*MEASURE_COLUMNS, *NUMBER_WORDS]
CATEGORICAL_COLUMNS = [
    "fueltype",
    "aspiration",
    "carbody",
    "drivewheel",
    "enginelocation",
    "enginetype",
    "fuelsystem",
    "maker",
]


def decode(cars_df: DataFrame) -> DataFrame:
    """Map number words to integers (null if unrecognized) and add ``maker``, the first word of the car name."""
    count_cols = {
        column: map_values(column, mapping) for column, mapping in NUMBER_WORDS.items()
    }
    return cars_df.withColumns({**count_cols, "maker": first_word("carname")})


def filter_complete_cars(cars_df: DataFrame) -> DataFrame:
    """Return the decoded cars usable for training: those with a price and all sixteen numeric features."""
    return drop_empty_rows(decode(cars_df), [PRICE, *NUMERIC_COLUMNS])


def usage(cars_df: DataFrame) -> DataFrame:
    """Count the usable cars, and the excluded cars by the first check they fail."""
    decoded_df = decode(cars_df)
    status = (
        F.when(~has_required_values(decoded_df, [PRICE]), "no_price")
        .when(~has_required_values(decoded_df, MEASURE_COLUMNS), "missing_measure")
        .when(
            ~has_required_values(decoded_df, list(NUMBER_WORDS)), "unknown_number_word"
        )
        .otherwise("used")
    )
    return decoded_df.groupBy(status.alias("usage")).agg(
        F.count("*").alias("car_count")
    )


def fit_encoder(cars_df: DataFrame) -> FeatureEncoder:
    """Fit an encoder on complete cars: robust scaling for numeric columns and levels for categorical ones."""
    return FeatureEncoder.fit(cars_df, NUMERIC_COLUMNS, CATEGORICAL_COLUMNS)


def run_feature_table(
    spark: SparkSession, source: Source | str, output_dir: str
) -> DataFrame:
    """Write every car's unscaled ``features`` and the ordered ``feature_names``, and return the features."""
    cars_df = decode(CARS.read(spark, source))
    encoder = FeatureEncoder.fit(
        cars_df, NUMERIC_COLUMNS, CATEGORICAL_COLUMNS, scale=False
    )
    features_df = cars_df.select(
        KEY,
        "maker",
        F.col("doornumber").alias("doors"),
        F.col("cylindernumber").alias("cylinders"),
        encoder.indicator_names().alias("indicators"),
        encoder.features().alias("features"),
        finite_or_null(PRICE).alias(PRICE),
    )
    feature_names_df = encoder.to_table(spark).select("position", "feature")
    return write_report(
        output_dir, {"features": features_df, "feature_names": feature_names_df}
    )["features"]


def car_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each car's price label and numeric features: measures, doors, cylinders and one-hot indicators."""
    return run_feature_table(
        spark, CARS.path(data_dir), create_scratch_folder(spark, "car-features")
    )


def car_train_test_split(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Assign each car to the train or test set of the 90/10 split shared by all models."""
    return train_test_split(CARS.load(spark, data_dir).select(KEY), KEY, seed=seed)
