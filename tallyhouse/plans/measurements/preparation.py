"""Clean raw measurements and enrich them with per-period statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import blank_if_no_digits, has_digit
from tallyhouse.functions.times import period_start
from tallyhouse.operators.cleaning import (
    drop_empty_rows,
    drop_rows_in_hour_range,
    has_required_values,
    in_hour_range,
    nullify_non_finite,
)
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.profiling import null_profile
from tallyhouse.operators.timeseries import period_medians, resample
from tallyhouse.runtime.tables import create_literal_df, replace_table
from tallyhouse.runtime.workspace import create_scratch_folder, snapshot, stage
from tallyhouse.sources.datasets import MEASUREMENTS, Source
from tallyhouse.sources.writers import write_report


def deduplicate_and_drop_night_rows(measurements: DataFrame) -> DataFrame:
    """Drop exact duplicates and rows in night hours 1 to 3. Rows with a null timestamp are kept."""
    return drop_rows_in_hour_range(measurements, "measured_at").distinct()


def run_cleaning(spark: SparkSession, source: Source | str, folder: str) -> DataFrame:
    """Apply the four cleaning rules, write the cleaned ``rows`` and per-rule counts (``rules``), and return the rows.

    The rules run in order: drop rows with a missing value, timestamp or tag; drop exact duplicates; blank
    tags that contain no digits; drop rows in night hours 1 to 3.
    """
    raw_df = MEASUREMENTS.read(spark, source)
    required_columns = ["numeric_value", "measured_at", "string_value"]
    observation = Observation()
    deduplicated_df = (
        drop_empty_rows(raw_df, required_columns)
        .distinct()
        .observe(
            observation,
            F.count("*").alias("distinct"),
            F.count_if(~has_digit("string_value")).alias("blanked"),
            F.count_if(in_hour_range("measured_at")).alias("night"),
        )
    )
    blanked_df = deduplicated_df.withColumn(
        "string_value", blank_if_no_digits("string_value")
    )
    cleaned_df = replace_table(
        drop_rows_in_hour_range(blanked_df, "measured_at"), f"{folder}/rows"
    )

    total_count, empty_count = raw_df.agg(
        F.count("*"), F.count_if(~has_required_values(raw_df, required_columns))
    ).first()
    distinct_count, blanked_count, night_count = (
        observation.get[name] for name in ("distinct", "blanked", "night")
    )
    rule_counts = [
        (1, "drop_empty_rows", empty_count, 0, total_count - empty_count),
        (
            2,
            "drop_duplicates",
            total_count - empty_count - distinct_count,
            0,
            distinct_count,
        ),
        (3, "blank_tags_without_digits", 0, blanked_count, distinct_count),
        (4, "drop_night_rows", night_count, 0, distinct_count - night_count),
    ]
    schema = "rule_no int, rule string, rows_removed bigint, rows_changed bigint, rows_left bigint"
    replace_table(create_literal_df(spark, rule_counts, schema), f"{folder}/rules")
    return cleaned_df


def run_enrichment(
    spark: SparkSession, source: Source | str, folder: str, grain: str = "day"
) -> DataFrame:
    """Enrich each cleaned measurement with the mean and exact median of its day or hour.

    Cleaning replaces non-finite values with null, drops exact duplicates and drops rows in night hours
    1 to 3. Rows with a null timestamp are kept, with null statistics. Writes four tables: ``nulls`` (null
    profile per column), ``steps`` (row count after each cleaning step), ``figures`` (per-period statistics)
    and the enriched ``rows``. Returns the enriched rows.
    """
    raw_df = MEASUREMENTS.read(spark, source)
    period = period_start("measured_at", grain)
    observation = Observation()
    deduplicated_df = (
        nullify_non_finite(raw_df)
        .distinct()
        .observe(
            observation,
            F.count("*").alias("distinct"),
            F.count_if(~in_hour_range("measured_at")).alias("daytime"),
        )
    )
    cleaned_df = stage(
        drop_rows_in_hour_range(deduplicated_df, "measured_at"), "cleaned-measurements"
    )

    means_df = resample(
        cleaned_df, "measured_at", grain, {"mean": F.avg("numeric_value")}
    )
    medians_df = period_medians(cleaned_df, "measured_at", "numeric_value", grain)
    period_stats = snapshot(
        means_df.join(medians_df, "period", "left").toDF(
            grain, f"{grain}_mean", f"{grain}_median"
        )
    )

    total_count = raw_df.count()
    step_counts = [
        (1, "read", total_count),
        (2, "null_non_finite_numbers", total_count),
        (3, "drop_duplicates", observation.get["distinct"]),
        (4, "drop_night_rows", observation.get["daytime"]),
    ]
    tables = {
        "rows": join_lookup(
            cleaned_df.withColumn(grain, period), period_stats, [grain], "left"
        ),
        "figures": period_stats.frame,
        "nulls": null_profile(raw_df),
        "steps": create_literal_df(
            spark, step_counts, "step_no int, step string, rows_left bigint"
        ),
    }
    return write_report(folder, tables)["rows"]


def measurement_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop incomplete, duplicate and night-time measurements, and blank tags that contain no digits."""
    return run_cleaning(
        spark, MEASUREMENTS.path(data_dir), create_scratch_folder(spark, "cleaning")
    )


def measurement_enrichment_job(
    spark: SparkSession, data_dir: str, grain: str = "day"
) -> DataFrame:
    """Return each cleaned measurement with the mean and median of its period (daily by default)."""
    return run_enrichment(
        spark,
        MEASUREMENTS.path(data_dir),
        create_scratch_folder(spark, "enrichment"),
        grain,
    )
