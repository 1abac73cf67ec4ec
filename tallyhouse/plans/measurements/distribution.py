"""Distributions of measurement values and their tags. Non-finite values are excluded from the statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import is_finite
from tallyhouse.functions.times import month_start
from tallyhouse.operators.family_search import fit_distribution_families
from tallyhouse.operators.fitting import rank_standard_distributions
from tallyhouse.operators.histograms import kernel_density_curve, histogram
from tallyhouse.operators.joins import join_lookup, combine_single_rows
from tallyhouse.operators.normality import SHAPIRO_SAMPLE_SIZES, sampled_shapiro_test
from tallyhouse.operators.profiling import character_counts
from tallyhouse.operators.quantiles import (
    box_plot_stats,
    central_ranges,
    per_mille_quantiles,
)
from tallyhouse.operators.ranks import compute_value_ranks
from tallyhouse.operators.sampling import sample_rows
from tallyhouse.plans.measurements.preparation import deduplicate_and_drop_night_rows
from tallyhouse.runtime.tables import create_literal_df
from tallyhouse.runtime.workspace import create_scratch_folder, stage
from tallyhouse.sources.datasets import MEASUREMENTS, Source
from tallyhouse.sources.writers import write_report

VALUE_COLUMN = "numeric_value"
REPORTED_QUANTILES_PER_MILLE = (25, 250, 500, 750, 900, 950, 975, 990)


def run_distribution_report(
    spark: SparkSession, source: Source | str, output_dir: str, bins: int = 36
) -> DataFrame:
    """Write the ``histogram`` of the cleaned measurements and two estimates of their central 95% (``ranges``).

    Returns the histogram with both ranges joined to every row.
    """
    cleaned_df = deduplicate_and_drop_night_rows(
        MEASUREMENTS.read(spark, source).filter(is_finite(VALUE_COLUMN))
    )
    values_df = stage(cleaned_df.select(VALUE_COLUMN), "cleaned-values")
    tables = {
        "histogram": histogram(values_df, VALUE_COLUMN, bins).withColumnRenamed(
            "count", "row_count"
        ),
        "ranges": central_ranges(values_df, VALUE_COLUMN),
    }
    report = write_report(output_dir, tables)
    return join_lookup(report["histogram"], report["ranges"], [])


def measurement_distribution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 36-bin histogram of the cleaned measurements, with empirical and normal-approximation 95% ranges."""
    return run_distribution_report(
        spark, MEASUREMENTS.path(data_dir), create_scratch_folder(spark, "distribution")
    )


def measurement_exact_quantiles(
    spark: SparkSession,
    data_dir: str,
    per_mille: Sequence[int] = REPORTED_QUANTILES_PER_MILLE,
) -> DataFrame:
    """Compute exact quantiles of all measurements. Quantiles are null if there are no finite values."""
    quantiles_df = per_mille_quantiles(
        MEASUREMENTS.load(spark, data_dir), VALUE_COLUMN, per_mille
    )
    requested_df = create_literal_df(
        spark, [(level,) for level in per_mille], "per_mille int"
    )
    return requested_df.join(quantiles_df, "per_mille", "left").fillna({"n": 0})


def measurement_ecdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct value's frequency, cumulative count and empirical CDF (cumulative count / (n + 1))."""
    return compute_value_ranks(MEASUREMENTS.load(spark, data_dir), VALUE_COLUMN).select(
        F.col("value").alias(VALUE_COLUMN),
        (F.col("last_rank") - F.col("first_rank") + 1).alias("copies"),
        F.col("last_rank").alias("rank_no"),
        (F.col("last_rank") / (F.col("n") + 1)).alias("ecdf"),
    )


def measurement_density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a Gaussian kernel density estimate of the measurements at 200 points."""
    return kernel_density_curve(MEASUREMENTS.load(spark, data_dir), VALUE_COLUMN)


def distribution_fit_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit normal, log-normal and gamma distributions to the positive measurements, ranked by likelihood."""
    return rank_standard_distributions(MEASUREMENTS.load(spark, data_dir), VALUE_COLUMN)


def common_distribution_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ten distribution families with free location, scale and shape parameters, ranked by likelihood."""
    return fit_distribution_families(MEASUREMENTS.load(spark, data_dir), VALUE_COLUMN)


def monthly_shapiro_screen(
    spark: SparkSession, data_dir: str, seed: int = 17
) -> DataFrame:
    """Run a Shapiro-Wilk normality test on a random sample of 1,000 measurements per calendar month."""
    timestamped_df = MEASUREMENTS.load(spark, data_dir).filter(
        F.isnotnull("measured_at")
    )
    monthly_df = timestamped_df.withColumn("month_start", month_start("measured_at"))
    return sampled_shapiro_test(monthly_df, VALUE_COLUMN, ["month_start"], seed=seed)


def measurement_normality_check(
    spark: SparkSession, data_dir: str, seed: int = 17
) -> DataFrame:
    """Return one row with box plot statistics of all cleaned measurements and a Shapiro-Wilk test on 1,000 of them."""
    values_df = stage(
        deduplicate_and_drop_night_rows(MEASUREMENTS.load(spark, data_dir)).select(
            VALUE_COLUMN
        ),
        "cleaned-values",
    )
    summary_df = combine_single_rows(
        box_plot_stats(values_df, VALUE_COLUMN),
        sampled_shapiro_test(values_df, VALUE_COLUMN, seed=seed).drop("row_count"),
    )
    # Report the sample values even when there are too few to run the test.
    fallback_values = (
        values_df.filter(is_finite(VALUE_COLUMN))
        .limit(SHAPIRO_SAMPLE_SIZES.start)
        .agg(F.sort_array(F.collect_list(VALUE_COLUMN)))
        .first()[0]
    )
    sample_values = F.coalesce(
        "sample_values", F.lit(fallback_values).cast("array<double>")
    )
    return summary_df.withColumns(
        {
            "sample_values": sample_values,
            "n": F.zeroifnull("n"),
            "outliers": F.zeroifnull("outliers"),
        }
    )


def measurement_random_sample(
    spark: SparkSession, data_dir: str, size: int = 1000, seed: int = 17
) -> DataFrame:
    """Return a reproducible uniform random sample of exactly ``size`` rows."""
    return sample_rows(MEASUREMENTS.load(spark, data_dir), size, seed=seed)


def character_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each character in the tags, ignoring case."""
    return character_counts(MEASUREMENTS.load(spark, data_dir), "string_value")
