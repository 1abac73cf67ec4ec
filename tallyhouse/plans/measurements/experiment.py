"""Simulated A/B tests: assign users to arms by hash, inject a known effect, and check that the tests detect it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import is_finite
from tallyhouse.operators.comparisons import (
    arm_posteriors,
    group_moments,
    levene_and_anova,
    sample_size_for_mean,
    tukey_kramer_test,
)
from tallyhouse.operators.joins import join_lookup, combine_single_rows
from tallyhouse.operators.sampling import DEFAULT_SALT, assign_arms, sample_rows
from tallyhouse.plans.measurements.preparation import deduplicate_and_drop_night_rows
from tallyhouse.runtime.session import run_concurrently
from tallyhouse.runtime.workspace import checkpoint, create_scratch_folder, stage
from tallyhouse.sources.datasets import MEASUREMENTS, Source
from tallyhouse.sources.writers import write_report

VALUE_COLUMN = "numeric_value"
TREATED_ARM = 2
ALPHA = 0.05


def assign_experiment_arms(
    measurements: DataFrame, salt: str = DEFAULT_SALT
) -> DataFrame:
    """Filter to rows with a user ID and a finite value, and add the user's ``bucket`` and ``arm`` (0, 2 or 3)."""
    return assign_arms(
        measurements.filter(F.isnotnull("user_id") & is_finite(VALUE_COLUMN)),
        "user_id",
        salt,
    )


def inject_treatment_effect(
    measurements: DataFrame, salt: str, effect: float
) -> DataFrame:
    """Clean the rows, assign arms and add ``outcome``: the measured value, plus ``effect`` in the treated arm."""
    outcome = F.col(VALUE_COLUMN) + F.when(
        F.col("arm") == TREATED_ARM, effect
    ).otherwise(0.0)
    assigned_df = assign_experiment_arms(
        deduplicate_and_drop_night_rows(measurements), salt
    )
    return stage(
        assigned_df.select("bucket", "arm", VALUE_COLUMN, outcome.alias("outcome")),
        "outcomes",
    )


def run_split_experiment(
    spark: SparkSession,
    source: Source | str,
    folder: str,
    salt: str = DEFAULT_SALT,
    effect: float = 2.0,
) -> DataFrame:
    """Inject ``effect`` into the treated arm and compare all pairs of arms with Tukey's test.

    Writes four tables: ``buckets`` (hash bucket sizes), ``arms`` (arm sizes, with means before and after
    the effect), ``variances`` (Levene's test for equal variances) and ``pairs``. Returns the pairwise
    comparisons, each with Levene's statistic and the required sample size per arm, based on the treated
    arm's variance.
    """
    outcomes_df = inject_treatment_effect(
        MEASUREMENTS.read(spark, source), salt, effect
    )
    test_results_df, moments_df = run_concurrently(
        spark,
        [
            lambda: checkpoint(
                levene_and_anova(outcomes_df, "outcome", "arm", alpha=ALPHA)
            ),
            lambda: checkpoint(group_moments(outcomes_df, "outcome", ["arm"])),
        ],
    )
    levene_df = test_results_df.filter(F.col("test_name") == "levene")
    diagnostics_df = combine_single_rows(
        levene_df.select(F.col("f_statistic").alias("levene_w")),
        moments_df.filter(F.col("arm") == TREATED_ARM).select(
            sample_size_for_mean(F.col("variance")).alias("needed_n")
        ),
    )
    row_count = F.count("*").alias("row_count")
    tables = {
        "pairs": join_lookup(_compare_arm_pairs(moments_df), diagnostics_df, []),
        "buckets": outcomes_df.groupBy("bucket", "arm").agg(row_count),
        "arms": outcomes_df.groupBy("arm").agg(
            row_count,
            F.avg(VALUE_COLUMN).alias("mean_before"),
            F.avg("outcome").alias("mean_after"),
        ),
        "variances": levene_df.withColumnRenamed("reject", "variances_differ"),
    }
    return write_report(folder, tables)["pairs"]


def _compare_arm_pairs(moments_df: DataFrame) -> DataFrame:
    return tukey_kramer_test(moments_df, "arm", ALPHA).select(
        F.col("group_a").alias("arm_a"),
        F.col("group_b").alias("arm_b"),
        "n_a",
        "n_b",
        "mean_diff",
        "uplift",
        "q_statistic",
        "p_adjusted",
        (F.col("p_adjusted") < ALPHA).alias("reject"),
    )


def measurement_split_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test which arms of a 50/25/25 split differ after injecting an effect of 2 into the treated arm."""
    return run_split_experiment(
        spark,
        MEASUREMENTS.path(data_dir),
        create_scratch_folder(spark, "split-experiment"),
    )


def equal_size_group_sample(
    spark: SparkSession, data_dir: str, size: int = 1500, seed: int = 17
) -> DataFrame:
    """Sample ``size`` measurements from each of the three unbalanced arms, for tests that need equal group sizes."""
    measurements = MEASUREMENTS.load(spark, data_dir)
    return sample_rows(
        assign_experiment_arms(measurements).select("arm", *measurements.columns),
        size,
        ["arm"],
        seed,
    )


def equal_size_arm_pairs(
    spark: SparkSession, data_dir: str, size: int = 1500, seed: int = 17
) -> DataFrame:
    """Run Tukey's test on equal-size samples of untreated arms (an A/A test), which should differ only by chance."""
    return _compare_arm_pairs(
        group_moments(
            equal_size_group_sample(spark, data_dir, size, seed), VALUE_COLUMN, ["arm"]
        )
    )


def run_sample_test(
    spark: SparkSession,
    source: Source | str,
    folder: str,
    salt: str = DEFAULT_SALT,
    effect: float = 2.0,
    size: int = 1500,
    seed: int = 17,
) -> DataFrame:
    """Inject ``effect``, sample ``size`` rows per arm, and write the ``samples`` and Tukey's test results (``pairs``)."""
    outcomes_df = inject_treatment_effect(
        MEASUREMENTS.read(spark, source), salt, effect
    ).select("arm", "outcome")
    sampled_df = checkpoint(sample_rows(outcomes_df, size, ["arm"], seed))
    pairs_df = tukey_kramer_test(
        group_moments(sampled_df, "outcome", ["arm"]), "arm", ALPHA
    )
    arm_samples_df = sampled_df.groupBy("arm").agg(
        F.sort_array(F.collect_list("outcome"))
    )
    for suffix in "ab":
        pairs_df = pairs_df.withColumnRenamed(f"group_{suffix}", f"arm_{suffix}")
        pairs_df = join_lookup(
            pairs_df,
            arm_samples_df.toDF(f"arm_{suffix}", f"sample_{suffix}"),
            [f"arm_{suffix}"],
        )
    pair_columns = [
        f"{name}_{suffix}" for name in ("arm", "n", "sample") for suffix in "ab"
    ]
    pairs_df = pairs_df.select(
        *pair_columns, "mean_diff", "p_adjusted", "ci_low", "ci_high", "reject"
    )
    return write_report(folder, {"samples": sampled_df, "pairs": pairs_df})["pairs"]


def planted_effect_sample_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether Tukey's test detects an injected effect of 2 with 1,500 measurements per arm."""
    return run_sample_test(
        spark, MEASUREMENTS.path(data_dir), create_scratch_folder(spark, "sample-test")
    )


def run_bayesian_experiment(
    spark: SparkSession,
    source: Source | str,
    folder: str,
    salt: str = DEFAULT_SALT,
    effect: float = 2.0,
) -> DataFrame:
    """Inject ``effect``, then write and return each arm's posterior and its comparison with control arm 0."""
    moments_df = group_moments(
        inject_treatment_effect(MEASUREMENTS.read(spark, source), salt, effect),
        "outcome",
        ["arm"],
    )
    return write_report(
        folder, {"posteriors": arm_posteriors(moments_df, "arm", control=0)}
    )["posteriors"]


def measurement_bayesian_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each arm's uplift, credible interval and probability of being best, with an injected effect of 2."""
    return run_bayesian_experiment(
        spark,
        MEASUREMENTS.path(data_dir),
        create_scratch_folder(spark, "bayesian-experiment"),
    )
