"""Treatment effects of the new routing on delivery times, overall and by district."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import finite_or_null
from tallyhouse.operators.bootstrap import quantile_ab_test, quantile_replicates
from tallyhouse.operators.comparisons import (
    group_moments,
    levene_and_anova,
    mean_difference,
    posterior_uplift,
    tukey_kramer_test,
)
from tallyhouse.operators.profiling import null_profile
from tallyhouse.plans.deliveries.design import summarize_arms
from tallyhouse.plans.deliveries.orders import (
    CONTROL,
    TEST,
    TIME_COLUMN,
    filter_district_orders,
    is_in_experiment,
    filter_timed_orders,
    filter_experiment_orders,
)
from tallyhouse.runtime.workspace import create_scratch_folder
from tallyhouse.sources.datasets import DELIVERIES, Source
from tallyhouse.sources.writers import write_report

# Orders per arm in the experiment design, also used as the bootstrap resample size.
PLANNED_ARM_SIZE = 10_000


def run_delivery_test(
    spark: SparkSession,
    source: Source | str,
    output_dir: str,
    seed: int = 0,
    replicates: int = 1000,
    resample_size: int = PLANNED_ARM_SIZE,
    alpha: float = 0.05,
) -> DataFrame:
    """Test whether the 90th percentile of delivery time differs between the test and control arms.

    The confidence interval uses ``replicates`` bootstrap resamples of ``resample_size`` orders per arm. Writes
    ``nulls`` (per column), ``usage`` (included and excluded row counts), ``arms`` and ``districts`` (summary
    statistics) and ``verdict`` (the test result), and returns the test result.
    """
    deliveries_df = DELIVERIES.read(spark, source)
    result_df = quantile_ab_test(
        filter_experiment_orders(deliveries_df),
        TIME_COLUMN,
        "arm",
        CONTROL,
        TEST,
        replicates=replicates,
        draws=resample_size,
        alpha=alpha,
        seed=seed,
    )
    status = (
        F.when(~is_in_experiment(), "no_arm")
        .when(finite_or_null(TIME_COLUMN).isNull(), "no_time")
        .otherwise("used")
    )
    tables = {
        "verdict": result_df.withColumnsRenamed(
            {"quantile_control": "p90_control", "quantile_test": "p90_test"}
        ),
        "nulls": null_profile(deliveries_df),
        "usage": deliveries_df.groupBy(status.alias("usage")).agg(
            F.count("*").alias("order_count")
        ),
        "arms": summarize_arms(deliveries_df),
        "districts": summarize_arms(deliveries_df, "district"),
    }
    return write_report(output_dir, tables)["verdict"]


def delivery_ab_test(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return the change in p90 delivery time, its bootstrap confidence interval and whether it is significant."""
    return run_delivery_test(
        spark,
        DELIVERIES.path(data_dir),
        create_scratch_folder(spark, "delivery-test"),
        seed,
    )


def bootstrap_quantile_replicates(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Compute the 90th percentile for each of 1,000 bootstrap resamples of 10,000 orders per arm."""
    orders_df = filter_timed_orders(DELIVERIES.load(spark, data_dir))
    replicates_df = quantile_replicates(
        orders_df, TIME_COLUMN, ["arm"], draws=PLANNED_ARM_SIZE, seed=seed
    )
    return replicates_df.select("arm", "replicate", F.col("statistic").alias("p90"))


def district_full_size_bootstrap(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Run the p90 bootstrap test in each district that has both arms, resampling each arm at its full size."""
    orders_df = filter_district_orders(DELIVERIES.load(spark, data_dir))
    results_df = quantile_ab_test(
        orders_df, TIME_COLUMN, "arm", CONTROL, TEST, ["district"], seed=seed
    )
    return results_df.filter(F.isnotnull("effect")).drop(
        "quantile_control", "quantile_test"
    )


def bayesian_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each district's change in mean time, its credible interval and the probability of a reduction."""
    orders_df = filter_district_orders(DELIVERIES.load(spark, data_dir))
    moments_df = group_moments(orders_df, TIME_COLUMN, ["district", "arm"])
    differences_df = mean_difference(
        moments_df, "arm", CONTROL, TEST, ["district"]
    ).filter(F.isnotnull("std_error"))
    return posterior_uplift(differences_df).select(
        "district",
        "mean_control",
        "mean_test",
        "mean_diff",
        "uplift",
        "posterior_sd",
        "credible_low",
        "credible_high",
        F.col("prob_lower").alias("prob_faster"),
    )


def delivery_levene_and_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether districts within each arm differ in delivery time variance (Levene) and mean (ANOVA)."""
    orders_df = filter_district_orders(DELIVERIES.load(spark, data_dir))
    return levene_and_anova(orders_df, TIME_COLUMN, "district", ["arm"])


def delivery_tukey_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean times between all pairs of ``<district>/<arm>`` groups at a 5% family-wise error rate."""
    orders_df = filter_district_orders(DELIVERIES.load(spark, data_dir))
    orders_df = orders_df.withColumn("group", F.concat_ws("/", "district", "arm"))
    return tukey_kramer_test(
        group_moments(orders_df, TIME_COLUMN, ["group"]), "group"
    ).drop("uplift")
