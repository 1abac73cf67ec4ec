"""Compare click-through rates between hash-assigned experiment arms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.distributions import two_sided_z
from tallyhouse.functions.numeric import alias_columns
from tallyhouse.operators.sampling import DEFAULT_SALT, assign_arms
from tallyhouse.plans.product import metrics
from tallyhouse.runtime.workspace import create_scratch_folder
from tallyhouse.sources.datasets import FEED_ACTIONS, Source
from tallyhouse.sources.writers import write_report


def run_ctr_experiment(
    spark: SparkSession, source: Source | str, folder: str, salt: str = DEFAULT_SALT
) -> DataFrame:
    """Write and return each arm's CTR, the 95% confidence interval of its difference from arm 0, and a significance flag.

    A user's views and likes are correlated, so standard errors use the delta method on per-user totals.
    """
    feed = FEED_ACTIONS.read(spark, source).filter(
        F.isnotnull("user_id") & F.col("action_name").isin("view", "like")
    )
    users_df = assign_arms(
        feed.groupBy("user_id").agg(*alias_columns(metrics.engagement_aggregates())),
        "user_id",
        salt,
    )
    ctr = F.try_divide(F.sum("likes"), F.sum("views"))
    residual_variance = (
        F.var_samp("likes")
        - 2 * ctr * F.covar_samp("likes", "views")
        + ctr * ctr * F.var_samp("views")
    )
    arm_stats_df = users_df.groupBy("arm").agg(
        F.count("*").alias("users"),
        *[F.sum(name).alias(name) for name in ("views", "likes")],
        ctr.alias("ctr"),
        F.try_divide(
            F.sqrt(F.count("*") * F.abs(residual_variance)), F.sum("views")
        ).alias("std_error"),
    )

    def get_control_value(name: str) -> Column:
        return F.when(
            F.col("arm") != 0,
            F.max(F.when(F.col("arm") == 0, F.col(name))).over(Window.partitionBy()),
        )

    ctr_diff = F.col("ctr") - get_control_value("ctr")
    margin_of_error = two_sided_z(0.95) * F.hypot(
        "std_error", get_control_value("std_error")
    )
    comparison_df = arm_stats_df.withColumns(
        {
            "ctr_diff": ctr_diff,
            "uplift": F.try_divide(ctr_diff, get_control_value("ctr")),
            "ci_low": ctr_diff - margin_of_error,
            "ci_high": ctr_diff + margin_of_error,
            "has_effect": F.abs(ctr_diff) > margin_of_error,
        }
    )
    return write_report(folder, {"arms": comparison_df})["arms"]


def feed_ctr_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the click-through rate of either treatment arm differs from the control arm's."""
    return run_ctr_experiment(
        spark,
        FEED_ACTIONS.path(data_dir),
        create_scratch_folder(spark, "ctr-experiment"),
    )
