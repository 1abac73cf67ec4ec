"""Compare group means and variances, and calculate sample sizes for experiments.

Rows are aggregated to a count, mean and variance per group, and every test runs on those summary statistics.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.distributions import (
    f_sf,
    normal_cdf,
    studentized_range_critical_value,
    studentized_range_sf,
    two_sided_z,
)
from tallyhouse.functions.numeric import (
    nested_literal,
    is_finite,
    mean,
    population_variance,
)
from tallyhouse.functions.randomness import md5_bucket
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.quantiles import quantiles
from tallyhouse.operators.reshaping import unpivot_columns
from tallyhouse.runtime.workspace import Snapshot, checkpoint, snapshot

PAIRS_PER_TASK = 100_000
POSTERIOR_INTEGRATION_STEPS = 2000
# About ten minutes of MD5 hashing on one core.
HASHES_PER_TASK = 2_000_000_000


def group_moments(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Return the count ``n``, ``mean`` and population ``variance`` of the finite values in each group that has any."""
    aggregates = (
        F.count("*").alias("n"),
        mean(value_col).alias("mean"),
        population_variance(value_col).alias("variance"),
    )
    return df.filter(is_finite(value_col)).groupBy(*by).agg(*aggregates)


def one_way_anova(
    moments_df: DataFrame, by: Sequence[str] = (), alpha: float = 0.05
) -> DataFrame:
    """Run a one-way ANOVA on per-group moments. The results are null where the test is undefined."""
    n, group_mean = F.col("n"), F.col("mean")
    moments_df = checkpoint(moments_df)
    grand_mean_df = moments_df.groupBy(*by).agg(
        (F.sum(n * group_mean) / F.sum(n)).alias("_overall")
    )
    dof_between = F.count("*") - 1
    dof_within = F.sum(n) - F.count("*")
    mean_square_between = F.try_divide(
        F.sum(n * (group_mean - F.col("_overall")) ** 2), dof_between
    )
    mean_square_within = F.try_divide(F.sum(n * F.col("variance")), dof_within)
    anova_df = (
        join_lookup(moments_df, grand_mean_df, by)
        .groupBy(*by)
        .agg(
            dof_between.alias("df_between"),
            dof_within.alias("df_within"),
            F.try_divide(mean_square_between, mean_square_within).alias("f_statistic"),
        )
    )
    p_value = f_sf(F.col("f_statistic"), F.col("df_between"), F.col("df_within"))
    return anova_df.withColumn("p_value", p_value).withColumn(
        "reject", F.col("p_value") < alpha
    )


def levene_and_anova(
    df: DataFrame,
    value_col: str,
    group_col: str,
    by: Sequence[str] = (),
    alpha: float = 0.05,
) -> DataFrame:
    """Test whether groups differ in variance (``test_name`` 'levene') and in mean ('anova').

    Levene's test is an ANOVA on the absolute deviations from each group's exact median, so a single
    pass computes the moments for both tests.
    """
    keys = [*by, group_col]
    x = F.col(value_col).cast("double")
    values_df = df.select(*keys, value_col).filter(is_finite(value_col))
    with_median_df = join_lookup(
        values_df,
        quantiles(values_df, value_col, {"_median": 0.5}, keys).drop("n"),
        keys,
    )
    test_inputs = {"levene": F.abs(x - F.col("_median")), "anova": x}
    unpivoted_df = unpivot_columns(
        with_median_df, test_inputs, "test_name", "_tested", keys
    )
    return one_way_anova(
        group_moments(unpivoted_df, "_tested", [*keys, "test_name"]),
        [*by, "test_name"],
        alpha,
    )


def tukey_kramer_test(
    moments_df: DataFrame, group_col: str, alpha: float = 0.05
) -> DataFrame:
    """Compare all pairs of group means, controlling the family-wise error rate at ``alpha``.

    The Tukey-Kramer test allows unequal group sizes. ``mean_diff`` is the mean of ``group_b`` minus that of
    ``group_a``, which sorts first. The test columns are null if there is no within-group variance.
    """
    n = F.col("n")
    moments_snapshot = snapshot(
        moments_df,
        groups=F.count("*"),
        degrees=F.sum(n - 1),
        squares=F.sum(n * F.col("variance")),
    )
    num_groups, dof_within, sum_squares = (
        moments_snapshot.figures[name] for name in ("groups", "degrees", "squares")
    )

    mean_diff = F.col("mean_b") - F.col("mean_a")
    std_error = p_adjusted = margin_of_error = F.lit(None).cast("double")
    if num_groups > 1 and sum_squares > 0:
        std_error = F.sqrt(
            sum_squares / dof_within / 2 * (1 / F.col("n_a") + 1 / F.col("n_b"))
        )
        p_adjusted = studentized_range_sf(
            F.abs(mean_diff) / std_error, num_groups, dof_within
        )
        margin_of_error = std_error * studentized_range_critical_value(
            alpha, num_groups, dof_within
        )
    return _build_group_pairs(moments_snapshot, group_col, num_groups).select(
        "group_a",
        "group_b",
        "n_a",
        "n_b",
        mean_diff.alias("mean_diff"),
        F.try_divide(mean_diff, "mean_a").alias("uplift"),
        std_error.alias("std_error"),
        (F.abs(mean_diff) / std_error).alias("q_statistic"),
        p_adjusted.alias("p_adjusted"),
        (mean_diff - margin_of_error).alias("ci_low"),
        (mean_diff + margin_of_error).alias("ci_high"),
        (F.abs(mean_diff) > margin_of_error).alias("reject"),
    )


def _build_group_pairs(
    moments_snapshot: Snapshot, group_col: str, num_groups: int
) -> DataFrame:
    """Pair each group's name, size and mean (suffix ``_a``) with those of every group sorted after it (``_b``)."""

    def build_join_side(df: DataFrame, suffix: str) -> DataFrame:
        numbered_df = df.select(
            F.row_number().over(Window.orderBy(group_col)), group_col, "n", "mean"
        )
        return numbered_df.toDF(
            *[f"{name}_{suffix}" for name in ("place", "group", "n", "mean")]
        )

    left_df = (
        build_join_side(moments_snapshot.frame, "a")
        .filter(F.col("place_a") < num_groups)
        .repartition(1 + num_groups**2 // PAIRS_PER_TASK)
        .withColumn(
            "place_b", F.explode(F.sequence(F.col("place_a") + 1, F.lit(num_groups)))
        )
    )
    return join_lookup(
        left_df,
        moments_snapshot.narrow(lambda df: build_join_side(df, "b")),
        ["place_b"],
    )


def mean_difference(
    moments_df: DataFrame,
    arm_col: str,
    control: str | int,
    test: str | int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return both arms' sizes and means, ``mean_diff`` (test minus control) and its unpooled ``std_error``.

    The standard error is null unless each arm has at least two rows.
    """
    arms = {"control": control, "test": test}

    def get_arm_value(role: str, metric: Column) -> Column:
        return F.max(F.when(F.col(arm_col) == arms[role], metric))

    variance_of_mean = F.try_divide("variance", F.col("n") - 1)
    return moments_df.groupBy(*by).agg(
        *[
            F.zeroifnull(get_arm_value(role, F.col("n"))).alias(f"n_{role}")
            for role in arms
        ],
        *[get_arm_value(role, F.col("mean")).alias(f"mean_{role}") for role in arms],
        (
            get_arm_value("test", F.col("mean"))
            - get_arm_value("control", F.col("mean"))
        ).alias("mean_diff"),
        F.sqrt(
            get_arm_value("test", variance_of_mean)
            + get_arm_value("control", variance_of_mean)
        ).alias("std_error"),
    )


def posterior_uplift(differences_df: DataFrame, level: float = 0.95) -> DataFrame:
    """Summarise the normal posterior of a :func:`mean_difference` result under flat priors.

    Adds the relative ``uplift``, a credible interval, and ``prob_lower``, the probability that the test
    arm's mean is lower than the control's.
    """
    mean_diff = F.col("mean_diff")
    posterior_sd = F.col("posterior_sd")
    return differences_df.withColumnRenamed("std_error", "posterior_sd").withColumns(
        {
            "uplift": F.try_divide(mean_diff, "mean_control"),
            "credible_low": mean_diff - two_sided_z(level) * posterior_sd,
            "credible_high": mean_diff + two_sided_z(level) * posterior_sd,
            "prob_lower": normal_cdf(F.try_divide(-mean_diff, posterior_sd)),
        }
    )


def arm_posteriors(
    moments_df: DataFrame, arm_col: str, control: str | int, level: float = 0.95
) -> DataFrame:
    """Return the normal posterior of each arm's mean, the probability that it is the largest, and its uplift.

    Arms with zero variance are excluded. Columns that compare an arm with the control are null for the control
    itself, and for every arm if the control is missing.
    """
    all_arms_window = Window.partitionBy()
    posterior_mean = F.col("posterior_mean")
    posterior_sd = F.col("posterior_sd")
    posteriors_df = moments_df.filter("variance > 0").selectExpr(
        arm_col,
        "n",
        "mean AS posterior_mean",
        "sqrt(variance / (n - 1)) AS posterior_sd",
    )
    arm_pairs_df = posteriors_df.withColumn(
        "_all",
        F.collect_list(F.struct(arm_col, posterior_mean, posterior_sd)).over(
            all_arms_window
        ),
    )
    arm_pairs_df = arm_pairs_df.withColumn("_rival", F.explode("_all"))
    # Average the probability of exceeding all other arms over evenly spaced quantiles of the arm's own posterior.
    z_scores = [
        NormalDist().inv_cdf((step + 0.5) / POSTERIOR_INTEGRATION_STEPS)
        for step in range(POSTERIOR_INTEGRATION_STEPS)
    ]
    pairwise_diff = (
        posterior_mean + F.col("_z") * posterior_sd - F.col("_rival.posterior_mean")
    )
    grid_df = arm_pairs_df.withColumn(
        "_z", F.explode(nested_literal(z_scores, "array<double>"))
    )
    grid_df = grid_df.withColumn("_lead", pairwise_diff / F.col("_rival.posterior_sd"))
    pairwise_win_prob = F.when(
        F.col("_rival")[arm_col] == F.col(arm_col), 1.0
    ).otherwise(normal_cdf(F.col("_lead")))
    win_probs_df = grid_df.groupBy(*posteriors_df.columns, "_z").agg(
        F.product(pairwise_win_prob).alias("_wins")
    )

    def get_control_value(metric: Column) -> Column:
        return F.when(
            F.col(arm_col) != control,
            F.max(F.when(F.col(arm_col) == control, metric)).over(all_arms_window),
        )

    prob_best_df = win_probs_df.groupBy(*posteriors_df.columns).agg(
        F.avg("_wins").alias("prob_best")
    )
    mean_diff = posterior_mean - F.col("_base")
    std_error = F.col("_error")
    return prob_best_df.withColumns(
        {
            "_base": get_control_value(posterior_mean),
            "_error": F.hypot(posterior_sd, get_control_value(posterior_sd)),
        }
    ).select(
        *prob_best_df.columns,
        mean_diff.alias("mean_diff"),
        F.try_divide(mean_diff, "_base").alias("uplift"),
        (mean_diff - two_sided_z(level) * std_error).alias("credible_low"),
        (mean_diff + two_sided_z(level) * std_error).alias("credible_high"),
        normal_cdf(mean_diff / std_error).alias("prob_higher"),
    )


def sample_size_for_mean(
    variance: Column, effect: float = 1.5, alpha: float = 0.05, power: float = 0.8
) -> Column:
    """Return the sample size per arm needed to detect a change of ``effect`` in the mean, rounded down."""
    z = two_sided_z(1 - alpha) + NormalDist().inv_cdf(power)
    return F.floor(2 * z**2 * variance / effect**2)


def sample_size_for_proportion(
    proportion: Column, margin: float = 0.01, level: float = 0.95
) -> Column:
    """Return the sample size needed to estimate a proportion within ``margin``, rounded up."""
    return F.ceil((two_sided_z(level) / margin) ** 2 * proportion * (1 - proportion))


def repeated_splits(
    df: DataFrame, unit_col: str, value_col: str, num_splits: int = 1000
) -> DataFrame:
    """Assign each row a ``side`` (0 or 1) in each of ``num_splits`` hash splits, salted by the 1-based ``split_no``.

    Aggregate the result immediately so that the exploded rows are never shuffled. The projected input is first
    repartitioned evenly according to the hashing cost, which far outweighs the scan cost, and then sorted
    within partitions so that adjacent rows update the same aggregates.
    """
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        df.count() * num_splits // HASHES_PER_TASK,
    )
    projected_df = (
        df.select(F.col(unit_col).cast("string"), value_col)
        .repartition(num_partitions)
        .sortWithinPartitions(value_col)
    )
    salts = F.sequence(F.lit(1), F.lit(num_splits)).cast("array<string>")
    salted_df = projected_df.select("*", F.posexplode(salts).alias("_index", "_salt"))
    side = md5_bucket(unit_col, F.col("_salt"), 2)
    return salted_df.select(
        (F.col("_index") + 1).alias("split_no"), side.alias("side"), value_col
    )


def with_false_positive_rate(results_df: DataFrame, num_splits: int) -> DataFrame:
    """Pad the test results for :func:`repeated_splits` to one row per split and add the fraction that ``reject``."""
    all_splits_df = results_df.sparkSession.range(1, num_splits + 1).select(
        F.col("id").cast("int").alias("split_no")
    )
    results_snapshot = snapshot(results_df, rejected=F.count_if("reject"))
    padded_df = join_lookup(all_splits_df, results_snapshot, ["split_no"], "left")
    return padded_df.withColumn(
        "false_positive_rate", F.lit(results_snapshot.figures["rejected"] / num_splits)
    )
