"""Compute the data for histograms, scatter plots and density curves. Non-finite values are ignored."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.distributions import normal_pdf
from tallyhouse.functions.numeric import is_finite, sample_variance
from tallyhouse.operators.joins import join_lookup

# A density curve extends this many bandwidths beyond the data.
CURVE_MARGIN_BANDWIDTHS = 3
# Values are pre-aggregated into this many cells per bandwidth, which changes any density by less than 0.1%.
CELLS_PER_BANDWIDTH = 100
# Beyond this many bandwidths a value's kernel is below 1e-21 of its peak.
KERNEL_CUTOFF_BANDWIDTHS = 10


def bin_index(x: Column, low: Column, high: Column, bins: Column | int) -> Column:
    """Return the 0-based equal-width bin of ``x``, or 0 if ``low == high``. The last bin includes ``high``."""
    index = F.least(F.floor(bins * (x - low) / (high - low)), F.lit(bins) - 1)
    return F.when(low == high, 0).otherwise(index).cast("int")


def histogram(
    df: DataFrame,
    value_col: str,
    bins: Column | int = 10,
    by: Sequence[str] = (),
    limits: tuple[float, float] | None = None,
) -> DataFrame:
    """Return ``bin``, ``bin_low``, ``bin_high`` and ``count`` for every equal-width bin of each non-empty group.

    By default, bins span each group's own range. Passing ``limits`` gives all groups the same edges, excludes
    out-of-range values and saves a pass over the data. ``bins`` may be an expression of the ``by`` columns.
    """
    x = F.col("_x")
    low = F.col("_low")
    high = F.col("_high")
    values_df = df.filter(is_finite(value_col)).select(
        *by, F.col(value_col).cast("double").alias("_x")
    )
    if limits is None:
        with_bounds_df = join_lookup(
            values_df,
            values_df.groupBy(*by).agg(F.min(x).alias("_low"), F.max(x).alias("_high")),
            by,
        )
    else:
        bounds = {"_low": F.lit(float(limits[0])), "_high": F.lit(float(limits[1]))}
        with_bounds_df = values_df.filter(x.between(*limits)).withColumns(bounds)
    bin_counts_df = with_bounds_df.groupBy(
        *by, low, high, bin_index(x, low, high, bins).alias("bin")
    ).count()
    counts_by_bin = F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias(
        "_counts"
    )
    histograms_df = bin_counts_df.groupBy(*by, low, high).agg(counts_by_bin)
    return histograms_df.withColumn(
        "bin", F.explode(F.sequence(F.lit(0), F.lit(bins) - 1))
    ).select(
        *by,
        "bin",
        (low + (high - low) * F.col("bin") / bins).alias("bin_low"),
        (low + (high - low) * (F.col("bin") + 1) / bins).alias("bin_high"),
        F.zeroifnull(F.try_element_at("_counts", "bin")).alias("count"),
    )


def grid_counts(
    df: DataFrame, x_col: str, y_col: str, bins: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """Return a 2D histogram over each group's ranges, with one row per non-empty ``x_bin``, ``y_bin`` cell."""
    axes = {"x": x_col, "y": y_col}
    points_df = df.select(*by, x_col, y_col).filter(is_finite(x_col) & is_finite(y_col))
    lower_bounds = [
        F.min(col_name).alias(f"_{axis}_low") for axis, col_name in axes.items()
    ]
    upper_bounds = [
        F.max(col_name).alias(f"_{axis}_high") for axis, col_name in axes.items()
    ]
    bin_indices = [
        bin_index(
            F.col(col_name), F.col(f"_{axis}_low"), F.col(f"_{axis}_high"), bins
        ).alias(f"{axis}_bin")
        for axis, col_name in axes.items()
    ]
    return (
        join_lookup(
            points_df, points_df.groupBy(*by).agg(*lower_bounds, *upper_bounds), by
        )
        .groupBy(*by, *bin_indices)
        .count()
    )


def kernel_density_curve(
    df: DataFrame, value_col: str, num_points: int = 200, by: Sequence[str] = ()
) -> DataFrame:
    """Return a Gaussian KDE with Scott's bandwidth, as ``point_no``, ``x``, ``bandwidth`` and ``density``.

    Rows are pre-aggregated into narrow cells, and each cell contributes only to the grid points within the
    kernel cutoff, so apart from two scans the cost does not grow with the table size. Groups with fewer than
    two distinct values are omitted.
    """
    v = F.col("_v")
    h = F.col("bandwidth")
    start = F.col("_start")
    step = F.col("_step")
    values_df = df.filter(is_finite(value_col)).select(
        *by, F.col(value_col).cast("double").alias("_v")
    )
    bandwidth = F.sqrt(sample_variance(v)) * F.pow(F.count(v), -0.2)
    grid_params_df = values_df.groupBy(*by).agg(
        F.count(v).alias("_n"),
        bandwidth.alias("bandwidth"),
        (F.min(v) - CURVE_MARGIN_BANDWIDTHS * bandwidth).alias("_start"),
        (
            (F.max(v) - F.min(v) + 2 * CURVE_MARGIN_BANDWIDTHS * bandwidth)
            / (num_points - 1)
        ).alias("_step"),
    )
    curve_cols = grid_params_df.columns
    cells_df = (
        join_lookup(values_df, grid_params_df.filter(h > 0), by)
        .groupBy(*curve_cols, F.floor((v - start) / h * CELLS_PER_BANDWIDTH))
        .agg(F.count(v).alias("_weight"), F.avg(v).alias("_v"))
    )
    first_point = F.greatest(
        F.floor((v - KERNEL_CUTOFF_BANDWIDTHS * h - start) / step), F.lit(0)
    ).cast("int")
    last_point = F.least(
        F.ceil((v + KERNEL_CUTOFF_BANDWIDTHS * h - start) / step), F.lit(num_points - 1)
    ).cast("int")
    x = start + step * F.col("point_no")
    densities_df = (
        cells_df.withColumn("point_no", F.explode(F.sequence(first_point, last_point)))
        .groupBy(*curve_cols, "point_no")
        .agg(
            F.sum(F.col("_weight") / F.col("_n") * normal_pdf((x - v) / h) / h).alias(
                "density"
            )
        )
    )
    density_by_point = F.map_from_entries(
        F.collect_list(F.struct("point_no", "density"))
    ).alias("_densities")
    curves_df = densities_df.groupBy(*curve_cols).agg(density_by_point)
    return curves_df.withColumn(
        "point_no", F.explode(F.sequence(F.lit(0), F.lit(num_points - 1)))
    ).select(
        *by,
        "point_no",
        x.alias("x"),
        h,
        F.zeroifnull(F.try_element_at("_densities", "point_no")).alias("density"),
    )
