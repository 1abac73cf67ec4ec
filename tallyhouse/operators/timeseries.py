"""Time series operators: resampling, gap filling and moving averages."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import is_finite, alias_columns
from tallyhouse.functions.times import epoch_micros, get_time_grain, period_start
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.ordering import with_range_buckets
from tallyhouse.operators.quantiles import quantiles
from tallyhouse.operators.reshaping import unpivot_columns
from tallyhouse.operators.salting import with_row_salt
from tallyhouse.runtime.session import get_parallelism
from tallyhouse.runtime.workspace import snapshot


def resample(
    df: DataFrame, time_col: str, grain: str, aggregations: Mapping[str, Column]
) -> DataFrame:
    """Aggregate rows by calendar period, skipping null timestamps and empty periods. ``period`` is the period start."""
    timestamped_df = df.filter(F.col(time_col).isNotNull())
    return timestamped_df.groupBy(period_start(time_col, grain).alias("period")).agg(
        *alias_columns(aggregations)
    )


def period_medians(
    df: DataFrame, time_col: str, value_col: str, grain: str
) -> DataFrame:
    """Compute the exact ``median`` of the finite values in each ``period``, regardless of its row count."""
    period_values_df = df.filter(F.col(time_col).isNotNull()).select(
        period_start(time_col, grain).alias("period"), value_col
    )
    return quantiles(
        period_values_df, value_col, {"median": 0.5}, ["period"], many_groups=True
    ).drop("n")


def filter_latest_periods(
    df: DataFrame, time_col: str, grain: str, num_periods: int
) -> DataFrame:
    """Keep the latest ``num_periods`` non-empty calendar periods, using a filter that supports predicate pushdown."""
    latest_periods_df = (
        resample(df, time_col, grain, {"rows": F.count("*")})
        .orderBy(F.desc("period"))
        .limit(num_periods)
    )
    cutoff = latest_periods_df.agg(F.min("period").cast("string")).first()[0]
    return df.filter(F.col(time_col) >= F.lit(cutoff).cast("timestamp_ntz"))


def fill_gaps(series_df: DataFrame, grain: str, zeros: Sequence[str] = ()) -> DataFrame:
    """Add the missing periods between the first and the last, and fill nulls with 0 in the ``zeros`` columns."""
    time_grain = get_time_grain(grain)
    period_index = time_grain.number_of("period")
    series_snapshot = snapshot(
        series_df, first=F.min(period_index), end=F.max(period_index) + 1
    )
    index_df = series_df.sparkSession.range(
        series_snapshot.figures["first"] or 0, series_snapshot.figures["end"] or 0
    )
    calendar_df = index_df.select(time_grain.start_of(F.col("id")).alias("period"))
    return join_lookup(calendar_df, series_snapshot, ["period"], "left").withColumns(
        {c: F.zeroifnull(c) for c in zeros}
    )


def seasonal_profile(
    df: DataFrame, time_col: str, aggregations: Mapping[str, Column]
) -> DataFrame:
    """Aggregate by hour of day, day of month and month of year in one pass, keyed by ``unit`` and ``slot``."""
    date_parts = {
        "hour_of_day": F.hour(time_col),
        "day_of_month": F.dayofmonth(time_col),
        "month_of_year": F.month(time_col),
    }
    return (
        unpivot_columns(df, date_parts, "unit", "slot", df.columns)
        .groupBy("unit", "slot")
        .agg(*alias_columns(aggregations))
    )


def trailing_mean(
    value_col: str, order_cols: Sequence[str], window_size: int
) -> Column:
    """Return the mean of the current and previous ``window_size - 1`` rows, or null until the window is full.

    The window is unpartitioned, so use this for series with one row per calendar period, which fit in a
    single task. For raw rows, see :func:`rolling_time_mean`.
    """
    window = Window.orderBy(*order_cols).rowsBetween(1 - window_size, Window.currentRow)
    return F.when(
        F.count(value_col).over(window) == window_size,
        F.sum(value_col).over(window).cast("double") / window_size,
    )


def flag_baseline_anomalies(
    series_df: DataFrame,
    value_col: str,
    order_col: str,
    by: Sequence[str] = (),
    lookback: int = 7,
    z: float = 1.96,
) -> DataFrame:
    """Flag values more than ``z`` sample standard deviations from the mean of the previous ``lookback`` periods.

    Adds ``lower_bound``, ``upper_bound`` and ``alert`` ('low', 'high' or 'none'), all null until the
    baseline window is full. Each series must have one row per calendar period.
    """
    baseline_window = (
        Window.partitionBy(*by).orderBy(order_col).rowsBetween(-lookback, -1)
    )
    x = F.col(value_col)
    lower = F.col("lower_bound")
    upper = F.col("upper_bound")
    is_constant = F.min(x).over(baseline_window) == F.max(x).over(baseline_window)
    baseline_mean = F.when(is_constant, F.min(x).over(baseline_window)).otherwise(
        F.avg(x).over(baseline_window)
    )
    margin = F.when(
        F.count(x).over(baseline_window) == lookback,
        z * F.stddev_samp(x).over(baseline_window),
    )
    bounds_df = series_df.withColumns(
        {"lower_bound": baseline_mean - margin, "upper_bound": baseline_mean + margin}
    )
    alert = (
        F.when(x < lower, "low").when(x > upper, "high").when(lower.isNotNull(), "none")
    )
    return bounds_df.withColumn("alert", alert)


def rolling_time_mean(
    df: DataFrame, time_col: str, value_col: str, span: timedelta = timedelta(days=1)
) -> DataFrame:
    """Add ``span_count`` and ``rolling_mean`` over (t - span, t], dropping null timestamps and non-finite values.

    Each row emits an arrival event at its timestamp and an expiry event one span later. Time is split into
    tumbling frames of one span, so the rows active at t are those that arrive in t's frame up to t, plus those
    that expire in it after t. Both are running sums, so the cost per row is constant and no subtraction is
    needed. Frames are further split into range buckets (``piece``) of bounded size, each offset by the totals
    carried over from the other buckets in its frame.
    """
    span_micros = span // timedelta(microseconds=1)
    event_time = F.col("_at")
    is_expiry = F.col("_expires")
    events_df = (
        df.filter(F.col(time_col).isNotNull() & is_finite(value_col))
        .withColumn("_expires", F.explode(F.array(F.lit(False), F.lit(True))))
        .withColumn(
            "_at", epoch_micros(time_col) + is_expiry.cast("long") * span_micros
        )
        .withColumn("_frame", event_time - F.pmod(event_time, F.lit(span_micros)))
    )
    events_df = with_range_buckets(events_df, "_at")
    arrival_value = F.when(~is_expiry, F.col(value_col))
    expiry_value = F.when(is_expiry, F.col(value_col))

    bucket_totals = snapshot(
        _carryover_totals(events_df, arrival_value, expiry_value),
        busiest_instant=F.zeroifnull(
            F.max(F.when(F.col("_instant"), F.col("_rows"))) / F.sum("_rows")
        ),
    )
    salted_df = _salt_hot_timestamps(
        join_lookup(events_df, bucket_totals, ["_frame", "piece"]),
        bucket_totals.figures["busiest_instant"],
    )
    bucket_window = Window.partitionBy("_frame", "piece", "_spread")
    arrival_window = bucket_window.orderBy(event_time).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    expiry_window = bucket_window.orderBy(event_time.desc()).rangeBetween(
        Window.unboundedPreceding, -1
    )

    def aggregate_active_rows(carryover_col: str, agg_func) -> Column:
        within_bucket = F.zeroifnull(
            agg_func(arrival_value).over(arrival_window)
        ) + F.zeroifnull(agg_func(expiry_value).over(expiry_window))
        return F.col(carryover_col) + F.when(F.col("_instant"), 0).otherwise(
            within_bucket
        )

    rolling_totals = {
        "span_count": aggregate_active_rows("_count", F.count),
        "_span_sum": aggregate_active_rows("_sum", F.sum),
    }
    rolling_df = salted_df.withColumns(rolling_totals).filter(~is_expiry)
    return rolling_df.select(
        *df.columns,
        "span_count",
        (F.col("_span_sum") / F.col("span_count")).alias("rolling_mean"),
    )


def _salt_hot_timestamps(events_df: DataFrame, max_timestamp_share: float) -> DataFrame:
    """Salt single-timestamp buckets if one is skewed. They need no window, so their rows can go to any task."""
    if max_timestamp_share * get_parallelism(events_df.sparkSession) < 0.25:
        return events_df.withColumn("_spread", F.lit(0))
    return with_row_salt(events_df, "_spread").withColumn(
        "_spread", F.when(F.col("_instant"), F.col("_spread"))
    )


def _carryover_totals(
    events_df: DataFrame, arrival_value: Column, expiry_value: Column
) -> DataFrame:
    """Compute, for each bucket, the count and sum of the rows that are active throughout it."""
    buckets_df = events_df.groupBy("_frame", "piece").agg(
        F.count("*").alias("_rows"),
        (F.min("_at") == F.max("_at")).alias("_instant"),
        F.count(arrival_value).alias("arriving_count"),
        F.sum(arrival_value).alias("arriving_sum"),
        F.count(expiry_value).alias("expiring_count"),
        F.sum(expiry_value).alias("expiring_sum"),
    )
    frame_window = Window.partitionBy("_frame")
    preceding_window = frame_window.orderBy("piece").rowsBetween(
        Window.unboundedPreceding, -1
    )
    following_window = frame_window.orderBy(F.desc("piece")).rowsBetween(
        Window.unboundedPreceding, -1
    )

    def sum_carryover(suffix: str) -> Column:
        terms = (
            F.sum(f"arriving{suffix}").over(preceding_window),
            F.when(F.col("_instant"), F.col(f"arriving{suffix}")),
            F.sum(f"expiring{suffix}").over(following_window),
        )
        return sum(map(F.zeroifnull, terms)).alias(suffix)

    return buckets_df.select(
        "_frame",
        "piece",
        "_rows",
        "_instant",
        sum_carryover("_count"),
        sum_carryover("_sum"),
    )
