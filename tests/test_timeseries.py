"""Tests for rolling means, gap filling and anomaly detection on synthetic time series."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.timeseries import (
    flag_baseline_anomalies,
    fill_gaps,
    resample,
    rolling_time_mean,
    trailing_mean,
)
from tallyhouse.runtime.session import settings
from tallyhouse.runtime.tables import create_literal_df
from tests.support import assert_rows_equal

SERIES_SCHEMA = "time timestamp_ntz, x double"
START_TIME = datetime(1969, 12, 30)


@pytest.mark.parametrize(
    "span", [timedelta(minutes=90), timedelta(days=1), timedelta(days=30)]
)
def test_rolling_mean_matches_brute_force(spark, span):
    rng = random.Random(0)
    rows = [
        (START_TIME + timedelta(minutes=30 * rng.randrange(200)), rng.random())
        for _ in range(500)
    ]
    windows = [
        [x for other_time, x in rows if time - span < other_time <= time]
        for time, _ in rows
    ]
    expected = [
        (*row, len(values), sum(values) / len(values))
        for row, values in zip(rows, windows)
    ]
    assert_rows_equal(
        rolling_time_mean(
            create_literal_df(spark, rows, SERIES_SCHEMA), "time", "x", span
        ),
        expected,
    )


def test_rolling_mean_keeps_precision_after_large_value_leaves_window(spark):
    rows = [
        (START_TIME, 1e200),
        (START_TIME + timedelta(hours=24), 1.0),
        (START_TIME + timedelta(hours=25), 2.0),
    ]
    rolling_df = rolling_time_mean(
        create_literal_df(spark, rows, SERIES_SCHEMA), "time", "x"
    )
    assert_rows_equal(
        rolling_df.select("span_count", "rolling_mean"),
        [(1, 1e200), (1, 1.0), (2, 1.5)],
    )


@pytest.mark.parametrize("burst", ["0", "id"], ids=["one instant", "one second"])
def test_rolling_mean_spreads_skewed_timestamps_across_partitions(spark, burst):
    micros_expr = f"if(id % 2 = 0, {burst}, id * 100000000)"
    time_expr = f"TIMESTAMP_NTZ '2023-01-01 00:00:00' + INTERVAL '0.000001' SECOND * {micros_expr} AS time"
    skewed_df = spark.range(20_000, numPartitions=2).selectExpr(time_expr, "1D AS x")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rolling_df = rolling_time_mean(skewed_df, "time", "x")
        partition_counts_df = rolling_df.groupBy(F.spark_partition_id()).agg(
            F.count("rolling_mean").alias("rows")
        )
        assert partition_counts_df.agg(F.max("rows")).first()[0] < 20_000 / 4


def test_missing_weeks_are_filled(spark):
    df = create_literal_df(
        spark,
        [(datetime(2025, 1, 5), 1.0), (datetime(2025, 1, 13), 3.0), (None, 9.0)],
        SERIES_SCHEMA,
    )
    weekly_df = fill_gaps(
        resample(df, "time", "week", {"n": F.count("x"), "mean": F.avg("x")}),
        "week",
        zeros=["n"],
    )
    assert_rows_equal(
        weekly_df,
        [
            (date(2024, 12, 30), 1, 1.0),
            (date(2025, 1, 6), 0, None),
            (date(2025, 1, 13), 1, 3.0),
        ],
    )


def test_trailing_mean_is_null_until_window_is_full(spark):
    means_df = spark.range(10, 51, 10).withColumn(
        "mean", trailing_mean("id", ["id"], 4)
    )
    assert_rows_equal(
        means_df, [(10, None), (20, None), (30, None), (40, 25.0), (50, 35.0)]
    )


def test_anomaly_baseline_is_computed_per_series(spark):
    series = {
        "steady": [0.1] * 4,
        "rises": [0.1, 0.2, 0.3, 0.4],
        "falls": [0.1, 0.2, 0.3, 0.0],
        "short": [0.1, 9.0],
    }
    rows = [
        (name, step, x)
        for name, values in series.items()
        for step, x in enumerate(values)
    ]
    alerts_df = flag_baseline_anomalies(
        create_literal_df(spark, rows, "name string, step int, x double"),
        "x",
        "step",
        ["name"],
        3,
    )
    evaluated_df = alerts_df.filter("alert IS NOT NULL").select("name", "step", "alert")
    assert_rows_equal(
        evaluated_df, [("steady", 3, "none"), ("rises", 3, "high"), ("falls", 3, "low")]
    )
