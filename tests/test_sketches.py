"""Tests comparing sketch estimates with exact results, including inputs large enough to trigger sampling."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import functions as F

from tallyhouse.operators.joins import union_all
from tallyhouse.operators.sketches import approx_percentiles, approx_rolling_distinct
from tallyhouse.plans.product import audience
from tallyhouse.plans.retail.tails import approx_retail_quantiles
from tests.support import as_tuples, assert_rows_equal, physical_plan


def assert_estimates_close(actual, expected, keys):
    def as_floats(rows):
        return [(*row[:keys], *map(float, row[keys:])) for row in as_tuples(rows)]

    assert_rows_equal(as_floats(actual), as_floats(expected), rel=0.04, tolerance=2)


def test_approx_active_users(spark, tables):
    events_sql = "SELECT event_time, user_id FROM feed_actions UNION SELECT event_time, user_id FROM message_actions"
    users_by_day = tables.groups(
        f"SELECT event_time::DATE, user_id FROM ({events_sql}) WHERE user_id IS NOT NULL"
    )

    def count_active_users(day, window_days):
        return len(
            {
                user
                for offset in range(window_days)
                for user in users_by_day.get(day - timedelta(offset), ())
            }
        )

    expected = [
        (
            day,
            count_active_users(day, 1),
            count_active_users(day, 7),
            count_active_users(day, 30),
        )
        for day in users_by_day
    ]
    assert_estimates_close(
        audience.approx_active_users(spark, tables.folder), expected, keys=1
    )


def test_approx_rolling_distinct_with_high_cardinality(spark):
    day_col = F.date_add(
        F.lit(date(2025, 1, 1)), (F.col("id") % 3 * 2).cast("int")
    ).alias("day")
    result_df = approx_rolling_distinct(
        spark.range(900_000).select("id", day_col), "id", "day", {"one": 1, "three": 3}
    )
    expected = [
        (date(2025, 1, 1), 300_000, 300_000),
        *[(date(2025, 1, d), 300_000, 600_000) for d in (3, 5)],
    ]
    assert_estimates_close(result_df, expected, keys=1)


def test_retention_estimate_is_accurate_for_skewed_status_counts(spark):
    week1, week2, week3 = (date(2025, 1, day) for day in (6, 13, 20))
    id_ranges = {
        week1: (0, 700_000),
        week2: (200_000, 900_000),
        week3: (200_000, 900_003),
    }
    weekly_dfs = [
        spark.range(*bounds).toDF("user_id").withColumn("day", F.lit(day))
        for day, bounds in id_ranges.items()
    ]
    active_users_df = union_all(weekly_dfs)

    expected = [
        (week1, "new", 700_000),
        (week3, "new", 3),
        (week3, "retained", 700_000),
    ]
    expected += [
        (week2, "new", 200_000),
        (week2, "retained", 500_000),
        (week2, "gone", -200_000),
    ]
    assert_rows_equal(audience.estimate_retention(active_users_df, week3), expected)


def test_percentiles_on_uneven_shards_preserve_accuracy_and_scan_parallelism(spark):
    result_df = approx_percentiles(
        spark.range(0, 900_000, 1, 9).union(spark.range(900_000, 1_000_000)),
        "id",
        [1, 50, 95],
    )
    assert "Coalesce" not in physical_plan(result_df)
    assert_rows_equal(
        result_df,
        [(percent, 1_000_000, percent * 10_000.0) for percent in (1, 50, 95)],
        tolerance=1_000,
    )


def test_approx_retail_quantiles(spark, tables):
    groups = tables.groups(
        "SELECT country, measure, x FROM (SELECT country, unit_price::DOUBLE AS unit_price,"
        " quantity::DOUBLE AS quantity FROM retail_lines WHERE country IS NOT NULL)"
        " UNPIVOT (x FOR measure IN (unit_price, quantity))"
    )
    rows = approx_retail_quantiles(spark, tables.folder).collect()
    expected = [
        (*key, percent, len(values))
        for key, values in groups.items()
        for percent in (25, 50, 75, 95, 99)
    ]
    assert_rows_equal([row[:4] for row in rows], expected)
    for country, measure, percent, n, estimate in rows:
        left_rank, right_rank = (
            np.searchsorted(groups[country, measure], estimate, side)
            for side in ("left", "right")
        )
        assert left_rank < right_rank
        assert (
            left_rank <= (percent / 100 + 0.001) * n + 1
            and right_rank >= (percent / 100 - 0.001) * n - 1
        )
