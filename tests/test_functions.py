"""Test column expressions against Python reference implementations and published statistical tables."""

from __future__ import annotations

import hashlib
from datetime import date, datetime, timedelta
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import distributions, times
from tallyhouse.functions.numeric import mean, population_variance, sample_variance
from tallyhouse.functions.randomness import md5_bucket, uniform
from tallyhouse.runtime.session import settings
from tallyhouse.runtime.tables import create_literal_df
from tests.support import as_tuples


def evaluate_expression(spark, data_type, values, expression):
    df = create_literal_df(spark, [(value,) for value in values], f"x {data_type}")
    return [value for (value,) in as_tuples(df.select(expression))]


@pytest.mark.parametrize("buckets", [1, 2, 3, 4, 7, 16, 1000, 2**31 - 1])
def test_md5_bucket_uses_full_digest(spark, buckets):
    unit_ids = [*range(-3, 60), 2**63 - 1]
    expected = [
        int(hashlib.md5(f"{unit_id}-salt".encode()).hexdigest(), 16) % buckets
        for unit_id in unit_ids
    ]
    assert evaluate_expression(
        spark, "bigint", [*unit_ids, None], md5_bucket("x", "salt", buckets)
    ) == [*expected, None]


def test_uniform_draws_are_uniform_and_independent_between_seeds(spark):
    draws = np.array(
        as_tuples(
            spark.range(40_000).select(uniform("id", seed=1), uniform("id", seed=2))
        )
    )
    assert np.abs(np.sort(draws[:, 0]) - np.linspace(0, 1, len(draws))).max() < 0.01
    assert abs(np.corrcoef(draws.T)[0, 1]) < 0.02
    assert abs(np.corrcoef(draws[1:, 0], draws[:-1, 0])[0, 1]) < 0.02


def test_moments_of_constant_column_are_exact(spark):
    constant_df = spark.range(0, 1001, 1, 7).select(F.lit(0.1).alias("x"))
    assert constant_df.agg(
        mean("x"), population_variance("x"), sample_variance("x")
    ).first() == (0.1, 0.0, 0.0)
    assert constant_df.limit(1).agg(sample_variance("x")).first() == (None,)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_calendar_arithmetic_ignores_session_time_zone(spark, zone):
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 1, 5),
        datetime(2024, 11, 3, 1, 59),
        datetime(1969, 12, 28, 23, 1, 0, 7),
    ]
    expected = {
        "hour": [ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps],
        "day": [ts.date() for ts in timestamps],
        "week": [ts.date() - timedelta(ts.weekday()) for ts in timestamps],
        "month": [ts.date().replace(day=1) for ts in timestamps],
    }
    micros = [
        (ts - datetime(1970, 1, 1)) // timedelta(microseconds=1) for ts in timestamps
    ]
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        for grain, starts in expected.items():
            assert (
                evaluate_expression(
                    spark, "timestamp_ntz", timestamps, times.period_start("x", grain)
                )
                == starts
            )
        assert (
            evaluate_expression(
                spark, "timestamp_ntz", timestamps, times.hour_start("x")
            )
            == expected["hour"]
        )
        assert (
            evaluate_expression(
                spark, "timestamp_ntz", timestamps, times.epoch_micros("x")
            )
            == micros
        )


def test_timestamp_parsing_requires_exact_format(spark):
    invalid = [
        "2/29/2023 1:00",
        "13/1/2023 1:00",
        "1/1/2023 1:60",
        "1/1/0000 1:00",
        "1/1/2023 1:00\n",
        "١/1/2023 1:00",
    ]
    parsed = evaluate_expression(
        spark, "string", ["2/29/2024 0:05", *invalid], times.parse_us_timestamp("x")
    )
    assert parsed == [datetime(2024, 2, 29, 0, 5), *[None] * len(invalid)]
    invalid = [
        "2024-01-01 24:00:00",
        "2024-01-01 00:00:00.5",
        "2024-01-01",
        " 2024-01-01 00:00:00",
    ]
    parsed = evaluate_expression(
        spark,
        "string",
        ["2024-12-31 23:59:59", *invalid],
        times.parse_iso_timestamp("x"),
    )
    assert parsed == [datetime(2024, 12, 31, 23, 59, 59), *[None] * len(invalid)]


def test_calendar_fields_pair_iso_week_with_calendar_year(spark):
    fields = F.struct(*times.calendar_fields("x").values())
    assert list(
        evaluate_expression(spark, "date", [date(2011, 1, 2)], fields)[0].values()
    ) == [2011, 1, 1, 2, 52, 6]


def test_unknown_time_grain_raises():
    with pytest.raises(ValueError, match="fortnight"):
        times.get_time_grain("fortnight")


def test_normal_quantile_and_cdf_match_reference(spark):
    probabilities = [1e-300, 1e-13, 1e-5, 0.07, 0.075, 0.3, 0.5, 0.975, 1 - 1e-12]
    z_scores = [NormalDist().inv_cdf(p) for p in probabilities]
    result_df = distributions.with_normal_quantile(
        create_literal_df(spark, zip(probabilities), "x double"), "z", F.col("x")
    )
    assert [row.z for row in result_df.collect()] == pytest.approx(z_scores, 1e-13)
    cdf_values = evaluate_expression(
        spark, "double", z_scores, distributions.normal_cdf(F.col("x"))
    )
    assert cdf_values == pytest.approx(probabilities, rel=1e-9, abs=0)


@pytest.mark.parametrize(
    ("statistic", "between", "within", "tail"),
    [
        (4 / 3, 2, 6, 0.331816),
        (4.964603, 1, 10, 0.05),
        (4.102685, 5, 20, 0.01),
        (2.604909, 3, 10**13, 0.05),
        (0.0, 2, 5, 1),
    ],
)
def test_f_sf_matches_published_tables(spark, statistic, between, within, tail):
    expression = distributions.f_sf(F.col("x"), F.lit(between), F.lit(within))
    assert evaluate_expression(spark, "double", [statistic, None], expression) == [
        pytest.approx(tail, abs=1e-6),
        None,
    ]


def test_kolmogorov_sf_matches_published_tables(spark):
    expected = {0.0: 1.0, 0.3: 0.999991, 0.5: 0.963945, 0.99999999: 0.27}
    expected |= {1.0: 0.27, 1.358099: 0.05, 2.0: 0.000671, 90.0: 0}
    actual = evaluate_expression(
        spark, "double", expected, distributions.kolmogorov_sf(F.col("x"))
    )
    assert actual == pytest.approx(list(expected.values()), abs=1e-6)


@pytest.mark.parametrize(
    ("alpha", "groups", "degrees", "point"),
    [
        (0.05, 2, 1, 17.97),
        (0.05, 10, 1, 49.07),
        (0.05, 5, 2, 10.88),
        (0.05, 3, 6, 4.339),
        (0.05, 4, 20, 3.958),
        (0.01, 8, 60, 5.253),
        (0.05, 20, 120, 5.126),
        (0.05, 3, 10**12, 3.314),
        (0.05, 100, 10**7, 6.085),
    ],
)
def test_studentized_range_matches_published_tables(
    spark, alpha, groups, degrees, point
):
    assert distributions.studentized_range_critical_value(
        alpha, groups, degrees
    ) == pytest.approx(point, rel=3e-4)
    expression = distributions.studentized_range_sf(F.col("x"), groups, degrees)
    assert evaluate_expression(
        spark, "double", [0.0, point, 1e9], expression
    ) == pytest.approx([1, alpha, 0], abs=1e-4)
