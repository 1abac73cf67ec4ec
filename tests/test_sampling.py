"""Tests that samples, train/test splits and jitter have the expected size and distribution."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
from tallyhouse.plans.cars.records import car_train_test_split
from tallyhouse.plans.deliveries.shape import delivery_jitter
from tallyhouse.plans.measurements.distribution import measurement_random_sample
from tallyhouse.plans.measurements.experiment import equal_size_group_sample
from tallyhouse.runtime.session import settings
from tallyhouse.sources.datasets import MEASUREMENTS
from tests.support import as_tuples, assert_rows_equal, ks_distance

ARM_ASSIGNMENTS_SQL = """
    SELECT coalesce(nullif(('0x' || right(md5(user_id || '-exp_mess_1'), 1))::INT % 4, 1), 0), *
    FROM measurements WHERE user_id IS NOT NULL AND isfinite(numeric_value)
"""


def assert_representative_sample(sample_rows, population, sample_size, max_ks_distance):
    def count_normalized_rows(rows):
        return Counter(repr(row).replace("-0.0", "0.0") for row in rows)

    assert len(sample_rows) == min(sample_size, len(population))
    assert count_normalized_rows(sample_rows) <= count_normalized_rows(population)
    for sample_col, population_col in zip(zip(*sample_rows), zip(*population)):
        assert (
            ks_distance(
                *[
                    [x for x in col if x is not None]
                    for col in (sample_col, population_col)
                ]
            )
            < max_ks_distance
        )


def test_random_sample(spark, tables):
    sample_rows = as_tuples(measurement_random_sample(spark, tables.folder))
    assert_representative_sample(
        sample_rows, tables.rows("FROM measurements"), 1000, 0.08
    )


def test_equal_size_group_sample(spark, tables):
    sample_rows = as_tuples(equal_size_group_sample(spark, tables.folder))
    population = tables.rows(ARM_ASSIGNMENTS_SQL)
    for arm in range(4):
        assert_representative_sample(
            *[
                [row for row in rows if row[0] == arm]
                for rows in (sample_rows, population)
            ],
            1500,
            0.07,
        )


def test_train_test_split(spark, tables):
    assignments = sorted(as_tuples(car_train_test_split(spark, tables.folder)))
    assert [(car_id,) for car_id, _ in assignments] == tables.rows(
        "SELECT car_id FROM cars ORDER BY 1"
    )
    for subset in (assignments, assignments[: len(assignments) // 2], assignments[::3]):
        counts = Counter(split for _, split in subset)
        assert set(counts) <= {"train", "test"}
        assert (
            abs(counts["test"] - len(subset) / 10) <= 1.5 * math.sqrt(len(subset)) + 2
        )


def test_jitter(spark, tables):
    jittered_rows = as_tuples(delivery_jitter(spark, tables.folder))
    select_clause = "SELECT order_id, district, experiment_group, if(isfinite(delivery_time), delivery_time, NULL)"
    assert_rows_equal(
        [row[:4] for row in jittered_rows],
        tables.rows(f"{select_clause} FROM deliveries"),
    )
    assert all(
        (time is None) == (jittered_time is None)
        for *_, time, jittered_time in jittered_rows
    )
    offsets = {
        (order_id, jittered_time - time)
        for order_id, *_, time, jittered_time in jittered_rows
        if time is not None
    }
    assert len(offsets) == len(dict(offsets))
    if offsets:
        values = list(dict(offsets).values())
        assert max(map(abs, values)) <= 0.5
        assert ks_distance(values, np.linspace(-0.5, 0.5, 10_001)) < 3 / math.sqrt(
            len(values)
        )
