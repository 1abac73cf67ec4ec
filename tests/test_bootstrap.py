"""Test the quantile bootstrap against explicit resampling in NumPy."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from tallyhouse.operators import ranks
from tallyhouse.operators.bootstrap import quantile_ab_test, quantile_replicates
from tallyhouse.plans.deliveries.design import aa_bootstrap_check
from tallyhouse.plans.deliveries.effects import (
    bootstrap_quantile_replicates,
    delivery_ab_test,
    district_full_size_bootstrap,
)
from tallyhouse.runtime.session import settings
from tallyhouse.runtime.tables import create_literal_df
from tallyhouse.runtime.workspace import snapshot
from tests.support import (
    TIMED_ORDERS_SQL,
    as_tuples,
    assert_rows_equal,
    ks_distance,
    physical_plan,
    write_tables,
)

ARM_TIMES_SQL = f"SELECT experiment_group, delivery_time FROM {TIMED_ORDERS_SQL}"


def reference_bootstrap_quantiles(
    values, draws, seed, probability=0.9, replicates=3000
):
    rng = np.random.default_rng(seed)
    batches = (
        rng.choice(values, (100, draws or len(values)))
        for _ in range(replicates // 100)
    )
    return np.concatenate(
        [np.quantile(batch, probability, axis=1) for batch in batches]
    )


def assert_interval(row, is_significant, control, test, draws):
    assert row.effect == pytest.approx(
        np.quantile(test, 0.9) - np.quantile(control, 0.9), abs=1e-9
    )
    differences = reference_bootstrap_quantiles(
        test, draws, 1
    ) - reference_bootstrap_quantiles(control, draws, 2)
    bounds = np.quantile(differences, [0.005, 0.06, 0.94, 0.995])
    assert bounds[0] - 1e-9 <= row.ci_low <= bounds[1] + 1e-9
    assert bounds[2] - 1e-9 <= row.ci_high <= bounds[3] + 1e-9
    assert is_significant == (row.ci_low > 0 or row.ci_high < 0)


@pytest.mark.parametrize(
    ("rows", "draws", "probability"),
    [
        (5000, 400, 0.9),
        (2000, None, 0.5),
        (3, None, 0.9),
        (40, 1, 0.9),
        (40, 7, 1.0),
        (40, 7, 0.0),
        (1, None, 0.9),
    ],
)
def test_replicates_match_reference_bootstrap_distribution(
    spark, rows, draws, probability
):
    values = np.random.default_rng(rows).lognormal(size=rows)
    df = create_literal_df(spark, zip(values), "x double")
    replicates = quantile_replicates(
        df, "x", probability=probability, replicates=6000, draws=draws
    ).toPandas()
    assert sorted(replicates.replicate) == list(range(1, 6001))
    assert np.allclose(replicates.estimate, np.quantile(values, probability))
    assert (
        ks_distance(
            replicates.statistic.round(9),
            reference_bootstrap_quantiles(values, draws, 0, probability, 12_000).round(
                9
            ),
        )
        < 0.03
    )


def test_replicates_depend_on_seed_and_group_but_not_row_order(spark):
    df = create_literal_df(
        spark,
        [(arm, float(x)) for arm in "ab" for x in range(500)],
        "arm string, x double",
    )

    def draw_replicates(input_df, seed):
        replicates = quantile_replicates(
            input_df, "x", ["arm"], draws=None, seed=seed
        ).toPandas()
        return replicates.pivot(index="replicate", columns="arm", values="statistic")

    baseline = draw_replicates(df, 5)
    assert baseline.equals(draw_replicates(df.repartition(7), 5))
    assert (
        abs(baseline.a.corr(baseline.b)) < 0.1
        and abs(baseline.a.corr(draw_replicates(df, 6).a)) < 0.1
    )


@pytest.mark.parametrize(
    ("test_times", "expected"),
    [
        ([39.0] * 4, (3, 4, 45.0, 39.0, -6.0, -6.0, -6.0, True)),
        ([45.0] * 4, (3, 4, 45.0, 45.0, 0.0, 0.0, 0.0, False)),
        ([], (3, 0, 45.0, None, None, None, None, None)),
    ],
    ids=["an effect", "an interval that only touches zero", "an empty arm"],
)
def test_quantile_ab_test_significance(spark, test_times, expected):
    df = create_literal_df(
        spark,
        [("control", 45.0)] * 3 + [("test", x) for x in test_times],
        "arm string, x double",
    )
    assert_rows_equal(quantile_ab_test(df, "x", "arm"), [expected])


def test_bootstrap_quantile_replicates(spark, tables):
    replicates = bootstrap_quantile_replicates(spark, tables.folder).toPandas()
    arms = tables.groups(ARM_TIMES_SQL)
    assert replicates.groupby("arm").replicate.nunique().to_dict() == dict.fromkeys(
        arms, 1000
    )
    for arm, times in arms.items():
        assert (
            ks_distance(
                replicates.p90[replicates.arm == arm].round(9),
                reference_bootstrap_quantiles(times, 10_000, 0).round(9),
            )
            < 0.08
        )


def test_delivery_ab_test(spark, tables):
    (row,), arms = delivery_ab_test(spark, tables.folder).collect(), tables.groups(
        ARM_TIMES_SQL
    )
    assert (row.n_control, row.n_test) == (
        len(arms.get("control", ())),
        len(arms.get("test", ())),
    )
    if arms:
        assert_interval(row, row.has_effect, arms["control"], arms["test"], 10_000)
    else:
        assert set(row[2:]) == {None}


def test_district_full_size_bootstrap(spark, tables):
    groups = tables.groups(
        f"SELECT district, experiment_group, delivery_time FROM {TIMED_ORDERS_SQL}"
    )
    rows = district_full_size_bootstrap(spark, tables.folder).collect()
    districts_with_both_arms = {
        district
        for district, _ in groups
        if {(district, "control"), (district, "test")} <= set(groups)
    }
    assert sorted(row.district for row in rows) == sorted(
        districts_with_both_arms - {None}
    )
    for row in rows:
        control = groups[row.district, "control"]
        test = groups[row.district, "test"]
        assert (row.n_control, row.n_test) == (len(control), len(test))
        assert_interval(row, row.has_effect, control, test, None)


def test_aa_bootstrap_check(spark, tables):
    result_df = aa_bootstrap_check(spark, tables.folder)
    rows = sorted(result_df.collect())
    assert [row.split_no for row in rows] == list(range(1, 1001))
    rejection_rate = sum(bool(row.reject) for row in rows) / 1000
    assert rejection_rate < 0.08 and as_tuples(
        result_df.select("false_positive_rate").distinct()
    ) == [(rejection_rate,)]
    orders = tables.rows(
        f"SELECT order_id, delivery_time FROM {TIMED_ORDERS_SQL} AND experiment_group = 'control'"
    )
    for row in rows[::111] if orders else ():
        arms = [], []
        for order_id, time in orders:
            arms[
                hashlib.md5(f"{order_id}-{row.split_no}".encode()).digest()[-1] % 2
            ].append(time)
        assert_interval(row, row.reject, *arms, None)


def test_aa_splits_of_fractional_times_are_aggregated_before_shuffle(
    spark, tmp_path, monkeypatch
):
    times = np.random.default_rng(0).lognormal(3.5, 0.02, 2000)
    orders = [
        (order_id, time, "north", "control") for order_id, time in enumerate(times)
    ]
    plans = []

    def snapshot_spy(df, **kwargs):
        plans.append(re.findall(r"(?m)^\(\d+\) (\w+)", physical_plan(df)))
        return snapshot(df, **kwargs)

    monkeypatch.setattr(ranks, "snapshot", snapshot_spy)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        rows = aa_bootstrap_check(
            spark, write_tables(tmp_path, {"deliveries": orders}).folder, splits=10
        ).collect()

    # Each pass repartitions the orders, sorts them and then explodes them into one row per split.
    operators_after_explode = re.findall(
        r"Exchange Sort Generate (?:Project |Filter )*(\w+)",
        " ".join(map(" ".join, plans)),
    )
    assert operators_after_explode == ["HashAggregate", "HashAggregate"]
    for row in rows:
        assignments = np.array(
            [
                hashlib.md5(f"{order[0]}-{row.split_no}".encode()).digest()[-1] % 2
                for order in orders
            ]
        )
        expected_effect = np.quantile(times[assignments == 1], 0.9) - np.quantile(
            times[assignments == 0], 0.9
        )
        assert row.effect == pytest.approx(expected_effect, abs=1e-9)
