"""Tests for column pruning, predicate pushdown and partition pruning in analysis plans."""

from __future__ import annotations

import re
from datetime import UTC, datetime

import pytest

from tallyhouse import catalog
from tallyhouse.plans.product import reports
from tallyhouse.sources.datasets import FEED_ACTIONS, MESSAGE_ACTIONS, Source
from tests.support import physical_plan, write_rows


@pytest.mark.parametrize(
    ("name", "columns", "pushed"),
    [
        ("user_weekly_status", {"user_id", "event_time"}, "IsNotNull(user_id)"),
        ("ctr_alerts", {"action_name", "event_time"}, ""),
        ("approx_active_users", {"user_id", "event_time"}, "IsNotNull(user_id)"),
        ("cancellation_summary", {"invoice_no"}, ""),
        (
            "countries_without_cancellations",
            {"invoice_no", "country"},
            "IsNotNull(country)",
        ),
        (
            "price_band_profile",
            {"stock_code", "quantity", "unit_price"},
            "GreaterThan(unit_price,1000.00)",
        ),
        (
            "measurement_exact_quantiles",
            {"numeric_value"},
            "GreaterThanOrEqual(numeric_value",
        ),
        ("character_frequency", {"string_value"}, "IsNotNull(string_value)"),
        (
            "mean_sample_size",
            {"delivery_time", "district", "experiment_group"},
            "In(experiment_group",
        ),
        ("car_train_test_split", {"car_id"}, ""),
    ],
)
def test_scans_prune_columns_and_push_down_filters(
    spark, sample, name, columns, pushed
):
    plan = physical_plan(catalog.discover_analyses()[name](spark, sample.folder))
    assert (
        set(re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan))))
        == columns
    )
    assert pushed in " ".join(re.findall(r"PushedFilters: (.*)", plan))


def test_business_report_prunes_partitions_for_recent_metrics(
    spark, tmp_path, monkeypatch
):
    times = [datetime(2025, 3, day, 9) for day in range(1, 14)]
    sources = []
    for dataset, action_values in (
        (FEED_ACTIONS, (1, "view")),
        (MESSAGE_ACTIONS, (2,)),
    ):
        for time in times:
            partition_dir = tmp_path / dataset.name / f"day={time.date()}"
            partition_dir.mkdir(parents=True)
            write_rows(
                partition_dir / "rows.parquet",
                dataset.name,
                [(1, *action_values, time, "ios", time)],
            )
        sources.append(
            dataset.reader(spark, Source(str(tmp_path / dataset.name), "daily"))
        )
    monkeypatch.setattr(reports, "checkpoint", lambda df: df)
    metric_dfs = reports.compute_business_metrics(*sources, datetime(2025, 3, 12, 11))
    for name, start_date in {
        "actions": "2025-03-11",
        "senders_by_os": "2025-03-11",
        "message_users": "2025-03-05",
    }.items():
        assert (
            start_date
            in re.search(r"PartitionFilters: (.*)", physical_plan(metric_dfs[name]))[1]
        )


def test_report_date_defaults_to_today(spark, empty, tmp_path):
    days = {datetime.now(UTC).date()}
    reports.run_daily_brief(spark, empty.path("feed_actions"), str(tmp_path))
    assert any(
        (tmp_path / f"as_of={day}").exists()
        for day in days | {datetime.now(UTC).date()}
    )


@pytest.mark.parametrize("page", [{"length": 5}, {"last": 5}])
def test_listing_head_and_tail_avoid_full_sort(spark, sample, page):
    listing_df = catalog.discover_analyses()["retail_sorted_listing"](
        spark, sample.folder, **page
    )
    assert "TakeOrderedAndProject" in physical_plan(listing_df)
