"""Test job outputs and rerun behavior."""

from __future__ import annotations

import json
import re
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse import catalog, cli
from tallyhouse.plans import audit
from tallyhouse.plans.cars.records import run_feature_table
from tallyhouse.plans.deliveries.effects import run_delivery_test
from tallyhouse.plans.measurements import distribution, experiment, preparation, storage
from tallyhouse.plans.product import events, reports
from tallyhouse.plans.product.metrics import REPORT_DATE, REPORT_TIME
from tallyhouse.plans.retail import exploration, revenue, tails
from tallyhouse.runtime.tables import create_literal_df
from tallyhouse.sources.datasets import DELIVERIES, MEASUREMENTS, SchemaError, Source
from tallyhouse.sources.writers import write_by_day
from tests.support import (
    TIMED_ORDERS_SQL,
    UNTRIMMED_CSV_OPTIONS,
    as_tuples,
    assert_rows_equal,
    physical_plan,
    get_reference_sql_path,
    write_rows,
    write_tables,
)

NOON = datetime(2023, 5, 1, 12)
NIGHT = datetime(2023, 5, 1, 3, 59, 59)


def list_subfolders(path) -> set[str]:
    return {entry.name for entry in path.iterdir() if entry.is_dir()}


def stored(path) -> list[tuple]:
    return as_tuples(pq.read_table(path))


def test_daily_brief_is_partitioned_by_date_and_overwritten_on_rerun(
    spark, awkward, tmp_path
):
    for as_of in (REPORT_DATE - timedelta(1), REPORT_DATE, REPORT_DATE):
        reports.run_daily_brief(
            spark, awkward.path("feed_actions"), str(tmp_path), as_of
        )
    for as_of, yesterday in (
        ("2025-03-11", "2025-03-10"),
        ("2025-03-12", "2025-03-11"),
    ):
        ((_, message),) = stored(tmp_path / f"as_of={as_of}" / "message")
        assert (
            f"*{yesterday}*" in message
            and len(stored(tmp_path / f"as_of={as_of}" / "trend")) == 7
        )


@pytest.mark.parametrize(
    ("views", "likes", "rate"),
    [
        (6_400_000, 100_000, "0.01562"),
        (200_000, 3, "0.00002"),
        (200_000, 1, "0.00000"),
        (0, 999, "n/a"),
    ],
)
def test_format_brief_message(spark, views, likes, rate):
    kpis_df = create_literal_df(
        spark,
        [(date(2025, 3, 1), views, likes, 1000)],
        "day date, views int, likes int, dau int",
    )
    assert kpis_df.select(reports.format_brief_message()).first()[0].split("\n") == [
        "METRICS FOR LAST DAY",
        "Key metrics for *2025-03-01*",
        f"Views - {views:,}",
        f"Likes - {likes:,}",
        "DAU - 1,000",
        f"CTR - {rate}",
    ]


def test_business_report_is_partitioned_by_run_date_and_metric(
    spark, awkward, tmp_path
):
    sources = awkward.path("feed_actions"), awkward.path("message_actions")
    previous_rows = as_tuples(
        reports.run_business_report(
            spark, *sources, str(tmp_path), REPORT_TIME - timedelta(1)
        )
    )
    for _ in range(2):
        latest_df = reports.run_business_report(
            spark, *sources, str(tmp_path), REPORT_TIME
        )
    assert_rows_equal(
        latest_df,
        awkward.rows(get_reference_sql_path(reports.business_report).read_text()),
    )
    assert len(list_subfolders(tmp_path / "run_date=2025-03-12")) == 12
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/run_date=2025-03-11").select(
            *latest_df.columns
        ),
        previous_rows,
    )


def test_business_report_recovers_from_partial_write_without_duplicates(
    spark, awkward, tmp_path
):
    expected_df = reports.business_report(spark, awkward.folder)
    expected_df.filter("metric < 'p'").write.partitionBy("metric").parquet(
        f"{tmp_path}/run_date=2025-03-12"
    )
    sources = awkward.path("feed_actions"), awkward.path("message_actions")
    assert_rows_equal(
        reports.run_business_report(spark, *sources, str(tmp_path), REPORT_TIME),
        expected_df,
    )


def test_daily_brief_on_partitioned_feed_prunes_partitions_and_matches_reference(
    spark, awkward, tmp_path
):
    events.run_feed_layout(spark, awkward.path("feed_actions"), f"{tmp_path}/feed")
    daily_source = Source(f"{tmp_path}/feed/days", "daily")
    assert "PartitionFilters: [isnotnull(day" in physical_plan(
        reports.read_last_week(spark, daily_source, REPORT_DATE)
    )
    brief_df = reports.run_daily_brief(
        spark, daily_source, f"{tmp_path}/brief", REPORT_DATE
    )
    assert_rows_equal(
        brief_df,
        awkward.rows(get_reference_sql_path(reports.daily_brief_report).read_text()),
    )


def test_table_profile_infers_schema(spark, tmp_path):
    (tmp_path / "shop.csv").write_text("Unit Price;Sold.At\n1;b\n2;a\n2;a\n10;b\n;\n")
    profile_df = audit.run_table_profile(
        spark, Source(f"{tmp_path}/shop.csv", "csv", {"sep": ";"}), str(tmp_path)
    )
    assert_rows_equal(
        profile_df,
        [
            ("unit_price", "int", 5, 1, 0.2, 3, 1),
            ("sold_at", "string", 5, 1, 0.2, 2, 2),
        ],
    )
    assert_rows_equal(stored(tmp_path / "repeats"), [(2, 5, 1, 2)])
    assert_rows_equal(
        stored(tmp_path / "modes"), [("unit_price", "2"), ("sold_at", "a")]
    )
    summary = "unit_price", 4, 3.75, 4.193249, 1.0, 1.75, 2.0, 4.0, 10.0
    assert_rows_equal(stored(tmp_path / "numbers"), [summary], tolerance=1e-6)


def test_schema_mismatch_raises_before_any_write(spark, awkward, tmp_path):
    feed_path = awkward.path("feed_actions")
    with pytest.raises(SchemaError, match="receiver_id is missing"):
        reports.run_business_report(
            spark, feed_path, feed_path, str(tmp_path), REPORT_TIME
        )
    assert not list_subfolders(tmp_path)


def test_kpi_refresh_includes_late_arriving_rows_and_preserves_older_partitions(
    spark, tmp_path
):
    def make_view_event(event_day, load_day):
        return (
            1,
            1,
            "view",
            datetime(2025, 3, event_day, 9),
            None,
            datetime(2025, 3, load_day, 11),
        )

    def refresh(day):
        kpis_df = reports.run_kpi_refresh(
            spark, source, f"{tmp_path}/kpis", datetime(2025, 3, day, 11)
        )
        return kpis_df.select(
            F.dayofmonth("day"), "views", F.dayofmonth("refreshed_on")
        )

    feed_rows = [
        make_view_event(1, 1),
        make_view_event(1, 9),
        make_view_event(4, 4),
        make_view_event(4, 10),
        make_view_event(4, 11),
    ]
    source = write_tables(tmp_path, {"feed_actions": feed_rows}).path("feed_actions")
    assert_rows_equal(refresh(5), [(1, 1, 5), (4, 1, 5)])
    for _ in range(2):
        assert_rows_equal(refresh(10), [(1, 1, 5), (4, 2, 10)])


def test_failed_kpi_refresh_leaves_table_intact_and_can_be_retried(
    spark, awkward, tmp_path
):
    def refresh(now):
        return reports.run_kpi_refresh(
            spark, f"{tmp_path}/feed", f"{tmp_path}/kpis", now
        )

    rows = awkward.rows("FROM feed_actions")
    (tmp_path / "feed").mkdir()
    for part in (0, 1):
        write_rows(tmp_path / f"feed/{part}.parquet", "feed_actions", rows[part::2])
    *earlier_runs, last_run = reports.REFRESH_TIMES
    rows_before_failure = [as_tuples(refresh(now)) for now in earlier_runs][-1]

    # Corrupt one source file so that the job fails during execution.
    (tmp_path / "feed/1.parquet").write_bytes(b"not a Parquet file")
    with pytest.raises(Exception, match="1.parquet"):
        refresh(last_run)
    kpis_df = spark.read.parquet(f"{tmp_path}/kpis")
    assert_rows_equal(kpis_df.select("day", *kpis_df.columns[:-1]), rows_before_failure)

    write_rows(tmp_path / "feed/1.parquet", "feed_actions", rows[1::2])
    assert_rows_equal(
        refresh(last_run),
        awkward.rows(get_reference_sql_path(reports.daily_kpi_refresh).read_text()),
    )


def test_assignment_reports_users_and_rows_per_bucket_and_arm(spark, tmp_path):
    feed_rows = [
        (user_id, 1, "view", NOON, None, NOON)
        for user_id in (1, 1, 1, 2, 3, 4, 8, None)
    ]
    source = write_tables(tmp_path, {"feed_actions": feed_rows}).path("feed_actions")
    events.run_user_assignment(spark, source, str(tmp_path))
    assert_rows_equal(
        stored(tmp_path / "bucket_sizes"), [(0, 1, 3), (1, 1, 1), (2, 1, 1), (3, 2, 2)]
    )
    assert_rows_equal(stored(tmp_path / "arm_sizes"), [(0, 2, 4), (2, 1, 1), (3, 2, 2)])


def test_retail_exploration_totals_reconcile_and_views_are_registered(
    spark, awkward, tmp_path
):
    for _ in range(2):
        summary = exploration.run_retail_exploration(
            spark, awkward.path("retail_lines"), str(tmp_path)
        ).first()
    assert sum(row[1] for row in stored(tmp_path / "countries")) == summary.line_count
    profile_sql = get_reference_sql_path(exploration.retail_column_profile).read_text()
    assert_rows_equal(
        stored(tmp_path / "nulls"), [row[:5] for row in awkward.rows(profile_sql)]
    )
    expected_revenue = sum(
        row[-1]
        for row in awkward.rows(
            get_reference_sql_path(revenue.weekday_revenue_coverage).read_text()
        )
    )
    for period in ("week", "weekday", "month", "quarter"):
        assert (
            sum(row[-1] for row in stored(tmp_path / f"revenue_by_{period}"))
            == expected_revenue
        )
    cancelled_share_df = spark.sql(
        "SELECT (SELECT count(*) FROM cancelled_lines) / (SELECT count(*) FROM retail_lines)"
    )
    assert cancelled_share_df.first()[0] == summary.cancelled_share


def test_revenue_drilldown_filters_to_one_week(spark, sample):
    daily_sql = get_reference_sql_path(revenue.daily_revenue_drilldown).read_text()
    expected = sample.rows(
        f"FROM ({daily_sql}) WHERE calendar_year = 2022 AND quarter_no = 2 AND iso_week = 20"
    )
    assert expected
    assert_rows_equal(
        revenue.daily_revenue_drilldown(spark, sample.folder, 2022, 2, 20), expected
    )


def test_weekly_revenue_can_be_grouped_by_week_start_date(spark, awkward):
    daily_sql = get_reference_sql_path(revenue.daily_revenue_drilldown).read_text()
    expected = awkward.rows(
        f"SELECT date_trunc('week', day)::DATE, sum(revenue) FROM ({daily_sql}) GROUP BY 1"
    )
    assert_rows_equal(
        revenue.weekly_revenue_trend(spark, awkward.folder, by_monday=True).drop(
            "rolling_mean"
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("page", "positions"),
    [
        ({"length": 5}, slice(5)),
        ({"length": 4, "offset": 700}, slice(700, 704)),
        ({"last": 3}, slice(-3, None)),
    ],
)
def test_sorted_listing_pagination(spark, awkward, page, positions):
    listing = awkward.rows(
        f"{get_reference_sql_path(tails.retail_sorted_listing).read_text()} ORDER BY position_no"
    )
    assert (
        as_tuples(tails.retail_sorted_listing(spark, awkward.folder, **page))
        == listing[positions]
    )


@pytest.fixture
def few_measurements(tmp_path):
    rows = [(1.0, NOON, "a1", 1)] * 3 + [
        (2.0, NOON, "ab", 1),
        (2.0, NOON, "cd", 1),
        (9.0, NIGHT, "ef", 1),
    ]
    rows += [
        (None, NOON, "a1", 1),
        (7.0, NOON + timedelta(hours=1), " ", 1),
        (3.0, None, "a1", 1),
    ]
    return write_tables(tmp_path / "in", {"measurements": rows}).path("measurements")


def test_cleaning_reports_row_counts_per_rule(spark, few_measurements, tmp_path):
    preparation.run_cleaning(spark, few_measurements, str(tmp_path))
    assert_rows_equal(
        stored(tmp_path / "rows"),
        [(1.0, NOON, "a1", 1), (2.0, NOON, "", 1), (2.0, NOON, "", 1)],
    )
    assert [row[2:] for row in sorted(stored(tmp_path / "rules"))] == [
        (3, 0, 6),
        (2, 0, 4),
        (0, 3, 4),
        (1, 0, 3),
    ]


def test_hourly_enrichment_from_json_export(spark, few_measurements, tmp_path):
    storage.run_json_export(spark, few_measurements, f"{tmp_path}/export")
    json_source = Source(f"{tmp_path}/export/records", "jsonl")
    for grain in ("day", "hour"):
        enriched_df = preparation.run_enrichment(
            spark, json_source, f"{tmp_path}/out", grain
        )
    assert (
        enriched_df.columns[-3:] == ["hour", "hour_mean", "hour_median"]
        and enriched_df.count() == 6
    )
    assert_rows_equal(
        stored(tmp_path / "out/figures"),
        [(NOON, 5 / 3, 2.0), (NOON + timedelta(hours=1), 7.0, 7.0)],
    )
    assert [row[2] for row in sorted(stored(tmp_path / "out/steps"))] == [9, 9, 7, 6]
    assert {row[0]: row[3] for row in stored(tmp_path / "out/nulls")} == dict(
        zip(MEASUREMENTS.columns, [1, 1, 0, 9])
    )


def test_json_export_limits_records_per_file_and_overwrites_on_rerun(
    spark, few_measurements, tmp_path
):
    for records_per_file in (100, 4):
        storage.run_json_export(
            spark, few_measurements, f"{tmp_path}/export", records_per_file
        )
    lines_per_file = [
        path.read_text().splitlines()
        for path in (tmp_path / "export/records").glob("*.json")
    ]
    assert sorted(map(len, lines_per_file)) == [1, 4, 4]
    assert all(
        list(json.loads(line)) == ["numeric", "date", "string"]
        for lines in lines_per_file
        for line in lines
    )


def test_day_layout_is_lossless_sorted_and_supports_partition_pruning(
    spark, awkward, tmp_path
):
    for _ in range(2):
        storage.run_day_layout(spark, awkward.path("measurements"), str(tmp_path))
    partitioned_df = spark.read.parquet(f"{tmp_path}/days")
    assert_rows_equal(partitioned_df.drop("day"), awkward.rows("FROM measurements"))
    for path in tmp_path.glob("days/day=2*/*.parquet"):
        timestamps = pq.ParquetFile(path).read()["measured_at"].to_pylist()
        assert timestamps == sorted(timestamps) and {
            f"day={ts.date()}" for ts in timestamps
        } == {path.parent.name}
    assert "PartitionFilters: [isnotnull(day" in physical_plan(
        partitioned_df.filter("day = '2023-03-11'")
    )


def test_large_day_partition_is_written_by_multiple_tasks(spark, tmp_path):
    df = spark.range(8000).selectExpr(
        "TIMESTAMP_NTZ '2023-05-01 00:00:00' + make_dt_interval(0, 0, 0, id) AS time"
    )
    assert len(write_by_day(df, "time", str(tmp_path)).inputFiles()) >= 8


def test_distribution_report_writes_histogram_and_ranges(
    spark, few_measurements, tmp_path
):
    distribution.run_distribution_report(spark, few_measurements, str(tmp_path), bins=2)
    assert_rows_equal(
        stored(tmp_path / "histogram"), [(0, 1.0, 4.0, 4), (1, 4.0, 7.0, 1)]
    )
    assert_rows_equal(
        stored(tmp_path / "ranges"), [(1.1, 6.6, -1.111255, 7.111255)], tolerance=1e-6
    )


def test_split_experiment_detects_and_reports_injected_effect(spark, sample, tmp_path):
    pairwise_df = experiment.run_split_experiment(
        spark, sample.path("measurements"), str(tmp_path), "another salt", 10.0
    )
    assert all(
        row.reject
        for row in pairwise_df.collect()
        if experiment.TREATED_ARM in (row.arm_a, row.arm_b)
    )
    arms = sorted(stored(tmp_path / "arms"))
    buckets = sorted(stored(tmp_path / "buckets"))
    assert [after - before for *_, before, after in arms] == pytest.approx([0, 10, 0])
    assert [size for _, size, *_ in arms] == [
        buckets[0][2] + buckets[1][2],
        buckets[2][2],
        buckets[3][2],
    ]
    ((*_, p_value, variances_differ),) = stored(tmp_path / "variances")
    assert variances_differ == (p_value < 0.05)


def test_delivery_test_accounts_for_all_orders_in_csv_source(spark, awkward, tmp_path):
    orders_df = DELIVERIES.load(spark, awkward.folder)
    orders_df.repartition(3).write.csv(f"{tmp_path}/in", **UNTRIMMED_CSV_OPTIONS)
    csv_result_df = run_delivery_test(
        spark, Source(f"{tmp_path}/in", "csv"), f"{tmp_path}/out"
    )
    assert_rows_equal(
        csv_result_df,
        run_delivery_test(spark, awkward.path("deliveries"), f"{tmp_path}/other"),
    )
    assert list_subfolders(tmp_path / "out") == {
        "verdict",
        "nulls",
        "usage",
        "arms",
        "districts",
    }
    usage = dict(stored(tmp_path / "out/usage"))
    assert (usage["used"], sum(usage.values())) == (
        len(awkward.rows(f"FROM {TIMED_ORDERS_SQL}")),
        orders_df.count(),
    )


def test_feature_names_align_with_feature_arrays(spark, awkward, tmp_path):
    cars = run_feature_table(spark, awkward.path("cars"), str(tmp_path)).collect()
    names = [name for _, name in sorted(stored(tmp_path / "feature_names"))]
    for car in cars:
        assert [
            name for name, x in zip(names[16:], car.features[16:], strict=True) if x
        ] == car.indicators


def test_cli_runs_jobs_and_analyses(spark, awkward, tmp_path, capsys):
    source = f"parquet={awkward.path('feed_actions')}"
    cli.main(
        [
            "run_daily_brief",
            "--source",
            source,
            "--folder",
            f"{tmp_path}/brief",
            "--as-of",
            "2025-03-12",
        ]
    )
    assert "METRICS FOR LAST DAY" in capsys.readouterr().out and list_subfolders(
        tmp_path / "brief"
    ) == {"as_of=2025-03-12"}
    options = ["--thresholds", "5", "50", "--output", f"{tmp_path}/bands"]
    cli.main(["price_band_profile", "--data-dir", awkward.folder, *options])
    assert sorted(row[0] for row in stored(tmp_path / "bands")) == [5, 50]


def test_every_command_has_help(capsys):
    parser = cli.build_parser()
    for arguments in (
        [],
        *[[name] for name in (*catalog.discover_jobs(), *catalog.discover_analyses())],
    ):
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*arguments, "--help"])
        assert "usage: tallyhouse" in capsys.readouterr().out
