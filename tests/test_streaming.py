"""Tests that streaming output matches the batch result regardless of arrival order or restarts."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.sources import keyed_table
from tallyhouse.sources.datasets import FEED_ACTIONS, MEASUREMENTS
from tallyhouse.streaming import measurements, product
from tallyhouse.streaming.inputs import replay_as_stream, read_parquet_stream
from tallyhouse.streaming.jobs import STREAMS, run_stream
from tests.support import (
    assert_rows_equal,
    interrupt,
    get_reference_sql_path,
    write_rows,
)

EXPECTED_SQL = {
    "hourly_feed_activity": get_reference_sql_path(
        product.stream_hourly_feed_activity
    ).read_text(),
    "daily_kpis": get_reference_sql_path(product.stream_daily_kpis).read_text(),
    "hourly_senders": get_reference_sql_path(product.stream_hourly_senders).read_text(),
    "first_days": "SELECT user_id, min(event_time)::DATE FROM feed_actions WHERE user_id IS NOT NULL GROUP BY 1",
    "measurement_metrics": get_reference_sql_path(
        measurements.stream_measurement_metrics
    ).read_text(),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_recovers_from_failure_without_data_loss_or_duplicates(
    spark, awkward, tmp_path, monkeypatch, name
):
    dataset = STREAMS[name][0]
    input_dir = tmp_path / "events"
    rows = awkward.rows(f"FROM {dataset.name}")
    input_dir.mkdir()

    def write_batch_and_run(batch_index):
        write_rows(
            input_dir / f"{batch_index}.parquet", dataset.name, rows[batch_index::3]
        )
        return run_stream(
            spark, name, str(input_dir), f"{tmp_path}/job", files_per_batch=1
        )

    write_batch_and_run(0)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Interrupted"
    ):
        patch.setattr(keyed_table, "replace_partitions", interrupt)
        write_batch_and_run(1)
    assert_rows_equal(write_batch_and_run(2), awkward.rows(EXPECTED_SQL[name]))


def test_running_job_processes_new_files(spark, awkward, tmp_path):
    input_dir = tmp_path / "events"
    rows = awkward.rows("FROM measurements")
    input_dir.mkdir()
    stream_df = read_parquet_stream(spark, MEASUREMENTS, str(input_dir))
    job = measurements.start_measurement_metrics(
        stream_df, f"{tmp_path}/job", every="200 milliseconds"
    )
    try:
        for batch_index, batch_rows in enumerate([rows[:1000], rows[500:]]):
            write_rows(tmp_path / "arriving.parquet", "measurements", batch_rows)
            (tmp_path / "arriving.parquet").rename(input_dir / f"{batch_index}.parquet")
            for query in job.queries:
                query.processAllAvailable()
    finally:
        job.stop()
    expected = awkward.rows(EXPECTED_SQL["measurement_metrics"])
    assert_rows_equal(job.table.read(spark), expected)
    assert spark.read.parquet(f"{tmp_path}/job/cleaned").count() == sum(
        row[1] for row in expected
    )


def test_stored_table_is_replayed_in_multiple_micro_batches(spark, awkward, tmp_path):
    stream_df = replay_as_stream(spark, FEED_ACTIONS, awkward.path("feed_actions"))
    job = product.start_hourly_feed_activity(stream_df, str(tmp_path))
    job.wait()
    batch_sizes = [progress.numInputRows for progress in job.queries[0].recentProgress]
    assert len(batch_sizes) == 3 and sum(batch_sizes) == len(
        awkward.rows("FROM feed_actions")
    )


def test_watermark_drops_late_events_and_evicts_state(spark, tmp_path):
    def write_batch_and_run(batch_index, *visits):
        events = [(user, datetime(2025, 3, day, 12)) for user, day in visits]
        write_rows(
            input_dir / f"{batch_index}.parquet",
            "feed_actions",
            [(u, 1, "view", t, None, t) for u, t in events],
        )
        stream_df = read_parquet_stream(spark, FEED_ACTIONS, str(input_dir))
        job = product.start_daily_kpis(stream_df, f"{tmp_path}/job", lateness="3 days")
        job.wait()
        return job

    input_dir = tmp_path / "events"
    input_dir.mkdir()
    write_batch_and_run(0, (1, 1), (2, 1), (1, 8), (1, 10))
    job = write_batch_and_run(1, (3, 1), (1, 8), (3, 8))
    assert_rows_equal(
        job.table.read(spark).selectExpr("day(day)", "views", "dau"),
        [(1, 2, 2), (8, 3, 2), (10, 1, 1)],
    )
    assert sorted(
        state.numRowsTotal for state in job.queries[0].lastProgress.stateOperators
    ) == [2, 3]


def test_upserts_only_users_whose_first_day_changed(spark, tmp_path, monkeypatch):
    upserts, input_dir = [], tmp_path / "events"
    input_dir.mkdir()
    monkeypatch.setattr(
        keyed_table.KeyedTable,
        "upsert",
        lambda _, df, **__: upserts.append(sorted(df.collect())),
    )
    for batch_index, visits in enumerate(
        [[(1, 5), (2, 5)], [(1, 5), (2, 9)], [(1, 6), (2, 3), (3, 7)]]
    ):
        events = [(user, datetime(2025, 3, day)) for user, day in visits]
        write_rows(
            input_dir / f"{batch_index}.parquet",
            "feed_actions",
            [(u, 1, "view", t, None, t) for u, t in events],
        )
        job = product.start_first_days(
            read_parquet_stream(spark, FEED_ACTIONS, str(input_dir)), f"{tmp_path}/job"
        )
        job.wait()
    assert [[(user, day.day) for user, day in rows] for rows in upserts] == [
        [(1, 5), (2, 5)],
        [(2, 3), (3, 7)],
    ]
    assert any(
        "rocksdb" in name
        for name in job.queries[0].lastProgress.stateOperators[0].customMetrics
    )
