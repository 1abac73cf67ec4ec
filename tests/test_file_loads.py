"""Test file ingestion against Python's CSV and JSON parsers, including reruns and failure recovery."""

from __future__ import annotations

import csv
import json
import math
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tallyhouse.plans.measurements.storage import (
    measurement_json_ingest,
    run_upload_load,
)
from tallyhouse.plans.retail.lines import retail_csv_ingest, run_till_load
from tallyhouse.runtime.session import settings
from tallyhouse.sources import file_loads
from tallyhouse.sources.till_exports import TILL_EXPORT_FORMAT
from tests.support import Interrupted, assert_rows_equal, interrupt, physical_plan

# Synthetic test data: one valid record and one deliberately invalid record.
UPLOAD_BODY = b'[{"numeric": 1}, {"numeric": "x"}]'


def require_pattern_match(pattern, text):
    if not re.fullmatch(pattern, text, re.ASCII):
        raise ValueError(text)
    return text


def within(limit, number):
    if not -limit <= number < limit:
        raise ValueError(number)
    return number


def till_records(file_id, body):
    def parse_bigint(text):
        return within(2**63, int(require_pattern_match(r"[+-]?\d+", text)))

    def parse_price(text):
        return within(
            10**16,
            Decimal(require_pattern_match(r"[+-]?[\d.]+", text)).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            ),
        )

    def parse_timestamp(text):
        return datetime.strptime(
            require_pattern_match(r"\d+/\d+/\d{4} \d+:\d\d", text), "%m/%d/%Y %H:%M"
        )

    parsers = [
        str,
        str,
        str,
        parse_bigint,
        parse_timestamp,
        parse_price,
        parse_bigint,
        str,
    ]
    for line in filter(None, re.split(r"\r?\n", body.decode("latin-1"))[1:]):
        try:
            (fields,) = csv.reader([line.replace("\r", "␍")], strict=True)
            raw_values = [field.replace("␍", "\r") for field in fields]
            values = [
                parse(text) if text else None
                for parse, text in zip(parsers, raw_values, strict=True)
            ]
            yield file_id, True, *values, None
        except (ValueError, ArithmeticError, csv.Error):
            yield file_id, False, *[None] * 8, line


def upload_records(file_id, body):
    def parse_field(record, key):
        value = record.get(key)
        if key == "numeric":
            return (
                float(value)
                if type(value) in (int, float) and math.isfinite(value)
                else None
            )
        if key == "string" or not isinstance(value, str):
            return value if isinstance(value, str) else None
        try:
            return datetime.fromisoformat(
                require_pattern_match(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", value)
            )
        except ValueError:
            return None

    try:
        records = json.loads(body, parse_constant=int)
    except ValueError:
        records = None
    if not isinstance(records, list) or not all(
        isinstance(record, dict) for record in records
    ):
        yield file_id, "bad_file", None, None, None
        return
    for record in records:
        fields = {
            key: parse_field(record, key) for key in ("numeric", "date", "string")
        }
        has_invalid_field = any(
            value is None and record.get(key) is not None
            for key, value in fields.items()
        )
        yield file_id, "bad_field" if has_invalid_field else "ok", *fields.values()


def write_landing_file(landing_dir, file_id, body, name="export"):
    landing_dir.mkdir(exist_ok=True)
    (landing_dir / f"{file_id}_{name}").write_bytes(body)


def make_till_export(num_rows: int) -> bytes:
    """Build a synthetic CSV export that ends with a deliberately malformed line."""
    rows = [f"5{i},P,CAFÉ,{i},1/2/2023 9:00,1.50,,X" for i in range(num_rows)]
    return "\r\n".join(["header", *rows, "broken"]).encode("latin-1")


@pytest.fixture
def streamed_writes(spark, monkeypatch):
    """Fail if a write sorts its records, coalesces scan tasks or leaves small files uncompacted."""
    original_write = file_loads.replace_partitions

    def write_and_check_plan(records_df, path, partition_by):
        original_write(records_df, path, partition_by)
        tables = {"stored": spark.read.parquet(path), "records": records_df}
        (plan,) = spark.sql(
            "EXPLAIN INSERT INTO {stored} SELECT * FROM {records}", **tables
        ).first()
        assert (
            "WriteFiles" in plan and "Sort " not in plan and "Coalesce " not in plan
        ), plan
        assert len(tables["stored"].inputFiles()) <= 2 * (
            spark.sparkContext.defaultParallelism + 1
        )

    monkeypatch.setattr(file_loads, "replace_partitions", write_and_check_plan)


@pytest.fixture
def write_plans(monkeypatch):
    """Capture the physical plan of the DataFrame written by each load."""
    original_write = file_loads.replace_partitions
    plans = []

    def write_spy(records_df, path, partition_by):
        plans.append(physical_plan(records_df))
        original_write(records_df, path, partition_by)

    monkeypatch.setattr(file_loads, "replace_partitions", write_spy)
    return plans


def test_retail_csv_ingest(spark, tables):
    files = tables.rows("SELECT file_id, file_body FROM retail_files")
    assert_rows_equal(
        retail_csv_ingest(spark, tables.folder),
        [record for file in files for record in till_records(*file)],
    )


def test_measurement_json_ingest(spark, tables):
    files = tables.rows("SELECT file_id, file_body FROM measurement_files")
    expected = [record for file in files for record in upload_records(*file)]
    assert_rows_equal(
        measurement_json_ingest(spark, tables.folder), expected, rel=0, tolerance=0
    )


def test_large_export_is_read_in_splits_and_drops_only_header(spark, tmp_path):
    write_landing_file(tmp_path / "in", 1, make_till_export(3000))
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "10000",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }
    with settings(spark, small_split_conf):
        raw_df = file_loads.read_pieces(
            spark, f"{tmp_path}/in", TILL_EXPORT_FORMAT, first=1, last=1
        )
        assert raw_df.select("file_block_start").distinct().count() > 10
        assert_rows_equal(
            run_till_load(spark, f"{tmp_path}/in", f"{tmp_path}/out"),
            till_records(1, make_till_export(3000)),
        )


def test_many_small_exports_are_written_without_sort_or_coalesce(
    spark, tmp_path, streamed_writes
):
    for file_id in range(600):
        write_landing_file(tmp_path / "in", file_id, make_till_export(2))
    expected = [
        record
        for file_id in range(600)
        for record in till_records(file_id, make_till_export(2))
    ]
    assert_rows_equal(
        run_till_load(spark, f"{tmp_path}/in", f"{tmp_path}/out"), expected
    )


def test_many_small_uploads_are_written_without_sort_or_coalesce(
    spark, tmp_path, streamed_writes
):
    # Synthetic test data: a file with one valid and one invalid record, a truncated file and an empty file.
    files = list(enumerate([b'[{"numeric": 1}, {"numeric": "x"}]', b"[", b""] * 300))
    for file in files:
        write_landing_file(tmp_path / "in", *file)
    expected = [record for file in files for record in upload_records(*file)]
    assert_rows_equal(
        run_upload_load(spark, f"{tmp_path}/in", f"{tmp_path}/out"), expected
    )


@pytest.mark.parametrize(
    ("load", "body", "records"),
    [
        (run_upload_load, UPLOAD_BODY, upload_records),
        (run_till_load, make_till_export(2), till_records),
    ],
    ids=["uploads", "exports"],
)
def test_contents_are_not_shuffled_when_file_list_exceeds_broadcast_threshold(
    spark, tmp_path, write_plans, load, body, records
):
    # Three batches: many new files; many new files whose ID range includes an already loaded file and a
    # duplicate; a few new files whose ID range includes many already loaded files.
    batches = [[*range(1, 50), 75], [*range(50, 100), 60], [0, 100]]
    delivered_ids = set()
    for batch_index, file_ids in enumerate(batches):
        for position, file_id in enumerate(file_ids):
            write_landing_file(
                tmp_path / "in",
                file_id,
                body,
                name=f"café #{batch_index} [{position}] 5%+",
            )
        delivered_ids.update(file_ids)
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
            loaded_df = load(spark, f"{tmp_path}/in", f"{tmp_path}/out")
        assert_rows_equal(
            loaded_df,
            [record for file_id in delivered_ids for record in records(file_id, body)],
        )
        assert (
            "Scan text" in write_plans[batch_index]
            and "hashpartitioning" not in write_plans[batch_index]
        )


@pytest.mark.parametrize("earlier", [[3], [2, 3, 4]])
def test_each_file_is_loaded_once_with_broadcast_disabled(spark, tmp_path, earlier):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for file_ids in (earlier, range(1, 6)):
            for file_id in file_ids:
                write_landing_file(
                    tmp_path / "in",
                    file_id,
                    UPLOAD_BODY,
                    name=f"one of {len(file_ids)}",
                )
            expected = [
                record
                for file_id in file_ids
                for record in upload_records(file_id, UPLOAD_BODY)
            ]
            assert_rows_equal(
                run_upload_load(spark, f"{tmp_path}/in", f"{tmp_path}/out"), expected
            )


@pytest.mark.parametrize("step", ["_landed_files", "read_pieces"])
def test_file_arriving_during_load_is_deferred_to_next_run(
    spark, tmp_path, monkeypatch, step
):
    def load_and_count():
        return (
            run_upload_load(spark, f"{tmp_path}/in", f"{tmp_path}/out")
            .groupBy("file_id")
            .count()
        )

    def add_file_then_run_step(*args):
        write_landing_file(tmp_path / "in", 2, UPLOAD_BODY)
        return original_step(*args)

    original_step = getattr(file_loads, step)
    monkeypatch.setattr(file_loads, step, add_file_then_run_step)
    write_landing_file(tmp_path / "in", 1, UPLOAD_BODY)
    write_landing_file(tmp_path / "in", 3, UPLOAD_BODY)
    assert_rows_equal(load_and_count(), [(1, 2), (3, 2)])
    assert_rows_equal(load_and_count(), [(1, 2), (2, 2), (3, 2)])


def test_reruns_load_each_file_once(spark, tmp_path):
    def load_and_count():
        return (
            run_till_load(spark, f"{tmp_path}/in", f"{tmp_path}/out")
            .groupBy("file_id")
            .count()
        )

    write_landing_file(tmp_path / "in", 5, make_till_export(2))
    assert_rows_equal(load_and_count(), [(5, 3)])
    assert_rows_equal(load_and_count(), [(5, 3)])
    write_landing_file(tmp_path / "in", 5, make_till_export(2), name="sent again")
    write_landing_file(tmp_path / "in", 1, make_till_export(1))
    write_landing_file(tmp_path / "in", 9, make_till_export(3))
    write_landing_file(
        tmp_path / "in", 9, make_till_export(3), name="sent twice at once"
    )
    assert_rows_equal(load_and_count(), [(1, 2), (5, 3), (9, 4)])

    assert (
        spark.read.parquet(f"{tmp_path}/out/records/outcome=accepted")
        .filter("quantity >= 0")
        .count()
        == 6
    )
    quarantined_df = spark.read.parquet(
        f"{tmp_path}/out/records/outcome=quarantined"
    ).select("file_id", "raw_line")
    assert_rows_equal(quarantined_df, [(1, "broken"), (5, "broken"), (9, "broken")])


@pytest.mark.parametrize(
    ("owner", "step"), [(file_loads, "replace_table"), (file_loads.folders, "set_flag")]
)
def test_interrupted_load_recovers_without_duplicates(
    spark, tmp_path, monkeypatch, owner, step
):
    write_landing_file(tmp_path / "in", 1, b'[{"numeric": 1}, {"numeric": "x"}]')
    with monkeypatch.context() as patch, pytest.raises(Interrupted):
        patch.setattr(owner, step, interrupt)
        run_upload_load(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    write_landing_file(tmp_path / "in", 2, b"[")
    loaded_df = run_upload_load(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert_rows_equal(
        loaded_df.select("file_id", "status"),
        [(1, "ok"), (1, "bad_field"), (2, "bad_file")],
    )


def test_zero_byte_file_is_quarantined_once(spark, tmp_path):
    write_landing_file(tmp_path / "in", 1, b"", name="an empty 100%")
    for _ in range(2):
        assert_rows_equal(
            run_upload_load(spark, f"{tmp_path}/in", f"{tmp_path}/out"),
            [(1, "bad_file", None, None, None)],
        )


def test_duplicate_key_in_invalid_value_nulls_only_that_field(spark, tmp_path):
    write_landing_file(
        tmp_path / "in",
        1,
        b'[{"numeric":1,"string":"a"},{"numeric":{"a":1,"a":2},"string":"b"}]',
        name="a b%",
    )
    loaded_df = run_upload_load(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert_rows_equal(
        loaded_df, [(1, "ok", 1.0, None, "a"), (1, "bad_field", None, None, "b")]
    )
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_file_name_without_id_raises(spark, tmp_path):
    (tmp_path / "stray.json").write_text("[]")
    with pytest.raises(Exception, match="stray.json is not named"):
        run_upload_load(spark, str(tmp_path), f"{tmp_path}/out")
