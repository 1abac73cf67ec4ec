"""Incremental, exactly-once file ingestion.

Files land as ``<landing>/<file id>_<any name>`` and are immutable; in-progress uploads have a name that
starts with a dot. A load writes its records to ``records/outcome=accepted`` and
``records/outcome=quarantined``, records its files in ``ledger``, and writes a completion marker last. An
interrupted load is therefore retried under the same load number, overwriting any partial output.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.joins import join_lookup, null_safe_join, union_all
from tallyhouse.runtime import folders
from tallyhouse.runtime.session import settings
from tallyhouse.runtime.tables import (
    create_literal_df,
    read_parquet_or_empty,
    replace_partitions,
    replace_table,
)
from tallyhouse.runtime.workspace import Snapshot, checkpoint, snapshot

log = logging.getLogger(__name__)

CHUNK_SCHEMA = "file_id bigint, content binary"
LOAD_SPARK_CONF = {
    # Pack small input files into full-size scan partitions to avoid writing many small Parquet files.
    "spark.sql.files.openCostInBytes": "4096",
    # With more concurrent writers than outcome partitions, tasks write records without buffering and sorting them.
    "spark.sql.maxConcurrentOutputFileWriters": "3",
}


@dataclass(frozen=True)
class FileFormat:
    """Defines how Spark's text reader splits a file into chunks and how those are parsed into records.

    ``parse`` takes the columns ``file_id`` and ``content`` (a chunk's bytes) and preserves ``file_id``. ``accepted``
    is the SQL predicate that identifies valid records, and ``settings`` is the Spark config applied while parsing.
    """

    reader_options: Mapping[str, str]
    parse: Callable[[DataFrame], DataFrame]
    accepted: str
    has_header: bool = False
    settings: Mapping[str, str] = field(default_factory=dict)


def unpack_files(archive_df: DataFrame, landing: str) -> int:
    """Write each (``file_id``, ``file_name``, ``file_body``) row as a file and return the file count.

    Spark's writers cannot set file names, so tasks write through Arrow's file systems. A file becomes visible
    only once fully written, and task retries are idempotent.
    """
    target_uri = re.sub(
        r"^s3[an]:", "s3:", folders.create(archive_df.sparkSession, landing)
    )

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(target_uri)
        temp_path = f"{root}/.{uuid.uuid4().hex}"
        for batch in batches:
            for name, body in zip(*batch.columns):
                with file_system.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(body.as_py() or b"")
                file_system.move(temp_path, f"{root}/{name.as_py()}")
            yield pa.record_batch({"files": [len(batch)]})

    # Replacing dots ensures that no name ends in a compression extension.
    sanitized_name = F.substring(
        F.regexp_replace("file_name", "[^A-Za-z0-9]", "_"), 1, 100
    )
    files = archive_df.select(
        F.concat_ws("_", "file_id", sanitized_name).alias("name"),
        F.col("file_body").cast("binary"),
    )
    return (
        files.mapInArrow(write_files, "files bigint")
        .agg(F.zeroifnull(F.sum("files")))
        .first()[0]
    )


def read_pieces(
    spark: SparkSession,
    landing: DataFrame | str,
    file_format: FileFormat,
    first: int,
    last: int,
) -> DataFrame:
    """Read the chunks, excluding headers, of files with IDs from ``first`` to ``last``. No other file is opened.

    ``landing`` is either a directory path or an existing scan of that directory.
    """
    scan = (
        _scan_landing_folder(spark, landing, file_format)
        if isinstance(landing, str)
        else landing
    )
    chunks = scan.filter(_parse_file_id().between(first, last)).select(
        _parse_file_id().alias("file_id"),
        F.col("value").cast("binary").alias("content"),
        "_metadata.file_name",
        "_metadata.file_block_start",
    )
    return _drop_headers(chunks) if file_format.has_header else chunks


def load_new_files(
    spark: SparkSession, landing: str, folder: str, file_format: FileFormat
) -> DataFrame:
    """Ingest the files that have not been loaded yet and return the stored records from all loads."""
    ledger = f"{folder}/ledger"
    load_no = folders.count_glob_matches(spark, f"{ledger}/load_no=*/_complete")
    scan = _scan_landing_folder(spark, landing, file_format)
    with settings(spark, LOAD_SPARK_CONF):
        landed = checkpoint(_landed_files(spark, landing, scan))
    pending = _find_pending_files(spark, landed, ledger, load_no)
    new_files = snapshot(
        pending, files=F.count("*"), first=F.min("file_id"), last=F.max("file_id")
    )
    log.info(
        "%d new files in %s for load %d", new_files.figures["files"], landing, load_no
    )
    if new_files.figures["files"]:
        outcome = F.when(F.expr(file_format.accepted), "accepted").otherwise(
            "quarantined"
        )
        partition_cols = {"outcome": outcome, "load_no": F.lit(load_no)}
        with settings(spark, {**LOAD_SPARK_CONF, **file_format.settings}):
            chunks = read_pieces(
                spark,
                scan,
                file_format,
                new_files.figures["first"],
                new_files.figures["last"],
            )
            chunks = _filter_new_file_chunks(chunks, landed, new_files).select(
                "file_id", "content"
            )
            if not file_format.has_header:
                chunks = chunks.union(
                    new_files.frame.filter("length = 0").select("file_id", F.lit(b""))
                )
            replace_partitions(
                file_format.parse(chunks).withColumns(partition_cols),
                f"{folder}/records",
                list(partition_cols),
            )
        replace_table(new_files.frame, f"{ledger}/load_no={load_no}")
        folders.set_flag(spark, f"{ledger}/load_no={load_no}/_complete", True)
    return read_parquet_or_empty(
        spark,
        f"{folder}/records",
        file_format.parse(create_literal_df(spark, [], CHUNK_SCHEMA)).schema,
    )


def _scan_landing_folder(
    spark: SparkSession, landing: str, file_format: FileFormat
) -> DataFrame:
    """Return a scan of the files currently in the landing directory. Files that arrive later are not included."""
    return spark.read.format("text").options(**file_format.reader_options).load(landing)


def _landed_files(spark: SparkSession, landing: str, scan: DataFrame) -> DataFrame:
    """Return the ID, name and length of exactly the files listed by ``scan``, without opening them."""
    # Spark's scans skip zero-byte files, so those appear only in the file listing.
    file_names = pa.array(
        [path.rpartition("/")[2] for path in scan.inputFiles()], pa.string()
    )
    listed_df = spark.createDataFrame(pa.table({"file_name": file_names})).withColumn(
        "listed", F.lit(True)
    )
    sizes_df = (
        spark.read.format("binaryFile")
        .load(landing)
        .select("_metadata.file_name", "length")
    )
    files = union_all([listed_df, sizes_df]).groupBy("file_name")
    files = files.agg(
        F.zeroifnull(F.max("length")).alias("length"),
        F.bool_or("listed").alias("listed"),
    )
    return files.filter("listed").select(
        _parse_file_id("file_name").alias("file_id"), "file_name", "length"
    )


def _find_pending_files(
    spark: SparkSession, landed: DataFrame, ledger: str, load_no: int
) -> DataFrame:
    """Return one landed file for each ID that no completed load has ingested."""
    deduplicated = landed.groupBy("file_id").agg(
        F.min(F.struct("file_name", "length")).alias("file")
    )
    loaded = read_parquet_or_empty(
        spark, ledger, StructType.fromDDL("file_id bigint, load_no int")
    )
    return deduplicated.select("file_id", "file.*").join(
        loaded.filter(F.col("load_no") < load_no), "file_id", "left_anti"
    )


def _filter_new_file_chunks(
    pieces: DataFrame, landed: DataFrame, new: Snapshot
) -> DataFrame:
    """Keep the new files' chunks by joining on the smaller list: the new files, or the other files in their ID range.

    A large load has too many new files to broadcast, but rarely many files to exclude. File contents are
    shuffled only if both lists are too large to broadcast.
    """
    join_keys = ["file_id", "file_name"]
    in_range = landed.filter(
        F.col("file_id").between(new.figures["first"], new.figures["last"])
    )
    excluded = snapshot(
        null_safe_join(in_range, new.frame.select(join_keys), join_keys, "left_anti"),
        files=F.count("*"),
    )
    if not excluded.figures["files"]:
        return pieces
    if excluded.size_bytes < new.size_bytes:
        return join_lookup(pieces, excluded, join_keys, "left_anti")
    return join_lookup(pieces, new, join_keys, "left_semi")


def _drop_headers(pieces: DataFrame) -> DataFrame:
    """Drop each file's header, the first chunk of its first block. A large file spans many blocks."""

    def drop_header_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_file = pa.array([""])
        for batch in batches:
            first_block_files = pc.if_else(
                pc.equal(batch["file_block_start"], 0), batch["file_name"], ""
            )
            previous_files = pa.concat_arrays(
                [last_file.cast(first_block_files.type), first_block_files[:-1]]
            )
            last_file = first_block_files[-1:]
            yield batch.filter(
                pc.or_(
                    pc.equal(first_block_files, previous_files),
                    pc.equal(first_block_files, ""),
                )
            )

    return pieces.mapInArrow(drop_header_rows, pieces.schema.simpleString())


def _parse_file_id(file_name: str = "_metadata.file_name") -> Column:
    name = F.col(file_name)
    invalid_name_error = F.raise_error(
        F.concat(name, F.lit(" is not named <file id>_<any name>"))
    )
    return F.coalesce(
        F.substring_index(name, "_", 1).try_cast("long"), invalid_name_error
    )
