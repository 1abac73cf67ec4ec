"""Helpers for running vectorized code over whole texts in size-bounded Arrow batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallyhouse.functions.numeric import as_column

SLICE_BYTES = 2 << 20


def sanitize_text(text: Column | str) -> Column:
    """Normalize text for all operators: null becomes empty, and invalid UTF-8 becomes replacement characters."""
    return F.make_valid_utf8(F.coalesce(as_column(text).cast("string"), F.lit("")))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any existing columns with the same names.

    The struct is wrapped in ``explode`` so that it is evaluated once even if a later filter uses its fields.
    """
    temp_col = f"_{uuid.uuid4().hex}"
    struct_df = df.withColumn(temp_col, F.explode(F.array(struct)))
    return struct_df.withColumns(
        {
            name: F.col(temp_col)[name]
            for name in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def with_arrow_columns(
    df: DataFrame,
    compute_fn: Callable[..., Sequence],
    schema: str,
    text: Column | str,
    *extra_cols: Column | str,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute_fn`` to Arrow arrays of ``text`` and ``extra_cols``.

    Rows are neither shuffled nor aggregated, and only the given columns are serialized to Python.
    """
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def process_batch(*columns: pa.Array) -> pa.Array:
        chunks = []
        for row_slice in iter_slice_ranges(columns[0], SLICE_BYTES):
            outputs = compute_fn(*[column[row_slice] for column in columns])
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(outputs, fields, strict=True)
            ]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=fields))
        return pa.chunked_array(chunks, pa.struct(fields)).combine_chunks()

    return with_struct_fields(
        df, F.arrow_udf(process_batch, return_type)(sanitize_text(text), *extra_cols)
    )


def iter_slice_ranges(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Yield row slices that group the texts starting within the same window of ``target_bytes`` bytes."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    slice_starts = np.flatnonzero(np.diff(byte_offsets // target_bytes, prepend=-1))
    return (
        slice(start, end)
        for start, end in pairwise([*slice_starts.tolist(), len(texts)])
    )


def iter_text_slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[pa.Array]:
    """Yield the texts in slices of about ``SLICE_BYTES`` bytes, without copying the whole array at once."""
    chunked = texts if isinstance(texts, pa.ChunkedArray) else pa.chunked_array([texts])
    return (
        chunked[row_slice].combine_chunks()
        for row_slice in iter_slice_ranges(chunked, SLICE_BYTES)
    )


def rebatch_by_text_bytes(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup a partition's rows into batches of about ``target_bytes`` bytes, sliced by the ``text`` column."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for row_slice in iter_slice_ranges(
            batch["text"], min(target_bytes, SLICE_BYTES)
        ):
            buffer.append(batch[row_slice])
            buffered_bytes += buffer[-1].nbytes
            if buffered_bytes >= target_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each segment of ``values`` along the first axis. Empty segments produce zero."""
    non_empty = offsets[1:] > offsets[:-1]
    reduced = ufunc.reduceat(values, offsets[:-1][non_empty])
    result = np.zeros((len(non_empty), *values.shape[1:]), reduced.dtype)
    result[non_empty] = reduced
    return result
