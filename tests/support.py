"""Test helpers for building input tables and comparing results."""

from __future__ import annotations

import inspect
import io
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from dataclasses import dataclass
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from tallyhouse.sources import datasets

DATASETS = {
    value.name: value
    for value in vars(datasets).values()
    if isinstance(value, datasets.Dataset)
}
TIMED_ORDERS_SQL = "deliveries WHERE isfinite(delivery_time) AND experiment_group IN ('control', 'test')"
UNTRIMMED_CSV_OPTIONS = {
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}


class Interrupted(Exception):
    """Raised to simulate an interrupted job."""


def interrupt(*_) -> None:
    raise Interrupted


@dataclass(frozen=True)
class Tables:
    """A directory of Parquet tables that can be queried with DuckDB, independently of Spark."""

    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def query(self, sql: str) -> pa.Table:
        with duckdb.connect() as connection:
            for name in DATASETS:
                if Path(self.path(name)).exists():
                    connection.execute(
                        f"CREATE VIEW {name} AS FROM '{self.path(name)}'"
                    )
            return connection.sql(sql).to_arrow_table()

    def rows(self, sql: str) -> list[tuple]:
        return as_tuples(self.query(sql))

    def values(self, sql: str) -> np.ndarray:
        return np.array([value for (value,) in self.rows(sql)])

    def groups(self, sql: str) -> dict:
        """Return the sorted values of the last column, grouped by the other columns."""
        grouped = defaultdict(list)
        for *key, value in self.rows(sql):
            grouped[key[0] if len(key) == 1 else tuple(key)].append(value)
        return {key: np.sort(values) for key, values in grouped.items()}


def write_rows(path: Path | str, name: str, rows: Iterable[Sequence]) -> None:
    """Write rows to a single Parquet file using the named dataset's schema."""
    columns = DATASETS[name].columns
    schema = pa.schema(
        {column: ARROW_TYPES[data_type] for column, data_type in columns.items()}
    )
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(columns, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(folder: Path, tables: Mapping[str, Iterable[Sequence]]) -> Tables:
    folder.mkdir(exist_ok=True)
    for name, rows in tables.items():
        write_rows(folder / f"{name}.parquet", name, rows)
    return Tables(str(folder))


def get_reference_sql_path(analysis: Callable) -> Path:
    """Return the path to an analysis's reference SQL file, which may not exist."""
    return Path(inspect.getfile(analysis)).with_name(f"{analysis.__name__}.sql")


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@contextmanager
def refusing_plans_with(steps: Sequence[str]) -> Iterator[None]:
    """Fail if a collected, checkpointed or written DataFrame has any of these operators in its physical plan."""

    def with_plan_check(action: Callable) -> Callable:
        def wrapper(df: DataFrame, *args):
            plan = df._jdf.queryExecution().executedPlan().toString()
            assert not [step for step in steps if step in plan], plan
            return action(df, *args)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("checkpoint", "collect", "toArrow", "toPandas"):
            patch.setattr(
                ClassicDataFrame, name, with_plan_check(getattr(ClassicDataFrame, name))
            )
        patch.setattr(
            ClassicDataFrame,
            "write",
            property(with_plan_check(ClassicDataFrame.write.fget)),
        )
        yield


def ks_distance(first: Sequence, second: Sequence) -> float:
    """Return the two-sample Kolmogorov-Smirnov statistic: the maximum distance between the empirical CDFs."""
    first, second = np.sort(first), np.sort(second)
    points = np.concatenate([first, second])
    ecdfs = [
        np.searchsorted(values, points, "right") / len(values)
        for values in (first, second)
    ]
    return np.abs(ecdfs[0] - ecdfs[1]).max()


def as_tuples(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*[column.to_pylist() for column in result.columns]))
    return [tuple(row) for row in result]


def assert_rows_equal(
    actual, expected, rel: float = 1e-9, tolerance: float = 1e-9
) -> None:
    """Assert that the rows match, ignoring order and comparing floats within a tolerance."""
    actual, expected = (
        sorted(as_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, rel, tolerance
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        (1, 0.0) if math.isnan(value) else (0, value)
        for value in row
        if isinstance(value, float)
    ]


def _is_close(actual, expected, rel: float, tolerance: float) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _is_close(a, b, rel, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=rel, abs_tol=tolerance) or (
            actual != actual and expected != expected
        )
    return actual == expected
