"""Check each analysis that can be expressed in SQL against the DuckDB reference query stored next to it."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

import tallyhouse
from tallyhouse import catalog
from tests.support import assert_rows_equal, get_reference_sql_path

ANALYSES_WITH_SQL = {
    name: analysis
    for name, analysis in catalog.discover_analyses().items()
    if get_reference_sql_path(analysis).exists()
}


@pytest.mark.parametrize("name", ANALYSES_WITH_SQL)
def test_analysis_matches_reference_sql(spark, tables, name):
    expected = tables.query(
        get_reference_sql_path(ANALYSES_WITH_SQL[name]).read_text(encoding="utf-8")
    )
    actual = ANALYSES_WITH_SQL[name](spark, tables.folder)
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema, prefer_timestamp_ntz=True).simpleString()
    )
    assert_rows_equal(actual, expected)


def test_every_sql_file_belongs_to_an_analysis():
    assert {
        path.stem for path in Path(tallyhouse.__file__).parent.rglob("*.sql")
    } == set(ANALYSES_WITH_SQL)
