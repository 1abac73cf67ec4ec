"""Tests that price band counts match reference SQL and the array columns of the price band profile."""

from __future__ import annotations

from tallyhouse.plans.retail import tails
from tests.support import assert_rows_equal


def test_price_band_counts_match_reference_and_profile(spark, tables):
    thresholds = (0, 1000, 5000)
    counts_df = tails.price_band_counts(spark, tables.folder, thresholds)
    count_queries = [
        f"SELECT {threshold}, {columns}, count(*) FROM retail_lines WHERE unit_price > {threshold} AND {key} NOTNULL GROUP BY {key}"
        for threshold in thresholds
        for key, columns in [
            ("stock_code", "stock_code, NULL::BIGINT"),
            ("quantity", "NULL::VARCHAR, quantity"),
        ]
    ]
    expected = [
        tuple(row.values())
        for sql in count_queries
        for row in tables.query(sql).to_pylist()
    ]
    assert_rows_equal(counts_df, expected)
    for band in tails.price_band_profile(spark, tables.folder, thresholds).collect():
        band_rows = [row for row in expected if row[0] == band.threshold]
        assert band.stock_codes == sorted(
            row[1] for row in band_rows if row[1] is not None
        )
        assert band.quantities == sorted(
            row[2] for row in band_rows if row[2] is not None
        )
