"""Tests for matching cancellations to sales, using a stack-based (LIFO) reference implementation."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime
from decimal import Decimal

from tallyhouse.functions.times import parse_us_timestamp
from tallyhouse.operators import matching
from tallyhouse.plans.retail.reconciliation import (
    cancellation_reconciliation,
    run_reconciliation,
)
from tallyhouse.runtime.tables import create_literal_df
from tallyhouse.sources.datasets import RETAIL_LINES
from tests.support import assert_rows_equal, write_tables

FIELDS = ("invoice_no", "stock_code", "quantity", "unit_price", "customer_id")


def reference_line_matches(lines):
    """Map the index of each matched sale or cancellation to the index of its counterpart."""
    stacks, matches = defaultdict(list), {}
    sort_keys = [
        (line[5], not line[0].startswith("5"), line[0], i)
        for i, line in enumerate(lines)
        if None not in line
    ]
    for _, is_cancellation, _, i in sorted(sort_keys):
        _, stock_code, quantity, price, customer_id, _ = lines[i]
        if not is_cancellation:
            stacks[stock_code, quantity, price, customer_id].append(i)
        elif quantity < 0 and (
            open_sales := stacks[stock_code, -quantity, price, customer_id]
        ):
            matches[i] = open_sales.pop()
            matches[matches[i]] = i
    return matches


def test_reconciliation_job_matches_reference(spark, tables, tmp_path):
    lines = (
        RETAIL_LINES.load(spark, tables.folder)
        .select(*FIELDS, parse_us_timestamp("invoice_date"))
        .collect()
    )
    matches = reference_line_matches([tuple(line) for line in lines])
    cancellation_indices = [
        i
        for i, line in enumerate(lines)
        if line[0] is not None and not line[0].startswith("5")
    ]
    matched = [
        (*lines[i], lines[matches[i]][0], lines[matches[i]][5])
        for i in cancellation_indices
        if i in matches
    ]
    unmatched = [
        (*lines[i], None, None) for i in cancellation_indices if i not in matches
    ]

    outputs = run_reconciliation(spark, tables.path("retail_lines"), str(tmp_path))
    assert_rows_equal(outputs["cancellations"], matched + unmatched)
    assert_rows_equal(outputs["pairs"], matched)
    assert_rows_equal(outputs["summary"], [(len(cancellation_indices), len(unmatched))])
    remaining_df = outputs["remaining_lines"].select(
        *FIELDS, parse_us_timestamp("invoice_date")
    )
    assert_rows_equal(
        remaining_df, [line for i, line in enumerate(lines) if i not in matches]
    )


def test_cancellation_matches_latest_open_sale(spark, tmp_path):
    events = [
        ("C0", -2, 1),
        ("51", 2, 2),
        ("52", 2, 3),
        (" C", -2, 3),
        ("53", 3, 4),
        ("C2", -2, 5),
        ("C3", -2, 6),
    ]
    events += [("C4", 3, 7), ("C5", -(2**63), 7), ("C6", -3, 32)]
    rows = [
        (invoice, "A", None, qty, f"1/{day}/2022 9:00", Decimal(1), 7, None)
        for invoice, qty, day in events
    ]
    result_df = cancellation_reconciliation(
        spark, write_tables(tmp_path, {"retail_lines": rows}).folder
    )
    expected = {**dict.fromkeys(["C0", "C3", "C4", "C5", "C6"]), " C": "52", "C2": "51"}
    assert_rows_equal(
        result_df.select("invoice_no", "sale_invoice_no"), expected.items()
    )


def test_hot_key_is_matched_across_ranges_and_duplicate_blocks(spark, monkeypatch):
    monkeypatch.setattr(matching, "COPIES_PER_BLOCK", 7)
    rng = random.Random(0)
    rows = [
        (rng.choice([1, 1, 1, 2, None]), rng.randrange(600), rng.random() < 0.5)
        for _ in range(3000)
    ]
    rows += [(1, 50, False)] * 400 + [(1, 550, True)] * 450
    stacks, expected = defaultdict(list), []
    for key, time, is_closing in sorted(rows, key=lambda row: row[1:]):
        if not is_closing:
            stacks[key].append(time)
        elif stacks[key]:
            open_time = stacks[key].pop()
            expected += [(key, time, True, open_time), (key, open_time, False, time)]
        else:
            expected.append((key, time, True, None))
    expected += [
        (key, time, False, None) for key, times in stacks.items() for time in times
    ]

    events_df = create_literal_df(spark, rows, "key int, time int, closes boolean")
    result_df = matching.match_latest_open(
        events_df, ["key"], ["time", "closes"], "closes", ["time"]
    )
    assert_rows_equal(
        result_df.selectExpr("key", "time", "closes", "partner.time AS other"), expected
    )
