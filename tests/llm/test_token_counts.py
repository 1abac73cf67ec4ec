"""Tests for incremental token counts against re-encoding the full text after each edit."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.edits import normalise_edits
from tallyhouse.llm.personal_data import redact
from tallyhouse.llm.token_counts import SegmentTree, count_tokens, edit_and_recount
from tallyhouse.llm.vocabulary import PRE_TOKEN_PATTERN
from tallyhouse.runtime.tables import create_literal_df
from tallyhouse.runtime.workspace import stage
from tests.llm.support import EDGE_CASE_TEXTS, reference_token_ids, prose, ranks, read
from tests.support import assert_rows_equal, physical_plan

EDITED_DOCUMENT_SCHEMA = "doc_id long, text string, edits array<struct<start: long, end: long, replacement: string>>"
SNIPPET_STRATEGY = st.text(" \n'lres1.é", max_size=40)


def count(text: str | None) -> int:
    return len(reference_token_ids(text))


@given(
    SNIPPET_STRATEGY,
    st.lists(
        st.tuples(
            st.integers(0, 45),
            st.integers(0, 9),
            SNIPPET_STRATEGY | st.just(" a" * 700),
        ),
        max_size=5,
    ),
)
@settings(max_examples=400, deadline=None)
def test_segment_tree_invariants_hold_after_arbitrary_edits(text, edits):
    tree = SegmentTree.over(
        np.array(
            [(len(word), count(word)) for word in PRE_TOKEN_PATTERN.findall(text)]
        ).reshape(-1, 2)
    )
    for start, length, replacement in edits:
        text, _ = tree.edit(
            text,
            *normalise_edits([(start, start + length, replacement)], len(text)),
            count,
        )
        assert tree.nodes[1].tolist() == [len(text), count(text)]
        assert set(np.cumsum(tree.leaves[:, 0])) <= {
            0,
            *[match.end() for match in PRE_TOKEN_PATTERN.finditer(text)],
        }


def test_applies_edge_case_edits_to_persisted_trees(spark):
    long_text = prose(1, 30_000)
    cases = [
        *[(text, [(0, 0, "'s ")], "'s " + (text or "")) for text in EDGE_CASE_TEXTS],
        (None, None, None),
        *[("left alone", [], "left alone")] * 2,
        ("abcdef", [(4, 99, None), None, (None, 2, "no"), (-5, 1, "X")], "Xbcd"),
        ("abcdef", [(1, 4, "-"), (2, 5, "+"), (6, 6, "1"), (6, 6, "2")], "a-+f12"),
        (
            long_text,
            [(9_000, 9_020, " new words")],
            long_text[:9_000] + " new words" + long_text[9_020:],
        ),
    ]
    docs_df = create_literal_df(
        spark, [(None, text, edits) for text, edits, _ in cases], EDITED_DOCUMENT_SCHEMA
    )
    counted_df = stage(
        count_tokens(
            docs_df.withColumns({"n_tokens": F.lit("x"), "work": F.lit(1)}), ranks()
        ),
        "trees",
    )
    assert_rows_equal(
        counted_df.select("text", "n_tokens"),
        [(text, count(text)) for text, _, _ in cases],
    )
    edited_df = edit_and_recount(counted_df, ranks())
    assert_rows_equal(
        edited_df.select("text", "n_tokens"),
        [(edited_text, count(edited_text)) for *_, edited_text in cases],
    )
    assert (
        0 < edited_df.filter(F.length("text") > 100_000).first().reencoded_chars < 600
    )
    assert "Exchange" not in physical_plan(edited_df)


def test_empty_input_returns_no_rows(spark):
    assert (
        edit_and_recount(
            count_tokens(create_literal_df(spark, [], EDITED_DOCUMENT_SCHEMA), ranks()),
            ranks(),
        ).collect()
        == []
    )


def test_counts_after_redaction_match_full_recount(spark, sample):
    original_texts = {doc["doc_id"]: doc["text"] for doc in read(sample, "documents")}
    redacted_rows = redact(
        queries.read_table(spark, sample.folder, "documents")
    ).collect()
    expected = [
        (row.doc_id, count(original_texts[row.doc_id]), len(row.spans), count(row.text))
        for row in redacted_rows
    ]
    assert any(row.spans for row in redacted_rows)
    assert_rows_equal(
        queries.token_counts_after_redaction(spark, sample.folder).drop(
            "reencoded_chars"
        ),
        expected,
    )
