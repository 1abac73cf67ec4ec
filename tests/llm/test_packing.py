"""Tests for best-fit packing against a list-based reference, and for recovering documents from sequences."""

from __future__ import annotations

import math
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import packing, queries
from tallyhouse.llm.vocabulary import resolve_tokenizer_path
from tallyhouse.runtime.session import settings
from tallyhouse.runtime.workspace import stage
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, read
from tests.support import assert_rows_equal


def reference_packed_pieces(rows, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER_FILE))
    pieces = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        starts = [
            0,
            *range(len(token_ids) % capacity or capacity, len(token_ids), capacity),
        ]
        for piece_index, (start, piece_tokens) in enumerate(
            zip(starts, np.split(token_ids, starts[1:]))
        ):
            pieces.append(
                (doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes())
            )
    return pieces


def contiguous_fill_sizes(packed_rows) -> list[int]:
    fill_sizes = defaultdict(int)
    for piece in sorted(packed_rows, key=lambda piece: piece.offset):
        assert piece.offset == fill_sizes[piece.sequence_id]
        fill_sizes[piece.sequence_id] += piece.length
    return list(fill_sizes.values())


@given(st.lists(st.integers(1, 10), max_size=60), st.integers(1, 4))
def test_bitset_best_fit_matches_linear_search(lengths, max_open):
    pool, fill_sizes = packing.OpenSequencePool(10, max_open), []
    for length in lengths:
        best_fill = max((fill for fill in fill_sizes if fill + length <= 10), default=0)
        if best_fill or (length < 10 and len(fill_sizes) == max_open):
            fill_sizes.remove(best_fill or max(fill_sizes))
        fill_sizes += [best_fill + length] * (best_fill + length < 10)
        assert (
            pool.place(length)[1] == best_fill
            and pool.open == len(fill_sizes) <= max_open
        )


def test_edge_case_documents_round_trip_through_sequences(spark):
    boundary_texts = [" a" * count for count in (62, 63, 64, 127)]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *boundary_texts, prose(1, 5_000)]),
        *[(99, "the same row")] * 30,
        (None, "no id"),
    ]
    tokenizer = packing.read_tokenizer(resolve_tokenizer_path(queries.TOKENIZER_FILE))
    pieces_df = packing.tokenize_and_split(
        documents(spark, rows, ["length", "ids"]), tokenizer, 64, 2
    )
    packed_df = stage(
        packing.pack_pieces(
            pieces_df.selectExpr("'x' AS offset", "*"), 64, 3, open_sequences=2
        ),
        "placed",
    )
    assert_rows_equal(
        packed_df.select(pieces_df.columns), reference_packed_pieces(rows, 64)
    )
    assert max(contiguous_fill_sizes(packed_df.collect())) == 64
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_df.collect()
    )


def test_placement_is_independent_of_batch_size_and_downstream_filters(spark):
    pieces_df = stage(
        spark.range(600).selectExpr("id AS doc_id", "1 + id * id % 64 AS length"),
        "pieces",
    )
    packed_df = packing.pack_pieces(pieces_df, 64, 2)
    expected = packed_df.collect()
    assert max(contiguous_fill_sizes(expected)) == 64
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_rows_equal(
            packed_df.filter("doc_id >= 300").orderBy("doc_id"),
            [row for row in expected if row.doc_id >= 300],
        )


def test_rejects_lossy_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        packing.read_tokenizer(resolve_tokenizer_path("word_bpe_49k.json"))


def test_sample_packing_is_near_optimal(spark, sample):
    packed_rows = queries.packed_pieces(spark, sample.folder).collect()
    expected = reference_packed_pieces(
        [(doc["doc_id"], doc["text"]) for doc in read(sample, "documents")], 1024
    )
    assert_rows_equal(
        [row[:5] for row in packed_rows],
        [(*piece, zlib.crc32(token_bytes)) for *piece, token_bytes in expected],
    )
    fill_sizes = contiguous_fill_sizes(packed_rows)
    assert max(fill_sizes) == 1024 and len(fill_sizes) <= 1.02 * math.ceil(
        sum(fill_sizes) / 1024
    )
