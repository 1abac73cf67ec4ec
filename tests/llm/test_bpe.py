"""Tests for byte-level BPE: parity with tiktoken and the encode/decode round trip."""

from __future__ import annotations

import hashlib
from itertools import pairwise

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import bpe, queries
from tallyhouse.llm.vocabulary import (
    PRE_TOKEN_PATTERN,
    encode_long_word,
    pre_tokenize,
    read_ranks,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    prose,
    ranks,
    read,
)
from tests.support import assert_rows_equal


@given(
    st.lists(st.text(" \n\t'asl1.,é  \u0085あ", max_size=12), min_size=2, max_size=5)
)
@settings(max_examples=300, deadline=None)
def test_chunked_pre_tokenization_matches_regex(texts):
    words = pre_tokenize(pa.array(texts)[1:])
    pre_tokens = words.distinct.take(words.codes).to_pylist()
    assert [pre_tokens[start:end] for start, end in pairwise(words.offsets)] == [
        *map(PRE_TOKEN_PATTERN.findall, texts[1:])
    ]


@given(st.text("abeinrstßж", min_size=1, max_size=80))
@settings(deadline=None)
def test_heap_based_merging_matches_tiktoken(word):
    assert encode_long_word(word.encode(), ranks()) == reference_token_ids(word)


@pytest.mark.parametrize("shared_words", [0, 40])
def test_edge_case_texts_match_tiktoken_and_round_trip(spark, shared_words):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(1, 3_000), prose(2)]),
        (5, EDGE_CASE_TEXTS[5]),
        (None, "no id"),
    ]
    docs_df = documents(spark, rows, ["ids", "words", "kept"])
    encoded_df = bpe.encode(
        docs_df, ranks(), block_bytes=2_000, shared_words=shared_words
    )
    expected = [
        (doc_id, reference_token_ids(text), (text or "").encode())
        for doc_id, text in rows
    ]
    assert_rows_equal(
        encoded_df.withColumn("decoded", bpe.decode("ids", ranks())), expected
    )


def test_ties_merge_leftmost_and_in_vocabulary_words_skip_merging(spark):
    small_ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"aab": 256,
        b"aa": 257,
        b"ab": 258,
        b"xyz": 259,
    }
    encoding = tiktoken.Encoding(
        "small",
        pat_str=PRE_TOKEN_PATTERN.pattern,
        mergeable_ranks=small_ranks,
        special_tokens={},
    )
    rows = list(enumerate(["aaa", "aaab", "aabaab", "xyz", "xyzz"]))
    assert_rows_equal(
        bpe.encode(documents(spark, rows), small_ranks),
        [(n, encoding.encode_ordinary(text)) for n, text in rows],
    )
    assert bpe.encode(documents(spark, []), small_ranks).count() == 0


def test_rejects_vocabulary_with_missing_bytes(tmp_path):
    (tmp_path / "few").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="byte-level"):
        read_ranks(str(tmp_path / "few"))


def test_sample_digests_match_reference(spark, small_sample):
    def build_expected_row(doc: dict) -> tuple:
        token_ids = reference_token_ids(doc["text"])
        digests = [
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, token_ids)), doc["text"] or "")
        ]
        return doc["doc_id"], len(token_ids), *digests

    assert_rows_equal(
        queries.bpe_round_trip(spark, small_sample.folder),
        map(build_expected_row, read(small_sample, "documents")),
    )
