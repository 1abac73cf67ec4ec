"""Byte-level BPE tokenization implemented with Spark's higher-order functions.

Spark applies the ranked merges to the bytes of each distinct word, looking up ranks in a literal map. Words shared
by several blocks of the corpus are encoded once and broadcast; each block encodes its remaining words and assembles
its documents from the per-word token ids. Only distinct words are shuffled, never documents or their tokens.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import nested_literal
from tallyhouse.llm.batches import to_list_array, rebatch_by_text_bytes, sanitize_text
from tallyhouse.llm.literals import LiteralMap, let
from tallyhouse.llm.vocabulary import encode_long_word, pre_tokenize
from tallyhouse.runtime.session import get_parallelism
from tallyhouse.runtime.workspace import stage

BLOCK_BYTES = 8 << 20
MAX_SHARED_WORDS = 500_000
MAX_SHARED_WORD_BYTES = 32
SINGLE_BYTE_CHARSET = "ISO-8859-1"
# Sentinel outside the byte range: it never merges, but gives a word's first and last token a neighbor.
PADDING = "\u0100"
# Each merge candidate is bit-packed into one long. From high bits to low: rank, start position, end position.
POSITION_BITS = 10
NO_MERGE = 1 << 61
MERGED_FLAG = 1 << 62
# Merging in SQL is quadratic in word length, so longer words use an equivalent heap-based implementation.
MAX_SQL_MERGE_BYTES = 500


def encode(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    text_col: str = "text",
    keep_cols: Sequence[str] = ("doc_id",),
    block_bytes: int = BLOCK_BYTES,
    shared_words: int = MAX_SHARED_WORDS,
) -> DataFrame:
    """Tokenize each text in full, returning ``keep_cols`` and the token ``ids``, without special tokens.

    Returns one row per input row, including duplicates. Null or empty texts have no ids. Other columns are ignored.
    ``block_bytes`` bounds task memory and ``shared_words`` bounds the broadcast size; neither affects the ids.
    """
    shifted_ranks = {
        token.decode(SINGLE_BYTE_CHARSET): rank << 2 * POSITION_BITS
        for token, rank in ranks.items()
    }
    rank_map = LiteralMap.of(shifted_ranks, "long")
    input_df = docs.select(
        F.struct(*keep_cols).alias("kept"), sanitize_text(text_col).alias("text")
    )
    broadcast = docs.sparkSession.sparkContext.broadcast
    word_cache = broadcast(
        _encode_shared_words(
            input_df.select("text"), rank_map, block_bytes, shared_words
        )
    )
    blocks_df = input_df.mapInArrow(
        lambda batches: (
            _dictionary_encode_block(block, word_cache.value, ranks)
            for block in rebatch_by_text_bytes(batches, block_bytes)
        ),
        "words array<struct<bytes: binary, ids: array<int>>>, "
        f"docs array<struct<kept: struct<{input_df.schema['kept'].dataType.toDDL()}>, words: array<int>>>",
    )
    encoded_words = rank_map.shared(
        lambda shared_ranks: F.transform(
            "words",
            lambda word: F.coalesce(
                word["ids"], _encode_word(word["bytes"], shared_ranks)
            ),
        )
    )

    def assemble_documents(ids_by_word: Column) -> Column:
        def assemble_document(doc: Column) -> Column:
            ids = F.flatten(
                F.transform(doc["words"], lambda word_index: ids_by_word[word_index])
            )
            return F.struct(doc["kept"].alias("kept"), ids.alias("ids"))

        return F.transform("docs", assemble_document)

    return blocks_df.select(F.inline(let(encoded_words, assemble_documents))).select(
        "kept.*", "ids"
    )


def decode(ids: Column | str, ranks: Mapping[bytes, int]) -> Column:
    """Decode an array of token ids to bytes. Null input returns null; out-of-vocabulary ids are skipped."""
    base64_tokens = [""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        base64_tokens[rank] = base64.b64encode(token).decode()
    # Only strings can be concatenated from an array in one pass. The casts preserve every byte.
    vocab = nested_literal(base64_tokens, "array<binary>").cast("array<string>")
    return F.array_join(
        F.transform(ids, lambda token_id: F.get(vocab, token_id)), ""
    ).cast("binary")


def _encode_shared_words(
    texts_df: DataFrame, ranks: LiteralMap, block_bytes: int, max_words: int
) -> pa.Table:
    """Return the ``bytes`` and ``ids`` of up to ``max_words`` short words that occur in the most blocks."""

    def extract_distinct_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_text_bytes(batches, block_bytes):
            yield pa.record_batch(
                {"bytes": pre_tokenize(block["text"]).distinct.cast(pa.binary())}
            )

    words_df = texts_df.mapInArrow(extract_distinct_words, "bytes binary").filter(
        F.length("bytes") <= MAX_SHARED_WORD_BYTES
    )
    repeated_df = stage(
        words_df.groupBy("bytes")
        .agg(F.count("*").alias("blocks"))
        .filter("blocks > 1"),
        "words",
    )
    min_blocks, total_words = None, 0
    for num_blocks, num_words in (
        repeated_df.groupBy("blocks")
        .count()
        .orderBy(F.desc("blocks"))
        .limit(max_words)
        .collect()
    ):
        total_words += num_words
        min_blocks = num_blocks if total_words <= max_words else min_blocks
    frequent_df = repeated_df.filter(F.col("blocks") >= min_blocks).repartition(
        get_parallelism(texts_df.sparkSession), "bytes"
    )
    ids = ranks.shared(lambda shared_ranks: _encode_word(F.col("bytes"), shared_ranks))
    return frequent_df.select("bytes", ids.alias("ids")).toArrow()


def _dictionary_encode_block(
    block: pa.RecordBatch, word_cache: pa.Table, ranks: Mapping[bytes, int]
) -> pa.RecordBatch:
    """Dictionary-encode a block as one row: its distinct words, with ids if known, and documents as word indices."""
    words = pre_tokenize(block["text"])
    word_bytes = words.distinct.cast(pa.binary())
    long_words = word_bytes.filter(
        pc.greater(pc.binary_length(word_bytes), MAX_SQL_MERGE_BYTES)
    ).to_pylist()
    encoded_long_words = pa.table(
        [long_words, [encode_long_word(word, ranks) for word in long_words]],
        schema=word_cache.schema,
    )
    lookup = pa.concat_tables(
        [
            word_cache.filter(pc.is_in(word_cache["bytes"], word_bytes)),
            encoded_long_words,
        ]
    )
    ids = lookup["ids"].take(pc.index_in(word_bytes, lookup["bytes"])).combine_chunks()
    columns = {
        "words": pa.StructArray.from_arrays(
            [pc.if_else(ids.is_null(), word_bytes, None), ids], ["bytes", "ids"]
        ),
        "docs": pa.StructArray.from_arrays(
            [block["kept"], to_list_array(words.offsets, words.codes)],
            ["kept", "words"],
        ),
    }
    return pa.record_batch(
        {
            name: to_list_array(np.array([0, len(rows)]), rows)
            for name, rows in columns.items()
        }
    )


def _encode_word(word: Column, ranks: LiteralMap) -> Column:
    """Encode a word as a single token if it is in the vocabulary, otherwise by applying BPE merges to its bytes."""
    word_str = F.decode(word, SINGLE_BYTE_CHARSET)
    merged_ids = let(
        F.concat(F.lit(PADDING), word_str, F.lit(PADDING)),
        lambda padded: _apply_bpe_merges(padded, ranks),
    )
    return let(
        ranks.get(word_str),
        lambda shifted_rank: F.when(
            shifted_rank.isNotNull(), F.array(_rank(shifted_rank))
        ).otherwise(merged_ids),
    )


def _apply_bpe_merges(word: Column, ranks: LiteralMap) -> Column:
    """Repeatedly merge the lowest-ranked adjacent token pair, leftmost first on ties, until no pair has a rank.

    The state has one entry per byte boundary. Entries at token boundaries are packed merge candidates, so the minimum
    is the next merge. Applying it flags the entries inside the new token as merged and recomputes the two at its ends.
    """

    def lookup_rank(start: Column, length: Column) -> Column:
        return let(F.substring(word, start, length), ranks.get)

    def pack_candidate(start: Column, end: Column, length: Column) -> Column:
        rank = F.coalesce(lookup_rank(start, length), F.lit(NO_MERGE))
        return rank.bitwiseOR(F.shiftleft(start, POSITION_BITS).bitwiseOR(end))

    def merge_pair(candidates: Column, start: Column, end: Column) -> Column:
        return F.concat(
            F.slice(candidates, 1, start - 1),
            F.array(
                let(
                    _start(candidates[start - 1]),
                    lambda prev_start: pack_candidate(
                        prev_start, end, end - prev_start
                    ),
                )
            ),
            F.array_repeat(F.lit(MERGED_FLAG), end - start - 1),
            F.array(
                let(
                    _unpack_end_position(candidates[end - 1]),
                    lambda next_end: pack_candidate(start, next_end, next_end - start),
                )
            ),
            F.slice(candidates, end + 1, 1 << POSITION_BITS),
        )

    def merge_step(candidates: Column, _: Column) -> Column:
        def apply_best_merge(best: Column) -> Column:
            merged = let(
                _start(best),
                lambda start: let(
                    _unpack_end_position(best),
                    lambda end: merge_pair(candidates, start, end),
                ),
            )
            return F.when(best < NO_MERGE, merged).otherwise(candidates)

        return let(F.array_min(candidates), apply_best_merge)

    def extract_token_ids(candidates: Column) -> Column:
        def get_token_id(candidate: Column, index: Column) -> Column:
            return F.when(
                candidate != MERGED_FLAG,
                _rank(
                    lookup_rank(index + 1, _unpack_end_position(candidate) - index - 1)
                ),
            )

        return F.array_compact(F.transform(candidates, get_token_id))

    byte_pairs = F.transform(
        F.sequence(F.lit(1), F.length(word) - 1),
        lambda pos: pack_candidate(pos, pos + 2, F.lit(2)),
    )
    initial_candidates = F.concat(F.array(F.lit(MERGED_FLAG)), byte_pairs)
    return F.aggregate(
        F.array_repeat(F.lit(0), F.length(word) - 4),
        initial_candidates,
        merge_step,
        extract_token_ids,
    )


def _rank(packed: Column) -> Column:
    return F.shiftright(packed, 2 * POSITION_BITS).cast("int")


def _start(packed: Column) -> Column:
    return _unpack_end_position(F.shiftright(packed, POSITION_BITS))


def _unpack_end_position(packed: Column) -> Column:
    return packed.bitwiseAND((1 << POSITION_BITS) - 1).cast("int")
