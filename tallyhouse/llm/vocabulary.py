"""Byte-level BPE vocabularies and pre-tokenization, which splits texts into independently encoded pre-tokens."""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tallyhouse.llm.batches import to_list_array, lengths_to_offsets
from tallyhouse.llm.words import TokenizedTexts

# Matches contractions; runs of letters, digits or other symbols, with an optional leading space; and whitespace.
PRE_TOKEN_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
SPACE = ord(" ")
WORD_TERMINATORS = b"\n!#$%&*,."


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file. Each line holds a Base64-encoded token and its rank, which is also its token id."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{path} is not a byte-level vocabulary: some single bytes have no rank"
        )
    return ranks


def split_into_chunks(texts: pa.Array) -> TokenizedTexts:
    """Split texts before a space that follows a visible character, or a terminator after a lowercase ASCII letter.

    No pre-token spans such a boundary or depends on the text beyond it, so a chunk encodes identically in any
    context. The scan works on UTF-8 bytes and skips characters that could be multi-byte whitespace.
    """
    text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    buffer = pa.concat_arrays([texts]).buffers()[2]
    data = np.frombuffer(buffer, np.uint8, text_offsets[-1])
    positions = np.flatnonzero(data[1:] <= max(WORD_TERMINATORS)) + 1
    current, prev1, prev2, prev3 = (
        data.take(positions - lag, mode="clip") for lag in range(4)
    )
    after_visible = (
        (prev1 > SPACE) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    after_letter = (prev1 >= ord("a")) & (prev1 <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = ((current == SPACE) & after_visible) | (
        np.isin(current, list(WORD_TERMINATORS)) & after_letter
    )
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), buffer
    )
    return TokenizedTexts.from_runs(
        chunks, np.searchsorted(boundaries, text_offsets.astype(np.int32))
    )


def pre_tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split each text into matches of :data:`PRE_TOKEN_PATTERN`. Chunks that are one plain word skip the pattern."""
    chunks = split_into_chunks(texts)
    singletons = to_list_array(np.arange(len(chunks.distinct) + 1), chunks.distinct)
    needs_regex = ~pc.match_substring_regex(
        chunks.distinct, PLAIN_WORD_PATTERN
    ).to_numpy(zero_copy_only=False)
    matches = pa.array(
        [
            *map(
                PRE_TOKEN_PATTERN.findall,
                chunks.distinct.filter(needs_regex).to_pylist(),
            )
        ],
        singletons.type,
    )
    indices = np.where(
        needs_regex,
        len(singletons) - 1 + np.cumsum(needs_regex),
        np.arange(len(singletons)),
    )
    return chunks.split(pa.concat_arrays([singletons, matches]).take(indices))


def encode_long_word(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """BPE-encode one pre-token in O(n log n), using a heap to merge the lowest-rank pair first (leftmost on ties)."""
    if word in ranks:
        return [ranks[word]]
    end_by_start = {start: start + 1 for start in range(len(word))}
    start_by_end = {end: start for start, end in end_by_start.items()}
    heap = []

    def push_pair(middle: int) -> None:
        if middle in start_by_end and middle in end_by_start:
            start = start_by_end[middle]
            end = end_by_start[middle]
            if (rank := ranks.get(word[start:end])) is not None:
                heapq.heappush(heap, (rank, start, middle, end))

    for middle in range(1, len(word)):
        push_pair(middle)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if end_by_start.get(start) == middle and end_by_start.get(middle) == end:
            del end_by_start[middle], start_by_end[middle]
            end_by_start[start], start_by_end[end] = end, start
            push_pair(start)
            push_pair(end)
    return [ranks[word[start:end]] for start, end in end_by_start.items()]
