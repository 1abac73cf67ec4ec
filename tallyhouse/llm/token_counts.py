"""Token counts that are updated incrementally after edits, without re-encoding the whole document.

Each document has a segment tree whose leaves are runs of pre-tokens and whose nodes hold character and token
sums. An edit locates its leaf by the character sums, re-encodes from there until the pre-tokens realign with an
existing leaf boundary, and updates the ancestors of the affected leaves. Trees are ordinary columns, so they can
be stored with their documents and updated by a later job.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import to_list_array, lengths_to_offsets, with_arrow_columns
from tallyhouse.llm.edits import Edit, normalise_edits
from tallyhouse.llm.vocabulary import PRE_TOKEN_PATTERN, pre_tokenize

LEAF_WORDS = 32
MAX_LEAF_WORDS = 4 * LEAF_WORDS
# Exceeds the split pattern's maximum lookahead past the end of a pre-token, in characters.
CONTEXT_SIZE = 4
CHARACTERS, TOKENS = 0, 1
MAX_CACHED_WORDS = 500_000


class SegmentTree:
    """Segment tree of character and token counts. Node 1 is the root; node ``n`` has children ``2n`` and ``2n + 1``."""

    def __init__(self, nodes: np.ndarray) -> None:
        self.nodes = nodes.reshape(-1, 2)

    @classmethod
    def over(cls, leaves: np.ndarray) -> SegmentTree:
        """Build a tree from (characters, tokens) rows, padded with empty leaves to a power of two."""
        n_leaves = 1 << max(len(leaves) - 1, 0).bit_length()
        tree = cls(np.zeros((2 * n_leaves, 2), np.int32))
        tree.assign(0, leaves)
        return tree

    @property
    def leaves(self) -> np.ndarray:
        return self.nodes[len(self.nodes) // 2 :]

    def locate(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing the character at ``position``."""
        node, start, n_leaves = 1, 0, len(self.leaves)
        while node < n_leaves:
            node *= 2
            if position >= (middle := start + int(self.nodes[node, CHARACTERS])):
                node, start = node + 1, middle
        return node - n_leaves, start

    def assign(self, first: int, leaves: np.ndarray) -> None:
        """Overwrite consecutive leaves starting at ``first``, and recompute only their ancestors."""
        low = len(self.leaves) + first
        high = low + len(leaves)
        self.nodes[low:high] = leaves
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            self.nodes[low:high] = (
                self.nodes[2 * low : 2 * high : 2]
                + self.nodes[2 * low + 1 : 2 * high : 2]
            )

    def edit(
        self, text: str, edit: Edit, count_fn: Callable[[str], int]
    ) -> tuple[str, int]:
        """Apply one edit and update the tree. Return the new text and the number of re-encoded characters."""
        start, end, replacement = edit
        text = text[:start] + replacement + text[end:]
        length_delta = len(replacement) - (end - start)
        first, leaf_offset = self.locate(max(start - CONTEXT_SIZE, 0))
        stop = first
        boundary = leaf_offset
        word_sizes = []
        for match in PRE_TOKEN_PATTERN.finditer(text, leaf_offset):
            word_sizes.append((len(match[0]), count_fn(match[0])))
            old_end = match.end() - length_delta
            while stop < len(self.leaves) and (boundary < old_end or stop == first):
                stop, boundary = stop + 1, boundary + int(self.leaves[stop, CHARACTERS])
            if boundary == old_end >= end:
                break
        else:
            stop = len(self.leaves)
        self._refill(first, stop, np.array(word_sizes, np.int32).reshape(-1, 2))
        return text, sum(n_chars for n_chars, _ in word_sizes)

    def _refill(self, first: int, stop: int, word_sizes: np.ndarray) -> None:
        """Distribute pre-tokens over leaves ``[first, stop)``. On overflow, rebuild the tree with new leaves."""
        n_leaves = stop - first
        if len(word_sizes) > n_leaves * MAX_LEAF_WORDS:
            leaves = [
                self.leaves[:first],
                _sum_row_chunks(word_sizes, LEAF_WORDS),
                self.leaves[stop:],
            ]
            self.nodes = self.over(
                np.concatenate([part[part[:, CHARACTERS] > 0] for part in leaves])
            ).nodes
        else:
            leaves = _sum_row_chunks(
                word_sizes, max(math.ceil(len(word_sizes) / n_leaves), 1)
            )
            self.assign(first, np.pad(leaves, ((0, n_leaves - len(leaves)), (0, 0))))


class CachedTokenCounter(dict):
    """Bounded cache of token counts by pre-token, computed on first lookup."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        super().__init__()
        self.encoding = tiktoken.Encoding(
            "word", pat_str=r"[\s\S]+", mergeable_ranks=dict(ranks), special_tokens={}
        )

    def __missing__(self, word: str) -> int:
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        self[word] = count = len(self.encoding.encode_ordinary(word))
        return count


def count_tokens(
    docs: DataFrame, ranks: Mapping[bytes, int], text: str = "text"
) -> DataFrame:
    """Add ``n_tokens`` for each full text, and the ``token_tree`` required by :func:`edit_and_recount`.

    Null and empty texts have zero tokens. The row count is preserved, and existing columns with these names are
    replaced.
    """
    counter = CachedTokenCounter(ranks)

    def build_trees(texts: pa.Array) -> list:
        words = pre_tokenize(texts)
        token_counts = np.fromiter(
            map(counter.__getitem__, words.distinct.to_numpy(zero_copy_only=False)),
            np.int32,
        )
        sizes = np.column_stack(
            [pc.utf8_length(words.distinct).to_numpy(), token_counts]
        ).take(words.codes, axis=0)
        return _trees_to_columns(
            [
                SegmentTree.over(_sum_row_chunks(sizes[a:b], LEAF_WORDS))
                for a, b in pairwise(words.offsets)
            ]
        )

    return with_arrow_columns(
        docs, build_trees, "n_tokens long, token_tree array<int>", text
    )


def edit_and_recount(
    counted_df: DataFrame,
    ranks: Mapping[bytes, int],
    edits: str = "edits",
    text: str = "text",
) -> DataFrame:
    """Apply each row's edits to its text, update ``n_tokens`` and ``token_tree``, and add ``reencoded_chars``.

    ``counted_df`` is the output of :func:`count_tokens` or of this function. ``edits`` is an array of structs with
    ``start``, ``end`` and ``replacement``, where all offsets refer to the original text; see
    :func:`~.edits.normalise_edits` for edge cases. Rows without edits are unchanged, and a null text is treated as
    empty. No shuffle is needed.
    """
    counter = CachedTokenCounter(ranks)

    def apply_batch_edits(
        texts: pa.Array, stored_trees: pa.Array, edit_lists: pa.Array
    ) -> list:
        results = []
        for original_text, stored_tree, row_edits in zip(
            texts, stored_trees, edit_lists.to_pylist()
        ):
            if not row_edits:
                results.append(None)
                continue
            current_text = original_text.as_py()
            tree = SegmentTree(stored_tree.values.to_numpy().copy())
            total_reencoded = 0
            raw_edits = [
                (edit["start"], edit["end"], edit["replacement"])
                for edit in row_edits
                if edit
            ]
            for edit in reversed(normalise_edits(raw_edits, len(current_text))):
                current_text, n_reencoded = tree.edit(
                    current_text, edit, counter.__getitem__
                )
                total_reencoded += n_reencoded
            results.append(
                (
                    current_text,
                    int(tree.nodes[1, TOKENS]),
                    tree.nodes.ravel(),
                    total_reencoded,
                )
            )
        return [results]

    # Send the text and tree to the Python worker only for rows that have edits.
    text_input, tree_input = (
        F.when(F.size(edits) > 0, F.col(name)) for name in (text, "token_tree")
    )
    schema = "reencoded_chars struct<text: string, n_tokens: long, token_tree: array<int>, work: long>"
    updated = F.col("reencoded_chars")
    return with_arrow_columns(
        counted_df, apply_batch_edits, schema, text_input, tree_input, edits
    ).withColumns(
        {
            text: F.coalesce(updated["text"], text),
            "n_tokens": F.coalesce(updated["n_tokens"], "n_tokens"),
            "token_tree": F.coalesce(updated["token_tree"], "token_tree"),
            "reencoded_chars": F.zeroifnull(updated["work"]),
        }
    )


def _sum_row_chunks(rows: np.ndarray, chunk_size: int) -> np.ndarray:
    """Sum each chunk of ``chunk_size`` consecutive rows."""
    return np.add.reduceat(rows, np.arange(0, len(rows), chunk_size), dtype=np.int32)


def _trees_to_columns(trees: Sequence[SegmentTree]) -> list:
    flat_trees = [tree.nodes.ravel() for tree in trees]
    totals = [int(tree.nodes[1, TOKENS]) for tree in trees]
    return [
        totals,
        to_list_array(
            lengths_to_offsets([len(nodes) for nodes in flat_trees]),
            np.concatenate(flat_trees),
        ),
    ]
