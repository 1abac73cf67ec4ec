"""Word shingle sets and their MinHash half keys for tensored LSH banding (Andoni and Indyk, 2006)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.batches import lengths_to_offsets, reduce_segments
from tallyhouse.llm.words import TokenizedTexts, combine, hash_strings


def build_shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return each text's distinct ``size``-word shingles, ASCII-lowercased, as sorted 64-bit hashes.

    A text with fewer words produces one shingle, and a text without words produces none.
    """
    words = TokenizedTexts.between_spaces(pc.ascii_lower(texts))
    # Zero padding after each text completes the shingle of a short text and stops shingles from spanning texts.
    offsets = lengths_to_offsets(words.counts + size - 1)
    hashes = np.zeros(offsets[-1] + size, np.uint64)
    hashes[np.arange(len(words.codes)) + (size - 1) * words.owners] = hash_strings(
        words.distinct
    )[words.codes]
    shingles = reduce(combine, [hashes[shift : shift - size] for shift in range(size)])
    counts = np.maximum(words.counts - size + 1, words.counts > 0)
    return [
        _sorted_unique(shingles[start : start + count])
        for start, count in zip(offsets.tolist(), counts.tolist())
    ]


@dataclass(frozen=True)
class LshBanding:
    """Tensored LSH banding with two collections of ``half_keys`` keys, each built from ``hashes`` minhashes.

    Every pair of one key from each collection forms the key of an LSH table. The defaults give 576 tables of six
    minhashes from 144 minhashes, whereas independent tables would need 3,456.
    """

    half_keys: int = 24
    hashes: int = 3
    seed: int = 0

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share no LSH key."""
        return 1 - (1 - (1 - similarity**self.hashes) ** self.half_keys) ** 2

    def halves(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one row of half keys per set. The lowest bit of a key identifies its collection."""
        offsets = lengths_to_offsets([len(shingle_set) for shingle_set in sets])
        values = np.concatenate(sets).astype(np.uint32)
        shape = (2 * self.half_keys, self.hashes)
        # Multiplying by an odd number permutes the 32-bit values, which are already well mixed.
        multipliers = np.random.default_rng(self.seed).integers(
            1 << 32, size=shape, dtype=np.uint32
        ) | np.uint32(1)
        keys = []
        for key_idx, key_multipliers in enumerate(multipliers):
            minhashes = [
                reduce_segments(np.minimum, values * multiplier, offsets)
                for multiplier in key_multipliers
            ]
            keys.append(
                reduce(combine, minhashes, np.full(len(sets), key_idx)) << np.uint64(1)
                | np.uint64(key_idx % 2)
            )
        return np.column_stack(keys).view(np.int64)


def find_spanning_edges(
    left: list[np.ndarray],
    right: list[np.ndarray],
    components: np.ndarray,
    threshold_percent: int,
) -> list[tuple[int, int]]:
    """Return a spanning forest of the left-right pairs whose Jaccard similarity is at least ``threshold_percent``.

    Sets are indexed across both lists. Sets with the same label in ``components`` are already connected and need no edge.
    """
    sets = [*left, *right]
    components = components.copy()
    offsets = lengths_to_offsets([len(shingle_set) for shingle_set in sets])
    shingles, codes = np.unique(np.concatenate(sets), return_inverse=True)
    right_offsets = offsets[len(left) :]
    right_codes = codes[right_offsets[0] :]
    right_sizes = np.diff(right_offsets)
    in_left_set = np.zeros(len(shingles), np.int32)
    edges = []
    for left_idx, (start, end) in enumerate(pairwise(offsets[: len(left) + 1])):
        is_disconnected = components[len(left) :] != components[left_idx]
        if is_disconnected.any():
            in_left_set[codes[start:end]] = 1
            overlap = np.add.reduceat(
                in_left_set.take(right_codes),
                right_offsets[:-1] - right_offsets[0],
                dtype=np.int32,
            )
            in_left_set[codes[start:end]] = 0
            is_similar = 100 * overlap.astype(np.int64) >= threshold_percent * (
                end - start + right_sizes - overlap
            )
            for right_idx in np.flatnonzero(is_similar & is_disconnected) + len(left):
                if components[right_idx] != components[left_idx]:
                    components[components == components[right_idx]] = components[
                        left_idx
                    ]
                    edges.append((left_idx, right_idx))
    return edges


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
