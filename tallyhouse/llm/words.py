"""Dictionary-encoded words for a batch of texts, so that each distinct word is processed only once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyhouse.llm.batches import to_list_array, lengths_to_offsets, reduce_segments


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts. The words of text ``i`` are ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_runs(cls, words: pa.Array, offsets: np.ndarray) -> TokenizedTexts:
        """Build from a flat array of words and the offsets that delimit each text."""
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def from_lists(cls, lists: pa.ListArray) -> TokenizedTexts:
        """Build from one list of strings per text, dropping empty strings."""
        words = lists.flatten()
        non_empty = pc.binary_length(words).to_numpy() > 0
        counts = reduce_segments(
            np.add, non_empty, lengths_to_offsets(lists.value_lengths().to_numpy())
        )
        return cls.from_runs(
            words if non_empty.all() else words.filter(non_empty),
            lengths_to_offsets(counts),
        )

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize texts by splitting on ASCII whitespace."""
        return cls.from_lists(pc.ascii_split_whitespace(texts))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word occurrence."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def expand(self, lists: pa.ListArray) -> pa.ListArray:
        """Map each word to its entry in ``lists`` (one per distinct word) and concatenate the results per text."""
        word_lists = lists.take(self.codes)
        return to_list_array(
            word_lists.offsets.to_numpy()[self.offsets], word_lists.values
        )

    def split(self, subwords: pa.ListArray) -> TokenizedTexts:
        """Retokenize the texts by replacing each word with its ``subwords`` (one list per distinct word)."""
        encoded = self.from_lists(subwords)
        codes = self.expand(to_list_array(encoded.offsets, encoded.codes))
        return type(self)(
            encoded.distinct,
            codes.values.to_numpy(),
            codes.offsets.to_numpy().astype(np.int64),
        )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def combine(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair of non-negative integers, using SplitMix64 multipliers."""
    mixed = first.astype(np.uint64, copy=False) * np.uint64(
        0x9E3779B97F4A7C15
    ) + np.asarray(second, np.uint64)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    return mixed
