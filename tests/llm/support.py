"""Synthetic corpora and reference implementations of the operators. No text or identifier here is real."""

from __future__ import annotations

import random
import re
import string
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import cache
from itertools import combinations

import pyarrow.parquet as pq
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.queries import RANK_FILE
from tallyhouse.llm.vocabulary import (
    PRE_TOKEN_PATTERN,
    read_ranks,
    resolve_tokenizer_path,
)
from tallyhouse.runtime.tables import create_literal_df
from tests.support import Tables

SYLLABLES = "ba ke li mo nu ra se ti vo za pen dor mil".split()
STOP_WORDS = "the of and to in a is that for it".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "x",
    "It's  they'll   we'VE 'd '' 's",
    "a\n\nb \n c  \n\n  d   ",
    "no  break  wide　 next\u0085 line \x1c unit\x00 nul",
    "Grüße, 你好世界 👩‍👩‍👧 é ١٢٣ Ⅷ Привет",
    "<|endoftext|> and  <|endoftext|>  again",
    "ab" * 20_000,
    "=" * 499 + " " + "é" * 250 + " " * 700 + "9" * 5_000,
]


def prose(seed: int, words: int = 80) -> str:
    """Generate deterministic prose from synthetic words and stop words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        return (
            rng.choice(STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=3))
        )

    return " ".join(
        generate_word() + rng.choice(["", "", "", "", "", "", ",", "."])
        for _ in range(words)
    ).capitalize()


def junk(seed: int) -> str:
    """Generate low-quality text by corrupting prose in one of four ways, selected by the seed."""
    words = prose(seed).split()
    return [
        " ".join(f"{word}###" for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(word for word in words[:3] for _ in range(30)),
        "\n".join([" ".join(words[:12])] * 9),
    ][seed % 4]


def replace_random_words(text: str, replacements: Sequence[str], seed: int) -> str:
    """Replace randomly chosen words in the text with the given replacements."""
    words = text.split(" ")
    for position, word in zip(
        random.Random(seed).sample(range(len(words)), len(replacements)), replacements
    ):
        words[position] = word
    return " ".join(words)


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    extra_column_names: Sequence[str] = (),
) -> DataFrame:
    """Create a two-partition (doc_id, text) DataFrame, with optional extra columns to test name collisions."""
    extra_columns = {name: F.lit("extra") for name in extra_column_names}
    return (
        create_literal_df(spark, rows, "doc_id long, text string")
        .repartition(2)
        .withColumns(extra_columns)
    )


def read(tables: Tables, table_name: str) -> list[dict]:
    return pq.read_table(tables.path(table_name)).to_pylist()


@cache
def ranks() -> dict[bytes, int]:
    return read_ranks(resolve_tokenizer_path(RANK_FILE))


@cache
def library_encoding() -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test",
        pat_str=PRE_TOKEN_PATTERN.pattern,
        mergeable_ranks=ranks(),
        special_tokens={},
    )


def reference_token_ids(text: str | None) -> list[int]:
    return library_encoding().encode_ordinary(text or "")


def shingles(text: str | None) -> set[tuple[str, ...]]:
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def reference_duplicate_groups(rows: Sequence[tuple[int, str | None]]) -> list[tuple]:
    """Return (doc_id, shingle count, component ID, kept) per row by comparing all pairs that share a shingle."""
    shingle_sets = [shingles(text) for _, text in rows]
    inverted_index = defaultdict(list)
    for row_index, shingle_set in enumerate(shingle_sets):
        for shingle in shingle_set:
            inverted_index[shingle].append(row_index)
    labels = [doc_id for doc_id, _ in rows]
    for a, b in {
        pair
        for row_indices in set(map(tuple, inverted_index.values()))
        for pair in combinations(row_indices, 2)
    }:
        if labels[a] != labels[b] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= 75 * len(shingle_sets[a] | shingle_sets[b]):
            low, high = sorted([labels[a], labels[b]])
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_set), label, doc_id == label)
        for (doc_id, _), shingle_set, label in zip(rows, shingle_sets, labels)
    ]
