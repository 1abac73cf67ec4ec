"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import pairwise

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.minhash import LshBanding
from tallyhouse.llm.near_duplicates import group_near_duplicates
from tallyhouse.runtime.session import settings
from tallyhouse.runtime.tables import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read,
    reference_duplicate_groups,
    replace_random_words,
)
from tests.support import assert_rows_equal


def test_half_key_collision_rate_follows_jaccard_similarity():
    hashes = np.random.default_rng(0).integers(
        1 << 63, size=(2_000, 80), dtype=np.uint64
    )
    collisions = LshBanding().halves(list(hashes[:, :70])) == LshBanding().halves(
        list(hashes[:, 10:])
    )
    assert collisions.mean() == pytest.approx(0.75**3, abs=0.01)
    assert collisions.sum(axis=1).var() == pytest.approx(
        48 * 0.75**3 * (1 - 0.75**3), rel=0.15
    )
    assert LshBanding().miss_chance(0.75) < 1e-5


def test_groups_clusters_chains_and_edge_cases_with_small_tiles(spark):
    cluster = [
        replace_random_words(prose(0, 100), [f"own{n}x{k}" for k in range(n % 5)], n)
        for n in range(90)
    ]
    variants = [
        replace_random_words(text, ["twig"], n) for n, text in enumerate(cluster[::4])
    ]
    chain = [
        " ".join(f"c{word}" for word in range(start, start + 60))
        for start in range(0, 150, 6)
    ]
    boilerplate = [f"{prose(1, 100)} {prose(n, 12 + n % 12)}" for n in range(10, 40)]
    at_threshold = ["a b c d e f g", "a b c d e f g h", "i j k l m n", "i j k l m n o"]
    short_texts = ["One Two", "one\ttwo\n", "two one", "É", "é", "one two three"]
    texts = [
        *cluster,
        *variants,
        *chain,
        *boilerplate,
        *at_threshold,
        *short_texts,
        *EDGE_CASE_TEXTS * 2,
        prose(2, 20_000),
    ]
    random.Random(0).shuffle(texts)
    rows = [*enumerate(texts), *[(3, texts[3])] * 3]
    null_id_rows = [(None, None), (None, "a lone row"), (None, "a b c d e f g")]
    docs_df = documents(spark, rows + null_id_rows, ["node", "kept", "component_id"])
    expected = reference_duplicate_groups(rows)
    matched_component_id = expected[texts.index("a b c d e f g")][2]
    expected += [
        (None, 0, None, True),
        (None, 1, None, True),
        (None, 3, matched_component_id, False),
    ]
    assert_rows_equal(group_near_duplicates(docs_df, tile_shingles=2_000), expected)


def test_connected_components_of_path_and_star_graphs_across_partitions(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *pairwise(path),
        *[(500, leaf) for leaf in range(100, 200)],
        (7, 7),
        (900, 900),
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        components_df = connected_components(
            create_literal_df(spark, edges, "a long, b long").repartition(3)
        )
    assert_rows_equal(
        components_df,
        [
            *[(node, 0) for node in range(1, 40)],
            *[(node, 100) for node in [*range(101, 200), 500]],
        ],
    )


def test_sample_groups_match_reference(spark, sample):
    rows = [(doc["doc_id"], doc["text"]) for doc in read(sample, "documents")]
    assert_rows_equal(
        queries.near_duplicate_groups(spark, sample.folder),
        reference_duplicate_groups(rows),
    )
