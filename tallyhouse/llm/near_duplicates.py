"""Near-duplicate detection using MinHash LSH with tensored banding, with every edge verified on full shingle sets.

Documents with identical shingle sets collapse into one node, and nodes that share an LSH key are candidates. The pairs
in a bucket are never enumerated. Instead, each node is assigned a leader, the most central node it shares a bucket
with, and is compared with that leader, which resolves a cluster of copies in linear time. All unresolved candidates
are then compared in bounded-size tiles: nodes that did not match their leader against its other followers, and
followers of different leaders that share a bucket.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import alias_columns
from tallyhouse.llm.batches import to_list_array, sanitize_text, with_arrow_columns
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.minhash import LshBanding, find_spanning_edges, build_shingle_sets
from tallyhouse.llm.scratch import StagingWriter, make_staging_writer
from tallyhouse.llm.selection import filter_by_keys
from tallyhouse.operators.joins import null_safe_join, union_all
from tallyhouse.runtime.session import get_parallelism
from tallyhouse.runtime.workspace import stage

TILE_SHINGLES = 150_000
# Fixed overhead of each document in a tile, measured in shingles.
SHINGLES_PER_DOCUMENT = 50
TIEBREAK_BITS = 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are near-duplicates if the Jaccard similarity of their ``words``-word shingles is at least ``percent``."""

    words: int = 5
    percent: int = 75


def group_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
    banding: LshBanding = LshBanding(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` per row, where ``component_id`` is its group's smallest id.

    A text that is null or has no words matches nothing. Rows are matched on text alone, so duplicate rows get the
    same result, and a row with a null id is kept only if all ids in its group are null. Other columns are ignored.
    There are no false positives, and a pair at the threshold is missed with probability ``banding.miss_chance``.
    """
    groups = _assign_duplicate_groups(
        docs, key, text, similarity, banding, tile_shingles
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return groups.select("doc_id", "n_shingles", "component_id", is_kept.alias("kept"))


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
    banding: LshBanding = LshBanding(),
) -> DataFrame:
    """Keep the full row with the smallest id (nulls last) from each group of :func:`group_near_duplicates`.

    Rows with the same id and text are deduplicated to a single row.
    """
    groups = _assign_duplicate_groups(
        docs, key, text, similarity, banding, TILE_SHINGLES
    )
    row_counts = groups.groupBy("doc_id", "text_hash").agg(
        F.bool_or("stays").alias("stays"), F.count("*").alias("rows")
    )
    duplicate_keys = stage(row_counts.filter("NOT stays OR rows > 1"), "duplicates")
    identity_columns = _row_identity_columns(docs, key, text)
    deduplicated = filter_by_keys(
        docs, identity_columns, duplicate_keys.filter("stays")
    ).dropDuplicates([key, text])
    return filter_by_keys(docs, identity_columns, duplicate_keys, "anti").unionByName(
        deduplicated
    )


def _row_identity_columns(docs: DataFrame, key: str, text: str) -> dict[str, Column]:
    """Return the composite key that distinguishes rows even when their ids are null or duplicated."""
    return {
        "doc_id": docs[key].cast("long"),
        "text_hash": F.xxhash64(sanitize_text(docs[text])),
    }


def _assign_duplicate_groups(
    docs: DataFrame,
    key: str,
    text: str,
    similarity: SimilarityConfig,
    banding: LshBanding,
    tile_shingles: int,
) -> DataFrame:
    """Return each row's identity, ``n_shingles`` and ``component_id``, with ``stays`` marking group representatives."""
    rows = docs.select(
        *alias_columns(_row_identity_columns(docs, key, text)),
        sanitize_text(text).alias("text"),
    )
    signatures = stage(_compute_signatures(rows, similarity, banding), "sketches")
    store = make_staging_writer(docs.sparkSession, signatures.count())
    by_fingerprint = signatures.filter("n_shingles > 0").groupBy("fingerprint")
    nodes = by_fingerprint.agg(
        *_first_row_aggregates(),
        *[F.first(name).alias(name) for name in ("n_shingles", "halves")],
    )
    nodes = store(nodes.withColumn("node", F.monotonically_increasing_id()), "nodes")

    members = _find_bucket_members(_build_lsh_keys(nodes, store), store)
    leaders = members.groupBy("node").agg(
        F.max_by("pivot", "centrality").alias("leader")
    )
    followers = store(
        leaders.join(nodes.drop("fingerprint", "halves"), "node"), "followers"
    )
    matcher = _TiledMatcher(
        store(_get_candidate_texts(followers, rows), "candidate-texts"),
        similarity,
        tile_shingles,
        store,
    )
    leader_edges = matcher.links(_build_leader_matches(followers))
    edges = leader_edges.union(
        matcher.links(
            _build_unresolved_matches(followers, members, leader_edges, store)
        )
    )

    representatives = _get_component_representatives(
        nodes, connected_components(edges, store), store
    )
    labelled = signatures.join(representatives, "fingerprint", "left")
    labelled = labelled.withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return labelled.withColumn(
        "stays",
        F.expr("doc_id <=> component_id AND text_hash = nvl(first_hash, text_hash)"),
    )


def _first_row_aggregates() -> list[Column]:
    """Return aggregates that select the identity of the row with the smallest id in a group, nulls last."""
    first_row = F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_hash"))
    return [first_row[name].alias(name) for name in ("doc_id", "text_hash")]


def _compute_signatures(
    rows: DataFrame, similarity: SimilarityConfig, banding: LshBanding
) -> DataFrame:
    def compute_batch(texts: pa.Array) -> list:
        sets = build_shingle_sets(texts, similarity.words)
        half_keys = banding.halves(sets)
        half_key_lists = to_list_array(
            np.arange(len(sets) + 1) * half_keys.shape[1], half_keys.ravel()
        )
        return [
            [len(shingle_set) for shingle_set in sets],
            [xxhash.xxh3_128_digest(shingle_set) for shingle_set in sets],
            half_key_lists,
        ]

    return with_arrow_columns(
        rows,
        compute_batch,
        "n_shingles long, fingerprint binary, halves array<long>",
        "text",
    ).drop("text")


def _build_lsh_keys(nodes: DataFrame, store: StagingWriter) -> DataFrame:
    """Return each node's LSH keys and its centrality, which increases with the frequency of its half keys.

    A half key that is unique to one node cannot be part of a shared LSH key, so only shared half keys are combined.
    """
    half_keys = nodes.select("node", F.explode("halves").alias("half"))
    shared_half_keys = store(
        half_keys.groupBy("half").count().filter("count > 1"), "shared-halves"
    )
    in_first = F.col("half").bitwiseAND(1) == 0
    centrality = F.shiftleft(F.sum("count"), TIEBREAK_BITS) + F.pmod(
        F.xxhash64("node"), F.lit(1 << TIEBREAK_BITS)
    )
    collections = half_keys.join(shared_half_keys, "half").groupBy("node")
    collections = collections.agg(
        centrality.alias("centrality"),
        F.collect_list(F.when(in_first, F.col("half"))).alias("first"),
        F.collect_list(F.when(~in_first, F.col("half"))).alias("second"),
    )
    collections = store(
        collections.filter((F.size("first") > 0) & (F.size("second") > 0)),
        "collections",
    )
    pairs = collections.withColumn("first", F.explode("first")).withColumn(
        "second", F.explode("second")
    )
    return pairs.select(
        F.xxhash64("first", "second").alias("key"), "node", "centrality"
    )


def _find_bucket_members(keys: DataFrame, store: StagingWriter) -> DataFrame:
    """Return the nodes of each shared key, with the most central as ``pivot``. Identical buckets are deduplicated."""
    buckets = keys.groupBy("key").agg(
        F.count("*").alias("size"),
        F.bit_xor(F.xxhash64("node")).alias("membership"),
        F.max_by("node", "centrality").alias("pivot"),
        F.max("centrality").alias("centrality"),
    )
    distinct_buckets = (
        buckets.filter("size > 1")
        .groupBy("membership", "pivot", "centrality")
        .agg(F.min("key").alias("key"))
    )
    return store(
        keys.drop("centrality").join(
            store(distinct_buckets.drop("membership"), "buckets"), "key"
        ),
        "members",
    )


def _get_candidate_texts(followers: DataFrame, rows: DataFrame) -> DataFrame:
    """Return one text for each node that has candidates."""
    candidate_rows = filter_by_keys(rows, {"doc_id": rows["doc_id"]}, followers)
    candidate_rows = null_safe_join(candidate_rows, followers, ["doc_id", "text_hash"])
    return candidate_rows.select("node", "text").dropDuplicates(["node"])


def _build_match_side(
    nodes: DataFrame,
    first_leader: Column | str,
    second_leader: Column | str,
    is_right: Column | bool,
) -> DataFrame:
    """Select nodes as one side of the match keyed by two leaders. Nodes with the same ``cell`` are already connected."""
    match_key = F.array(first_leader, second_leader).alias("match")
    return nodes.select(
        match_key, F.lit(is_right).alias("is_right"), "node", "cell", "n_shingles"
    )


def _build_leader_matches(followers: DataFrame) -> DataFrame:
    non_leaders = followers.filter("node != leader").withColumn("cell", F.col("node"))
    leaders = non_leaders.selectExpr(
        "leader", "leader AS node", "leader AS cell", "0 AS n_shingles"
    ).distinct()
    return _build_match_side(leaders, "leader", "leader", False).union(
        _build_match_side(non_leaders, "leader", "leader", True)
    )


def _build_unresolved_matches(
    followers: DataFrame,
    members: DataFrame,
    leader_edges: DataFrame,
    store: StagingWriter,
) -> DataFrame:
    """Build matches that cover every candidate pair not already connected by ``leader_edges``."""
    node_cells = followers.join(leader_edges.toDF("cell", "node"), "node", "left")
    node_cells = store(
        node_cells.select(
            "node", "leader", F.coalesce("cell", "node").alias("cell"), "n_shingles"
        ),
        "cells",
    )
    bucket_nodes = store(
        members.select("key", "node").join(node_cells, "node"), "seats"
    )
    bucket_leaders = store(
        bucket_nodes.select("key", F.col("leader").alias("other")).distinct(),
        "bucket-leaders",
    )
    cross_leader_nodes = (
        bucket_nodes.join(bucket_leaders, "key")
        .filter("leader != other")
        .drop("key")
        .distinct()
    )
    first_leader = F.least("leader", "other")
    second_leader = F.greatest("leader", "other")
    return union_all(
        [
            _build_match_side(
                node_cells.filter("cell != leader"), "leader", "leader", False
            ),
            _build_match_side(
                node_cells.filter("node != leader"), "leader", "leader", True
            ),
            _build_match_side(
                cross_leader_nodes,
                first_leader,
                second_leader,
                F.col("leader") == second_leader,
            ),
        ]
    )


@dataclass(frozen=True)
class _TiledMatcher:
    """Compares the two sides of each match, partitioning each side into blocks of about ``tile_shingles`` shingles."""

    texts: DataFrame
    similarity: SimilarityConfig
    tile_shingles: int
    store: StagingWriter

    def links(self, sides: DataFrame) -> DataFrame:
        similarity = self.similarity
        store = self.store
        is_right = F.col("is_right")

        def count_blocks(side: Column) -> Column:
            weight = F.least(
                F.col("n_shingles") + SHINGLES_PER_DOCUMENT, F.lit(self.tile_shingles)
            )
            return F.ceil(F.sum(F.when(side, weight)) / self.tile_shingles)

        sides = store(sides, "sides")
        shapes = sides.groupBy("match").agg(
            count_blocks(~is_right).alias("rows"),
            count_blocks(is_right).alias("columns"),
            F.min("cell"),
            F.max("cell"),
        )
        shapes = (
            shapes.filter(F.col("min(cell)") != F.col("max(cell)"))
            .select("match", "rows", "columns")
            .dropna()
        )
        num_own_blocks, num_opposite_blocks = (
            F.when(side, F.col("columns")).otherwise(F.col("rows"))
            for side in (is_right, ~is_right)
        )
        tiled = sides.join(store(shapes, "match-shapes"), "match").join(
            self.texts, "node"
        )
        tiled = tiled.withColumn("own", F.pmod(F.xxhash64("node"), num_own_blocks))
        tiled = tiled.withColumn(
            "opposite", F.explode(F.sequence(F.lit(0), num_opposite_blocks - 1))
        )
        tile = F.when(is_right, F.array("opposite", "own")).otherwise(
            F.array("own", "opposite")
        )
        tiled = tiled.select(
            F.concat("match", tile).alias("tile"), "is_right", "node", "cell", "text"
        )
        grouped = tiled.repartition(
            get_parallelism(sides.sparkSession), "tile"
        ).groupBy("tile")
        return store(
            grouped.applyInArrow(
                lambda rows: _verify_candidates(rows, similarity),
                "left long, right long",
            ),
            "links",
        )


def _verify_candidates(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    is_right = tile["is_right"].to_numpy()
    order = np.argsort(is_right)
    n_left = np.count_nonzero(~is_right)
    sets = build_shingle_sets(
        tile["text"].take(order).combine_chunks(), similarity.words
    )
    edges = find_spanning_edges(
        sets[:n_left], sets[n_left:], tile["cell"].to_numpy()[order], similarity.percent
    )
    endpoints = tile["node"].to_numpy()[order][np.array(edges, np.int64).reshape(-1, 2)]
    return pa.table({"left": endpoints[:, 0], "right": endpoints[:, 1]})


def _get_component_representatives(
    nodes: DataFrame, roots: DataFrame, store: StagingWriter
) -> DataFrame:
    """Map each fingerprint to the identity of its component's first row, as ``component_id`` and ``first_hash``."""
    node_roots = nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    node_roots = store(
        node_roots.select("fingerprint", "doc_id", "text_hash", "root"), "rooted"
    )
    representatives = store(
        node_roots.groupBy("root")
        .agg(*_first_row_aggregates())
        .toDF("root", "component_id", "first_hash"),
        "firsts",
    )
    return node_roots.join(representatives, "root").select(
        "fingerprint", "component_id", "first_hash"
    )
