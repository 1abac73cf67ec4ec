"""Approximate nearest neighbour search by Euclidean distance, using a k-means tree calibrated for recall.

The tree is fitted on a bounded sample and every row is assigned to a leaf. Adjacent leaves are packed into
blocks, and a leaf too large for one block is hash-partitioned across several. Each query is shuffled only to the
blocks of the leaves it probes.
"""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import nested_literal
from tallyhouse.llm.batches import to_list_array, lengths_to_offsets
from tallyhouse.llm.kmeans_tree import KMeansTree
from tallyhouse.llm.selection import sample_rows
from tallyhouse.llm.vectors import (
    BLOCK_ROWS,
    VectorTable,
    as_matrix,
    block_count,
    assign_hash_block,
    rank_top_k,
    search_blocks,
)
from tallyhouse.runtime.workspace import stage

log = logging.getLogger(__name__)

# Squaring larger components risks overflowing a double.
MAX_COMPONENT_MAGNITUDE = 1e150
ROUNDING_TOLERANCE = 1e-11
PROBE_GROWTH_FACTOR = 1.1
RECALL_MARGIN_STD_ERRORS = 2


@dataclass(frozen=True)
class Calibration:
    """The number of leaves to probe per query, and the resulting recall of sampled queries against brute force."""

    visits: int
    recall: float


@dataclass(frozen=True)
class TreeIndex:
    """The valid rows as ``id, vector, leaf``, their k-means tree, and the block range of each non-empty leaf."""

    rows: VectorTable
    tree: KMeansTree
    blocks: Mapping[int, range]
    block_rows: int


def nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    key: str = "vec_id",
    vector: str = "embedding",
    recall: float = 0.95,
) -> DataFrame:
    """Return each query's approximate ``k`` nearest rows: ``query_id, rank, vec_id`` and exact distance as ``score``.

    Ties are broken by the smaller id, and the row with the query's own id is excluded. Rows are deduplicated by id.
    A row is skipped if its id or vector is null, or if the vector is zero, has a null or non-finite component, or
    does not match the table's dimension. Other columns are ignored.
    """
    index = build_index(filter_valid_vectors(rows, key, vector))
    valid_queries = filter_valid_vectors(queries, key, vector, index.rows.dimension)
    calibration = calibrate_probes(index, valid_queries, k, recall)
    log.info(
        "Visiting %d of %d leaves, at a recall of %.3f",
        calibration.visits,
        len(index.blocks),
        calibration.recall,
    )
    return search(index, valid_queries, k, calibration.visits)


def filter_valid_vectors(
    df: DataFrame, key: str, vector: str, dimension: int | None = None
) -> VectorTable:
    """Keep the non-zero vectors whose components are small enough to give finite distances."""
    is_finite = F.forall(
        vector,
        lambda component: F.abs(component.cast("double")) < MAX_COMPONENT_MAGNITUDE,
    )
    return VectorTable.gather(
        df,
        key,
        F.col(vector),
        is_finite & F.exists(vector, lambda x: x != 0),
        dimension,
    )


def build_index(
    table: VectorTable,
    branching: int = 32,
    leaf_points: int = 32,
    sample_values: int = 4_000_000,
    block_rows: int = BLOCK_ROWS,
) -> TreeIndex:
    """Fit a tree on a sample of at most ``sample_values`` vector components, and assign every row to a leaf."""
    sample = sample_rows(
        table.frame.select("vector"), sample_values // table.dimension, table.count
    ).toArrow()
    points = (
        as_matrix(sample["vector"]) if len(sample) else np.zeros((0, table.dimension))
    )
    tree = KMeansTree.fit(points, branching, leaf_points)

    def assign_leaves(vectors: pa.Array) -> pa.Array:
        return pa.array(tree.leaves_of(as_matrix(vectors)))

    indexed_df = stage(
        table.frame.withColumn("leaf", F.arrow_udf(assign_leaves, "int")("vector")),
        "tree-index",
    )
    blocks = _pack_leaves(
        dict(indexed_df.groupBy("leaf").count().collect()), block_rows
    )
    return TreeIndex(
        VectorTable(indexed_df, table.count, table.dimension), tree, blocks, block_rows
    )


def calibrate_probes(
    index: TreeIndex,
    queries: VectorTable,
    k: int,
    recall: float,
    sample_size: int = 256,
) -> Calibration:
    """Increase the probe count until sampled queries reach the target ``recall``, with a margin for sampling error."""
    sample = sample_rows(queries.frame, sample_size, queries.count, seed=1).toArrow()
    if not len(sample):
        return Calibration(1, 1.0)

    def brute_force_knn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_k_nearest(
                pa.table(batch), sample, repeat(slice(None)), k
            ).to_batches()

    candidates_df = index.rows.frame.mapInArrow(
        brute_force_knn, "query_id long, vec_id long, score double"
    )
    # Safe to broadcast: at most sample_size * k rows.
    ground_truth_df = F.broadcast(rank_top_k(candidates_df, F.asc("score"), k)).join(
        index.rows.frame, F.col("vec_id") == F.col("id")
    )
    true_leaves = dict(
        ground_truth_df.groupBy("query_id").agg(F.collect_list("leaf")).collect()
    )
    probe_ranks = []
    for query_id, point in zip(sample["id"].to_pylist(), as_matrix(sample["vector"])):
        if query_id in true_leaves:
            rank_by_leaf = {
                leaf: rank for rank, leaf in enumerate(index.tree.best_bin_first(point))
            }
            probe_ranks.append(
                np.array([rank_by_leaf[leaf] for leaf in true_leaves[query_id]])
            )

    num_probes = 1
    while True:
        recalls = np.array(
            [np.mean(ranks < num_probes) for ranks in probe_ranks] or [1.0]
        )
        if recalls.mean() - RECALL_MARGIN_STD_ERRORS * recalls.std() / math.sqrt(
            len(recalls)
        ) >= min(recall, 1.0):
            return Calibration(num_probes, float(recalls.mean()))
        num_probes = math.ceil(num_probes * PROBE_GROWTH_FACTOR)


def search(
    index: TreeIndex, queries: VectorTable, k: int, num_probes: int
) -> DataFrame:
    """Return the ``k`` nearest rows in each query's first ``num_probes`` leaves, probing more if needed to reach ``k``."""
    tree, blocks = index.tree, index.blocks

    def route_queries(vectors: pa.Array) -> pa.Array:
        routes = [
            _route_query(tree.best_bin_first(point), blocks, num_probes, k)
            for point in as_matrix(vectors)
        ]
        return pa.array(
            routes,
            pa.list_(pa.struct({"block": pa.int32(), "leaves": pa.list_(pa.int32())})),
        )

    route = F.arrow_udf(route_queries, "array<struct<block: int, leaves: array<int>>>")(
        "vector"
    )
    block_ranges = [blocks.get(node, range(1)) for node in range(len(tree.centres))]
    first_block, num_blocks = (
        nested_literal(values, "array<int>")[F.col("leaf")]
        for values in ([r.start for r in block_ranges], [*map(len, block_ranges)])
    )
    candidates_df = search_blocks(
        index.rows.frame.withColumn(
            "block", first_block + assign_hash_block(num_blocks)
        ),
        queries.frame.select("id", "vector", F.inline(route)),
        block_count(queries.count, index.block_rows),
        partial(_search_block, k=k),
        "double",
    )
    return rank_top_k(candidates_df, F.asc("score"), k)


def _pack_leaves(leaf_sizes: Mapping[int, int], block_rows: int) -> dict[int, range]:
    """Pack leaves into blocks in tree order, which keeps siblings adjacent."""
    blocks, next_block, free_rows = {}, 0, 0
    for leaf, size in sorted(leaf_sizes.items()):
        num_blocks = block_count(size, block_rows)
        if size > free_rows:
            next_block = next_block + num_blocks
            free_rows = block_rows
        blocks[leaf], free_rows = (
            range(next_block - num_blocks, next_block),
            free_rows - size,
        )
    return blocks


def _route_query(
    leaf_order: Iterator[int], blocks: Mapping[int, range], num_probes: int, k: int
) -> list[tuple[int, list[int]]]:
    """Group a query's probed leaves by block. Any ``k + 1`` non-empty leaves hold ``k`` rows besides the query's own."""
    probed_leaves = [leaf for leaf in islice(leaf_order, num_probes) if leaf in blocks]
    probed_leaves += islice(
        (leaf for leaf in leaf_order if leaf in blocks),
        max(0, k + 1 - len(probed_leaves)),
    )
    leaves_by_block = defaultdict(list)
    for leaf in probed_leaves:
        for block in blocks[leaf]:
            leaves_by_block[block].append(leaf)
    return list(leaves_by_block.items())


def _search_block(rows: pa.Table, asked: pa.Table, k: int) -> pa.Table:
    """Find each query's ``k`` nearest rows among the leaves it probes in this block."""
    rows = rows.sort_by("leaf")
    leaf_ids, leaf_sizes = np.unique(rows["leaf"].to_numpy(), return_counts=True)
    rows_by_leaf = to_list_array(lengths_to_offsets(leaf_sizes), np.arange(len(rows)))
    probed_rows = (
        rows_by_leaf.take(np.searchsorted(leaf_ids, leaves.values.to_numpy()))
        for leaves in asked["leaves"]
    )
    return _find_k_nearest(
        rows, asked, (indices.values.to_numpy() for indices in probed_rows), k
    )


def _find_k_nearest(
    rows: pa.Table,
    asked: pa.Table,
    candidate_indices: Iterable[np.ndarray | slice],
    k: int,
) -> pa.Table:
    """Return each query's ``k`` nearest neighbours among its candidate rows.

    Candidates are shortlisted by inner product, allowing for rounding error. Returned distances are computed directly.
    """
    all_ids = rows["id"].to_numpy()
    all_points = as_matrix(rows["vector"])
    all_sq_norms = np.einsum("ij,ij->i", all_points, all_points)
    results = []
    for query_id, query, indices in zip(
        asked["id"].to_numpy(), as_matrix(asked["vector"]), candidate_indices
    ):
        ids = all_ids[indices]
        points = all_points[indices]
        sq_norms = all_sq_norms[indices]
        approx = sq_norms - 2 * (points @ query)
        tolerance = ROUNDING_TOLERANCE * (sq_norms + query @ query)
        kth = min(k, len(ids) - 1)
        shortlist = np.flatnonzero(
            (approx - tolerance <= np.partition(approx + tolerance, kth)[kth])
            & (ids != query_id)
        )
        distances = np.sqrt(np.square(points[shortlist] - query).sum(axis=1))
        top_k = np.lexsort((ids[shortlist], distances))[:k]
        results.append(
            (np.full(len(top_k), query_id), ids[shortlist[top_k]], distances[top_k])
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "score"],
    )
