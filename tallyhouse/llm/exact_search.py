"""Exact top-k search by integer inner product, using branch-and-bound over blocks of dimensions.

Based on de Vries, Mamoulis, Nes and Kersten (2002). Candidates are stored in a columnar layout. Scores are accumulated
one block of dimensions at a time, and the remaining dimensions can add at most the product of the two vectors'
residual norms. A candidate is pruned early if this upper bound does not exceed the query's k-th best score.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.vectors import (
    BLOCK_ROWS,
    VectorTable,
    as_matrix,
    block_count,
    assign_hash_block,
    rank_top_k,
    search_blocks,
)

DIMENSION_BLOCKS = 8
QUERY_CHUNK = 128
CANDIDATE_CHUNK = 2048
# Scoring one pair from a sparse list costs about as much as this many pairs in a dense matrix product.
SPARSE_COST_FACTOR = 24
# Squared norm limits below which scores fit in a long, and are exactly representable as doubles, respectively.
MAX_INT64_MAGNITUDE = 2.0**62
MAX_FLOAT64_MAGNITUDE = 2.0**52


def quantize(vector: Column | str, scale: float) -> Column:
    """Quantize each component as ``floor(scale * x)``, or null if the scaled value is non-finite or too large."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < MAX_INT64_MAGNITUDE, F.floor(scaled))

    return F.transform(vector, quantize_component)


def top_inner_products(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    key: str = "vec_id",
    vector: str = "embedding",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the ``k`` rows with the highest inner product for each query, as ``query_id, rank, vec_id, score``.

    Vectors must be integers; see :func:`quantize`. Ties go to the smaller id, and the row with the query's own id is
    excluded. Rows are deduplicated by id. A row is skipped if its id, its vector or a component is null, if its
    length differs from the table's usual dimension, or if its scores could overflow a long. Other columns are ignored.
    """
    int_vector = F.col(vector).cast("array<long>")
    is_valid = (
        F.aggregate(
            int_vector.cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x
        )
        < MAX_INT64_MAGNITUDE
    )
    candidate_table = VectorTable.gather(rows, key, int_vector, is_valid)
    query_table = VectorTable.gather(
        queries, key, int_vector, is_valid, candidate_table.dimension
    )
    num_blocks = block_count(candidate_table.count, block_rows)
    matches_df = search_blocks(
        candidate_table.frame.withColumn("block", assign_hash_block(num_blocks)),
        query_table.frame.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
        ),
        block_count(query_table.count, block_rows),
        partial(_search_block, k=k),
        "long",
    )
    return rank_top_k(matches_df, F.desc("score"), k)


@dataclass(frozen=True)
class ColumnarVectors:
    """Vectors stored as ``values[block, dimension, vector]``. ``rest[block, vector]`` bounds the norm after that block."""

    values: np.ndarray
    rest: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> ColumnarVectors:
        """Build the columnar layout from a matrix with one vector per row."""
        padded = np.pad(matrix.T, ((0, -matrix.shape[1] % DIMENSION_BLOCKS), (0, 0)))
        values = np.ascontiguousarray(padded).reshape(DIMENSION_BLOCKS, -1, len(matrix))
        cumulative_squares = np.cumsum(np.einsum("bdv,bdv->bv", values, values), axis=0)
        return cls(
            values,
            np.ceil(
                np.sqrt(cumulative_squares[-1] - cumulative_squares) * (1 + 1e-12)
            ).astype(matrix.dtype),
        )

    def __getitem__(self, index: slice) -> ColumnarVectors:
        return type(self)(self.values[:, :, index], self.rest[:, index])


def find_pairs_above_threshold(
    queries: ColumnarVectors, candidates: ColumnarVectors, thresholds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the query index, candidate index and score of every pair whose score exceeds its query's threshold.

    Pairs are scored as a dense matrix until few remain active, then as a sparse list that is pruned after each block.
    """
    scores = np.zeros((len(thresholds), candidates.rest.shape[1]), thresholds.dtype)
    for block in range(DIMENSION_BLOCKS):
        scores += queries.values[block].T @ candidates.values[block]
        upper_bounds = np.multiply.outer(queries.rest[block], candidates.rest[block])
        upper_bounds += scores
        is_active = upper_bounds > thresholds[:, None]
        if np.count_nonzero(is_active) * SPARSE_COST_FACTOR <= is_active.size:
            break
    query_idx, candidate_idx = np.divmod(np.flatnonzero(is_active), is_active.shape[1])
    scores = scores[query_idx, candidate_idx]
    for next_block in range(block + 1, DIMENSION_BLOCKS):
        scores += np.einsum(
            "dp,dp->p",
            queries.values[next_block][:, query_idx],
            candidates.values[next_block][:, candidate_idx],
        )
        is_active = (
            scores
            + queries.rest[next_block][query_idx]
            * candidates.rest[next_block][candidate_idx]
            > thresholds[query_idx]
        )
        query_idx = query_idx[is_active]
        candidate_idx = candidate_idx[is_active]
        scores = scores[is_active]
    return query_idx, candidate_idx, scores


def _search_block(rows: pa.Table, asked: pa.Table, k: int) -> pa.Table:
    rows = rows.sort_by("id")
    ids = rows["id"].to_numpy()
    query_ids = asked["id"].to_numpy()
    matrices = [as_matrix(table["vector"]) for table in (asked, rows)]
    exact_dtype = (
        np.float64
        if max(np.square(matrix).sum(axis=1).max() for matrix in matrices)
        < MAX_FLOAT64_MAGNITUDE
        else np.int64
    )
    # Process the highest-magnitude dimensions first so that the bounds tighten sooner.
    order = np.argsort(
        -np.square(matrices[0]).sum(axis=0) * np.square(matrices[1]).sum(axis=0)
    )
    queries, candidates = (
        ColumnarVectors.of(matrix[:, order].astype(exact_dtype)) for matrix in matrices
    )
    chunks = [
        slice(start, start + QUERY_CHUNK) for start in range(0, len(asked), QUERY_CHUNK)
    ]
    return pa.concat_tables(
        _search_chunk(queries[chunk], query_ids[chunk], candidates, ids, k)
        for chunk in chunks
    )


def _search_chunk(
    queries: ColumnarVectors,
    query_ids: np.ndarray,
    candidates: ColumnarVectors,
    ids: np.ndarray,
    k: int,
) -> pa.Table:
    """Return each query's top ``k``. Candidates are sorted by id, so later ties with the k-th best can be pruned."""
    thresholds = np.full(len(query_ids), -MAX_INT64_MAGNITUDE).astype(
        queries.values.dtype
    )
    best = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, thresholds.dtype))
    start = 0
    while start < len(ids):
        # Start with small chunks, since nothing can be pruned until the thresholds have risen.
        end = start + min(max(4 * k, 2 * start), CANDIDATE_CHUNK)
        query_idx, candidate_idx, score = find_pairs_above_threshold(
            queries, candidates[start:end], thresholds
        )
        matches = (query_idx, ids[start + candidate_idx], score)
        is_not_self = matches[1] != query_ids[query_idx]
        query_idx, vec_id, score = (
            np.concatenate([old, new[is_not_self]]) for old, new in zip(best, matches)
        )
        top_idx = _top_k_per_query(query_idx, -score, vec_id, k)
        best = (query_idx[top_idx], vec_id[top_idx], score[top_idx])
        counts = np.bincount(best[0], minlength=len(thresholds))
        thresholds[counts == k] = best[2][np.cumsum(counts)[counts == k] - 1]
        start = end
    return pa.table(
        {
            "query_id": query_ids[best[0]],
            "vec_id": best[1],
            "score": best[2].astype(np.int64),
        }
    )


def _top_k_per_query(
    queries: np.ndarray, costs: np.ndarray, ids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's ``k`` lowest-cost candidates in rank order, breaking ties by smaller id."""
    order = np.lexsort((ids, costs, queries))
    sorted_queries = queries[order]
    return order[
        np.arange(len(order)) - np.searchsorted(sorted_queries, sorted_queries) < k
    ]
