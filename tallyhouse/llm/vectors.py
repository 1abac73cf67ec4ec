"""Shared vector search utilities: vector validation, block-wise search and top-k merging."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.runtime.session import get_parallelism
from tallyhouse.runtime.workspace import stage

BLOCK_ROWS = 16_384


@dataclass(frozen=True)
class VectorTable:
    """A materialised table of ``count`` rows, each with a unique ``id`` and a ``vector`` of length ``dimension``."""

    frame: DataFrame
    count: int
    dimension: int

    @classmethod
    def gather(
        cls,
        df: DataFrame,
        key: str,
        vector: Column,
        is_valid: Column,
        dimension: int | None = None,
    ) -> VectorTable:
        """Build a table of the valid vectors with a non-null id and the given dimension (default: the most common).

        Rows are deduplicated by id, keeping the lexicographically smallest vector.
        """
        valid_df = df.filter(is_valid).select(
            F.col(key).cast("long").alias("id"), vector.alias("vector")
        )
        valid_df = valid_df.filter(F.col("id").isNotNull() & (F.size("vector") > 0))
        staged_df = stage(
            valid_df.groupBy("id").agg(F.min("vector").alias("vector")), "vectors"
        )
        size_counts = staged_df.groupBy(F.size("vector").alias("size")).count()
        size_counts = (
            size_counts
            if dimension is None
            else size_counts.filter(F.col("size") == dimension)
        )
        size, count = size_counts.orderBy(F.desc("count"), "size").first() or (
            dimension or 1,
            0,
        )
        return cls(staged_df.filter(F.size("vector") == size), count, size)


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1).astype(dtype)


def block_count(n_rows: int, block_rows: int) -> int:
    """Return the number of blocks needed for ``n_rows`` rows, with a minimum of one."""
    return max(1, math.ceil(n_rows / block_rows))


def assign_hash_block(n_blocks: Column | int) -> Column:
    """Assign each row to a block by hashing its id, so that duplicate vectors do not cause skew."""
    return F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int")


def search_blocks(
    vectors: DataFrame,
    queries: DataFrame,
    n_salts: int,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    score_type: str,
) -> DataFrame:
    """Cogroup vectors and queries by ``block`` and run ``search_fn(vectors, queries)`` on each group.

    Queries are salted into ``n_salts`` buckets (the ``lane`` column) and vectors are replicated to every bucket,
    so that both inputs to each call are bounded in size.
    """
    replicated_df = vectors.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    )
    salted_df = queries.toDF(*queries.columns).withColumn(
        "lane", assign_hash_block(n_salts)
    )
    # The search is compute-heavy relative to its input, so fix the partition count to prevent AQE coalescing.
    n_partitions = get_parallelism(vectors.sparkSession)
    left, right = (
        side.repartition(n_partitions, "block", "lane").groupBy("block", "lane")
        for side in (replicated_df, salted_df)
    )
    arrow_score_type = {"long": pa.int64(), "double": pa.float64()}[score_type]
    empty_result = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": arrow_score_type}
    ).empty_table()
    return left.cogroup(right).applyInArrow(
        lambda block, query_batch: (
            search_fn(block, query_batch)
            if len(block) and len(query_batch)
            else empty_result
        ),
        f"query_id long, vec_id long, score {score_type}",
    )


def rank_top_k(candidates: DataFrame, order_by: Column, k: int) -> DataFrame:
    """Return the top ``k`` rows per query with their ``rank``. Each task shuffles only its local top ``k``."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(order_by, "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
