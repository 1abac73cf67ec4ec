"""Exact ranks of numeric values within groups of any size.

Spark's ``percentile`` and a window over a group both move the whole group into one task. This module instead
counts values in narrow histogram bins, called cells. Cumulative counts give each cell's rank range, and only
cells that contain a requested rank and more than one distinct value are rescanned and subdivided.
Heavily tied data takes one pass, continuous data two, and billions of rows per group three.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import is_finite
from tallyhouse.operators.joins import (
    join_lookup,
    get_broadcast_threshold,
    null_safe_join,
    union_all,
)
from tallyhouse.runtime.session import get_parallelism
from tallyhouse.runtime.workspace import Snapshot, snapshot

# Each pass uses cells of relative width 2**-bits. The full range of doubles spans three million cells in the first
# pass, each cell splits into 8,192 in the next, and the narrowest cell holds about 130,000 distinct doubles.
CELL_BITS = (10, 23, 36)
# With thousands of groups a task sees few rows per group, so map-side aggregation needs wider cells to be effective.
MANY_GROUPS_CELL_BITS = (6, 16, 26, 36)
# Cells with at most this many rows are sorted in a single task instead of being subdivided again.
SORTED_CELL_ROWS = 2_000_000
# Keeps log magnitudes positive: the natural logarithm of every positive double is above -LOG_OFFSET.
LOG_OFFSET = 750


def compute_value_ranks(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    wanted: Column | None = None,
    many_groups: bool = False,
) -> DataFrame:
    """Return ``value``, ``first_rank``, ``last_rank`` and ``n`` for each distinct finite value in each group.

    Ranks are 1-based and ascending, tied rows take consecutive ranks, and ``n`` is the group size.
    ``wanted`` is a predicate on the ranks, ``n`` and the ``by`` columns that filters the result. It must
    be monotonic: if true for a rank range, it must be true for every enclosing range. ``df`` is scanned once
    per pass, so checkpoint it first if it is expensive to compute or nondeterministic.
    ``many_groups`` makes the first shuffle much smaller for thousands of groups, but may add one more pass.
    """
    wanted = F.lit(True) if wanted is None else wanted
    cell_bits = MANY_GROUPS_CELL_BITS if many_groups else CELL_BITS
    x = F.col("value")
    values = df.filter(is_finite(value)).select(*by, F.col(value).alias("value"))
    has_multiple_values = x < F.col("_highest")

    cells_df = with_rank_ranges(
        _count_cells(values, by, _cell(x, cell_bits[0])), by, ["_cell"]
    ).filter(wanted)
    resolved_dfs = []
    for bits, finer_bits in pairwise((*cell_bits, None)):
        cells_snapshot = snapshot(
            cells_df,
            largest=F.max(F.when(has_multiple_values, F.col("count"))),
            low=F.min(F.when(has_multiple_values, x)),
            high=F.max(F.when(has_multiple_values, F.col("_highest"))),
        )
        resolved_dfs.append(cells_snapshot.frame.filter(~has_multiple_values))
        if cells_snapshot.figures["largest"] is None:
            break
        parents = cells_snapshot.narrow(
            lambda frame: frame.filter(has_multiple_values).select(
                *by,
                "n",
                F.col("_cell").alias("_parent"),
                (F.col("first_rank") - 1).alias("_below"),
            )
        )
        candidates_df = values.filter(
            x.between(cells_snapshot.figures["low"], cells_snapshot.figures["high"])
        )
        candidates_df = candidates_df.withColumn("_parent", _cell(x, bits))
        if finer_bits is None or cells_snapshot.figures["largest"] <= SORTED_CELL_ROWS:
            resolved_dfs.append(
                _refine_cells(candidates_df, parents, by, x).filter(wanted)
            )
            break
        cells_df = _refine_cells(
            candidates_df, parents, by, _cell(x, finer_bits)
        ).filter(wanted)
    normalized_value = F.when(x == 0, F.abs(x)).otherwise(x).alias("value")
    return union_all(
        resolved_df.select(*by, normalized_value, "first_rank", "last_rank", "n")
        for resolved_df in resolved_dfs
    )


def with_rank_ranges(
    counts_df: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``first_rank``, ``last_rank`` and ``n`` from the cumulative ``count``. Groups must be bounded in size."""
    ordered_window = Window.partitionBy(*by).orderBy(*order)
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_rank = F.sum("count").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ranked_df = counts_df.withColumns(
        {"last_rank": last_rank, "n": F.sum("count").over(group_window)}
    )
    return ranked_df.withColumn("first_rank", F.col("last_rank") - F.col("count") + 1)


def build_rank_index(ranks_df: DataFrame) -> Snapshot:
    """Build an index for :func:`lookup_ranks`, with one row per rank range and rank block it overlaps."""
    return snapshot(_explode_rank_blocks(ranks_df))


def lookup_ranks(
    requests_df: DataFrame, rank: str, index: Snapshot, by: Sequence[str] = ()
) -> DataFrame:
    """Join each requested rank to the rank range that contains it.

    Requests must include their group's ``n``. The number of requests per group is bounded, so no salting is needed.
    """
    keyed_df = requests_df.withColumn("_block", _block(F.col(rank)))
    keys = [*by, "n", "_block"]
    candidates_df = (
        join_lookup(keyed_df, index, keys)
        if _is_broadcastable(index)
        else null_safe_join(keyed_df, index.frame.hint("merge"), keys)
    )
    return candidates_df.filter(
        F.col(rank).between(F.col("first_rank"), F.col("last_rank"))
    ).drop("_block")


def explode_rank_ranges(ranks_df: DataFrame) -> DataFrame:
    """Explode rank ranges to one row per ``rank_no``. Long ranges are split across tasks to avoid skew."""
    blocks_df = _explode_rank_blocks(ranks_df).repartition(
        get_parallelism(ranks_df.sparkSession), "_block", "first_rank"
    )
    block_offset = F.col("_block") * _block_width()
    start_rank = F.greatest("first_rank", block_offset + 1)
    end_rank = F.least("last_rank", block_offset + _block_width())
    ranked_df = blocks_df.withColumn(
        "rank_no", F.explode(F.sequence(start_rank, end_rank))
    )
    return ranked_df.drop("_block", "first_rank", "last_rank")


def _cell(x: Column, bits: int) -> Column:
    """Return an integer cell ID that is non-decreasing in ``x``. Cells with more bits nest inside those with fewer."""
    x = x.cast("double")
    magnitude = F.floor(F.log(F.abs(x)) * 2.0**bits) + LOG_OFFSET * 2**bits
    return F.when(x == 0, 0).otherwise(magnitude * F.signum(x).cast("long"))


def _count_cells(values: DataFrame, keys: Sequence[str], cell_id: Column) -> DataFrame:
    agg_exprs = (
        F.count("*").alias("count"),
        F.min("value").alias("value"),
        F.max("value").alias("_highest"),
    )
    return values.groupBy(*keys, cell_id.alias("_cell")).agg(*agg_exprs)


def _is_broadcastable(table: Snapshot) -> bool:
    return table.size_bytes <= get_broadcast_threshold(table.frame.sparkSession)


def _refine_cells(
    values: DataFrame, parents: Snapshot, by: Sequence[str], cell_id: Column
) -> DataFrame:
    """Subdivide the ``parents`` cells and rank the child cells. Only counts are shuffled, never the input rows.

    If ``parents`` is small, it is broadcast to filter rows map-side. Otherwise it is sort-merge joined to the
    aggregated counts, which have a bounded number of rows per parent.
    """
    keys = [*by, "_parent"]
    if _is_broadcastable(parents):
        counts_df = _count_cells(
            join_lookup(values, parents, keys), [*by, "n", "_below"], cell_id
        )
    else:
        counts_df = null_safe_join(
            _count_cells(values, keys, cell_id), parents.frame.hint("merge"), keys
        ).drop("_parent")
    parent_window = Window.partitionBy(*by, "_below").orderBy("_cell")
    cumulative_window = parent_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked_df = counts_df.withColumn(
        "last_rank", F.col("_below") + F.sum("count").over(cumulative_window)
    )
    return ranked_df.withColumn("first_rank", F.col("last_rank") - F.col("count") + 1)


def _block_width() -> Column:
    """Return a block width of sqrt(n) ranks, which limits both blocks per range and ranges per block to sqrt(n)."""
    return F.ceil(F.sqrt("n"))


def _block(rank: Column) -> Column:
    return F.floor((rank - 1) / _block_width())


def _explode_rank_blocks(ranks_df: DataFrame) -> DataFrame:
    block_ids = F.sequence(_block(F.col("first_rank")), _block(F.col("last_rank")))
    return ranks_df.withColumn("_block", F.explode(block_ids))
