"""Match closing rows to opening rows in last-in, first-out (LIFO) order, with any number of rows per key.

The nesting level is the running count of a key's open rows. A closing row that decrements the count from a given
level matches the latest row that incremented it to that level, so the two are adjacent among the rows at that level.
No stack is needed, and each window covers at most one range partition, or two rows from each range partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import null_safe_join
from tallyhouse.runtime.session import get_parallelism
from tallyhouse.runtime.workspace import stage

COPIES_PER_BLOCK = 10_000


def match_latest_open(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    is_closing_col: str,
    partner_cols: Sequence[str],
) -> DataFrame:
    """Add a ``partner`` struct with the ``partner_cols`` of each row's match, or null if the row is unmatched.

    With rows sorted by ``order``, each row where ``is_closing_col`` is true matches the latest preceding unmatched
    opening row with the same key. The remaining columns break ties, duplicate rows are matched individually, and
    null keys are treated as equal.
    """
    order = [*order, *[name for name in df.columns if name not in (*keys, *order)]]

    def match_adjacent_rows(
        levels_df: DataFrame, *extra_partition_cols: str
    ) -> DataFrame:
        level_window = Window.partitionBy(
            *keys, "_level", *extra_partition_cols
        ).orderBy(*order)
        previous_row, next_row = (
            offset_fn(F.struct(*partner_cols)).over(level_window)
            for offset_fn in (F.lag, F.lead)
        )
        return levels_df.withColumn(
            "partner", F.when(F.col(is_closing_col), previous_row).otherwise(next_row)
        )

    within_range_df = stage(
        match_adjacent_rows(
            _with_nesting_levels(df, keys, order, is_closing_col), "_range"
        ),
        "paired-in-ranges",
    )
    cross_range_df = match_adjacent_rows(within_range_df.filter(F.isnull("partner")))
    return (
        within_range_df.filter(F.isnotnull("partner"))
        .unionByName(cross_range_df)
        .select(*df.columns, "partner")
    )


def _with_nesting_levels(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], is_closing_col: str
) -> DataFrame:
    """Add each row's range partition ID, ``_range``, and the nesting ``_level`` that it opens or closes."""
    num_partitions = get_parallelism(df.sparkSession)
    copies = F.col("_copies")
    distinct_df = stage(
        df.groupBy(*df.columns).agg(F.count("*").alias("_copies")), "distinct-rows"
    )
    distinct_df = stage(
        distinct_df.repartitionByRange(num_partitions, *keys, *order).withColumn(
            "_range", F.spark_partition_id()
        ),
        "ranges",
    )

    level_delta = F.when(F.col(is_closing_col), -copies).otherwise(copies)
    preceding_ranges_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    range_totals_df = distinct_df.groupBy(*keys, "_range").agg(
        F.sum(level_delta).alias("_change")
    )
    range_offsets_df = range_totals_df.select(
        *keys,
        "_range",
        F.zeroifnull(F.sum("_change").over(preceding_ranges_window)).alias("_start"),
    )
    running_total_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    base_level = (
        F.col("_start")
        + F.sum(level_delta).over(running_total_window)
        - F.greatest(level_delta, F.lit(0))
    )
    with_base_level_df = null_safe_join(
        distinct_df, range_offsets_df, [*keys, "_range"]
    ).withColumn("_floor", base_level)

    blocks_df = with_base_level_df.withColumn(
        "_first", F.explode(F.sequence(F.lit(1), copies, F.lit(COPIES_PER_BLOCK)))
    )
    min_level = F.col("_floor") + F.col("_first")
    max_level = F.least(min_level + COPIES_PER_BLOCK - 1, F.col("_floor") + copies)
    repartitioned_df = blocks_df.repartition(num_partitions, *keys, "_range", "_first")
    return repartitioned_df.select(
        *df.columns,
        "_range",
        F.explode(F.sequence(min_level, max_level)).alias("_level"),
    )
