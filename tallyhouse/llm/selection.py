"""Select rows from a large table, either by key or as a training sample of bounded size."""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_BROADCAST_KEYS = 1_000_000
SAMPLE_HASH_RANGE = 1 << 62


def filter_by_keys(
    df: DataFrame, keys: Mapping[str, Column], lookup_df: DataFrame, how: str = "semi"
) -> DataFrame:
    """Keep rows whose numeric ``keys`` match the same-named columns of a stored lookup table; ``"anti"`` keeps the rest.

    The lookup table is counted first. A small one is broadcast to avoid shuffling wide rows; a large one joins as usual.
    """
    keys_df = lookup_df.select(*[F.col(name).alias(name) for name in keys])
    join_conditions = [value.eqNullSafe(keys_df[name]) for name, value in keys.items()]
    return df.join(
        F.broadcast(keys_df) if lookup_df.count() <= MAX_BROADCAST_KEYS else keys_df,
        join_conditions,
        how,
    )


def sample_rows(
    df: DataFrame, limit: int, total: int | None = None, seed: int = 0
) -> DataFrame:
    """Deterministically sample at most ``limit`` distinct rows, ordered by ``draw``, a seeded hash of their values.

    ``total`` is the row count, if known. It is used to prefilter the scan to slightly more rows than the sample needs.
    """
    fraction = min(
        1.0, (1.25 * limit + 100) / max(df.count() if total is None else total, 1)
    )
    hashed_df = df.withColumn(
        "draw", F.pmod(F.xxhash64(F.lit(seed), *df.columns), F.lit(SAMPLE_HASH_RANGE))
    )
    return (
        hashed_df.filter(F.col("draw") < int(fraction * SAMPLE_HASH_RANGE))
        .distinct()
        .orderBy("draw")
        .limit(limit)
    )


def sample_texts(
    df: DataFrame, limit: int, limit_bytes: int, total: int | None = None
) -> pa.Table:
    """Collect at most ``limit`` distinct rows whose untruncated ``text`` values total at most ``limit_bytes``.

    Texts larger than a tenth of ``limit_bytes`` are excluded.
    """
    text_bytes = F.octet_length("text")
    sample_df = sample_rows(
        df.filter(text_bytes <= limit_bytes // 10),
        limit,
        df.count() if total is None else total,
    )
    cumulative_bytes = F.sum(text_bytes).over(
        Window.orderBy("draw").rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sample_df.withColumn("so_far", cumulative_bytes)
        .filter(F.col("so_far") <= limit_bytes)
        .select(*df.columns)
        .toArrow()
    )
