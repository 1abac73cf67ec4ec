"""Deterministic random sampling.

Every draw is a function of a row's keys and a seed. Unlike ``rand``, it does not depend on row order or
partitioning, so a task that is retried after an executor loss produces the same values.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import as_column


def md5_bucket(unit_id: Column | str, salt: Column | str, num_buckets: int) -> Column:
    """Return the MD5 digest of ``<unit_id>-<salt>`` as an unsigned 128-bit integer, modulo ``num_buckets``.

    Any system with MD5 can reproduce the assignment. A string ``salt`` is a literal, not a column name.
    """
    if not 0 < num_buckets < 2**31:
        raise ValueError(
            f"buckets must be a positive 32-bit integer, not {num_buckets}"
        )
    digest = F.md5(
        F.concat(
            as_column(unit_id).cast("string"), F.lit("-"), F.lit(salt).cast("string")
        )
    )
    if 16 % num_buckets == 0:
        last_digit = F.ascii(F.substring(digest.cast("binary"), 32, 1).cast("string"))
        return (
            last_digit
            - F.when(last_digit < ord("a"), ord("0")).otherwise(ord("a") - 10)
        ) % num_buckets
    remainder = F.lit(0)
    for start in range(1, 33, 8):
        remainder = (
            remainder * 2**32
            + F.conv(F.substring(digest, start, 8), 16, 10).cast("long")
        ) % num_buckets
    return remainder.cast("int")


def seed_from_keys(*keys: Column | str, seed: int) -> Column:
    """Hash the keys and the seed to 53 pseudorandom bits."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed).cast("long"), *keys), 11)


def uniform(*keys: Column | str, seed: int) -> Column:
    """Return a uniform draw from [0, 1) for each combination of keys."""
    return seed_from_keys(*keys, seed=seed) / float(2**53)


def add_jitter(
    value: Column | str, *keys: Column | str, max_jitter: float = 0.5, seed: int = 0
) -> Column:
    """Add uniform noise of magnitude at most ``max_jitter`` to break ties in rounded data."""
    return as_column(value) + (2 * uniform(*keys, seed=seed) - 1) * max_jitter


def sample_distinct_ranks(
    population_size: Column, sample_size: int, seed: Column
) -> Column:
    """Sample up to ``sample_size`` ranks uniformly without replacement from 1 to ``population_size``."""

    @F.arrow_udf("array<bigint>")
    def sample_udf(population_sizes: pa.Array, seeds: pa.Array) -> pa.Array:
        ranks = [
            np.random.default_rng(row_seed).choice(
                n, min(n, sample_size), replace=False
            )
            + 1
            for n, row_seed in zip(population_sizes.to_pylist(), seeds.to_pylist())
        ]
        return pa.array(ranks, pa.list_(pa.int64()))

    return sample_udf(population_size, seed)


def adjacent_uniform_order_statistics(
    k: Column, sample_size: Column, num_replicates: int, seed: Column
) -> Column:
    """Sample order statistics k and k + 1 of ``sample_size`` uniform draws, as one ``(lower, upper)`` per replicate.

    The k-th smallest follows Beta(k, sample_size - k + 1), and the next is the minimum of the remaining draws
    above it, so the cost does not depend on ``sample_size``. When k equals ``sample_size``, the two are equal.
    """

    @F.arrow_udf("array<struct<lower: double, upper: double>>")
    def sample_udf(ks: pa.Array, sample_sizes: pa.Array, seeds: pa.Array) -> pa.Array:
        lower, gap = np.zeros((2, len(ks), num_replicates))
        for i, (rank, n, row_seed) in enumerate(
            zip(ks.to_pylist(), sample_sizes.to_pylist(), seeds.to_pylist())
        ):
            rng = np.random.default_rng(row_seed)
            lower[i] = rng.beta(rank, n - rank + 1, num_replicates)
            if rank < n:
                gap[i] = rng.beta(1, n - rank, num_replicates)
        upper = lower + (1 - lower) * gap
        pairs = pa.StructArray.from_arrays(
            [lower.ravel(), upper.ravel()], ["lower", "upper"]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(ks) + 1, dtype=np.int32) * num_replicates, pairs
        )

    return sample_udf(k, sample_size, seed)
