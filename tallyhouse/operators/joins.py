"""Join aggregates back onto their source rows, handling large lookup tables and skewed keys."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.salting import with_row_salt
from tallyhouse.runtime.session import get_parallelism
from tallyhouse.runtime.workspace import Snapshot, snapshot

log = logging.getLogger(__name__)

MAX_SALTS = 1000
# Temporary prefix that disambiguates the right side's key columns during a join.
RIGHT_KEY_PREFIX = "_right_"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    union_df = union_all(dfs)
    return union_df.agg(
        *[F.first(name, ignorenulls=True).alias(name) for name in union_df.columns]
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null keys match each other, as they do in ``groupBy``."""
    return _join_with_aliased_keys(left, right, keys, _null_safe_conditions(keys), how)


def join_lookup(
    df: DataFrame, lookup: DataFrame | Snapshot, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a per-key lookup table onto a large DataFrame.

    The lookup is materialised first to measure its size. If it fits within the session's broadcast threshold,
    it is broadcast and ``df`` is not shuffled. Otherwise both sides are shuffled, with the most frequent keys
    salted across many tasks. Without join keys, ``lookup`` is a single row whose values are added as literals.
    """
    if not keys:
        return _join_as_literals(
            df, lookup.frame if isinstance(lookup, Snapshot) else lookup, how
        )
    if not isinstance(lookup, Snapshot):
        lookup = snapshot(lookup)
    if lookup.size_bytes <= get_broadcast_threshold(df.sparkSession):
        return _broadcast_join(df, lookup.frame, keys, how)
    log.info(
        "The figures per %s take %d bytes, too many to broadcast",
        ", ".join(keys),
        lookup.size_bytes,
    )
    return _salted_join(df, lookup.frame, keys, how)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative where broadcasting is turned off."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgt]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t").index(unit)


def _null_safe_conditions(keys: Sequence[str]) -> list[Column]:
    return [F.col(key).eqNullSafe(F.col(RIGHT_KEY_PREFIX + key)) for key in keys]


def _join_with_aliased_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    on: Column | list[Column],
    how: str,
) -> DataFrame:
    aliases = {key: RIGHT_KEY_PREFIX + key for key in keys}
    return left.join(right.withColumnsRenamed(aliases), on, how).drop(*aliases.values())


def _join_as_literals(df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    lookup_row = lookup_df.first()
    literals = {
        f.name: F.lit(lookup_row[f.name] if lookup_row else None).cast(f.dataType)
        for f in lookup_df.schema
    }
    return (df if lookup_row or how == "left" else df.limit(0)).withColumns(literals)


def _key_hash(df: DataFrame, keys: Sequence[str], prefix: str = "") -> Column:
    """Hash the join keys, cast to their types in ``df`` so that both sides of a join produce the same hash."""
    return F.xxhash64(
        *[F.col(prefix + key).try_cast(df.schema[key].dataType) for key in keys]
    )


def _broadcast_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Broadcast join on a hash of the keys, then compare the keys themselves to rule out collisions.

    An executor's tasks probe a broadcast table many times faster with a single long key than with any other
    key type. The comparison is wrapped in ``least`` because Spark would add plain equalities to the join key.
    """
    hashes_match = _key_hash(df, keys) == _key_hash(df, keys, RIGHT_KEY_PREFIX)
    return _join_with_aliased_keys(
        df,
        F.broadcast(lookup_df),
        keys,
        hashes_match & F.least(F.lit(True), *_null_safe_conditions(keys)),
        how,
    )


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join with the k most frequent keys each salted into k buckets; any other key has under 1/k of the rows."""
    num_salts = min(get_parallelism(df.sparkSession), MAX_SALTS)
    key_hash = _key_hash(df, keys)
    hot_keys_df = (
        df.groupBy(key_hash.alias("key"))
        .count()
        .orderBy(F.desc("count"), "key")
        .limit(num_salts)
    )
    is_hot_key = key_hash.isin([row.key for row in hot_keys_df.collect()])
    row_salt = F.when(is_hot_key, F.pmod(F.hash("_salt"), F.lit(num_salts))).otherwise(
        0
    )
    all_salts = F.sequence(F.lit(0), F.when(is_hot_key, num_salts - 1).otherwise(0))
    salted_df = with_row_salt(df, "_salt").withColumn("_salt", row_salt)
    replicated_lookup_df = lookup_df.withColumn("_salt", F.explode(all_salts)).hint(
        "merge"
    )
    return null_safe_join(salted_df, replicated_lookup_df, [*keys, "_salt"], how).drop(
        "_salt"
    )
