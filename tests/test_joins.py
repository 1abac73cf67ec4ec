"""Test lookup joins, which broadcast small tables and spread skewed keys across partitions for large ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_lookup, get_broadcast_threshold
from tallyhouse.runtime.session import settings
from tallyhouse.runtime.tables import create_literal_df
from tallyhouse.runtime.workspace import snapshot
from tests.support import as_tuples, assert_rows_equal, physical_plan

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def rows(spark):
    join_key = F.when(F.col("id") % 3 == 0, 1).when(
        F.col("id") % 50 > 0, F.col("id") % 400
    )
    return spark.range(6000, numPartitions=4).withColumn("key", join_key)


@pytest.fixture
def lookup(spark):
    return create_literal_df(
        spark,
        [(key, f"label {key}") for key in [None, *range(300)]],
        "key int, label string",
    )


@pytest.mark.parametrize("threshold", ["10m", "1k", "-1"])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_all_join_strategies_match_null_safe_join(spark, rows, lookup, threshold, how):
    expected = as_tuples(
        rows.join(lookup, rows.key.eqNullSafe(lookup.key), how).drop(lookup.key)
    )
    with settings(spark, {BROADCAST_THRESHOLD_KEY: threshold}):
        joined_df = join_lookup(rows, lookup, ["key"], how)
        assert ("BroadcastHashJoin" in physical_plan(joined_df)) == (threshold == "10m")
        assert_rows_equal(joined_df, expected)


def test_join_handles_hash_collisions(spark):
    # Spark's hash functions skip nulls, so these two keys collide.
    lookup_df = create_literal_df(
        spark, [(1, None, "first"), (None, 1, "second")], "a int, b int, label string"
    )
    assert lookup_df.select(F.xxhash64("a", "b")).distinct().count() == 1
    assert_rows_equal(
        join_lookup(lookup_df.drop("label"), lookup_df, ["a", "b"]), lookup_df
    )


def test_skewed_key_is_spread_across_partitions(spark, rows, lookup):
    with settings(
        spark,
        {
            BROADCAST_THRESHOLD_KEY: "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        partition_sizes_df = (
            join_lookup(rows.select("key").coalesce(2), lookup, ["key"], "left")
            .groupBy(F.spark_partition_id())
            .count()
        )
        assert partition_sizes_df.agg(F.max("count")).first()[0] < 6000 / 5


def test_single_row_lookup_is_inlined_as_literals(spark, rows):
    joined_df = join_lookup(rows, rows.agg(F.max("id").alias("last")), [])
    assert "Join" not in physical_plan(joined_df)
    assert as_tuples(joined_df.groupBy("last").count()) == [(5999, 6000)]
    empty_df = create_literal_df(spark, [], "last bigint")
    assert (
        join_lookup(rows, empty_df, []).count(),
        join_lookup(rows, empty_df, [], "left").count(),
    ) == (0, 6000)


def test_snapshot_size_includes_variable_length_values(spark):
    assert (
        snapshot(
            spark.range(10).select(F.repeat(F.lit("x"), 100_000).alias("text"))
        ).size_bytes
        > 1_000_000
    )
    assert (
        snapshot(
            spark.range(10).select(F.array_repeat("id", 10_000).alias("ids"))
        ).size_bytes
        > 800_000
    )


@pytest.mark.parametrize(
    ("setting", "size"),
    [("10485760b", 10 * 2**20), ("64MB", 64 * 2**20), ("1g", 2**30), ("-1", -1)],
)
def test_broadcast_threshold_parses_size_units(spark, setting, size):
    with settings(spark, {BROADCAST_THRESHOLD_KEY: setting}):
        assert get_broadcast_threshold(spark) == size
