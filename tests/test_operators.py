"""Compare the skew-resistant operators with naive reference implementations."""

import random
from itertools import count, islice

import pytest
from pyspark.sql.functions import asc, col, desc, lit, spark_partition_id, when

from daybrief.operators.ranking import first_free_positions, with_position
from daybrief.operators.skew import SALT_COUNT_COLUMN, HotKeys, lookup, salted_join
from daybrief.storage.scratch import ScratchDir
from tests.support import assert_rows_equal, collect_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")


def get_salted_keys(df) -> dict[int, int]:
    salted_df = HotKeys.find(df, "key").with_salts(df, "key")
    return dict(
        collect_tuples(
            salted_df.filter(col(SALT_COUNT_COLUMN) > 1).select(
                "key", SALT_COUNT_COLUMN
            )
        )
    )


def test_salt_count_scales_with_each_hot_key_row_count(spark):
    key = when(col("id") < 9000, col("id") % 1500).otherwise(-1)
    df = spark.range(12_000).withColumn("key", key)
    assert get_salted_keys(df) == dict.fromkeys(range(1500), 2) | {-1: 600}
    int_key_df = spark.range(-1, 1500).select(col("id").cast("int").alias("key"))
    assert lookup(df, int_key_df, "key").count() == 12_000


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_matches_unsalted_join(spark, how):
    row_id = col("id")
    key = (
        when(row_id % 3 == 0, 7)
        .when(row_id % 10 == 1, 99)
        .when(row_id % 10 != 2, row_id)
    )
    df = spark.range(600).withColumn("key", key)
    lookup_df = spark.range(50).select(
        row_id.alias("key"), (row_id * 2).alias("double")
    )
    assert get_salted_keys(df) == {7: 41, 99: 8}
    assert_rows_equal(
        lookup(df, lookup_df, "key", how),
        collect_tuples(df.join(lookup_df, "key", how)),
    )


def test_lookup_distributes_hot_key_across_all_partitions(spark):
    df = spark.range(8000).withColumn("key", when(col("id") > 0, 1).otherwise(0))
    joined_df = lookup(df, spark.range(2).toDF("key"), "key")
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < 2000


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_and_splits_small_keys(spark, how):
    key = when(col("id") < 600, 0).when(col("id") < 700, col("id")).alias("key")
    df = spark.range(710).select("id", key)
    lookup_df = spark.range(0, 650, 2).select(
        col("id").alias("key"), lit("x").alias("value")
    )
    joined_df = salted_join(df, lookup_df, "key", by="id", how=how)
    assert_rows_equal(joined_df, collect_tuples(df.join(lookup_df, "key", how)))
    assert (
        max(
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 300
    )


def test_lookup_distributes_duplicate_rows_across_partitions(spark):
    df = spark.range(8000, numPartitions=40).select(
        (col("id") >= 0).cast("long").alias("key")
    )
    joined_df = lookup(df, spark.range(2).toDF("key"), "key")
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 8000 and max(partition_sizes) < 3000


@pytest.mark.parametrize("keys", [3, 300])
def test_bucketed_rows_are_not_shuffled_for_join_or_group_by(spark, keys):
    def count_shuffles(result_df) -> int:
        return (
            result_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .count("Exchange hash")
        )

    df = spark.range(600).withColumn("key", col("id") % keys)
    lookup_df = spark.range(keys).select(
        (col("id") % keys).alias("key"), lit("x").alias("label")
    )
    with ScratchDir(spark, "buckets") as scratch:
        bucketed = HotKeys.find(df, "key").spread(df, "key").bucketed(scratch)
        assert bool(bucketed.hot) == (keys == 3)
        assert count_shuffles(bucketed.rows.groupBy(*bucketed.columns).count()) == 0
        assert count_shuffles(bucketed.join(lookup_df)) == 1
        assert_rows_equal(
            bucketed.join(lookup_df), collect_tuples(df.join(lookup_df, "key"))
        )
        assert not spark.catalog.listTables(pattern="buckets*")


def test_positions_are_consecutive_across_range_partitions(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaab"), rng.choice([0, 0, 0, 1, 2]), item) for item in range(500)
    ]
    df = spark.createDataFrame(rows, "group string, score int, item int")
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[2]))
    position_counters = {"a": count(), "b": count()}
    with ScratchDir(spark, "ranking") as scratch:
        ranked_df = with_position(df, "group", [desc("score"), asc("item")], scratch)
        assert_rows_equal(
            ranked_df, [(*row, next(position_counters[row[0]])) for row in sorted_rows]
        )


def test_first_free_positions(spark):
    rng = random.Random(1)
    occupied_positions = [
        {0},
        {63},
        {10**12},
        set(range(64)),
        set(range(60)) | set(range(128, 192)),
        set(range(2000)) - set(range(50, 2000, 100)),
        *(set(rng.sample(range(300), size)) for size in (5, 150, 295)),
    ]
    rows = [
        (owner, position)
        for owner, positions in enumerate(occupied_positions)
        for position in positions
    ]
    df = spark.createDataFrame(rows, "owner int, position bigint")
    expected = [
        (owner, rank, position)
        for owner, positions in enumerate(occupied_positions)
        for rank, position in enumerate(
            islice((n for n in count() if n not in positions), 10), 1
        )
    ]
    assert_rows_equal(first_free_positions(df, ["owner"], 10), expected)
