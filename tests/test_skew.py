from collections import Counter

import pytest
from pyspark.sql import functions as F

from samplewatch.operators.skew import fits_broadcast, join_lookup, split_by_group_size
from samplewatch.sources.scratch import materialize
from tests.builders import collect_sorted_rows


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame: 50% key 0, 10% null keys, 10% key -1 and the rest unique keys."""
    row_id = F.col("id")
    key = (
        F.when(row_id < 2000, 0)
        .when(row_id < 2400, None)
        .when(row_id < 2800, -1)
        .otherwise(row_id)
    )
    return spark.range(4000).withColumn("key", key)


@pytest.fixture
def lookup(spark):
    return materialize(
        spark.range(0, 4000, 2).select(
            F.col("id").alias("key"), (F.col("id") + 1).alias("value")
        )
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(rows, lookup, as_if_large, how):
    assert collect_sorted_rows(
        join_lookup(rows, lookup, ["key"], how)
    ) == collect_sorted_rows(rows.join(lookup, "key", how))


def test_hot_key_is_distributed_across_partitions(rows, lookup, as_if_large):
    joined_df = join_lookup(rows, lookup, ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    rows_per_partition = Counter(
        partition_id
        for key, partition_id in collect_sorted_rows(joined_df, "key", "task")
        if key == 0
    )
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 3


def test_lookup_is_broadcast_only_within_threshold(rows, lookup, request, capsys):
    join_lookup(rows, lookup, ["key"]).explain()
    assert "salt" not in capsys.readouterr().out
    request.getfixturevalue("as_if_large")
    join_lookup(rows.where("id >= 2800"), lookup, ["key"]).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_split_by_group_size_preserves_all_rows(rows, as_if_large):
    small_groups_df, large_groups_df = split_by_group_size(rows, ["key"])
    assert (small_groups_df.count(), large_groups_df.count()) == (1200, 2800)
    assert split_by_group_size(small_groups_df, ["key"])[1] is None


def test_wide_lookup_is_not_broadcast_despite_high_compression(spark, rows, capsys):
    long_name = F.repeat(F.lit("x"), 5000).alias("name")
    wide_df = materialize(
        spark.range(200_000, numPartitions=1).select(
            (F.col("id") % 7).alias("key"), long_name
        )
    )
    join_lookup(rows, wide_df, ["key"], "left").explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert not fits_broadcast(
        wide_df.select(F.array(F.struct(F.create_map("key", "name"))))
    )
    assert fits_broadcast(materialize(wide_df.limit(10)))


def test_all_hot_keys_are_salted_regardless_of_cardinality(spark, as_if_large):
    keys_df = materialize(spark.range(12_000).toDF("key"))
    df = spark.range(12_000 * 24).select(
        "id", (F.col("id") % 12_000).alias("key"), F.create_map().alias("tags")
    )
    joined_df = join_lookup(df, keys_df, ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    assert (
        joined_df.groupBy("key")
        .agg(F.count_distinct("task").alias("tasks"))
        .where("tasks = 1")
        .isEmpty()
    )
