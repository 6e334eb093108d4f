"""Tests for the join, ranking and reshaping utilities, including how they handle data skew."""

import random
import re

import pytest
from pyspark.sql.functions import col, desc, isnull, spark_partition_id, struct, when

from starcast.session import create_small_df
from starcast.toolkit import joins, ordering, reshape
from starcast.toolkit.joins import (
    IterativeLookupJoiner,
    lookup_join,
    null_safe_anti_join,
)
from tests.helpers import assert_same_rows, get_physical_plan, collect_rows


def largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one hot key and a third have a null key."""
    key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id") % 1_000)
    return spark.range(0, 30_000, numPartitions=32).select(key.alias("key"))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, skewed, no_broadcast, how):
    lookup_df = spark.range(500).select(
        col("id").cast("int").alias("key"), (col("id") * 2).alias("value")
    )
    joined_df = lookup_join(skewed, "key", lookup_df, how=how)
    assert "_salt" in get_physical_plan(joined_df)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))


def test_salted_lookup_join_supports_struct_key_against_parquet_table(
    spark, skewed, no_broadcast, tmp_path
):
    df = skewed.select(struct(isnull("key").alias("missing")).alias("key"))
    df.distinct().write.parquet(f"{tmp_path}/table")
    assert (
        lookup_join(
            df, "key", spark.read.parquet(f"{tmp_path}/table"), how="inner"
        ).count()
        == 30_000
    )


def test_lookup_join_reduces_skew_compared_to_plain_join(
    spark, skewed, no_broadcast, settings
):
    settings({"spark.sql.adaptive.enabled": "false"})
    lookup_df = spark.range(500).select(
        col("id").alias("key"), col("id").alias("value")
    )
    assert largest_partition_share(skewed.join(lookup_df, "key", "left")) > 1 / 3
    assert largest_partition_share(lookup_join(skewed, "key", lookup_df)) < 1 / 5


def test_lookup_join_spreads_hot_key_clustered_in_one_partition(
    spark, no_broadcast, settings
):
    settings({"spark.sql.adaptive.enabled": "false"})
    df = spark.range(-10_000, 10_000, numPartitions=2).selectExpr(
        "greatest(id, 0) AS key", "id"
    )
    lookup_df = spark.range(500).selectExpr("id AS key", "-id AS value")
    joined_df = lookup_join(df, "key", lookup_df)
    plain_join_df = df.join(lookup_df, "key", "left")
    assert_same_rows(joined_df, plain_join_df)
    assert (
        largest_partition_share(plain_join_df) > 1 / 2
        and largest_partition_share(joined_df) < 1 / 4
    )


def test_lookup_join_broadcasts_only_tables_within_threshold(spark, skewed, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "10000"})
    small_df, large_df = (spark.range(size).toDF("key") for size in (100, 100_000))
    assert "Broadcast" in get_physical_plan(lookup_join(skewed, "key", small_df))
    assert "Broadcast" not in get_physical_plan(lookup_join(skewed, "key", large_df))


def test_small_batch_prunes_large_lookup_table_before_shuffle(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "10000"})
    lookup_df = spark.range(100_000).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    joined_df = lookup_join(
        create_small_df(spark, [(5,), (5,), (-1,), (None,)], "key bigint"),
        "key",
        lookup_df,
    )
    assert re.search(
        r"Exchange.*\n(.*(Project|Generate).*\n)*.*BroadcastHashJoin.*LeftSemi",
        get_physical_plan(joined_df),
    )
    assert_same_rows(joined_df, [(5, -5), (5, -5), (-1, None), (None, None)])


def test_iterative_lookup_joiner_shuffles_input_only_once(spark, skewed, no_broadcast):
    with IterativeLookupJoiner(skewed, "key") as joiner:
        for size in (10, 500):
            lookup_df = spark.range(size).select(
                col("id").alias("key"), col("id").alias("value")
            )
            joined_df = joiner.attach(lookup_df)
            assert_same_rows(joined_df, skewed.join(lookup_df, "key", "left"))
            assert (
                "Exchange"
                not in get_physical_plan(joined_df).partition("InMemoryTableScan")[0]
            )


@pytest.mark.parametrize(
    ("on_left", "on_right"), [(300, 200), (400, 1), (1, 400), (400, 0), (2, 3)]
)
def test_tiled_join_matches_plain_join_and_spreads_hot_key(
    spark, monkeypatch, on_left, on_right
):
    monkeypatch.setattr(joins, "ROWS_PER_STRIP", 10)
    left_df, right_df = (
        create_small_df(
            spark,
            [(key, i) for i, key in enumerate([7] * n_hot_rows + [1, 1, 2, None])],
            f"key int, {name} int",
        )
        for name, n_hot_rows in (("a", on_left), ("b", on_right))
    )
    joined_df = joins.tiled_join(left_df, right_df, ["key"])
    assert joined_df.columns == ["key", "a", "b"]
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    assert on_left * on_right < 400 or largest_partition_share(joined_df) < 1 / 3


@pytest.mark.parametrize(("crowd", "n_tasks"), [(20, 8), (80, 16)])
def test_tiled_join_partition_count_scales_with_tile_count(
    spark, no_broadcast, monkeypatch, crowd, n_tasks
):
    monkeypatch.setattr(joins, "ROWS_PER_STRIP", 10)
    monkeypatch.setattr(joins, "TILES_PER_TASK", 4)
    left_df, right_df = (
        spark.range(crowd).selectExpr("id % 1 AS key", f"id AS {name}") for name in "ab"
    )
    partition_counts = re.findall(
        r"_right_strip#\w+, (\d+)\)",
        get_physical_plan(joins.tiled_join(left_df, right_df, ["key"])),
    )
    assert set(partition_counts) == {str(n_tasks)}


def test_null_safe_anti_join_treats_nulls_as_equal(spark):
    df = create_small_df(
        spark, [(1, None), (1, "a"), (2, None), (2, None)], "id int, title string"
    )
    assert_same_rows(
        null_safe_anti_join(df, df.filter("id = 1 AND title IS NULL")),
        [(1, "a"), (2, None), (2, None)],
    )


@pytest.mark.parametrize("histogram_rows", [ordering.MAX_HISTOGRAM_ROWS, 10])
def test_values_at_ranks_are_exact(spark, monkeypatch, histogram_rows):
    monkeypatch.setattr(ordering, "MAX_HISTOGRAM_ROWS", histogram_rows)
    values = sorted(
        random.Random(1).choices(range(-9_000, 9_000), k=12_000) + [44] * 6_000
    )
    ranks = [1, 777, 9_000, len(values)]
    df = create_small_df(spark, [(value,) for value in values], "x bigint")
    expected_values = [values[rank - 1] for rank in ranks]
    expected = [
        ordering.RankedValue(
            value, values.index(value), values.count(value), len(values)
        )
        for value in expected_values
    ]
    assert ordering.find_values_at_ranks(df, "x", lambda _: ranks) == expected


def test_global_row_numbers_are_consecutive_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = ordering.with_global_row_number(spark.range(5_000), [desc("id")])
    assert_same_rows(numbered_df, [(number, 5_000 - number) for number in range(5_000)])
    assert largest_partition_share(numbered_df) < 1 / 4


def test_top_k_per_group_applies_partial_limit_before_shuffle(spark):
    top_k_df = ordering.top_k_per_group(
        spark.range(100).withColumn("key", col("id") % 2), ["key"], [desc("id")], 2
    )
    assert_same_rows(top_k_df, [(99, 1, 1), (97, 1, 2), (98, 0, 1), (96, 0, 2)])
    assert "Partial" in get_physical_plan(top_k_df).split("Exchange")[-1]


def test_repeat_rows_spreads_large_counts_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(reshape, "ROWS_PER_CHUNK", 10)
    counts = [0, 1, 10, 11, 1_000]
    repeated_df = reshape.repeat_rows(
        create_small_df(spark, [(n,) for n in counts], "n int"), col("n"), "copy"
    )
    assert sorted(collect_rows(repeated_df)) == [
        (n, copy) for n in counts for copy in range(1, n + 1)
    ]
    assert largest_partition_share(repeated_df) < 1 / 4
