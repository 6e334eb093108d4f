"""Tests for prefix sums and point-in-time effects, which use only the data available before each rating."""

import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when, zeroifnull

from starcast.models.history import compute_point_in_time_effects
from starcast.plans.fitting import point_in_time_features
from starcast.plans.fitting_sql import POINT_IN_TIME_FEATURES
from starcast.sources.inputs import Inputs
from starcast.toolkit import joins
from starcast.toolkit.ordering import with_exclusive_prefix_sums
from tests.datasets import write_tables
from tests.helpers import assert_matches_sql, assert_same_rows, get_physical_plan


def test_prefix_sums_handle_hot_key_spanning_range_partitions(spark, settings):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "24",
        }
    )
    key = when(col("id") % 3 == 0, 50).when(col("id") % 3 == 1, col("id") % 100)
    df = spark.range(6_000).select(key.alias("key"), "id", (col("id") % 7).alias("n"))
    for keys in (["key"], []):
        preceding_window = (
            Window.partitionBy(*keys)
            .orderBy("id")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        actual = (
            with_exclusive_prefix_sums(df, keys, "id", ["n"])
            .withColumn("task", spark_partition_id())
            .toArrow()
        )
        assert_same_rows(
            actual.drop_columns("task"),
            df.withColumn("sum", zeroifnull(F.sum("n").over(preceding_window))),
        )
        assert (
            max(actual["task"].value_counts().field("counts").to_pylist()) < 6_000 / 4
        )


def test_point_in_time_features_match_hand_computed_values(spark, tmp_path):
    first = (1, 1, 4.0, 10)
    second = (1, 2, 1.0, 20)
    third = (1, 1, 5.0, 30)
    data_dir = write_tables(
        tmp_path,
        ratings=[third, second, second, first, (1, 1, 9.0, 5)],
        movies=[(1, "A", "NA")],
    )
    expected = [
        (*first, 0, 0, 0, None, 0.0, 0.0, 0.0),
        *[(*second, 0, 1, 1, 4.0, 0.0, 0.0, 0.0)] * 2,
        (*third, 1, 3, 3, 2.0, 2.0, -6 / 8, -6 / 8),
    ]
    assert_same_rows(point_in_time_features(spark, data_dir), expected)


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory):
    """Return skewed input tables: one user, one movie and one timestamp each account for a third of the ratings."""
    rng = random.Random(4)

    def sample_skewed_key(n_values):
        return 0 if rng.random() < 1 / 3 else rng.randrange(-n_values, n_values)

    ratings = [
        (
            sample_skewed_key(200),
            sample_skewed_key(40),
            rng.randint(1, 10) / 2,
            sample_skewed_key(2_000),
        )
        for _ in range(6_000)
    ]
    movies = [
        (movie_id, "Title", f"Genre {movie_id % 5}") for movie_id in range(-30, 30)
    ]
    return Inputs(
        spark,
        write_tables(
            tmp_path_factory.mktemp("crowded"), ratings=ratings, movies=movies
        ),
    )


def test_point_in_time_effects_shuffle_ratings_three_times(crowded, monkeypatch):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 0)
    effects_df = compute_point_in_time_effects(
        crowded.valid_ratings(), crowded.movies()
    )
    # One of the two movie_id shuffles is for the movies table, not the ratings.
    shuffle_keys = re.findall(
        r"Exchange \w+partitioning\((\w+)", get_physical_plan(effects_df)
    )
    assert sorted(shuffle_keys) == ["_hot_period", "movie_id", "movie_id", "user_id"]
    assert_matches_sql(effects_df, crowded.folder, POINT_IN_TIME_FEATURES)


def test_point_in_time_effects_match_sql_on_skewed_data(crowded, no_broadcast):
    effects_df = compute_point_in_time_effects(
        crowded.valid_ratings(), crowded.movies()
    )
    assert_matches_sql(effects_df, crowded.folder, POINT_IN_TIME_FEATURES)


def test_point_in_time_features_handle_min_and_max_timestamps(spark, tmp_path):
    timestamps = [-(2**63), -(2**63), 1 - 2**63, 2**63 - 1]
    features_df = point_in_time_features(
        spark, write_tables(tmp_path, ratings=[(1, 1, 4.0, ts) for ts in timestamps])
    )
    assert_same_rows(
        features_df.select("rated_at", "n_movie", "n_guk"),
        [(ts, n, n) for ts, n in zip(timestamps, (0, 0, 2, 3))],
    )
