"""Tests for stratified sampling and holdout repair."""

import hashlib
import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, count, count_if, explode, lit

from starcast.functions.ratings import RATING_COLUMNS
from starcast.operators import splits
from starcast.sources.inputs import Inputs
from starcast.toolkit import ordering
from tests.datasets import LARGEST
from tests.helpers import (
    assert_same_rows,
    make_input_df,
    get_physical_plan,
    collect_rows,
)


def sample_by_movie(spark, movie_ids, fraction):
    """Sample ratings stratified by movie ID and return each stratum's total and sampled row counts."""
    ratings = make_input_df(
        spark,
        "ratings",
        [(user_id, movie_id, 3.0, 0) for user_id, movie_id in enumerate(movie_ids)],
    )
    sample_df = splits.stratified_sample(ratings, "movie_id", fraction, seed=1)
    return [
        row[1:]
        for row in sorted(
            sample_df.groupBy("stratum").agg(count("*"), count_if("drawn")).collect()
        )
    ]


@pytest.mark.parametrize(
    ("values", "fraction", "expected"),
    [
        pytest.param(range(1, 9), 0.3, [(2, 1)] * 4, id="quartiles"),
        pytest.param(
            [1, 1, 1, 1, 1, 1, 2, 3],
            0.1,
            [(6, 1), (2, 1)],
            id="a quartile just above the minimum cuts",
        ),
        pytest.param(
            [1, 1, 1, 1, 2], 0.5, [(5, 3)], id="a quartile at the minimum does not"
        ),
        pytest.param(
            [4] * 100, 0.07, [(100, 7)], id="the quota is free of floating-point error"
        ),
        pytest.param(
            range(LARGEST - 3, LARGEST + 1),
            0.5,
            [(1, 1)] * 4,
            id="ids that are one double",
        ),
        pytest.param([], 0.5, [], id="no rows"),
    ],
)
def test_stratum_and_sample_sizes(spark, values, fraction, expected):
    assert sample_by_movie(spark, values, fraction) == expected


@pytest.mark.parametrize("histogram_rows", [ordering.MAX_HISTOGRAM_ROWS, 1])
@pytest.mark.parametrize("fraction", [0.25, 0.5])
def test_sample_selects_lowest_hashes_even_with_duplicates(
    spark, monkeypatch, histogram_rows, fraction
):
    monkeypatch.setattr(ordering, "MAX_HISTOGRAM_ROWS", histogram_rows)
    rows = [(user_id, 1, 2.5, 7) for user_id in range(20_000)] * 3 + [
        (5, 1, 2.5, 7)
    ] * 70_001
    sorted_by_hash = sorted(
        rows, key=lambda row: hashlib.md5(f"9:{row[0]}:1:7:5".encode()).hexdigest()
    )
    sample_size = math.ceil(fraction * len(rows))
    sample_df = splits.stratified_sample(
        make_input_df(spark, "ratings", rows), "rating", fraction, seed=9
    )
    assert Counter(collect_rows(sample_df)) == Counter(
        (*row, 1, rank < sample_size) for rank, row in enumerate(sorted_by_hash)
    )


def test_sample_cutoff_can_fall_among_duplicates_in_only_some_strata(spark):
    duplicate_rows = [(1, 1, 3.0, 0)] * 10 + [(1, 3, 3.0, 0)] * 10
    distinct_rows = [
        (user_id, movie_id, 3.0, 0) for movie_id in (2, 4) for user_id in range(10)
    ]
    sample_df = splits.stratified_sample(
        make_input_df(spark, "ratings", duplicate_rows + distinct_rows),
        "movie_id",
        0.3,
        seed=1,
    )
    assert_same_rows(sample_df.select(*RATING_COLUMNS), duplicate_rows + distinct_rows)
    assert_same_rows(
        sample_df.filter("drawn").groupBy("movie_id").count(),
        [(movie_id, 3) for movie_id in range(1, 5)],
    )


def test_sample_without_duplicates_uses_one_scan_and_no_shuffle(spark):
    ratings = make_input_df(
        spark, "ratings", [(user_id, user_id % 7, 3.0, 0) for user_id in range(100)]
    )
    plan = get_physical_plan(splits.stratified_sample(ratings, "movie_id", 0.3, seed=1))
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_splits_are_independent_of_row_order_partitioning_and_search_depth(
    spark, awkward_dir, monkeypatch
):
    ratings = Inputs(spark, awkward_dir).valid_ratings()
    exact_rows = collect_rows(splits.tuning_split(ratings).rows)
    approx_df = splits.approx_stratified_sample(ratings, "rating", 0.1, 1)
    monkeypatch.setattr(ordering, "MAX_HISTOGRAM_ROWS", 5)
    shuffled_df = make_input_df(
        spark,
        "ratings",
        random.Random(0).sample(collect_rows(ratings), len(exact_rows)),
    ).repartition(13)
    assert_same_rows(splits.tuning_split(shuffled_df).rows, exact_rows)
    assert_same_rows(
        splits.approx_stratified_sample(shuffled_df, "rating", 0.1, 1).drop("stratum"),
        approx_df.drop("stratum"),
    )
    assert Counter(collect_rows(splits.tuning_split(ratings, seed=43).rows)) != Counter(
        exact_rows
    )


def test_approx_sample_selects_duplicates_proportionally_regardless_of_other_rows(
    spark, awkward_dir
):
    sample_df = splits.approx_stratified_sample(
        Inputs(spark, awkward_dir).valid_ratings(), "rated_at", 0.1, 1
    )
    assert (
        sample_df.filter("drawn AND user_id = 5 AND rated_at = 1600000000").count()
        == 90
    )
    duplicate_rows = [(user_id, 1, 3.0, user_id) for user_id in range(500)] * 2
    baseline_df, with_extra_duplicates_df = (
        splits.approx_stratified_sample(
            make_input_df(spark, "ratings", rows), "rated_at", 0.1, 1
        )
        .filter("movie_id = 1")
        .drop("stratum")
        for rows in (duplicate_rows, duplicate_rows + [(0, 2, 5.0, 0)] * 300)
    )
    assert_same_rows(baseline_df, with_extra_duplicates_df)


def test_tuning_split_breaks_ties_between_identical_ratings_by_genres(spark):
    genres = explode(
        lit(
            [
                "Spy",
                None,
                "Epic",
                "Spy",
                "Spy",
                "Western",
                "Western",
                "Western",
                "Western",
            ]
        )
    )
    split = splits.tuning_split(
        make_input_df(spark, "ratings", [(1, 2, 3.0, 4)]).withColumn("genres", genres)
    )
    assert_same_rows(split.test.select("genres"), [("Epic",), (None,), ("Spy",)])


def test_holdout_repair_checks_keys_once_against_unsampled_rows(spark):
    unsampled_rows = [(1, 10, 3.0, 0), (2, 20, 3.0, 0)]
    seen_key_rows = [(1, 20, 4.0, 1)]
    unseen_key_rows = [
        (1, 30, 4.0, 1),
        (1, 30, 4.0, 1),
        (3, 10, 4.0, 1),
        (3, 20, 4.0, 1),
    ]
    sample_df = make_input_df(
        spark, "ratings", unsampled_rows + seen_key_rows + unseen_key_rows
    ).withColumn("drawn", col("rated_at") == 1)
    split = splits.repair_holdout(sample_df)
    assert split.test.columns == list(RATING_COLUMNS)
    assert_same_rows(split.test, seen_key_rows)
    assert_same_rows(split.train, unsampled_rows + unseen_key_rows)


@pytest.mark.parametrize("fraction", [0, 1, -0.1, math.nan])
def test_holdout_split_rejects_invalid_fraction(spark, fraction):
    with pytest.raises(ValueError, match="fraction"):
        splits.holdout_split(make_input_df(spark, "ratings", []), fraction)
