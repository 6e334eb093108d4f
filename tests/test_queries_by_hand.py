"""Tests for queries on small tables with hand-computed expected results.

Users 1 and 2 rate movie 1 with 5 and 3, and movie 2 with 3 and 1. Both movies are `Epic|Spy`. So
br = 3 and mf = +1 and -1. User 1 rates one star above each movie's mean, which gives uf = 2/7 and
gf = (2 - 4/7) / 7 = 10/49, for a total of 24/49. User 2 has the same effects with opposite signs.
"""

import math

import pytest

from starcast.plans import accuracy, diagnosis, holdouts
from tests.datasets import NEW_YEAR_EPOCH_SECONDS, make_timestamp, write_tables
from tests.helpers import assert_same_rows

RATINGS = [(1, 1, 5.0, 0), (2, 1, 3.0, 0), (1, 2, 3.0, 0), (2, 2, 1.0, 0)]
MOVIES = [
    (1, "One (1960)", "Epic|Spy"),
    (2, "Two (1960)", "Epic|Spy"),
    (3, "Three", "Spy|Farce"),
]
PERSONAL_EFFECT = 24 / 49
# Forecast residuals for user 1's feed ratings of the three movies (4, 5 and 3 stars).
RESIDUALS = [-PERSONAL_EFFECT, 3 - PERSONAL_EFFECT, -2 / 7]
# User IDs that, paired with movie 1, are assigned to fold 0 and fold 1 by their MD5 hash.
IN_FOLD_0, IN_FOLD_1 = 5, 21


def root_mean_square(values):
    return math.sqrt(sum(value * value for value in values) / len(values))


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory):
    feed = [
        (movie, "rate", 1, movie, rating, NEW_YEAR_EPOCH_SECONDS, make_timestamp(0))
        for movie, rating in ((1, 4.0), (2, 5.0), (3, 3.0))
    ]
    requests = [
        (1, 1, 1, NEW_YEAR_EPOCH_SECONDS - 604_800),
        (2, 1, 1, NEW_YEAR_EPOCH_SECONDS - 604_801),
        (3, 1, 2, NEW_YEAR_EPOCH_SECONDS + 1),
        (4, None, 1, 0),
    ]
    tables = {
        "ratings": RATINGS,
        "movies": MOVIES,
        "rating_feed": feed,
        "score_requests": requests,
    }
    return write_tables(tmp_path_factory.mktemp("tiny"), **tables)


def test_ranking_quality_computes_ndcg(spark, tiny_dir):
    dcg = 4 + 3 / math.log2(3) + 5 / 2
    ideal_dcg = 5 + 4 / math.log2(3) + 3 / 2
    assert_same_rows(
        diagnosis.ranking_quality(spark, tiny_dir), [(1, 3, dcg / ideal_dcg)]
    )


def test_movie_drift_normalizes_bias_by_overall_rmse(spark, tiny_dir):
    movie_stats = zip((1, 2, 3), (2, 2, 0), RESIDUALS)
    expected = [
        (movie, n_stored, 1, residual, residual / root_mean_square(RESIDUALS), False)
        for movie, n_stored, residual in movie_stats
    ]
    assert_same_rows(diagnosis.movie_drift(spark, tiny_dir), expected)


def test_errors_by_support_with_and_without_regularization(spark, tiny_dir):
    expected = [
        (0, 1, 1.0, 2 / 7),
        (2, 2, root_mean_square([1, 2]), root_mean_square(RESIDUALS[:2])),
    ]
    assert_same_rows(diagnosis.error_by_support(spark, tiny_dir), expected)


def test_yearly_backtest_trains_on_prior_years(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        ratings=[
            *RATINGS,
            (1, 1, 4.0, NEW_YEAR_EPOCH_SECONDS),
            (9, 9, 1.0, NEW_YEAR_EPOCH_SECONDS),
        ],
        movies=MOVIES,
    )
    expected = [
        (2025, 4, 2, root_mean_square([PERSONAL_EFFECT, 2]), root_mean_square([1, 2]))
    ]
    assert_same_rows(accuracy.yearly_backtest(spark, data_dir), expected)


def test_cross_validation_trains_on_remaining_folds(spark, tmp_path):
    ratings = [(IN_FOLD_0, 1, 5.0, 0), (IN_FOLD_0, 1, 3.0, 1), (IN_FOLD_1, 1, 2.0, 0)]
    expected = [(0, 1, 2, 0.0, root_mean_square([3, 1])), (1, 2, 1, 1.0, 2.0)]
    assert_same_rows(
        accuracy.cross_validate_model(spark, write_tables(tmp_path, ratings=ratings)),
        expected,
    )


def test_split_audit_checks_each_directory_independently(spark, tmp_path):
    files = {
        "a/train": ["1,1,4,7"],
        "a/validation": ["1,1,4,7", "1,1,4,8", "2,1,4,7", "2,2,4,7", "1,1,9,7"],
    }
    records = [
        (name, row)
        for name, rows in {**files, "validation": ["1,1,4,7"]}.items()
        for row in rows
    ]
    lines = [
        (line_id, f"{name}.csv", f'"{line_id}",{row},"T","G"')
        for line_id, (name, row) in enumerate(records)
    ]
    expected = [("a", 1, 4, 0.8, 2, 1, 1), ("", 0, 1, 1.0, 1, 1, 0)]
    assert_same_rows(
        holdouts.audit_saved_splits(
            spark, write_tables(tmp_path, saved_split_lines=lines)
        ),
        expected,
    )


def test_key_inspection_returns_inner_split_and_excludes_validation_rows(
    spark, tmp_path
):
    # Of 20 ratings, 2 are held out for validation and 6 of the remaining 18 are sampled for the inner test set.
    data_dir = write_tables(tmp_path, ratings=RATINGS[:1] * 20, movies=MOVIES)
    row = (*RATINGS[0], "One (1960)", "1 Epic|Spy", 12, 5.0, 0.0, 0.0, 0.0, 5.0, 0.0)
    expected = [("inner_train", *row)] * 12 + [("inner_test", *row)] * 6
    assert_same_rows(
        diagnosis.inspect_chosen_keys(spark, data_dir, "1 Epic|Spy"), expected
    )
