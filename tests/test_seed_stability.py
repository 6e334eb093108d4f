"""Tests for evaluating multiple seeds in a single pass over the ratings. All ratings are synthetic."""

from collections import Counter

import pytest

from starcast.evaluation import errors
from starcast.functions.ratings import RATING_COLUMNS
from starcast.operators import splits
from starcast.plans import accuracy, accuracy_sql
from starcast.sources.inputs import Inputs
from tests.datasets import write_tables
from tests.helpers import assert_matches_sql, assert_same_rows, collect_rows, run_sql


@pytest.fixture(scope="module")
def copies_dir(tmp_path_factory):
    """Write each rating three times so sample cutoffs fall among duplicates; include sparse users and movies and invalid rows."""
    ratings = [(i % 90, i % 70, (i % 10 + 1) / 2, i) for i in range(130)] * 3
    invalid_ratings = [
        (None, 1, 3.0, 1),
        (1, None, 3.0, 1),
        (1, 1, None, 1),
        (1, 1, 3.0, None),
        (1, 1, 3.2, 1),
    ]
    movies = [
        (movie_id, "Title", [None, "NA", "Epic"][movie_id % 3])
        for movie_id in range(60)
    ]
    return write_tables(
        tmp_path_factory.mktemp("copies"),
        ratings=ratings + invalid_ratings,
        movies=movies,
    )


def test_ratings_are_read_once_for_all_seeds(
    spark, copies_dir, no_broadcast, monkeypatch
):
    input_files, materialize = [], splits.materialize
    monkeypatch.setattr(
        splits,
        "materialize",
        lambda df: input_files.extend(df.inputFiles()) or materialize(df),
    )
    result_df = accuracy.holdout_seed_stability(spark, copies_dir)
    assert_matches_sql(result_df, copies_dir, accuracy_sql.HOLDOUT_SEED_STABILITY)
    assert sum(path.endswith("/ratings.parquet") for path in input_files) == 1


def test_second_seed_of_multi_seed_split_matches_single_seed_split(spark, copies_dir):
    ratings = Inputs(spark, copies_dir).valid_ratings()
    multi_seed = splits.holdout_split(ratings, 0.4, (5, -3))
    single_seed = splits.holdout_split(ratings, 0.4, -3)
    second_seed_cols = multi_seed.draws[1]
    assert Counter(
        collect_rows(
            multi_seed.rows.select(second_seed_cols["dataset"], *RATING_COLUMNS)
        )
    ) == Counter(collect_rows(single_seed.rows))
    assert_same_rows(
        multi_seed.movie_totals.select(
            "movie_id", second_seed_cols["n"], second_seed_cols["total"]
        ),
        single_seed.movie_totals,
    )


def test_seeds_can_repeat_and_span_multiple_passes(spark, copies_dir, monkeypatch):
    monkeypatch.setattr(errors, "SEEDS_PER_PASS", 2)
    expected_by_seed = {
        row[0]: row
        for row in collect_rows(
            run_sql(copies_dir, accuracy_sql.HOLDOUT_SEED_STABILITY)
        )
    }
    assert_same_rows(
        accuracy.holdout_seed_stability(spark, copies_dir, [4, 4, 2]),
        [expected_by_seed[seed] for seed in (4, 4, 2)],
    )


def test_empty_ratings_return_one_row_per_seed_with_null_metrics(spark, empty_dir):
    expected = [(seed, 0, 0, None, None) for seed in range(1, 6)]
    assert_same_rows(accuracy.holdout_seed_stability(spark, empty_dir), expected)
