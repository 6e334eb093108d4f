"""Tests for the shuffle, broadcast and per-task data volumes of the rating queries. All ratings are synthetic."""

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, input_file_name
from starcast.evaluation.errors import backtest_by_year
from starcast.evaluation.trials import SplitCells
from starcast.evaluation.tuning import compute_movie_tuning_curve
from starcast.evaluation.variants import compare_variants
from starcast.jobs import refreshing
from starcast.models.additive import DEFAULT_LAMBDAS, fit_effects, fit_standard_model
from starcast.operators import splits
from starcast.operators.enrich import with_genre_key
from starcast.operators.profiles import find_most_frequent_guk
from starcast.operators.splits import Split
from starcast.plans import accuracy_sql, fitting, fitting_sql
from starcast.sources.inputs import Inputs
from starcast.toolkit import joins
from tests.datasets import write_tables
from tests.helpers import assert_matches_sql, assert_same_rows, get_physical_plan


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    """Return input tables with six years of skewed ratings, a third of them from a single user."""
    rng = random.Random(1)
    ratings = [
        (
            i % 3 and rng.randrange(300),
            rng.randrange(40),
            rng.randint(1, 10) / 2,
            i * 60_000,
        )
        for i in range(3_000)
    ]
    movies = [(movie_id, "Title", f"Genre {movie_id % 7}") for movie_id in range(35)]
    return Inputs(
        spark,
        write_tables(
            tmp_path_factory.mktemp("volumes"), ratings=ratings, movies=movies
        ),
    )


@pytest.fixture
def small_tasks(monkeypatch, no_broadcast):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)


def get_shuffle_task_counts(df, key):
    """Return the sorted, distinct partition counts that the plan sets explicitly when repartitioning by `key`."""
    partition_counts = re.findall(
        rf"hashpartitioning\({key}#.*, (\d+)\), REPARTITION_BY_NUM",
        get_physical_plan(df),
    )
    return sorted(set(map(int, partition_counts)))


def test_lookup_join_task_count_scales_with_row_count(spark, small_tasks):
    lookup_df = spark.range(10).toDF("key")
    [n_tasks_small], [n_tasks_large] = (
        get_shuffle_task_counts(
            joins.lookup_join(spark.range(n).toDF("key"), "key", lookup_df), "key"
        )
        for n in (10**5, 10**6)
    )
    assert 8 * n_tasks_small < n_tasks_large < 12 * n_tasks_small


def test_effects_match_sql_when_users_are_partitioned_across_tasks(
    spark, inputs, small_tasks
):
    effects_df = fitting.user_genre_effects(spark, inputs.folder)
    assert get_shuffle_task_counts(effects_df, "user_id")[0] > 15
    assert_matches_sql(effects_df, inputs.folder, fitting_sql.USER_GENRE_EFFECTS)


def halves(inputs):
    ratings = inputs.valid_ratings()
    return Split.of(
        ratings.filter("rated_at % 7 > 2"), ratings.filter("rated_at % 7 <= 2")
    )


def test_split_task_count_scales_with_rating_count(inputs, small_tasks):
    assert (
        get_shuffle_task_counts(
            SplitCells.of(halves(inputs), inputs.movies()).rows, "user_id"
        )[0]
        > 15
    )


def test_effect_order_variants_share_joins_and_match_separate_fits(inputs):
    (mf, uf, gf), split, movies = (
        DEFAULT_LAMBDAS.effects(),
        halves(inputs),
        inputs.movies(),
    )
    plan = get_physical_plan(
        compare_variants(split, movies, [[mf, uf, gf], [mf, gf, uf], [mf]])
    )
    assert plan.count("Join") == 1
    datasets = [with_genre_key(df, movies) for df in (split.train, split.test)]
    expected = []
    variants = {"gf,mf,uf": [gf, mf, uf], "gf,uf": [gf, uf]}
    for name, effects in variants.items():
        model = fit_effects(datasets[0], effects)
        expected.append(
            (
                name,
                *(
                    model.score(df).selectExpr("sqrt(avg(resid * resid))").first()[0]
                    for df in datasets
                ),
            )
        )
    assert_same_rows(compare_variants(split, movies, list(variants.values())), expected)


def test_larger_movie_tuning_grid_adds_no_columns_to_ratings_shuffle(
    inputs, no_broadcast, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 0)
    plan = get_physical_plan(
        compute_movie_tuning_curve(halves(inputs), inputs.movies(), range(4))
    )
    shuffle_subplan = plan.split("Exchange hashpartitioning(user_id", 1)[1]
    assert not re.search(r"_[123]#", shuffle_subplan)


def test_most_frequent_key_task_count_scales_with_rating_count(
    inputs, small_tasks, monkeypatch
):
    ratings, captured_dfs = inputs.valid_ratings(), []
    monkeypatch.setattr(
        type(ratings), "first", lambda df: captured_dfs.append(df) or df.head()
    )
    assert find_most_frequent_guk(ratings, inputs.movies()).startswith("0 ")
    assert get_shuffle_task_counts(captured_dfs[-1], "user_id")[0] > 15


def test_backtest_explodes_ratings_after_their_last_shuffle(
    inputs, no_broadcast, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 0)
    backtest_df = backtest_by_year(inputs.valid_ratings(), inputs.movies())
    assert (
        "Generate"
        not in get_physical_plan(backtest_df).split(
            "Exchange hashpartitioning(movie_id", 1
        )[1]
    )
    assert_matches_sql(backtest_df, inputs.folder, accuracy_sql.YEARLY_BACKTEST)


def test_holdout_user_aggregation_task_count_scales_with_rating_count(
    inputs, small_tasks, monkeypatch
):
    captured_dfs, materialize = [], splits.materialize
    monkeypatch.setattr(
        splits, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
    )
    sample_df = inputs.valid_ratings().withColumn(
        "drawn", expr("rated_at % 7 > 2 OR movie_id = 3")
    )
    rows = sample_df.collect()
    seen_users, seen_movies = (
        {row[key] for row in rows if not row.drawn} for key in ("user_id", "movie_id")
    )
    expected = [
        (*row[:4], row.user_id not in seen_users, row.movie_id not in seen_movies)
        for row in rows
        if row.drawn
    ]
    assert_same_rows(
        splits.flag_unseen_keys(sample_df).select(
            *sample_df.columns[:4], "user_unseen", "movie_unseen"
        ),
        expected,
    )
    assert max(get_shuffle_task_counts(captured_dfs[0], "user_id"), default=0) > 15


@pytest.fixture
def tiny_tasks(monkeypatch, no_broadcast):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 30)


def max_cells_per_task(model):
    return (
        model.tables["gf"]
        .groupBy(input_file_name())
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


def test_refit_sort_task_count_scales_with_cell_count(inputs, tiny_tasks):
    split, movies = halves(inputs), inputs.movies()
    model = SplitCells.of(split, movies).once().model(DEFAULT_LAMBDAS)
    expected = fit_effects(
        with_genre_key(split.train, movies), DEFAULT_LAMBDAS.effects()
    )
    assert_same_rows(model.coefficients(), expected.coefficients())
    assert max_cells_per_task(model) < 100


def test_refresh_sort_task_count_scales_with_cell_count(inputs, small_tasks):
    split, movies = halves(inputs), inputs.movies()
    initial_model = fit_standard_model(split.train, movies)
    model = refreshing.update_model_with_ratings(
        initial_model, split.train, split.test, movies
    )
    assert_same_rows(
        model.coefficients(),
        fit_standard_model(inputs.valid_ratings(), movies).coefficients(),
    )
    assert max_cells_per_task(model) < 100
