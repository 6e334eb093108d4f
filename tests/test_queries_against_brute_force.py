"""Tests for queries with no SQL equivalent: exact results against brute force, estimates against error bounds."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from starcast.functions.ratings import RATING_COLUMNS
from starcast.operators import neighbors
from starcast.plans import (
    accuracy,
    accuracy_sql,
    common_sql,
    diagnosis,
    exploration,
    fitting,
    holdouts,
    ingestion,
    segments,
    steps,
    tuning,
)
from starcast.plans.common_sql import build_statement
from tests import brute_force
from tests.datasets import make_line_rows, write_tables
from tests.helpers import assert_same_rows, collect_rows, run_sql


@pytest.fixture(params=["larger", "awkward"])
def data_dir(request):
    if request.param == "awkward":
        request.getfixturevalue("no_broadcast")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def many_genres_dir(sample_dir, tmp_path_factory):
    """Write the sample dataset with 5,000 extra distinct genres spread across its 50 most-rated movies."""
    ratings = brute_force.load_valid_ratings(sample_dir)
    extra_genres = {
        movie: "".join(f"|{movie}-{i}" for i in range(100))
        for movie in ratings.movie_id.value_counts().index[:50]
    }
    catalog = collect_rows(run_sql(sample_dir, "SELECT * FROM movies"))
    movies = [
        (movie, title, (genres or "") + extra_genres.pop(movie, ""))
        for movie, title, genres in catalog
    ]
    movies += [(movie, "Title", genres) for movie, genres in extra_genres.items()]
    rows = ratings[list(RATING_COLUMNS)].itertuples(index=False)
    return write_tables(tmp_path_factory.mktemp("genres"), ratings=rows, movies=movies)


def archive_lines(data_dir):
    return brute_force.extract_archive_lines(
        collect_rows(
            run_sql(data_dir, "SELECT archive_id, content FROM rating_archives")
        )
    )


def test_archive_lines_match_brute_force(spark, data_dir):
    lines = archive_lines(data_dir)
    assert_same_rows(ingestion.archive_member_lines(spark, data_dir), lines)
    assert_same_rows(
        steps.scan_zip_member(spark, data_dir),
        [row[3:] for row in lines if "ratings.dat" in row[1]],
    )


def test_training_from_archives_matches_training_on_parsed_lines(
    spark, data_dir, tmp_path
):
    lines = sorted(archive_lines(data_dir))
    member_by_table = {"rating_lines": "ratings.dat", "movie_lines": "movies.dat"}
    parsed_dir = write_tables(
        tmp_path,
        **{
            table: make_line_rows(row[3] for row in lines if member in row[1])
            for table, member in member_by_table.items()
        },
    )
    ratings = run_sql(
        parsed_dir,
        build_statement(
            common_sql.parsed_ratings("rating_lines"), "SELECT * FROM good_ratings"
        ),
    )
    movies = run_sql(
        parsed_dir,
        build_statement(
            common_sql.parsed_movies("movie_lines"), "SELECT * FROM delivered_movies"
        ),
    )
    write_tables(tmp_path, ratings=collect_rows(ratings), movies=collect_rows(movies))
    assert_same_rows(
        accuracy.archive_to_final_rmse(spark, data_dir),
        run_sql(parsed_dir, accuracy_sql.FINAL_MODEL_RMSE),
    )


def test_connected_components_match_brute_force(spark, data_dir):
    expected = brute_force.components(brute_force.load_valid_ratings(data_dir))
    assert_same_rows(exploration.rating_graph_components(spark, data_dir), expected)


def test_k_core_matches_brute_force(spark, data_dir):
    expected = brute_force.core(brute_force.load_valid_ratings(data_dir), 10)
    assert expected
    assert_same_rows(exploration.well_supported_core(spark, data_dir), expected)


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    query = f"""
        SELECT coalesce(rating_year::VARCHAR, 'all'), count(*), count(DISTINCT user_id), count(DISTINCT movie_id),
            count(DISTINCT [genres]), count(DISTINCT guk)
        FROM (SELECT *, year({common_sql.RATING_DAY}) AS rating_year FROM stored WHERE {common_sql.IN_CALENDAR})
        GROUP BY ROLLUP (rating_year)"""
    exact_rows = sorted(
        collect_rows(run_sql(data_dir, build_statement(common_sql.STORED_CTE, query)))
    )
    approx_rows = sorted(
        collect_rows(exploration.approx_distinct_profile(spark, data_dir))
    )
    assert [row[:2] for row in approx_rows] == [row[:2] for row in exact_rows]
    for approx_row, exact_row in zip(approx_rows, exact_rows):
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_residual_quantile_rank_error_is_within_one_permille(spark, data_dir):
    scoring_ctes = [
        common_sql.STORED_CTE,
        common_sql.fit("stored"),
        common_sql.score("stored"),
    ]
    residuals = run_sql(
        data_dir, build_statement(*scoring_ctes, "SELECT resid FROM scored")
    )["resid"].to_numpy()
    quantiles = collect_rows(diagnosis.approx_residual_quantiles(spark, data_dir))
    assert [permille for permille, _, _ in quantiles] == [
        10,
        25,
        250,
        500,
        750,
        975,
        990,
    ]
    for permille, n, value in quantiles:
        assert n == len(residuals)
        assert (residuals < value - 1e-9).sum() <= (permille + 1) / 1000 * n + 1
        assert (residuals <= value + 1e-9).sum() >= (permille - 1) / 1000 * n - 1


def test_approx_stratified_split_preserves_rows_and_samples_ten_percent_per_group(
    spark, data_dir
):
    split = holdouts.approx_stratified_split(spark, data_dir).toPandas()
    columns = list(RATING_COLUMNS)
    ratings = brute_force.load_valid_ratings(data_dir)
    assert Counter(split[columns].itertuples(index=False)) == Counter(
        ratings[columns].itertuples(index=False)
    )
    for quartile in (1, 2, 3):
        cutoff = split.rated_at[split.stratum <= quartile].max()
        assert (
            (split.rated_at < cutoff).mean() - 0.01
            <= quartile / 4
            <= (split.rated_at <= cutoff).mean() + 0.01
        )
    for column in ("stratum", "rating"):
        for _, group in split.groupby(column):
            assert (
                abs((group.dataset == "test").sum() - len(group) / 10)
                <= 1.5 * math.sqrt(len(group)) + 1
            )


def test_bootstrap_interval_matches_user_level_resampling(spark, data_dir):
    scored = run_sql(data_dir, accuracy_sql.SCORE_VALIDATION_ROWS).to_pandas()
    user_stats = (
        (scored.resid**2).groupby(scored.user_id).agg(["sum", "size"]).to_numpy()
    )
    rng = np.random.default_rng(0)
    replicates = np.array(
        [
            user_stats[rng.integers(len(user_stats), size=len(user_stats))].sum(axis=0)
            for _ in range(5_000)
        ]
    )
    low, high = np.quantile(
        np.sqrt(replicates[:, 0] / replicates[:, 1]), [0.025, 0.975]
    )
    [actual] = accuracy.bootstrap_rmse_interval(spark, data_dir).collect()
    assert (actual.n_users, actual.rmse) == (
        len(user_stats),
        pytest.approx(brute_force.rmse(scored.resid)),
    )
    assert (actual.rmse_low, actual.rmse_high) == pytest.approx(
        (low, high), abs=(high - low) / 8
    )


def test_refined_lambdas_are_no_worse_than_fine_grid_search(spark, data_dir):
    split = run_sql(
        data_dir,
        build_statement(common_sql.INNER_SPLIT_CTES, "SELECT * FROM inner_split"),
    ).to_pandas()
    train_ratings = split.rating.where(split.dataset == "inner_train")
    movie_mean = (
        train_ratings.groupby(split.movie_id)
        .transform("mean")
        .fillna(train_ratings.mean())
    )
    user_sum, user_n, cell_sum, cell_n = (
        (train_ratings - movie_mean)
        .groupby(split[key])
        .transform(agg_func)[train_ratings.isna()]
        .to_numpy()
        for key in ("user_id", "guk")
        for agg_func in ("sum", "count")
    )
    deviation = (split.rating - movie_mean)[train_ratings.isna()].to_numpy()

    def compute_rmse(lambda_user, lambda_guk):
        uf = user_sum / np.maximum(lambda_user + user_n, 1e-12)
        return brute_force.rmse(
            deviation
            - uf
            - (cell_sum - cell_n * uf) / np.maximum(lambda_guk + cell_n, 1e-12)
        )

    [actual] = tuning.refine_lambdas(spark, data_dir).collect()
    grid = np.geomspace(1, 101, 70) - 1
    assert 0 <= min(actual[:2]) and max(actual[:2]) <= 100
    assert actual.rmse == pytest.approx(
        compute_rmse(actual.lambda_user, actual.lambda_guk), abs=1e-9
    )
    assert (
        actual.rmse
        <= min(
            compute_rmse(lambda_user, lambda_guk)
            for lambda_user in grid
            for lambda_guk in grid
        )
        + 1e-7
    )


def test_one_hot_regression_converges_to_minimum_loss(spark, data_dir):
    ratings = brute_force.load_valid_ratings(data_dir)
    centered = ratings.rating - ratings.rating.mean()

    def compute_loss(movie_effects, user_effects):
        residuals = (
            centered
            - ratings.movie_id.map(movie_effects)
            - ratings.user_id.map(user_effects)
        )
        return (residuals**2).sum(skipna=False) + 5 * (
            (movie_effects**2).sum() + (user_effects**2).sum()
        )

    def fit_effects(residuals, key):
        return residuals.groupby(ratings[key]).sum() / (5 + ratings[key].value_counts())

    user_effects = fit_effects(centered, "user_id")
    for _ in range(200):
        movie_effects = fit_effects(
            centered - ratings.user_id.map(user_effects), "movie_id"
        )
        user_effects = fit_effects(
            centered - ratings.movie_id.map(movie_effects), "user_id"
        )
    actual = (
        fitting.one_hot_regression(spark, data_dir)
        .toPandas()
        .set_index(["key_type", "key_id"])
    )
    assert actual.n["user"].to_dict() == ratings.user_id.value_counts().to_dict()
    assert actual.n["movie"].to_dict() == ratings.movie_id.value_counts().to_dict()
    assert compute_loss(
        actual.coefficient["movie"], actual.coefficient["user"]
    ) <= 1.0005 * compute_loss(movie_effects, user_effects)


def assert_good_clusters(members, vectors, k, max_unexplained_variance_ratio):
    members = members.set_index(members.columns[0]).loc[vectors.index]
    centers = vectors.groupby(members.cluster_id).mean()
    distances = pd.DataFrame(
        {
            cluster_id: np.linalg.norm(vectors - center, axis=1)
            for cluster_id, center in centers.iterrows()
        }
    )
    assert set(centers.index) <= set(range(k))
    assigned_distances = np.linalg.norm(
        vectors.to_numpy() - centers.loc[members.cluster_id].to_numpy(), axis=1
    )
    assert np.allclose(members.distance, assigned_distances, rtol=0, atol=1e-9)
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).mean() >= 0.97
    assert (assigned_distances**2).sum() <= max_unexplained_variance_ratio * (
        (vectors - vectors.mean()) ** 2
    ).to_numpy().sum()


def test_user_clusters(spark, data_dir):
    ratings = brute_force.load_valid_ratings(data_dir)
    members = segments.cluster_users(spark, data_dir).toPandas()
    assert sorted(zip(members.user_id, members.n)) == sorted(
        ratings.user_id.value_counts().items()
    )
    assert_good_clusters(members, brute_force.build_user_genre_matrix(ratings), 8, 0.85)


def test_movie_clusters(spark, data_dir):
    vectors = brute_force.build_movie_feature_matrix(
        brute_force.load_valid_ratings(data_dir)
    )
    members = segments.cluster_movies(spark, data_dir).toPandas()
    assert_same_rows(zip(members.movie_id, members.mean_rating), vectors.level.items())
    assert_good_clusters(members, vectors, 20, 0.65)


def test_principal_components(spark, data_dir):
    user_genre_matrix = brute_force.build_user_genre_matrix(
        brute_force.load_valid_ratings(data_dir)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(user_genre_matrix.cov())
    expected = []
    for component in range(1, 6):
        loadings = eigenvectors[:, -component] * np.sign(
            max(eigenvectors[:, -component], key=abs)
        )
        explained_variance_ratio = float(eigenvalues[-component] / eigenvalues.sum())
        expected += [
            (component, genre, loading, explained_variance_ratio)
            for genre, loading in zip(user_genre_matrix.columns, loadings.tolist())
        ]
    assert_same_rows(segments.genre_taste_components(spark, data_dir), expected)


@pytest.mark.parametrize("leaf_size", [neighbors.LEAF_SIZE, 40])
def test_approx_similar_users_meet_recall_threshold(
    spark, data_dir, monkeypatch, leaf_size
):
    monkeypatch.setattr(neighbors, "LEAF_SIZE", leaf_size)
    ratings = brute_force.load_valid_ratings(data_dir)
    rating_counts = ratings.user_id.value_counts()
    user_genre_matrix = brute_force.build_user_genre_matrix(ratings).loc[
        rating_counts.index[rating_counts >= 20]
    ]
    points = user_genre_matrix.to_numpy()
    fifth_neighbor_distances = pd.Series(
        [np.sort(np.linalg.norm(points - point, axis=1))[5] for point in points],
        user_genre_matrix.index,
    )

    actual = (
        segments.approx_similar_users(spark, data_dir)
        .toPandas()
        .sort_values(["user_id", "place"])
    )
    assert actual.groupby("user_id").place.agg(list).to_dict() == dict.fromkeys(
        user_genre_matrix.index, [1, 2, 3, 4, 5]
    )
    assert (actual.user_id != actual.neighbor_id).all() and not actual.duplicated(
        ["user_id", "neighbor_id"]
    ).any()
    assert actual.groupby("user_id").distance.is_monotonic_increasing.all()
    exact_distances = np.linalg.norm(
        user_genre_matrix.loc[actual.user_id].to_numpy()
        - user_genre_matrix.loc[actual.neighbor_id].to_numpy(),
        axis=1,
    )
    assert np.allclose(actual.distance, exact_distances, rtol=0, atol=1e-9)
    assert (
        actual.distance <= actual.user_id.map(fifth_neighbor_distances) + 1e-9
    ).mean() >= 0.92
