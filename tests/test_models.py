"""Tests for the additive model against hand-computed values, and for general model properties."""

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.ml import Pipeline
from pyspark.sql.functions import col

from starcast.evaluation.errors import compute_errors_by_stage
from starcast.evaluation.inspection import ForecastExplainer
from starcast.evaluation.trials import SplitCells
from starcast.evaluation.tuning import ErrorSurface, mark_best
from starcast.evaluation.variance import compare_lambdas, estimate_variance_components
from starcast.functions.metrics import rmse
from starcast.models.additive import (
    DEFAULT_LAMBDAS,
    ZERO_LAMBDAS,
    AdditiveModel,
    Effect,
    Lambdas,
    fit_standard_model,
)
from starcast.models.estimator import AdditiveRegressor
from starcast.operators.splits import Split, tuning_split
from starcast.session import create_small_df
from starcast.sources.inputs import Inputs
from tests.helpers import (
    assert_same_rows,
    make_input_df,
    get_physical_plan,
    collect_rows,
)

MOVIES = [
    (10, "Alpha", "Comedy"),
    (20, "Beta", "Comedy|Drama"),
    (30, "Gamma", "Comedy"),
    (40, "Delta", "Drama"),
]
TRAIN = [
    (1, 10, 5),
    (1, 20, 3),
    (1, 30, 4),
    (2, 10, 4),
    (2, 20, 1),
    (3, 20, 3.5),
    (3, 30, 5),
    (4, 10, 2.5),
]
# Cases: all keys seen; unseen user-genre key; unseen movie; unseen user; all keys unseen and movie not in the catalog.
TEST = [(2, 30, 3), (4, 20, 2), (1, 40, 4), (5, 10, 4.5), (6, 50, 0.5)]


def make_ratings_df(spark, rows):
    return make_input_df(
        spark,
        "ratings",
        [
            (user, movie, float(rating), rated_at)
            for rated_at, (user, movie, rating) in enumerate(rows)
        ],
    )


@pytest.fixture
def movies(spark):
    return make_input_df(spark, "movies", MOVIES)


@pytest.fixture
def split(spark):
    return Split.of(make_ratings_df(spark, TRAIN), make_ratings_df(spark, TEST))


def test_coefficients_match_hand_computed_values(split, movies):
    expected = {
        "br": {"": 7 / 2},
        "mf": {"10": 1 / 3, "20": -1.0, "30": 1.0},
        "uf": {"1": 7 / 48, "2": -4 / 21, "3": 3 / 14, "4": -2 / 9},
        "gf": {
            "1 Comedy": 3 / 56,
            "2 Comedy": 5 / 84,
            "3 Comedy": 1 / 21,
            "4 Comedy": -5 / 27,
        }
        | {
            "1 Comedy|Drama": 17 / 288,
            "2 Comedy|Drama": -55 / 252,
            "3 Comedy|Drama": 11 / 84,
        },
    }
    expected_rows = [
        (effect, *entry)
        for effect, coefficients in expected.items()
        for entry in coefficients.items()
    ]
    assert_same_rows(
        fit_standard_model(split.train, movies).coefficients().drop("n"), expected_rows
    )


@pytest.mark.parametrize(
    ("lambdas", "forecasts", "train_errors", "test_errors"),
    [
        (
            ZERO_LAMBDAS,
            [4.666667, 1.166667, 3.888889, 3.833333, 3.5],
            [1.25, 0.946485, 0.604286, 0.416667],
            [1.596872, 1.561694, 1.472799, 1.608043],
        ),
        (
            DEFAULT_LAMBDAS,
            [4.369048, 2.277778, 3.645833, 3.833333, 3.5],
            [1.25, 0.946485, 0.818580, 0.718858],
            [1.596872, 1.561694, 1.507441, 1.517981],
        ),
    ],
)
def test_forecasts_and_errors_match_hand_computed_values(
    split, movies, lambdas, forecasts, train_errors, test_errors
):
    scored_df = fit_standard_model(split.train, movies, lambdas).score(
        split.test, movies
    )
    assert [
        row.fcast_rating for row in scored_df.orderBy("rated_at").collect()
    ] == pytest.approx(forecasts, abs=1e-6)
    stage_errors = compute_errors_by_stage(
        SplitCells.of(split, movies), lambdas
    ).collect()
    assert [
        row.rmse for row in stage_errors if row.dataset == "train"
    ] == pytest.approx(train_errors, abs=1e-6)
    assert [
        row.rmse for row in stage_errors if row.dataset == "validation"
    ] == pytest.approx(test_errors, abs=1e-6)


def test_residuals_are_ranked_by_signed_value_not_magnitude(split, movies):
    underestimated_df = ForecastExplainer(split, movies).most_underestimated(k=2)
    assert_same_rows(
        underestimated_df.select("place", "user_id", "resid"),
        [(1, 4, 5 / 6), (2, 5, 2 / 3)],
    )


def test_fit_raises_on_null_rating(spark, movies):
    with pytest.raises(PySparkException, match="missing rating"):
        fit_standard_model(
            make_input_df(spark, "ratings", [(1, 10, 3.0, 0), (1, 20, None, 0)]), movies
        )


def test_negative_lambda_is_rejected():
    with pytest.raises(ValueError, match="gf"):
        Lambdas(guk=-1)


def test_load_returns_latest_saved_model_with_its_lambdas(
    spark, split, movies, tmp_path
):
    with pytest.raises(FileNotFoundError):
        AdditiveModel.load(spark, str(tmp_path))
    fit_standard_model(split.test, movies).save(str(tmp_path))
    model = fit_standard_model(split.train, movies, Lambdas(1.5, 8))
    model.save(str(tmp_path))
    loaded_model = AdditiveModel.load(spark, str(tmp_path))
    assert loaded_model.lambdas == Lambdas(1.5, 8)
    assert_same_rows(
        loaded_model.forecast(split.test, movies), model.forecast(split.test, movies)
    )


def test_estimator_works_in_pipeline_with_arbitrary_columns(spark):
    sales_df = create_small_df(
        spark, [("a", 1), ("a", 3), ("b", 8)], "shop string, sold int"
    )
    regressor = AdditiveRegressor([Effect("shop_effect", ("shop",))], label="sold")
    regularized_params = {regressor.effects: [Effect("shop_effect", ("shop",), 2)]}
    shops_df = create_small_df(spark, [("a",), ("new",)], "shop string")
    assert_same_rows(
        Pipeline(stages=[regressor]).fit(sales_df).transform(shops_df),
        [("a", 2.0), ("new", 4.0)],
    )
    assert_same_rows(
        regressor.fit(sales_df, regularized_params).transform(shops_df),
        [("a", 3.0), ("new", 4.0)],
    )


def test_error_surface_matches_separate_fits_without_joins(spark, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    split = tuning_split(inputs.valid_ratings())
    movies = inputs.movies()
    grid_df = ErrorSurface(SplitCells.of(split, movies)).grid([0, 7.5], [0, 0.25])
    assert "Join" not in get_physical_plan(grid_df)
    for *lambdas, grid_rmse in grid_df.collect():
        scored_df = fit_standard_model(split.train, movies, Lambdas(*lambdas)).score(
            split.test, movies
        )
        assert grid_rmse == pytest.approx(
            scored_df.agg(rmse(col("resid"))).first()[0], abs=1e-12
        )


def test_lambda_tie_break_ignores_floating_point_noise(spark):
    curve_df = create_small_df(
        spark, [(3, 0.8 - 1e-12), (2, 0.8), (1, 0.9)], "reg_param int, rmse double"
    )
    assert collect_rows(mark_best(curve_df).filter("is_best").select("reg_param")) == [
        (2,)
    ]


def test_recovers_known_variance_components_from_unbalanced_groups(spark):
    rng, rows = np.random.default_rng(1), []
    for user, user_effect in enumerate(rng.normal(0, 0.3**0.5, 4_000)):
        for movie, genre_effect in enumerate(rng.normal(0, 0.1**0.5, 1 + user % 6)):
            rows += [
                (user, movie, 3 + user_effect + genre_effect + noise)
                for noise in rng.normal(0, 0.5**0.5, 1 + movie)
            ]
    movies = make_input_df(
        spark, "movies", [(movie, "Title", f"Genre {movie}") for movie in range(6)]
    )
    uf, gf, noise = estimate_variance_components(
        make_ratings_df(spark, rows), movies
    ).collect()
    assert (uf.variance, gf.variance, noise.variance) == pytest.approx(
        (0.3, 0.1, 0.5), rel=0.1
    )
    assert (uf.reg_param, gf.reg_param) == pytest.approx((2, 5), rel=0.15)


@pytest.mark.parametrize("rows", [[], TEST], ids=["no ratings", "one rating per user"])
def test_variances_are_null_without_repeated_observations(spark, movies, rows):
    assert set(
        collect_rows(
            estimate_variance_components(make_ratings_df(spark, rows), movies).drop(
                "source"
            )
        )
    ) == {(None, None)}


def test_lambda_comparison_requires_statistically_significant_difference(
    spark, larger_dir
):
    inputs = Inputs(spark, larger_dir)
    cells = SplitCells.of(tuning_split(inputs.valid_ratings()), inputs.movies())
    assert [
        row.verdict
        for row in compare_lambdas(cells, [DEFAULT_LAMBDAS, ZERO_LAMBDAS]).collect()
    ] == ["undecided", "worse"]
    assert (
        compare_lambdas(cells, [DEFAULT_LAMBDAS], incumbent=ZERO_LAMBDAS)
        .first()
        .verdict
        == "better"
    )
