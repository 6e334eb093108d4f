"""Model training and batch scoring jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starcast.evaluation.errors import compute_final_errors, compute_overfit_gaps
from starcast.evaluation.trials import SplitCells
from starcast.evaluation.tuning import DEFAULT_GRID, ErrorSurface, best_reg_param
from starcast.functions.ratings import RATING_COLUMNS, is_valid_rating
from starcast.jobs.splitting import Holdout
from starcast.jobs.workspace import Workspace
from starcast.models.additive import (
    DEFAULT_LAMBDAS,
    AdditiveModel,
    Lambdas,
    fit_standard_model,
)
from starcast.models.history import compute_point_in_time_effects
from starcast.operators.splits import HOLDOUT_SEED, holdout_split, tuning_split
from starcast.session import run_concurrently
from starcast.sources.archives import MOVIES_MEMBER, RATINGS_MEMBER, ArchiveFolder
from starcast.sources.delimited import deduplicate_movies, parse_movies, parse_ratings
from starcast.sources.inputs import drop_redeliveries
from starcast.sources.tables import Table
from starcast.toolkit.scratch import scratch_scope


@scratch_scope()
def train_from_archives(
    spark: SparkSession,
    archives: str,
    output: str,
    seed: int = HOLDOUT_SEED,
    lambdas: Lambdas = DEFAULT_LAMBDAS,
) -> DataFrame:
    """Train on a folder of zip files, save the splits and model, and return the train and validation errors.

    Conflicting movie records are deduplicated by keeping the one whose archive path sorts last. A run
    can be resumed only if the input files are unchanged.
    """
    archive_folder = ArchiveFolder(spark, archives)
    settings = {
        "archives": archives,
        "fingerprint": archive_folder.fingerprint(),
        "seed": seed,
        "lambdas": asdict(lambdas),
    }
    workspace = Workspace(spark, output, settings)
    unpacked = archive_folder.unpack(
        store=lambda blocks: workspace.table("text", lambda: blocks)
    )
    get_rating_lines = cache(parse_ratings(unpacked.lines(RATINGS_MEMBER)).once)
    movie_lines = parse_movies(unpacked.lines(MOVIES_MEMBER))
    ratings = workspace.table(
        "ratings", lambda: get_rating_lines().accepted.select(*RATING_COLUMNS)
    )
    small_stages = {
        "movies": lambda: deduplicate_movies(
            movie_lines.accepted, ["archive", "member_name", "line_no"]
        ),
        "quarantine/archives": unpacked.damaged,
        "quarantine/rating_lines": lambda: get_rating_lines().rejected,
        "quarantine/movie_lines": lambda: movie_lines.rejected,
    }
    movies, *_ = run_concurrently(
        spark, lambda stage: workspace.table(*stage), small_stages.items()
    )

    split = workspace.split("splits", lambda: holdout_split(ratings, seed=seed))
    get_cells = cache(lambda: SplitCells.of(split, movies).once())
    errors = workspace.table(
        "errors", lambda: compute_final_errors(get_cells(), lambdas)
    )
    workspace.model("model", lambda: get_cells().model(lambdas))
    return errors


@scratch_scope()
def fit_and_save(
    ratings: DataFrame,
    movies: DataFrame,
    model_folder: str,
    lambdas: Lambdas = DEFAULT_LAMBDAS,
    n_buckets: int | None = None,
) -> AdditiveModel:
    """Fit the standard model on the valid ratings, save it, and return the reloaded model."""
    fit_standard_model(ratings.filter(is_valid_rating()), movies, lambdas).save(
        model_folder, n_buckets=n_buckets
    )
    return AdditiveModel.load(ratings.sparkSession, model_folder)


@scratch_scope()
def tune_and_save(
    holdout: Holdout, output: str, grid: Sequence[float] = DEFAULT_GRID
) -> DataFrame:
    """Grid search the lambdas sequentially on the inner split, then refit and evaluate once on the holdout.

    Writes `curves/uf`, `curves/gf`, the `model` and the one-row `summary`, which is returned.
    """
    spark = holdout.spark
    split = holdout.split()
    movies = holdout.movies
    surface = ErrorSurface(SplitCells.of(tuning_split(split.train), movies))
    lambda_user = best_reg_param(
        Table(spark, f"{output}/curves/uf").replace(surface.user_curve(grid))
    )
    lambda_guk = best_reg_param(
        Table(spark, f"{output}/curves/gf").replace(
            surface.guk_curve(grid, lambda_user)
        )
    )

    lambdas = Lambdas(lambda_user, lambda_guk)
    cells = SplitCells.of(split, movies).once()
    cells.model(lambdas).save(f"{output}/model")
    summary = compute_overfit_gaps(cells, lambdas, ["gf"]).select(
        lit(lambda_user).alias("lambda_user"),
        lit(lambda_guk).alias("lambda_guk"),
        "train_rmse",
        col("test_rmse").alias("validation_rmse"),
    )
    return Table(spark, f"{output}/summary").replace(summary)


@scratch_scope()
def write_training_table(
    ratings: DataFrame,
    movies: DataFrame,
    output: str,
    lambdas: Lambdas = DEFAULT_LAMBDAS,
) -> DataFrame:
    """Write each valid rating with its point-in-time model terms to `features`, and return the saved table."""
    features = compute_point_in_time_effects(
        ratings.filter(is_valid_rating()), movies, lambdas
    )
    return Table(ratings.sparkSession, f"{output}/features").replace(features)


def score_requests(
    model_folder: str, requests: DataFrame, movies: DataFrame, output: str
) -> DataFrame:
    """Write each request's prediction and model terms (null for unseen keys), and return the saved table."""
    spark = requests.sparkSession
    deduplicated_requests = drop_redeliveries(
        requests.select("request_id", "user_id", "movie_id"), "request_id"
    )
    forecasts = AdditiveModel.load(spark, model_folder).forecast(
        deduplicated_requests, movies
    )
    return Table(spark, f"{output}/forecasts").replace(forecasts.drop("genre_key"))
