"""Tuning of the regularization parameters (lambdas). The validation set is never used to select them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starcast.evaluation.trials import SplitCells
from starcast.evaluation.tuning import (
    DEFAULT_GRID,
    ErrorSurface,
    mark_best,
    compute_movie_tuning_curve,
)
from starcast.evaluation.variance import compare_lambdas, estimate_variance_components
from starcast.jobs.splitting import Holdout
from starcast.jobs.training import tune_and_save
from starcast.models.additive import DEFAULT_LAMBDAS, Lambdas
from starcast.operators.splits import Split, holdout_split, tuning_split
from starcast.sources.inputs import Inputs
from starcast.toolkit.scratch import leaves_only_result, scratch_folder


@leaves_only_result
def sweep_user_lambda(
    spark: SparkSession, data_dir: str, grid: Sequence[float] = DEFAULT_GRID
) -> DataFrame:
    """Compute the tuning curve for the user effect, without a genre term."""
    return ErrorSurface(
        SplitCells.of(_build_inner_split(Inputs(spark, data_dir)), movies=None)
    ).user_curve(grid)


@leaves_only_result
def sweep_user_genre_lambda(
    spark: SparkSession,
    data_dir: str,
    grid: Sequence[float] = DEFAULT_GRID,
    lambda_user: float = DEFAULT_LAMBDAS.user,
) -> DataFrame:
    """Compute the tuning curve for the user-genre effect."""
    return _build_error_surface(Inputs(spark, data_dir)).guk_curve(grid, lambda_user)


@leaves_only_result
def sweep_movie_lambda(
    spark: SparkSession, data_dir: str, grid: Sequence[float] = (0, *DEFAULT_GRID)
) -> DataFrame:
    """Compute the tuning curve for the movie effect, which the standard model does not regularize."""
    inputs = Inputs(spark, data_dir)
    return compute_movie_tuning_curve(_build_inner_split(inputs), inputs.movies(), grid)


@leaves_only_result
def best_lambda(
    spark: SparkSession, data_dir: str, grid: Sequence[float] = DEFAULT_GRID
) -> DataFrame:
    """Return the user and user-genre tuning curves, with the minimum of each flagged."""
    return _build_error_surface(Inputs(spark, data_dir)).curves(grid)


@leaves_only_result
def lambda_grid_search(
    spark: SparkSession, data_dir: str, grid: Sequence[float] = DEFAULT_GRID
) -> DataFrame:
    """Compute the RMSE for every combination of the two lambdas and flag the best one."""
    return mark_best(_build_error_surface(Inputs(spark, data_dir)).grid(grid, grid))


@leaves_only_result
def refine_lambdas(
    spark: SparkSession, data_dir: str, largest: float = 100.0
) -> DataFrame:
    """Return the optimal real-valued pair of lambdas and its RMSE."""
    return _build_error_surface(Inputs(spark, data_dir)).minimum(largest)


@leaves_only_result
def lambda_significance(
    spark: SparkSession,
    data_dir: str,
    grid: Sequence[float] = (2, 8),
    lambdas: Lambdas = DEFAULT_LAMBDAS,
) -> DataFrame:
    """Test whether changing either lambda has a statistically significant effect on the inner test error."""
    inputs = Inputs(spark, data_dir)
    candidates = [Lambdas(value, lambdas.guk) for value in grid] + [
        Lambdas(lambdas.user, value) for value in grid
    ]
    return compare_lambdas(
        SplitCells.of(_build_inner_split(inputs), inputs.movies()), candidates, lambdas
    )


@leaves_only_result
def estimate_lambdas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the user, user-genre and noise variance components of the training set and the implied lambdas."""
    inputs = Inputs(spark, data_dir)
    return estimate_variance_components(
        holdout_split(inputs.valid_ratings()).train, inputs.movies()
    )


def tune_and_refit(
    spark: SparkSession, data_dir: str, grid: Sequence[float] = DEFAULT_GRID
) -> DataFrame:
    """Tune the lambdas, refit on the full training set, and return them with the training and validation RMSE."""
    return tune_and_save(
        Holdout.drawn(Inputs(spark, data_dir)), scratch_folder(spark, "tuned"), grid
    )


def _build_inner_split(inputs: Inputs) -> Split:
    return tuning_split(holdout_split(inputs.valid_ratings()).train)


def _build_error_surface(inputs: Inputs) -> ErrorSurface:
    return ErrorSurface(SplitCells.of(_build_inner_split(inputs), inputs.movies()))
