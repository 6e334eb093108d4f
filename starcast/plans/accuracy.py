"""Queries that evaluate the accuracy of the additive model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from starcast.evaluation import errors
from starcast.evaluation.inspection import TERM_COLUMNS, explain_held_out
from starcast.evaluation.trials import SplitCells
from starcast.functions.metrics import TARGET_RMSE, is_missing, rmse
from starcast.functions.ratings import RATING_COLUMNS
from starcast.jobs.report import write_report
from starcast.jobs.splitting import Holdout
from starcast.jobs.training import train_from_archives
from starcast.models.additive import DEFAULT_LAMBDAS, Lambdas, fit_effects
from starcast.operators.splits import HOLDOUT_SEED, holdout_split, tuning_split
from starcast.sources import replay
from starcast.sources.inputs import Inputs
from starcast.toolkit.scratch import leaves_only_result, scratch_folder


@leaves_only_result
def final_model_rmse(
    spark: SparkSession,
    data_dir: str,
    seed: int = HOLDOUT_SEED,
    lambdas: Lambdas = DEFAULT_LAMBDAS,
) -> DataFrame:
    """Compute the main result: training and validation RMSE of the regularized model."""
    return errors.compute_final_errors(
        _build_holdout_cells(Inputs(spark, data_dir), seed), lambdas
    )


def archive_to_final_rmse(
    spark: SparkSession,
    data_dir: str,
    seed: int = HOLDOUT_SEED,
    lambdas: Lambdas = DEFAULT_LAMBDAS,
) -> DataFrame:
    """Run the job end to end, from zip archives to a saved model, and return training and validation RMSE."""
    archives = replay.write_zip_files(Inputs(spark, data_dir).table("rating_archives"))
    return train_from_archives(
        spark, archives, scratch_folder(spark, "training"), seed, lambdas
    )


def analysis_report(
    spark: SparkSession,
    data_dir: str,
    seed: int = HOLDOUT_SEED,
    lambdas: Lambdas = DEFAULT_LAMBDAS,
) -> DataFrame:
    """Build the full report: data profile, RMSE by stage, overfitting check, tuning curves and final RMSE."""
    return write_report(
        Holdout.drawn(Inputs(spark, data_dir), seed),
        scratch_folder(spark, "report"),
        lambdas,
    )


def report_from_saved_splits(
    spark: SparkSession, data_dir: str, lambdas: Lambdas = DEFAULT_LAMBDAS
) -> DataFrame:
    """Build the full report from the splits exported by the legacy tool, without sampling a new holdout."""
    inputs = Inputs(spark, data_dir)
    output_dir = scratch_folder(spark, "report")
    table_name = "saved_split_lines"
    holdout = Holdout.exported(
        inputs.table(table_name), inputs.path(table_name), f"{output_dir}/quarantine"
    )
    return write_report(holdout, output_dir, lambdas)


@leaves_only_result
def rmse_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and validation RMSE as the unregularized effects are added one at a time."""
    return errors.compute_errors_by_stage(_build_holdout_cells(Inputs(spark, data_dir)))


@leaves_only_result
def overfit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap between training and test RMSE at each unregularized stage, on the inner split."""
    inputs = Inputs(spark, data_dir)
    inner_split = tuning_split(holdout_split(inputs.valid_ratings()).train)
    return errors.compute_overfit_gaps(SplitCells.of(inner_split, inputs.movies()))


@leaves_only_result
def error_summary(
    spark: SparkSession,
    data_dir: str,
    lambdas: Lambdas = DEFAULT_LAMBDAS,
    target: float = TARGET_RMSE,
) -> DataFrame:
    """Compare validation RMSE with the target, and report its error band and coefficient of variation."""
    return errors.evaluate_against_target(
        _build_holdout_cells(Inputs(spark, data_dir)), lambdas, target
    )


@leaves_only_result
def score_validation_rows(
    spark: SparkSession, data_dir: str, lambdas: Lambdas = DEFAULT_LAMBDAS
) -> DataFrame:
    """Return every validation rating with its forecast and the contribution of each effect."""
    inputs = Inputs(spark, data_dir)
    scored = explain_held_out(
        holdout_split(inputs.valid_ratings()), inputs.movies(), lambdas
    )
    return scored.select(*RATING_COLUMNS, "title", "genres", "guk", *TERM_COLUMNS)


def baseline_rmse_by_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the global-mean baseline's RMSE per movie, or null if any of the movie's ratings is missing."""
    inputs = Inputs(spark, data_dir)
    global_mean = fit_effects(inputs.valid_ratings(), []).br
    rating = col("rating")
    return (
        inputs.table("ratings")
        .dropna(subset="movie_id")
        .groupBy("movie_id")
        .agg(
            count("*").alias("n"),
            count_if(is_missing(rating)).alias("n_missing"),
            global_mean.alias("br"),
            rmse(rating - global_mean).alias("rmse"),
        )
    )


def cross_validate_model(
    spark: SparkSession,
    data_dir: str,
    folds: int = 5,
    lambdas: Lambdas = DEFAULT_LAMBDAS,
) -> DataFrame:
    """Run k-fold cross-validation and return training and test RMSE for each fold."""
    inputs = Inputs(spark, data_dir)
    return errors.cross_validate(
        inputs.valid_ratings(), inputs.movies(), folds, lambdas
    )


def holdout_seed_stability(
    spark: SparkSession, data_dir: str, seeds: Sequence[int] = (1, 2, 3, 4, 5)
) -> DataFrame:
    """Compute validation RMSE for several seeds, to check whether meeting the target depends on the split."""
    inputs = Inputs(spark, data_dir)
    return errors.evaluate_seed_stability(
        inputs.valid_ratings(), inputs.movies(), seeds
    )


@leaves_only_result
def yearly_backtest(
    spark: SparkSession, data_dir: str, lambdas: Lambdas = DEFAULT_LAMBDAS
) -> DataFrame:
    """Compute each year's RMSE with a model trained on earlier years only, as it would be in production."""
    inputs = Inputs(spark, data_dir)
    return errors.backtest_by_year(inputs.valid_ratings(), inputs.movies(), lambdas)


@leaves_only_result
def bootstrap_rmse_interval(
    spark: SparkSession, data_dir: str, confidence: float = 0.95
) -> DataFrame:
    """Compute a bootstrap confidence interval for the validation RMSE."""
    return errors.bootstrap_confidence_interval(
        _build_holdout_cells(Inputs(spark, data_dir)), confidence=confidence
    )


def _build_holdout_cells(inputs: Inputs, seed: int = HOLDOUT_SEED) -> SplitCells:
    return SplitCells.of(
        holdout_split(inputs.valid_ratings(), seed=seed), inputs.movies()
    )
