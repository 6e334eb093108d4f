"""Error analysis queries for the additive model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcast.evaluation import diagnostics
from starcast.evaluation.inspection import TERM_COLUMNS, ForecastExplainer
from starcast.functions.ratings import RATING_COLUMNS
from starcast.models.additive import AdditiveModel, fit_standard_model
from starcast.operators.enrich import with_catalog
from starcast.operators.splits import holdout_split, tuning_split
from starcast.sources.inputs import Inputs
from starcast.toolkit.scratch import leaves_only_result


@leaves_only_result
def top_residuals(spark: SparkSession, data_dir: str, rows: int = 6) -> DataFrame:
    """Return the inner test ratings that the unregularized model underestimates most."""
    top_residuals_df = _build_inner_inspector(
        Inputs(spark, data_dir)
    ).most_underestimated(rows)
    return top_residuals_df.select("place", *RATING_COLUMNS, "guk", *TERM_COLUMNS)


@leaves_only_result
def residual_drilldown(
    spark: SparkSession, data_dir: str, guk: str | None = None
) -> DataFrame:
    """Return the training and test ratings for one user-genre key, by default the key with the largest residual."""
    explainer = _build_inner_inspector(Inputs(spark, data_dir))
    scored = explainer.of_keys(explainer.most_underestimated(1) if guk is None else guk)
    return scored.select("dataset", *RATING_COLUMNS, "guk", *TERM_COLUMNS)


@leaves_only_result
def inspect_chosen_keys(
    spark: SparkSession, data_dir: str, guks: DataFrame | str | None = None
) -> DataFrame:
    """Return scored training and test ratings for one key or a DataFrame of keys, by default those in `score_requests`."""
    inputs = Inputs(spark, data_dir)
    if guks is None:
        guks = with_catalog(
            inputs.table("score_requests").dropna(subset="user_id"), inputs.movies()
        )
    scored = _build_inner_inspector(inputs).of_keys(guks)
    return scored.select(
        "dataset", *RATING_COLUMNS, "title", "guk", "n_train", *TERM_COLUMNS
    )


@leaves_only_result
def error_band_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the validation ratings within one, two and three times the RMSE of their forecast."""
    inputs = Inputs(spark, data_dir)
    split = holdout_split(inputs.valid_ratings())
    movies = inputs.movies()
    return diagnostics.band_coverage(
        fit_standard_model(split.train, movies).score(split.test, movies)
    )


def approx_residual_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate residual quantiles on the stored ratings, for a distribution-free error band."""
    inputs = Inputs(spark, data_dir)
    return diagnostics.residual_quantiles(
        _fit_stored_model(inputs).score(inputs.valid_ratings(), inputs.movies())
    )


def cold_start_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often feed ratings have an unseen movie, user or user-genre key, and the error in each case."""
    inputs = Inputs(spark, data_dir)
    return diagnostics.cold_start_errors(
        _fit_stored_model(inputs).forecast(inputs.feed_ratings(), inputs.movies())
    )


def error_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare unregularized and regularized RMSE on feed ratings, by the user-genre key's stored rating count."""
    inputs = Inputs(spark, data_dir)
    return diagnostics.errors_by_support(
        _fit_stored_model(inputs), inputs.feed_ratings(), inputs.movies()
    )


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics on feed ratings by individual genre and by actual rating."""
    inputs = Inputs(spark, data_dir)
    return diagnostics.errors_by_segment(_score_feed(inputs), inputs.movies())


def forecast_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecasts with actual feed ratings per forecast bucket, and report RMSE with and without clamping."""
    return diagnostics.calibration(_score_feed(Inputs(spark, data_dir)))


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's NDCG when their feed ratings are ranked by forecast."""
    return diagnostics.ndcg_by_user(_score_feed(Inputs(spark, data_dir)), "event_id")


def movie_drift(spark: SparkSession, data_dir: str, z_limit: float = 3.0) -> DataFrame:
    """Flag movies whose feed ratings deviate significantly from their forecasts."""
    inputs = Inputs(spark, data_dir)
    model = _fit_stored_model(inputs)
    return diagnostics.drifting_movies(
        model, model.score(inputs.feed_ratings(), inputs.movies()), z_limit
    )


def _build_inner_inspector(inputs: Inputs) -> ForecastExplainer:
    return ForecastExplainer(
        tuning_split(holdout_split(inputs.valid_ratings()).train), inputs.movies()
    )


def _fit_stored_model(inputs: Inputs) -> AdditiveModel:
    return fit_standard_model(inputs.valid_ratings(), inputs.movies())


def _score_feed(inputs: Inputs) -> DataFrame:
    return _fit_stored_model(inputs).score(inputs.feed_ratings(), inputs.movies())
