"""Queries that fit the additive model and return its coefficient tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starcast.functions.ratings import user_genre_key
from starcast.jobs import publishing
from starcast.jobs.refreshing import RefreshableModel, diff_coefficients
from starcast.jobs.training import fit_and_save, write_training_table
from starcast.models.additive import (
    DEFAULT_LAMBDAS,
    Lambdas,
    aggregate_cell_residuals,
    fit_movie_effects,
    fit_user_effects,
    compute_user_and_genre_effects,
    sum_over_user,
)
from starcast.models.joint import backfit, fit_ridge
from starcast.sources import replay
from starcast.sources.inputs import Inputs
from starcast.toolkit.reshape import union_all
from starcast.toolkit.scratch import scratch_folder


def fit_rating_model(
    spark: SparkSession, data_dir: str, lambdas: Lambdas = DEFAULT_LAMBDAS
) -> DataFrame:
    """Fit the model on all valid ratings, save it and return the reloaded coefficients."""
    inputs = Inputs(spark, data_dir)
    model_dir = scratch_folder(spark, "model")
    return fit_and_save(
        inputs.table("ratings"), inputs.movies(), model_dir, lambdas
    ).coefficients()


def movie_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deviation of each movie's mean rating from the global mean."""
    model = fit_movie_effects(Inputs(spark, data_dir).valid_ratings())
    mean_rating = (col("total") / col("n")).alias("mean_rating")
    return model.tables["mf"].select(
        "movie_id", "n", mean_rating, model.br.alias("br"), "mf"
    )


def user_effects(
    spark: SparkSession, data_dir: str, shrinkage: float = DEFAULT_LAMBDAS.user
) -> DataFrame:
    """Return each user's raw and regularized rating bias after removing the movie effects."""
    user_effects_df = fit_user_effects(
        Inputs(spark, data_dir).valid_ratings(), shrinkage
    ).tables["uf"]
    return user_effects_df.select(
        "user_id", "n", "total", (col("total") / col("n")).alias("uf_raw"), "uf"
    )


def user_genre_effects(
    spark: SparkSession, data_dir: str, lambdas: Lambdas = DEFAULT_LAMBDAS
) -> DataFrame:
    """Return the raw and regularized effect for each pair of user and genre string."""
    inputs = Inputs(spark, data_dir)
    ratings_df = inputs.valid_ratings()
    n = col("n")
    total = col("total")
    residuals_df = aggregate_cell_residuals(
        ratings_df, fit_movie_effects(ratings_df), inputs.movies()
    )
    gf_raw = total / n - sum_over_user(total) / sum_over_user(n)
    effects_df = compute_user_and_genre_effects(
        residuals_df.withColumn("gf_raw", gf_raw), lambdas
    )
    return effects_df.select(
        user_genre_key("genre_key").alias("guk"), "user_id", "n", "gf_raw", "gf"
    )


def point_in_time_features(
    spark: SparkSession, data_dir: str, lambdas: Lambdas = DEFAULT_LAMBDAS
) -> DataFrame:
    """Build a leakage-free training table: each rating with the mean and effects computed from earlier ratings."""
    inputs = Inputs(spark, data_dir)
    return write_training_table(
        inputs.table("ratings"),
        inputs.movies(),
        scratch_folder(spark, "features"),
        lambdas,
    )


def refresh_model(
    spark: SparkSession, data_dir: str, lambdas: Lambdas = DEFAULT_LAMBDAS
) -> DataFrame:
    """Incrementally update the saved model from feed batches and return the old and new coefficients."""
    inputs = Inputs(spark, data_dir)
    saved_model = RefreshableModel(spark, scratch_folder(spark, "refreshed"))
    saved_model.start_from(inputs.valid_ratings(), inputs.movies(), lambdas)
    previous_model = saved_model.load()
    for batch_name, batch_df in replay.split_by_log_time(inputs.table("rating_feed")):
        saved_model.take_in(batch_df, batch_name)
    saved_model.publish()
    return diff_coefficients(previous_model, saved_model.load())


def retrain_and_publish(
    spark: SparkSession, data_dir: str, cutoff: str = "2025-01-22"
) -> DataFrame:
    """Retrain up to `cutoff`, compare with the serving model on later ratings and report which is published."""
    model_dir = scratch_folder(spark, "model")
    return publishing.retrain_and_publish(
        Inputs(spark, data_dir), model_dir, datetime.fromisoformat(cutoff)
    )


def backfit_effects(
    spark: SparkSession,
    data_dir: str,
    passes: int = 10,
    lambdas: Lambdas = DEFAULT_LAMBDAS,
) -> DataFrame:
    """Return each effect's coefficients after the first and the last backfitting pass."""
    inputs = Inputs(spark, data_dir)
    diff_df = diff_coefficients(
        *backfit(inputs.valid_ratings(), inputs.movies(), passes, lambdas)
    )
    effects_df = diff_df.filter(col("effect") != "br")
    return effects_df.select(
        "effect",
        "effect_key",
        col("old_coefficient").alias("first_round"),
        "coefficient",
    )


def one_hot_regression(
    spark: SparkSession, data_dir: str, penalty: float = 5.0
) -> DataFrame:
    """Fit the movie and user coefficients jointly with ridge regression."""
    model = fit_ridge(Inputs(spark, data_dir).valid_ratings(), penalty)
    coefficient_dfs = [
        model.tables[effect.name].select(lit(key_type), *effect.keys, "n", effect.name)
        for key_type, effect in zip(("movie", "user"), model.effects)
    ]
    return union_all(
        [df.toDF("key_type", "key_id", "n", "coefficient") for df in coefficient_dfs]
    )
