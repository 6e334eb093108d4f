"""User preferences for individual genres, in long format and as sparse vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode, explode_outer

from starcast.functions.catalog import single_genres
from starcast.functions.metrics import null_to_zero, shrunk_mean
from starcast.models.additive import (
    DEFAULT_LAMBDAS,
    AdditiveModel,
    Lambdas,
    sum_totals,
    fit_movie_effects,
    fit_user_effects,
    compute_movie_residuals,
    compute_user_and_genre_effects,
)
from starcast.operators.vectors import Vectors
from starcast.toolkit.joins import lookup_join
from starcast.toolkit.scratch import materialize


def compute_genre_preferences(
    ratings: DataFrame,
    movies: DataFrame,
    model: AdditiveModel,
    lambdas: Lambdas = DEFAULT_LAMBDAS,
) -> DataFrame:
    """Compute `taste`, the regularized mean residual after `br + mf + uf`, per user and individual `genre`.

    Ratings of movies without genres are grouped under a null genre, so every user has a row with `user_n`.
    """
    cells = compute_user_and_genre_effects(
        sum_totals(
            compute_movie_residuals(ratings, model, movies), ["user_id", "genres"]
        ),
        lambdas,
    )
    preference = shrunk_mean(
        F.sum(col("total") - col("n") * col("uf")), F.sum("n"), lambdas.guk
    )
    return (
        cells.withColumn("genre", explode_outer(single_genres()))
        .groupBy("user_id", "user_n", "genre")
        .agg(preference.alias("taste"))
    )


def forecast_with_genre_preferences(
    ratings: DataFrame,
    movies: DataFrame,
    df: DataFrame,
    id_col: str,
    lambdas: Lambdas = DEFAULT_LAMBDAS,
) -> DataFrame:
    """Forecast each row as `br + mf + uf + taste`, where `taste` is the user's mean preference for the movie's genres.

    Unlike `gf`, this personalizes forecasts for genre combinations that the user has not rated.
    """
    model = fit_user_effects(ratings, lambdas.user)
    target_user_ratings = lookup_join(
        ratings,
        "user_id",
        materialize(df.select("user_id").distinct()),
        how="left_semi",
    )
    preferences = materialize(
        compute_genre_preferences(target_user_ratings, movies, model, lambdas).drop(
            "user_n"
        )
    )
    genres = lookup_join(
        df, "movie_id", movies.select("movie_id", "genres"), how="inner"
    ).select(id_col, "user_id", explode(single_genres()).alias("genre"))
    mean_preferences = (
        lookup_join(genres, ["user_id", "genre"], preferences)
        .groupBy(id_col)
        .agg(avg(null_to_zero("taste")).alias("mean"))
    )
    preference = null_to_zero("mean")
    return (
        model.forecast(df)
        .join(mean_preferences, id_col, "left")
        .select(
            *df.columns,
            preference.alias("taste"),
            (col("fcast_rating") + preference).alias("fcast_rating"),
        )
    )


def build_preference_vectors(
    ratings: DataFrame, movies: DataFrame, min_ratings: int = 1
) -> Vectors:
    """Return each user's rating count `n` and sparse preference `vector`, with one dimension per genre."""
    preferences = compute_genre_preferences(
        ratings, movies, fit_movie_effects(ratings)
    ).filter(col("user_n") >= min_ratings)
    return Vectors.of(
        preferences.toDF("user_id", "n", "name", "value"), ["user_id", "n"]
    )
