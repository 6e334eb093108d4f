"""Point-in-time additive model terms for each rating, for use as leakage-free features in downstream models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, try_divide

from starcast.functions.metrics import null_to_zero, shrunk_mean
from starcast.functions.ratings import RATING_COLUMNS, genre_key
from starcast.models.additive import DEFAULT_LAMBDAS, Lambdas, require_rating
from starcast.session import run_concurrently
from starcast.toolkit.scratch import materialize
from starcast.toolkit.timeline import Timeline, with_periods

_TIME_COLUMN = "rated_at"


def compute_point_in_time_effects(
    ratings: DataFrame, movies: DataFrame, lambdas: Lambdas = DEFAULT_LAMBDAS
) -> DataFrame:
    """Add point-in-time counts `n_movie`, `n_user` and `n_guk` and the four model terms to each valid rating.

    Only ratings from strictly earlier seconds are used, and `br` is null if there are none. Each prior
    rating contributes the residual from its own point-in-time terms, so later ratings never change a row.
    A prior rating with a null `br` contributes 0 but is still counted. An effect with no history is 0.

    The ratings are shuffled by time, by movie and by user, carrying the terms computed so far. No key's
    history has to fit in a single task.
    """
    overall, by_movie, by_user = run_concurrently(
        ratings.sparkSession,
        lambda key: Timeline(ratings, _TIME_COLUMN, key),
        [None, "movie_id", "user_id"],
    )
    period_df = with_periods(ratings.select(*RATING_COLUMNS), _TIME_COLUMN)
    one = lit(1)
    total = col("total")
    df = overall.with_past(
        overall.gathered(period_df),
        {"n": one, "total": require_rating()},
        source=period_df,
    )
    df = df.withColumn("br", try_divide(total, "n")).drop("n", "total")

    df = by_movie.gathered(df, movies.select("movie_id", "genres"), source=ratings)
    df = by_movie.with_past(
        df, {"n_movie": one, "total": col("rating")}, source=period_df
    )
    mf = null_to_zero(try_divide(total, "n_movie") - col("br"))
    df = df.withColumns({"mf": mf, "genre_key": genre_key()}).drop("total", "genres")

    residual = null_to_zero(col("rating") - col("br") - col("mf"))
    df = by_user.gathered(materialize(df) if by_user.has_hot_keys else df)
    df = by_user.with_past(df, {"n_user": one, "total": residual})
    df = df.withColumn("uf", shrunk_mean(total, col("n_user"), lambdas.user)).drop(
        "total"
    )
    df = by_user.with_past(
        df, {"n_guk": one, "total": residual - col("uf")}, by=["genre_key"]
    )
    features = df.withColumn("gf", shrunk_mean(total, col("n_guk"), lambdas.guk))
    return features.select(
        *RATING_COLUMNS, "n_movie", "n_user", "n_guk", "br", "mf", "uf", "gf"
    )
