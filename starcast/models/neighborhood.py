"""Item-based collaborative filtering: forecast a rating from the user's ratings of the most similar movies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, count, inline, struct

from starcast.functions.metrics import null_to_zero
from starcast.models.additive import fit_movie_effects
from starcast.operators.similarity import (
    MIN_COMMON_RATERS,
    CenteredRatings,
    nearest_movies,
)
from starcast.toolkit.joins import LookupJoiner, lookup_join
from starcast.toolkit.scratch import materialize


def forecast_from_neighbors(
    ratings: DataFrame,
    df: DataFrame,
    id_col: str,
    k: int = 10,
    min_common_raters: int = MIN_COMMON_RATERS,
) -> DataFrame:
    """Forecast each row from the user's ratings of the movie's nearest neighbors, counted in `n_neighbors`.

    If the user rated none of them, fall back to the movie's mean, or to the global mean for an unseen movie.
    """
    centered = CenteredRatings.of(ratings)
    fallback_model = fit_movie_effects(ratings)
    neighbors = nearest_movies(centered, k, min_common_raters).select(
        col("movie_id").alias("asked"),
        struct(col("neighbor_id").alias("movie_id"), "similarity").alias("entry"),
    )
    neighbor_lists = materialize(
        neighbors.groupBy("asked").agg(collect_list("entry").alias("neighbors"))
    )
    candidates = lookup_join(
        df.select(id_col, "user_id", col("movie_id").alias("asked")),
        "asked",
        neighbor_lists,
        how="inner",
    )
    candidates = candidates.select(id_col, "user_id", inline("neighbors"))
    offsets = (
        lookup_join(candidates, ["user_id", "movie_id"], centered.entries, how="inner")
        .groupBy(id_col)
        .agg(
            count("*").alias("n"),
            (F.sum(col("similarity") * col("x")) / F.sum("similarity")).alias("shift"),
        )
    )
    joined = LookupJoiner(df, "user_id")(
        fallback_model.forecast(df), centered.users
    ).join(offsets, id_col, "left")
    forecast = coalesce(col("user_mean") + col("shift"), "fcast_rating")
    return joined.select(
        *df.columns,
        null_to_zero("n").cast("int").alias("n_neighbors"),
        forecast.alias("fcast_rating"),
    )
