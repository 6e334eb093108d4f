"""Online learning jobs that bootstrap from the stored ratings and update incrementally from the feed."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, sqrt, try_divide

from starcast.functions.dates import utc_date_of_timestamp
from starcast.functions.metrics import null_to_zero
from starcast.functions.ratings import CELL_KEY, user_genre_key
from starcast.jobs.current_ratings import CurrentRatings
from starcast.jobs.workspace import Workspace
from starcast.models.additive import (
    DEFAULT_LAMBDAS,
    AdditiveModel,
    Lambdas,
    sum_totals,
    fit_movie_effects,
    fit_from_movie_totals,
    compute_movie_residuals,
    compute_user_and_genre_effects,
    aggregate_ratings,
)
from starcast.sources.inputs import feed_ratings
from starcast.sources.tables import KeyedTable, Table
from starcast.streaming.job import StreamingJob


class MovieEffectUpdater(StreamingJob):
    """Maintains the count and sum of current ratings per movie as ratings are inserted, updated and deleted."""

    def __init__(self, spark: SparkSession, folder: str, stored: DataFrame):
        super().__init__(spark, folder)
        self.ratings = CurrentRatings(spark, folder)
        self.ratings.start_from(stored)
        self.movies = KeyedTable(spark, f"{folder}/movies", ["movie_id"])
        self.movies.read_or_build(
            lambda: aggregate_ratings(self.ratings.read(), "movie_id")
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        # A redelivered event never supersedes the original in the merge, so stateful deduplication is unnecessary.
        return feed

    def apply(self, rows: DataFrame, batch: int) -> None:
        changes_df = self.ratings.merge(rows, batch)
        deltas_df = changes_df.groupBy("movie_id").agg(
            (count("rating") - count("replaced_rating")).alias("n"),
            F.sum(null_to_zero("rating") - null_to_zero("replaced_rating")).alias(
                "total"
            ),
        )
        existing_df = self.movies.read(deltas_df.select("movie_id"))
        self.movies.upsert(
            sum_totals(existing_df.unionByName(deltas_df), ["movie_id"]), batch
        )

    def read(self) -> DataFrame:
        """Return `n`, `mean_rating` and `mf` per rated movie, with `mf` relative to the current global mean."""
        effects_df = fit_from_movie_totals(
            self.movies.read().filter(col("n") > 0)
        ).tables["mf"]
        return effects_df.select(
            "movie_id", "n", (col("total") / col("n")).alias("mean_rating"), "mf"
        )


class UserEffectUpdater(StreamingJob):
    """Refits `uf` and `gf` only for the users in each batch. The stored movie means stay frozen."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stored: DataFrame,
        movies: DataFrame,
        lambdas: Lambdas = DEFAULT_LAMBDAS,
    ):
        super().__init__(spark, folder)
        self._movies, self._lambdas = movies, lambdas
        workspace = Workspace(spark, folder, {"lambdas": asdict(lambdas)})
        self._frozen = workspace.model("movie_model", lambda: fit_movie_effects(stored))
        self.cells = KeyedTable(spark, f"{folder}/coefficients", CELL_KEY)
        self.cells.read_or_build(
            lambda: self._fit(self._deviations(stored), updated=False)
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        return feed_ratings(feed).select("user_id", "movie_id", "rating")

    def apply(self, rows: DataFrame, batch: int) -> None:
        residuals_df = self._deviations(rows)
        existing_df = self.cells.read(rows.select("user_id").distinct()).select(
            residuals_df.columns
        )
        self.cells.upsert(
            self._fit(existing_df.unionByName(residuals_df), updated=True), batch
        )

    def read(self) -> DataFrame:
        """Return the coefficients per user-genre key (`guk`) for users updated by the feed."""
        updated_df = self.cells.read().filter("updated")
        return updated_df.select(
            user_genre_key("genre_key").alias("guk"), "user_id", "n", "uf", "gf"
        )

    def _deviations(self, ratings: DataFrame) -> DataFrame:
        return compute_movie_residuals(ratings, self._frozen, self._movies).select(
            *CELL_KEY, "n", "total"
        )

    def _fit(self, residuals: DataFrame, updated: bool) -> DataFrame:
        return compute_user_and_genre_effects(
            sum_totals(residuals, CELL_KEY), self._lambdas
        ).withColumn("updated", lit(updated))


class DailyLearningCurve(StreamingJob):
    """Compares daily updated movie means with a frozen baseline using prequential (test-then-train) evaluation.

    A late event changes the training data of every later day, so the stream only appends partial
    aggregates per movie and UTC log date. Error metrics are computed from them at read time.
    """

    def __init__(self, spark: SparkSession, folder: str, stored: DataFrame):
        super().__init__(spark, folder)
        self.movie_days = Table(spark, f"{folder}/movie_days")
        self._stored = Table(spark, f"{folder}/stored").read_or_build(
            lambda: aggregate_ratings(stored, "movie_id")
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        return feed_ratings(feed).select(
            "movie_id", utc_date_of_timestamp("logged_at").alias("log_day"), "rating"
        )

    def apply(self, rows: DataFrame, batch: int) -> None:
        rating = col("rating")
        stats_df = rows.withColumns(
            {"n": lit(1), "total": rating, "squares": rating * rating}
        )
        self.movie_days.append(_aggregate_by_movie_day(stats_df), batch)

    def read(self) -> DataFrame:
        """Return `n`, `rmse` (after training on all prior days) and `frozen_rmse` per `log_day`."""
        movie_days_df = _aggregate_by_movie_day(self.movie_days.read())
        frozen_model = AdditiveModel.of_totals(self._stored)
        # One row per day, so the unpartitioned window and the broadcast stay small.
        global_mean_df = sum_totals(movie_days_df, ["log_day"]).select(
            "log_day",
            _prior_days_mean(
                lit(frozen_model.n), frozen_model.n * frozen_model.br
            ).alias("overall"),
        )
        stored_df = self._stored.withColumnsRenamed(
            {"n": "stored_n", "total": "stored_total"}
        )
        stored_n = col("stored_n")
        stored_total = col("stored_total")
        forecasts_df = (
            movie_days_df.join(broadcast(global_mean_df), "log_day")
            .join(stored_df, "movie_id", "left")
            .withColumn(
                "updated",
                coalesce(
                    _prior_days_mean(stored_n, stored_total, "movie_id"), "overall"
                ),
            )
            .withColumn("frozen", coalesce(stored_total / stored_n, frozen_model.br))
        )
        return forecasts_df.groupBy("log_day").agg(
            F.sum("n").alias("n"),
            _forecast_rmse("updated").alias("rmse"),
            _forecast_rmse("frozen").alias("frozen_rmse"),
        )


def _aggregate_by_movie_day(stats_df: DataFrame) -> DataFrame:
    return stats_df.groupBy("movie_id", "log_day").agg(
        *(F.sum(name).alias(name) for name in ("n", "total", "squares"))
    )


def _prior_days_mean(
    stored_n: Column, stored_total: Column, *partition_cols: str
) -> Column:
    prior_days_window = (
        Window.partitionBy(*partition_cols)
        .orderBy("log_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n, total = (
        null_to_zero(F.sum(name).over(prior_days_window)) for name in ("n", "total")
    )
    return try_divide(null_to_zero(stored_total) + total, null_to_zero(stored_n) + n)


def _forecast_rmse(forecast_col: str) -> Column:
    n, mean = col("n"), col("total") / col("n")
    bias = mean - col(forecast_col)
    return sqrt(
        F.sum(F.abs(col("squares") - col("total") * mean) + n * bias * bias) / F.sum(n)
    )
