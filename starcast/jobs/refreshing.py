"""Incrementally update a saved model with new ratings, without a full refit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starcast.functions.ratings import CELL_KEY
from starcast.models.additive import (
    DEFAULT_LAMBDAS,
    AdditiveModel,
    Lambdas,
    sum_totals,
    fit_standard_model,
    fit_from_movie_totals,
    aggregate_ratings,
    with_cell_effects,
)
from starcast.operators.enrich import with_genre_key
from starcast.sources.inputs import feed_ratings
from starcast.sources.tables import Table, VersionStore
from starcast.toolkit.joins import KeyedAggregator, lookup_join
from starcast.toolkit.reshape import union_all
from starcast.toolkit.scratch import materialize, scratch_scope

_RATING_HISTORY_COLUMNS = ("event_id", "user_id", "movie_id", "rating", "generation")


class RefreshableModel:
    """A saved standard model, stored with the ratings and catalog it was fitted on.

    Each batch of ratings is tagged with the next generation number, and each saved model is labelled
    with the last generation it includes. If a run stops between the two writes, the next run completes
    it without double-counting events. A single new rating changes nearly every coefficient, so
    ingestion is a cheap append and coefficients are only recomputed on publish.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.model_folder = f"{folder}/model"
        self._models = VersionStore(spark, self.model_folder)
        self._evidence = Table(spark, f"{folder}/ratings")
        self._catalog = Table(spark, f"{folder}/movies")

    @scratch_scope()
    def start_from(
        self, ratings: DataFrame, movies: DataFrame, lambdas: Lambdas = DEFAULT_LAMBDAS
    ) -> None:
        """Fit and save the initial model on these valid ratings. No-op if a model already exists."""
        if not self._models.exist():
            initial_df = ratings.withColumns(
                {"event_id": lit(None).cast("long"), "generation": lit(0)}
            )
            self._evidence.replace(initial_df.select(*_RATING_HISTORY_COLUMNS))
            self._catalog.replace(movies.select("movie_id", "genres"))
            fit_standard_model(ratings, movies, lambdas).save(
                self.model_folder, label="0"
            )

    def load(self) -> AdditiveModel:
        """Load the latest saved model, which remains readable after later refreshes."""
        return AdditiveModel.load(self.spark, self.model_folder)

    def take_in(self, feed: DataFrame, batch_id: str | int) -> None:
        """Append a feed batch's valid ratings to the history. Only the batch's rows are read and written."""
        batch_df = feed_ratings(feed).withColumn("generation", lit(self._learned() + 1))
        self._evidence.append(batch_df.select(*_RATING_HISTORY_COLUMNS), batch_id)

    @scratch_scope()
    def publish(self) -> None:
        """Save a model updated with all events ingested since the last publish, deduplicated by `event_id`."""
        last_generation = self._learned()
        generation = col("generation")
        history_df = self._evidence.read()
        processed_df = history_df.filter(generation <= last_generation)
        pending_df = history_df.filter(generation > last_generation)
        processed_ids_df = processed_df.filter(generation > 0).select("event_id")
        new_df = materialize(
            pending_df.dropDuplicates(["event_id"]).join(
                processed_ids_df, "event_id", "left_anti"
            )
        )
        if not new_df.isEmpty():
            update_model_with_ratings(
                self.load(), processed_df, new_df, self._catalog.read()
            ).save(self.model_folder, label=str(last_generation + 1))

    def refresh(self, feed: DataFrame, batch_id: str | int) -> None:
        """Ingest a batch and publish immediately."""
        self.take_in(feed, batch_id)
        self.publish()

    def _learned(self) -> int:
        return int(self._models.newest().label)


def update_model_with_ratings(
    model: AdditiveModel, earlier: DataFrame, new: DataFrame, movies: DataFrame
) -> AdditiveModel:
    """Incrementally update a standard model fitted on the `earlier` ratings to include the `new` ones.

    New ratings shift their movies' means, which changes the residual of every earlier rating of those
    movies. Only these corrections and the new residuals are added to the saved aggregates; earlier
    ratings of unaffected movies are never shuffled.
    """
    mean = col("total") / col("n")
    old_totals_df = model.tables["mf"].select("movie_id", "n", "total")
    delta_totals_df = aggregate_ratings(new, "movie_id")
    updated_totals_df = materialize(
        sum_totals(old_totals_df.unionByName(delta_totals_df), ["movie_id"])
    )
    affected_movies_df = (
        updated_totals_df.join(delta_totals_df, "movie_id", "left_semi")
        .select("movie_id", mean.alias("mean"))
        .join(
            old_totals_df.select("movie_id", mean.alias("old_mean")), "movie_id", "left"
        )
    )
    affected_movies_df = materialize(with_genre_key(affected_movies_df, movies))
    cell_delta_dfs = [
        lookup_join(df, "movie_id", affected_movies_df, how="inner").select(
            *CELL_KEY,
            lit(count_delta).alias("n"),
            (col(value_col) - col("mean")).alias("total"),
        )
        for df, count_delta, value_col in ((earlier, 0, "old_mean"), (new, 1, "rating"))
    ]
    old_cells_df = model.tables["gf"].drop("gf")
    user_ids_df = union_all(
        [df.select("user_id") for df in (old_cells_df, earlier, new)]
    )
    cells_df = KeyedAggregator(user_ids_df, "user_id")(
        union_all([old_cells_df, *cell_delta_dfs]), lambda df: sum_totals(df, CELL_KEY)
    )
    return with_cell_effects(
        fit_from_movie_totals(updated_totals_df), cells_df, model.lambdas
    )


def diff_coefficients(old_model: AdditiveModel, new_model: AdditiveModel) -> DataFrame:
    """Return each coefficient of the new model with its `old_coefficient`, which is null for new keys."""
    old_coefficients_df = old_model.coefficients().select(
        "effect", "effect_key", col("coefficient").alias("old_coefficient")
    )
    return new_model.coefficients().join(
        old_coefficients_df, ["effect", "effect_key"], "left"
    )
