"""Retrain on the current ratings and promote the candidate only if it outperforms the serving model."""

from __future__ import annotations

from dataclasses import asdict
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from starcast.functions.metrics import round_for_comparison, rmse
from starcast.jobs.current_ratings import CurrentRatings
from starcast.jobs.workspace import Workspace
from starcast.models.additive import (
    DEFAULT_LAMBDAS,
    AdditiveModel,
    Lambdas,
    fit_standard_model,
)
from starcast.session import run_concurrently, create_small_df
from starcast.sources.buckets import estimate_buckets_for_max_rows
from starcast.sources.inputs import Inputs, feed_ratings
from starcast.sources.tables import VersionStore
from starcast.toolkit.scratch import materialize, scratch_scope

_COMPARISON_SCHEMA = (
    "model_name string, n_train bigint, n_trial bigint, rmse double, published boolean"
)


class _PresizedModel(AdditiveModel):
    """Model whose bucket count is derived from its rating count, an upper bound on each table's row count.

    Saving needs no table counts. A copy has the same bucketing as its source, so it is written without a shuffle.
    """

    @classmethod
    def of(cls, model: AdditiveModel) -> _PresizedModel:
        return cls(**vars(model))

    def save(
        self, folder: str, label: str = "fitted", n_buckets: int | None = None
    ) -> None:
        super().save(
            folder,
            label,
            n_buckets
            or estimate_buckets_for_max_rows(self.spark, self.n, *self.tables.values()),
        )


@scratch_scope()
def retrain_and_publish(
    inputs: Inputs,
    model_folder: str,
    cutoff: datetime,
    lambdas: Lambdas = DEFAULT_LAMBDAS,
) -> DataFrame:
    """Train a candidate and publish it to `model_folder` if its RMSE is lower than the serving model's.

    The candidate is fitted on the ratings with all feed changes before `cutoff` applied; a naive `cutoff`
    is treated as UTC. Both models are saved under `trials/<cutoff>`, reloaded, and evaluated on the
    ratings logged from `cutoff` onward. The comparison is persisted there before publishing, so a rerun
    makes the same decision. An empty folder is bootstrapped with a model fitted on the stored ratings.
    """
    spark = inputs.spark
    movies = inputs.movies()
    feed = inputs.table("rating_feed")
    cutoff = cutoff.replace(tzinfo=cutoff.tzinfo or timezone.utc).astimezone(
        timezone.utc
    )
    run_id = f"{cutoff:%Y%m%dT%H%M%S.%f}"
    is_holdout = col("logged_at") >= lit(cutoff)
    model_store = VersionStore(spark, model_folder)
    if not model_store.exist():
        _PresizedModel.of(
            fit_standard_model(inputs.valid_ratings(), movies, lambdas)
        ).save(model_folder)
    workspace = Workspace(
        spark,
        f"{model_folder}/trials/{run_id}",
        {"data": inputs.folder, "lambdas": asdict(lambdas)},
    )

    def fit_candidate() -> AdditiveModel:
        current_ratings = CurrentRatings(spark, workspace.folder)
        current_ratings.start_from(inputs.valid_ratings())
        current_ratings.merge(feed.filter(~is_holdout), run_id)
        return fit_standard_model(materialize(current_ratings.read()), movies, lambdas)

    serving = workspace.model(
        "serving", lambda: _PresizedModel.of(AdditiveModel.load(spark, model_folder))
    )
    candidate = workspace.model("candidate", lambda: _PresizedModel.of(fit_candidate()))
    comparison_df = workspace.table(
        "comparison",
        lambda: _compare_models(serving, candidate, feed.filter(is_holdout), movies),
    )
    if comparison_df.filter(
        "published"
    ).first().model_name == "candidate" and not model_store.exist(run_id):
        _PresizedModel.of(candidate).save(model_folder, label=run_id)
    return comparison_df


def _compare_models(
    serving: AdditiveModel, candidate: AdditiveModel, feed: DataFrame, movies: DataFrame
) -> DataFrame:
    holdout_df = materialize(feed_ratings(feed).select("user_id", "movie_id", "rating"))
    rmse_expr = rmse(col("resid"))
    agg_exprs = (
        count("*").alias("n"),
        rmse_expr.alias("rmse"),
        round_for_comparison(rmse_expr).alias("rounded"),
    )
    metric_dfs = [
        model.score(holdout_df, movies).agg(*agg_exprs)
        for model in (serving, candidate)
    ]
    old, new = run_concurrently(serving.spark, lambda df: df.first(), metric_dfs)
    should_promote = (
        None not in (old.rounded, new.rounded) and new.rounded < old.rounded
    )
    rows = [
        ("serving", serving.n, old.n, old.rmse, not should_promote),
        ("candidate", candidate.n, new.n, new.rmse, should_promote),
    ]
    return create_small_df(serving.spark, rows, _COMPARISON_SCHEMA)
