"""Streaming jobs, each run on a replay of the stored tables until all input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcast.models.additive import fit_standard_model
from starcast.sources import replay
from starcast.sources.inputs import Inputs
from starcast.streaming.intake import HoldoutRouter, LineLoader, OutcomeMatcher
from starcast.streaming.job import StreamingJob
from starcast.streaming.learning import (
    DailyLearningCurve,
    MovieEffectUpdater,
    UserEffectUpdater,
)
from starcast.streaming.scoring import ErrorMonitor, RequestForecaster
from starcast.toolkit.scratch import scratch_folder
from starcast.toolkit.sizing import tasks_for


def stream_ingest_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest rating lines as a stream and return the loaded and rejected line counts per file."""
    return _run_replay(
        LineLoader(spark, scratch_folder(spark, "loaded")), Inputs(spark, data_dir)
    )


def stream_holdout_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each incoming rating to `train` or `validation`. Unseen users and movies are never held out."""
    inputs = Inputs(spark, data_dir)
    return _run_replay(
        HoldoutRouter(spark, scratch_folder(spark, "routed"), inputs.valid_ratings()),
        inputs,
    )


def stream_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to the ratings for the same user and movie within the following week."""
    return _run_replay(
        OutcomeMatcher(spark, scratch_folder(spark, "outcomes")),
        Inputs(spark, data_dir),
    )


def stream_forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming request exactly once with a saved model."""
    inputs = Inputs(spark, data_dir)
    job = RequestForecaster(
        spark,
        scratch_folder(spark, "answers"),
        _prepare_model_dir(inputs),
        inputs.movies(),
    )
    return _run_replay(job, inputs)


def stream_daily_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a saved model's daily RMSE on incoming ratings and compare it with the accuracy target."""
    inputs = Inputs(spark, data_dir)
    return _run_replay(
        ErrorMonitor(
            spark,
            scratch_folder(spark, "monitor"),
            _prepare_model_dir(inputs),
            inputs.movies(),
        ),
        inputs,
    )


def stream_movie_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update movie effects incrementally as ratings are inserted, updated and deleted."""
    inputs = Inputs(spark, data_dir)
    return _run_replay(
        MovieEffectUpdater(
            spark, scratch_folder(spark, "movies"), inputs.valid_ratings()
        ),
        inputs,
    )


def stream_user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update per-user coefficients as ratings arrive, so that new users get personalized forecasts."""
    inputs = Inputs(spark, data_dir)
    job = UserEffectUpdater(
        spark, scratch_folder(spark, "users"), inputs.valid_ratings(), inputs.movies()
    )
    return _run_replay(job, inputs)


def stream_test_then_learn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the daily RMSE of movie means updated each day with that of a frozen baseline."""
    inputs = Inputs(spark, data_dir)
    return _run_replay(
        DailyLearningCurve(
            spark, scratch_folder(spark, "learning"), inputs.valid_ratings()
        ),
        inputs,
    )


def _run_replay(job: StreamingJob, inputs: Inputs) -> DataFrame:
    # Each state partition adds overhead to every micro-batch, so derive the count from the known input size.
    n_partitions = max(tasks_for(inputs.table(name)) for name in job.follows)
    job.catch_up(
        *(replay.replay_as_stream(inputs, name) for name in job.follows),
        partitions=n_partitions,
    )
    return job.read()


def _prepare_model_dir(inputs: Inputs) -> str:
    model_dir = scratch_folder(inputs.spark, "model")
    fit_standard_model(inputs.valid_ratings(), inputs.movies()).save(model_dir)
    return model_dir
