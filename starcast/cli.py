"""Forecast movie ratings on Spark."""

from __future__ import annotations

import argparse
import ast
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starcast.evaluation.errors import compute_final_errors
from starcast.evaluation.trials import SplitCells
from starcast.evaluation.tuning import DEFAULT_GRID
from starcast.jobs import loading, training
from starcast.jobs.current_ratings import CurrentRatings
from starcast.jobs.publishing import retrain_and_publish
from starcast.jobs.refreshing import RefreshableModel, diff_coefficients
from starcast.jobs.report import write_report
from starcast.jobs.splitting import Holdout, save_holdout
from starcast.jobs.workspace import SPLIT_WRITERS
from starcast.models.additive import DEFAULT_LAMBDAS, Lambdas
from starcast.operators.splits import HOLDOUT_FRACTION, HOLDOUT_SEED
from starcast.plans.directory import named_queries
from starcast.session import build_session
from starcast.sources.archives import MEMBERS, ArchiveFolder
from starcast.sources.delimited import read_lines_stream, read_lines
from starcast.sources.inputs import SCHEMAS, Inputs, read_stream
from starcast.sources.tables import Table
from starcast.streaming.intake import HoldoutRouter, LineLoader, OutcomeMatcher
from starcast.streaming.learning import (
    DailyLearningCurve,
    MovieEffectUpdater,
    UserEffectUpdater,
)
from starcast.streaming.scoring import ErrorMonitor, RequestForecaster

_MAX_DISPLAY_ROWS = 50

# Streaming job factories. Each takes the input tables, an output directory and a model directory.
_STREAMING_JOBS = {
    "load-lines": lambda tables, output, model: LineLoader(tables.spark, output),
    "route-holdout": lambda tables, output, model: HoldoutRouter(
        tables.spark, output, tables.valid_ratings()
    ),
    "match-outcomes": lambda tables, output, model: OutcomeMatcher(
        tables.spark, output
    ),
    "forecast": lambda tables, output, model: RequestForecaster(
        tables.spark, output, model, tables.movies()
    ),
    "monitor": lambda tables, output, model: ErrorMonitor(
        tables.spark, output, model, tables.movies()
    ),
    "movie-effects": lambda tables, output, model: MovieEffectUpdater(
        tables.spark, output, tables.valid_ratings()
    ),
    "learning-curve": lambda tables, output, model: DailyLearningCurve(
        tables.spark, output, tables.valid_ratings()
    ),
    "user-effects": lambda tables, output, model: UserEffectUpdater(
        tables.spark, output, tables.valid_ratings(), tables.movies()
    ),
}


def train(
    spark: SparkSession, archives: str, output: str, seed: int, lambdas: Lambdas
) -> DataFrame:
    """Train from a directory of zip archives, save the splits and the model, and report its errors."""
    return training.train_from_archives(spark, archives, output, seed, lambdas)


def unzip(
    spark: SparkSession, archives: str, members: list[str], output: str
) -> DataFrame:
    """Stream the named members from a directory of zip archives of any size into a table of numbered lines."""
    return loading.extract_folder(ArchiveFolder(spark, archives), output, members)


def ingest(
    spark: SparkSession, rating_files: str, movie_files: str, output: str
) -> DataFrame:
    """Load delimited rating and catalog files into one typed table."""
    return loading.ingest_delivery(
        read_lines(spark, rating_files), read_lines(spark, movie_files), output
    )


def import_csv(spark: SparkSession, csv_files: str, output: str) -> DataFrame:
    """Load the legacy tool's CSV splits into a typed table."""
    return loading.import_labelled_csv(read_lines(spark, csv_files), output)


def validate(spark: SparkSession, data: str, output: str) -> DataFrame:
    """Count data quality issues in the rating log, and separate valid from invalid rows."""
    return loading.validate_log(Inputs(spark, data), output)


def append(
    spark: SparkSession, data: str, rating_files: str, batch: str, output: str
) -> DataFrame:
    """Append incoming ratings that are not already in the log. The log is initialized from the stored ratings."""
    log = loading.RatingLog(spark, output)
    log.start_from(Inputs(spark, data).table("ratings"))
    log.append(read_lines(spark, rating_files), batch)
    return log.table.read_batch(batch)


def upsert(
    spark: SparkSession, data: str, movie_files: str, batch: str, output: str
) -> DataFrame:
    """Upsert incoming movie records into the catalog. The catalog is initialized from the stored movies."""
    catalog = loading.Catalog(spark, output)
    catalog.start_from(Inputs(spark, data).movies())
    return (
        catalog.upsert(read_lines(spark, movie_files), batch).groupBy("outcome").count()
    )


def merge(
    spark: SparkSession, data: str, feed: str, batch: str, output: str
) -> DataFrame:
    """Merge a batch of feed events into the current ratings table."""
    current_ratings = CurrentRatings(spark, output)
    current_ratings.start_from(Inputs(spark, data).valid_ratings())
    return current_ratings.merge(
        spark.read.schema(SCHEMAS["rating_feed"]).parquet(feed), batch
    )


def split(
    spark: SparkSession,
    data: str,
    output: str,
    fraction: float,
    seed: int,
    file_format: str,
) -> DataFrame:
    """Write the training and validation sets."""
    tables = Inputs(spark, data)
    saved_split = save_holdout(
        tables.table("ratings"), tables.movies(), output, fraction, seed, file_format
    )
    return saved_split.rows.groupBy("dataset").count()


def evaluate(
    spark: SparkSession, data: str, saved: bool, seed: int, lambdas: Lambdas
) -> DataFrame:
    """Show the training and validation error of the model."""
    holdout = _resolve_holdout(spark, data, saved, seed)
    return compute_final_errors(SplitCells.of(holdout.split(), holdout.movies), lambdas)


def report(
    spark: SparkSession,
    data: str,
    saved: bool,
    output: str,
    seed: int,
    lambdas: Lambdas,
) -> DataFrame:
    """Write all metrics of the modelling report."""
    metrics = write_report(
        _resolve_holdout(spark, data, saved, seed, f"{output}/quarantine"),
        output,
        lambdas,
    )
    return metrics.orderBy("section", "dataset", "item")


def tune(
    spark: SparkSession,
    data: str,
    saved: bool,
    output: str,
    grid: Sequence[float],
    seed: int,
) -> DataFrame:
    """Tune both lambdas, refit with the best values and save the model."""
    return training.tune_and_save(
        _resolve_holdout(spark, data, saved, seed, f"{output}/quarantine"), output, grid
    )


def retrain(
    spark: SparkSession, data: str, model: str, cutoff: datetime, lambdas: Lambdas
) -> DataFrame:
    """Retrain on the ratings as of a cutoff, and publish the model if it has a lower error on later ratings."""
    return retrain_and_publish(Inputs(spark, data), model, cutoff, lambdas)


def fit(
    spark: SparkSession, data: str, model: str, lambdas: Lambdas, buckets: int | None
) -> DataFrame:
    """Fit the model on all valid ratings and save it."""
    tables = Inputs(spark, data)
    return training.fit_and_save(
        tables.table("ratings"), tables.movies(), model, lambdas, buckets
    ).coefficients()


def refresh(
    spark: SparkSession, data: str, feed: str, batch: str, output: str, lambdas: Lambdas
) -> DataFrame:
    """Incrementally update the model in OUTPUT/model with a batch of feed events. The first run fits the model."""
    tables = Inputs(spark, data)
    saved_model = RefreshableModel(spark, output)
    saved_model.start_from(tables.valid_ratings(), tables.movies(), lambdas)
    previous_model = saved_model.load()
    saved_model.refresh(spark.read.schema(SCHEMAS["rating_feed"]).parquet(feed), batch)
    return diff_coefficients(previous_model, saved_model.load())


def forecast(
    spark: SparkSession, data: str, model: str, requests: str, output: str
) -> DataFrame:
    """Score a table of requests with a saved model."""
    requests_df = spark.read.schema(SCHEMAS["score_requests"]).parquet(requests)
    return training.score_requests(
        model, requests_df, Inputs(spark, data).movies(), output
    )


def stream(
    spark: SparkSession,
    job: str,
    data: str,
    follow: list[str],
    output: str,
    frozen_model: str | None,
    every: str | None,
) -> DataFrame:
    """Run a streaming job that watches directories for new files."""
    streaming_job = _STREAMING_JOBS[job](
        Inputs(spark, data), output, frozen_model or f"{output}/model"
    )
    if len(follow) != len(streaming_job.follows):
        raise SystemExit(
            f"{job} follows one folder for each of: {', '.join(streaming_job.follows)}"
        )
    streams = [
        (
            read_lines_stream(spark, source_dir)
            if name == "rating_lines"
            else read_stream(spark, source_dir, name)
        )
        for source_dir, name in zip(follow, streaming_job.follows)
    ]
    streaming_job.start(*streams, every=every).awaitTermination()
    return streaming_job.read()


def query(
    spark: SparkSession,
    name: str,
    data: str,
    parameter: list[tuple],
    save_to: str | None,
) -> DataFrame:
    """Run one of the named queries that `list` shows."""
    result = named_queries()[name](spark, data, **dict(parameter))
    return Table(spark, save_to).replace(result) if save_to else result


def _resolve_holdout(
    spark: SparkSession,
    data: str,
    saved: bool,
    seed: int,
    quarantine_dir: str | None = None,
) -> Holdout:
    return (
        Holdout.saved(spark, data, quarantine_dir)
        if saved
        else Holdout.drawn(Inputs(spark, data), seed)
    )


def _lambdas(text: str) -> Lambdas:
    lambda_user, lambda_guk = map(float, text.split(","))
    return Lambdas(lambda_user, lambda_guk)


def _parameter(text: str) -> tuple[str, object]:
    name, value = text.split("=", 1)
    if name == "lambdas":
        return name, _lambdas(value)
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):
        return name, value


_COMMANDS: Sequence[Callable[..., DataFrame]] = (
    train,
    evaluate,
    report,
    tune,
    fit,
    refresh,
    retrain,
    forecast,
    unzip,
    ingest,
    import_csv,
    validate,
    append,
    upsert,
    merge,
    split,
    stream,
    query,
)
_POSITIONAL_ARGS = {
    "job": {"choices": _STREAMING_JOBS},
    "name": {"choices": named_queries(), "metavar": "NAME"},
}
# argparse settings by command parameter name. Options without a default are required.
_OPTIONS = {
    "data": {"help": "folder of the stored tables, each as NAME.parquet"},
    "saved": {
        "action": "store_true",
        "default": False,
        "help": "draw no holdout: DATA is the output of `split`, or holds files named train.csv and validation.csv",
    },
    "cutoff": {
        "type": datetime.fromisoformat,
        "help": "train on events logged before this time, UTC by default",
    },
    "output": {"help": "folder that the job writes to, and resumes from"},
    "archives": {"help": "folder of zip files that hold ratings.dat and movies.dat"},
    "members": {
        "nargs": "+",
        "default": MEMBERS,
        "metavar": "NAME",
        "help": "members to read, in any folder",
    },
    "buckets": {
        "type": int,
        "default": None,
        "help": "buckets of the saved user tables; by default by their size",
    },
    "rating_files": {"help": "text files of user::movie::rating::time lines"},
    "movie_files": {"help": "text files of movie::title::genres lines"},
    "csv_files": {"help": "CSV files with row labels, and NA for missing values"},
    "feed": {"help": "Parquet files of feed events"},
    "requests": {"help": "Parquet files of requests"},
    "batch": {
        "help": "a name for this input; a batch of the same name is applied only once"
    },
    "model": {"help": "folder of the saved model"},
    "follow": {
        "nargs": "+",
        "metavar": "FOLDER",
        "help": "where the files of each of the job's streams arrive",
    },
    "seed": {"type": int, "default": HOLDOUT_SEED, "help": "seed of the holdout"},
    "fraction": {
        "type": float,
        "default": HOLDOUT_FRACTION,
        "help": "share of the ratings to hold out",
    },
    "lambdas": {
        "type": _lambdas,
        "default": DEFAULT_LAMBDAS,
        "metavar": "USER,GUK",
        "help": "shrinkage of both effects",
    },
    "grid": {
        "type": float,
        "nargs": "+",
        "default": DEFAULT_GRID,
        "help": "lambdas to try",
    },
    "file_format": {"choices": SPLIT_WRITERS, "default": "parquet"},
    "frozen_model": {
        "default": None,
        "help": "saved model for forecast and monitor; OUTPUT/model if not given",
    },
    "every": {
        "default": None,
        "help": "time between batches, such as '1 minute'; without it, stop when caught up",
    },
    "parameter": {
        "type": _parameter,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    },
    "save_to": {"default": None, "help": "folder to write the whole result to"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="starcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="Show the named queries.").set_defaults(run=None)
    for handler in _COMMANDS:
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for name in list(inspect.signature(handler).parameters)[1:]:
            if name in _POSITIONAL_ARGS:
                subparser.add_argument(name, **_POSITIONAL_ARGS[name])
            else:
                flag = "--" + name.replace("_", "-")
                subparser.add_argument(
                    flag, required="default" not in _OPTIONS[name], **_OPTIONS[name]
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and show the first rows of its result."""
    args = vars(build_parser().parse_args(argv))
    if handler := args.pop("run"):
        handler(build_session(), **args).show(_MAX_DISPLAY_ROWS, truncate=60)
    else:
        for name, query_fn in named_queries().items():
            print(f"{name:32}{query_fn.__doc__}")
