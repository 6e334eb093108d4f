"""Restartable job that computes all metrics for the modelling report."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, explode, lit

from starcast.evaluation.errors import (
    compute_errors_by_stage,
    compute_final_errors,
    compute_overfit_gaps,
)
from starcast.evaluation.trials import TEST, SplitCells
from starcast.evaluation.tuning import ErrorSurface
from starcast.jobs.splitting import Holdout
from starcast.jobs.workspace import Workspace
from starcast.models.additive import DEFAULT_LAMBDAS, ZERO_LAMBDAS, Lambdas
from starcast.operators.profiles import profile_columns
from starcast.operators.splits import Split, tuning_split
from starcast.session import run_concurrently
from starcast.toolkit.reshape import union_all
from starcast.toolkit.scratch import scratch_scope

# A group of section builders that share intermediate results and therefore run sequentially.
Sections = dict[str, Callable[[], DataFrame]]


@scratch_scope()
def write_report(
    holdout: Holdout, output: str, lambdas: Lambdas = DEFAULT_LAMBDAS
) -> DataFrame:
    """Write and return the `figures` table, with one row per `section`, `item` and `dataset`.

    Both splits are saved once and shared by all sections. A restart skips completed sections.
    """
    spark, movies = holdout.spark, holdout.movies
    workspace = Workspace(spark, output, {**holdout.origin, "lambdas": asdict(lambdas)})
    outer_split = workspace.split("splits", holdout.split)
    get_inner_split = cache(
        lambda: workspace.split("inner_splits", lambda: tuning_split(outer_split.train))
    )

    def write_sections(sections: Sections) -> DataFrame:
        tables = {
            name: workspace.table(f"sections/{name}", build)
            for name, build in sections.items()
        }
        return union_all(
            [
                table.select(lit(name).alias("section"), "*")
                for name, table in tables.items()
            ]
        )

    section_groups = [
        *_build_result_sections(outer_split, movies, lambdas),
        _build_tuning_sections(get_inner_split, movies, lambdas),
    ]
    return workspace.table(
        "figures",
        lambda: union_all(run_concurrently(spark, write_sections, section_groups)),
    )


def _build_result_sections(
    outer_split: Split, movies: DataFrame | None, lambdas: Lambdas
) -> list[Sections]:
    get_cells = cache(lambda: SplitCells.of(outer_split, movies).once())
    return [
        {"profile": lambda: _profile_training_set(outer_split.train, movies)},
        {
            "stages": lambda: _to_report_rows(
                compute_errors_by_stage(get_cells()), col("stage")
            ),
            "final": lambda: _to_report_rows(
                compute_final_errors(get_cells(), lambdas), lit("rmse")
            ),
        },
    ]


def _build_tuning_sections(
    get_inner_split: Callable[[], Split], movies: DataFrame | None, lambdas: Lambdas
) -> Sections:
    """Build the diagnostic and tuning sections from the inner split only, to prevent validation set leakage."""
    get_cells = cache(lambda: SplitCells.of(get_inner_split(), movies).once())
    get_error_surface = cache(lambda: ErrorSurface(get_cells()))

    def build_overfit_section() -> DataFrame:
        dataset_names = [get_inner_split().train_name, get_inner_split().test_name]
        gaps_df = compute_overfit_gaps(get_cells()).toDF("stage", *dataset_names, "gap")
        return _to_report_rows(
            gaps_df.unpivot("stage", dataset_names, "dataset", "rmse"), col("stage")
        )

    def to_test_report_rows(
        df: DataFrame, item: Column, metric_col: str = "rmse"
    ) -> DataFrame:
        return _to_report_rows(
            df.withColumn("dataset", lit(get_inner_split().test_name)), item, metric_col
        )

    def build_residual_section() -> DataFrame:
        trial = get_cells().trial
        max_residual_df = get_cells().rows.agg(
            F.max(trial.largest_residual(ZERO_LAMBDAS)).alias("resid"),
            trial.n(TEST).alias("n"),
        )
        return to_test_report_rows(
            max_residual_df.filter(col("n") > 0), lit("largest"), "resid"
        )

    return {
        "residual": build_residual_section,
        "overfit": build_overfit_section,
        "sweep_uf": lambda: to_test_report_rows(
            get_error_surface().user_curve(), col("reg_param")
        ),
        "sweep_gf": lambda: to_test_report_rows(
            get_error_surface().guk_curve(lambda_user=lambdas.user), col("reg_param")
        ),
    }


def _profile_training_set(train_df: DataFrame, movies: DataFrame | None) -> DataFrame:
    if movies is None:
        profile_df = profile_columns(
            train_df.select("user_id", "movie_id", "genres"), None
        )
    else:
        profile_df = profile_columns(
            train_df.select("user_id", "movie_id"), movies.select("movie_id", "genres")
        )
    counts = explode(
        create_map(lit("rows"), "n_rows", "column_name", "n_distinct")
    ).alias("name", "count")
    return _to_report_rows(
        profile_df.select(counts, lit("train").alias("dataset")).distinct(),
        col("name"),
        "count",
    )


def _to_report_rows(df: DataFrame, item: Column, metric_col: str = "rmse") -> DataFrame:
    return df.select(
        item.cast("string").alias("item"),
        "dataset",
        col(metric_col).cast("double").alias("figure"),
    )
