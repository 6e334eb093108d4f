"""Evaluation of standard model variants: alternative effect orders, time effects and cluster effects."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, sqrt, trunc, when, year

from starcast.functions.catalog import release_year
from starcast.functions.dates import is_valid_epoch, utc_date
from starcast.functions.metrics import shrunk_mean
from starcast.functions.ratings import CELL_KEY, genre_key, assign_fold
from starcast.models.additive import (
    DEFAULT_LAMBDAS,
    AdditiveModel,
    Effect,
    Lambdas,
    fit_effects,
    fit_standard_model,
    sum_over_user,
)
from starcast.models.clusters import (
    fit_genre_clusters,
    fit_movie_clusters,
    fit_user_clusters,
)
from starcast.operators.clustering import Clusters
from starcast.operators.enrich import with_genre_key
from starcast.operators.splits import Split
from starcast.session import run_concurrently
from starcast.toolkit.joins import LookupJoiner, KeyedAggregator, lookup_join
from starcast.toolkit.reshape import union_all, build_summary_table
from starcast.toolkit.scratch import materialize
from starcast.toolkit.sizing import repartition_if_small

_NO_CLUSTER = -1
_USER_EFFECT_KEYS = (("user_id",), CELL_KEY)
# Sentinel value, larger than any difference between two four-digit years.
_UNKNOWN_AGE = 10_000


def compare_variants(
    split: Split, movies: DataFrame, variants: Sequence[Sequence[Effect]]
) -> DataFrame:
    """Fit each ordered list of effects and return its `variant_name`, `train_rmse` and `test_rmse`.

    A variant's trailing user and cell effects, and its errors, are computed from per-cell aggregates.
    Variants that differ only in that suffix share every scan, join and shuffle.
    """
    keyed_split = split.with_rows(
        materialize(with_genre_key(repartition_if_small(split.rows), movies))
    )
    suffixes_by_prefix: dict[tuple[Effect, ...], dict[tuple[Effect, ...], str]] = {}
    for variant in map(tuple, variants):
        prefix_len = max(
            (
                position
                for position, effect in enumerate(variant, 1)
                if effect.keys not in _USER_EFFECT_KEYS
            ),
            default=0,
        )
        suffixes_by_prefix.setdefault(variant[:prefix_len], {})[
            variant[prefix_len:]
        ] = ",".join(effect.name for effect in variant)

    def evaluate_prefix(prefix: tuple[Effect, ...]) -> DataFrame:
        model = fit_effects(keyed_split.train, prefix[:1])
        # Fit one effect at a time: grouping by their combined keys would yield nearly one row per rating.
        for effect in prefix[1:]:
            model = model.extend(keyed_split.train, [effect])
        return _evaluate_user_effect_variants(
            model, keyed_split, suffixes_by_prefix[prefix]
        )

    return union_all(
        run_concurrently(movies.sparkSession, evaluate_prefix, suffixes_by_prefix)
    )


def _evaluate_user_effect_variants(
    model: AdditiveModel,
    split: Split,
    names_by_suffix: Mapping[tuple[Effect, ...], str],
) -> DataFrame:
    """Fit each named list of user and cell effects on the model's residuals and return train and test RMSE."""
    dataset_filters, resid, agg_exprs = (
        {"train": ~split.held_out, "test": split.held_out},
        col("resid"),
        [],
    )
    for dataset, condition in dataset_filters.items():
        terms = {"n": lit(1), "total": resid, "squares": resid * resid}
        agg_exprs += [
            F.sum(when(condition, term)).alias(f"{dataset}_{name}")
            for name, term in terms.items()
        ]
    cells_df = KeyedAggregator(split.rows, "user_id")(
        model.score(split.rows), lambda df: df.groupBy(*CELL_KEY).agg(*agg_exprs)
    )

    def compute_rmse(dataset: str, user_offset: Column) -> Column:
        n = col(f"{dataset}_n")
        total = col(f"{dataset}_total")
        squared_error = F.abs(
            col(f"{dataset}_squares") - total * total / n
        ) + n * F.pow(total / n - user_offset, 2)
        return sqrt(F.sum(squared_error) / F.sum(n))

    summary_rows = []
    for index, (effects, name) in enumerate(names_by_suffix.items()):
        offset_col, user_offset = f"personal_{index}", lit(0.0)
        for effect in effects:
            residual_stats = col("train_total") - col("train_n") * user_offset, col(
                "train_n"
            )
            total, n = (
                residual_stats
                if effect.keys == CELL_KEY
                else map(sum_over_user, residual_stats)
            )
            cells_df = cells_df.withColumn(
                offset_col, user_offset + shrunk_mean(total, n, effect.shrinkage)
            )
            user_offset = col(offset_col)
        summary_rows.append(
            {"variant_name": name}
            | {
                f"{dataset}_rmse": compute_rmse(dataset, user_offset)
                for dataset in dataset_filters
            }
        )
    return build_summary_table(cells_df, summary_rows)


def evaluate_time_effects(
    ratings: DataFrame,
    movies: DataFrame,
    lambdas: Lambdas = DEFAULT_LAMBDAS,
    shrinkage: float = 5.0,
    n_folds: int = 5,
) -> DataFrame:
    """Return the RMSE of the standard model, then after adding movie `age` at rating time, then calendar `month`.

    One of the `n_folds` folds is held out as the test set.
    """
    rating_date = utc_date()
    derived_columns = {
        "dataset": when(assign_fold(n_folds) == 0, "test").otherwise("train"),
        "genre_key": genre_key(),
        "years_since_release": coalesce(
            year(rating_date) - col("released"), lit(_UNKNOWN_AGE)
        ),
        "rating_month": trunc(rating_date, "month"),
    }
    catalog_df = movies.select("movie_id", "genres", release_year().alias("released"))
    enriched_df = lookup_join(
        repartition_if_small(ratings.filter(is_valid_epoch())), "movie_id", catalog_df
    ).withColumns(derived_columns)
    split = Split(
        materialize(
            enriched_df.select("user_id", "movie_id", "rating", *derived_columns)
        ),
        "train",
        "test",
    )
    effects = [
        Effect("age", ("years_since_release",), shrinkage),
        Effect("month", ("rating_month",), shrinkage),
    ]
    model = fit_standard_model(split.train, movies, lambdas).extend(
        split.train, effects
    )
    return _compute_staged_errors(
        model, split, {name: name for name in ("gf", "age", "month")}
    )


def evaluate_cluster_effects(
    split: Split,
    movies: DataFrame,
    lambdas: Lambdas = DEFAULT_LAMBDAS,
    shrinkage: float = 100.0,
    n_folds: int = 4,
) -> DataFrame:
    """Compare the size and RMSE of a cluster-pair model against the standard model with and without `gf`.

    Users, movies and genre strings are clustered on the training set. Two small effect tables, user
    cluster by genre cluster and user cluster by movie cluster, then replace `gf`.
    They are fitted on a fold excluded from user clustering to prevent leakage: otherwise a user's noise
    would determine their cluster and then be learned as that cluster's preference. These preferences
    have about a tenth of the variability of individual ratings, which implies a shrinkage of about 100.
    """
    spark = movies.sparkSession
    train_df = materialize(split.train)
    is_reserved_fold = assign_fold(n_folds) == 0
    tasks = [
        lambda: fit_standard_model(train_df, movies, lambdas),
        lambda: _get_cluster_assignments(
            fit_user_clusters(train_df.filter(~is_reserved_fold), movies),
            "user_id",
            "user_cluster",
        ),
        lambda: _get_cluster_assignments(
            fit_movie_clusters(train_df, movies), "movie_id", "movie_cluster"
        ),
        lambda: _get_cluster_assignments(
            fit_genre_clusters(movies), "genres", "genre_cluster"
        ),
    ]
    standard_model, user_clusters_df, movie_clusters_df, genre_clusters_df = (
        run_concurrently(spark, lambda task: task(), tasks)
    )
    catalog_df = materialize(
        lookup_join(movies.select("movie_id", "genres"), "genres", genre_clusters_df)
    )
    enriched_df = LookupJoiner(split.rows, "user_id")(
        lookup_join(split.rows, "movie_id", catalog_df, movie_clusters_df),
        user_clusters_df,
    )
    enriched_df = enriched_df.fillna(
        _NO_CLUSTER, ["user_cluster", "movie_cluster", "genre_cluster"]
    )
    keyed_split = split.with_rows(
        materialize(
            enriched_df.withColumn("genre_key", genre_key()).drop("genres", "rated_at")
        )
    )

    effects = [
        Effect("cluster_gf", ("user_cluster", "genre_cluster"), shrinkage),
        Effect("cluster_mf", ("user_cluster", "movie_cluster"), shrinkage),
    ]
    cluster_model = standard_model.up_to("uf").extend(
        keyed_split.train.filter(is_reserved_fold), effects
    )
    model_stages = [
        (standard_model, ["uf", "gf"]),
        (cluster_model, ["cluster_gf", "cluster_mf"]),
    ]
    return union_all(
        [
            _compute_sizes_and_errors(model, keyed_split, stages)
            for model, stages in model_stages
        ]
    )


def _get_cluster_assignments(
    clusters: Clusters, key_col: str, cluster_col: str
) -> DataFrame:
    return materialize(
        clusters.members.select(key_col, col("cluster_id").alias(cluster_col))
    )


def _compute_sizes_and_errors(
    model: AdditiveModel, split: Split, stages: Sequence[str]
) -> DataFrame:
    coefficient_counts = {
        effect.name: model.tables[effect.name].count() for effect in model.effects
    }
    effects_by_stage = {
        stage: [effect.name for effect in model.up_to(stage).effects]
        for stage in stages
    }
    summary_rows = [
        {
            "model": "+".join(["br", *effects_by_stage[stage]]),
            "n_coefficients": lit(
                1 + sum(coefficient_counts[name] for name in effects_by_stage[stage])
            ).cast("long"),
            **_rmse_columns(model.up_to(stage), split),
        }
        for stage in stages
    ]
    return build_summary_table(model.forecast(split.rows), summary_rows)


def _compute_staged_errors(
    model: AdditiveModel, split: Split, stages: Mapping[str, str]
) -> DataFrame:
    """Return train and test RMSE using the effects up to each stage, in a single scoring pass."""
    summary_rows = [
        {"stage": label, **_rmse_columns(model.up_to(last_effect), split)}
        for label, last_effect in stages.items()
    ]
    return build_summary_table(model.forecast(split.rows), summary_rows)


def _rmse_columns(model: AdditiveModel, split: Split) -> dict[str, Column]:
    error = col("rating") - model.forecast_column()
    dataset_filters = {"train_rmse": ~split.held_out, "test_rmse": split.held_out}
    return {
        name: sqrt(avg(when(condition, error * error)))
        for name, condition in dataset_filters.items()
    }
