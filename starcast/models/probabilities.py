"""Probability distribution over the ten rating values, which gives each forecast its own prediction interval.

Each user-movie pair has three main features: the additive forecast (`level`), its uncertainty due to
sparse data (`doubt`), and the user's propensity to give half stars (`habit`). A rating's log odds are
linear in their interactions with the rating, its square, and a half-star indicator. The weights are
fitted by regularized maximum likelihood on all stored ratings. Training features are leave-one-out:
they exclude the ratings of the same user-movie pair, so each example resembles an unseen rating.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log,
    struct,
)

from starcast.functions.metrics import null_to_zero
from starcast.functions.ratings import CELL_KEY, RATING_SCALE
from starcast.models.additive import DEFAULT_LAMBDAS
from starcast.operators.enrich import with_genre_key
from starcast.session import run_concurrently
from starcast.sources.buckets import read_bucketed, write_bucketed
from starcast.sources.tables import VersionStore
from starcast.toolkit.files import Folder
from starcast.toolkit.joins import BucketedLookupJoiner, lookup_join
from starcast.toolkit.reshape import with_columns_evaluated_once
from starcast.toolkit.scratch import materialize, release

MOVIE_SHRINKAGE = 4.0
PROBABILITY_COLUMNS = tuple(f"p_{step}" for step in range(1, len(RATING_SCALE) + 1))
_MIDPOINT_RATING = 3.0
_GROUP_KEYS = {"movie": ("movie_id",), "user": ("user_id",), "cell": CELL_KEY}
_SUM_COLUMNS = ("n", "total", "halves")
# (step, limit) used to bin and clip each feature for fitting, so the driver collects at most 61 * 11 * 41 * 2 rows.
_FEATURE_GRID = {
    "level": (0.1, 3.0),
    "doubt": (0.1, 1.0),
    "habit": (0.25, 5.0),
    "gives_halves": (1.0, 1.0),
}
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class RatingProbabilityModel:
    """A fitted model: global statistics, aggregates per movie, user and cell, and the log-odds weights."""

    mean: float
    half_share: float
    tables: Mapping[str, DataFrame]
    weights: tuple[float, ...] = ()

    def forecast(
        self, df: DataFrame, movies: DataFrame, coverage: float = 0.95
    ) -> DataFrame:
        """Add the probabilities `p_1` to `p_10` (0.5 to 5 stars) and a prediction interval with the given `coverage`.

        `rating_low` and `rating_high` are the first ratings at which the cumulative probability reaches the lower
        and upper quantile levels. No probability is 0. An unseen or null user or movie is treated as average.
        """
        features_df = self._described(with_genre_key(df, movies), df)
        features = {name: col(name) for name in _FEATURE_GRID}
        odds = {
            name: exp(
                sum(
                    weight * term
                    for weight, term in zip(self.weights, _terms(rating, features))
                )
            )
            for name, rating in zip(PROBABILITY_COLUMNS, RATING_SCALE)
        }
        cumulative = list(accumulate(map(col, odds)))

        def quantile(q: float) -> Column:
            n_below = sum(
                (partial_sum < q * cumulative[-1]).cast("int")
                for partial_sum in cumulative[:-1]
            )
            return (n_below + 1) / 2

        probabilities = [(col(name) / cumulative[-1]).alias(name) for name in odds]
        bounds = quantile((1 - coverage) / 2).alias("rating_low"), quantile(
            (1 + coverage) / 2
        ).alias("rating_high")
        return with_columns_evaluated_once(features_df, odds).select(
            *df.columns, *probabilities, *bounds
        )

    def save(self, folder: str) -> None:
        """Save the model as a new version in `folder`."""
        spark = self.tables["movie"].sparkSession

        def write_table(name: str) -> dict:
            n_buckets = write_bucketed(
                self.tables[name], f"{target.path}/{name}", _GROUP_KEYS[name]
            )
            return {"n_buckets": n_buckets, "schema": self.tables[name].schema.toDDL()}

        with VersionStore(spark, folder).add() as target:
            layouts = dict(
                zip(_GROUP_KEYS, run_concurrently(spark, write_table, _GROUP_KEYS))
            )
            params = {
                "mean": self.mean,
                "half_share": self.half_share,
                "weights": self.weights,
            }
            target.write_json("model.json", {**params, "tables": layouts})

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> RatingProbabilityModel:
        """Load the latest model version from `folder`."""
        source = Folder(spark, VersionStore(spark, folder).newest().path)
        metadata = source.read_json("model.json")
        tables = {
            name: read_bucketed(
                spark, f"{source.path}/{name}", _GROUP_KEYS[name], **layout
            )
            for name, layout in metadata["tables"].items()
        }
        return cls(
            metadata["mean"], metadata["half_share"], tables, tuple(metadata["weights"])
        )

    def _described(
        self, df: DataFrame, probe_df: DataFrame, left_out: str | None = None
    ) -> DataFrame:
        """Add the feature columns. If `left_out` names a struct column, its sums are excluded from the aggregates."""
        for name, keys in _GROUP_KEYS.items():
            df = BucketedLookupJoiner(probe_df, keys)(df, self.tables[name])
        movie, user, cell = (
            {
                field: null_to_zero(col(name)[field])
                - (col(left_out)[field] if left_out else 0)
                for field in _SUM_COLUMNS
            }
            for name in _GROUP_KEYS
        )
        movie_weight = movie["n"] + MOVIE_SHRINKAGE
        user_weight = user["n"] + DEFAULT_LAMBDAS.user
        mf = movie["total"] / movie_weight
        uf = user["total"] / user_weight
        gf = (cell["total"] - cell["n"] * uf) / (cell["n"] + DEFAULT_LAMBDAS.guk)
        # Smooth the user's half-star log odds with two pseudo-ratings at the global half-star rate.
        smoothed_halves = user["halves"] + 2 * self.half_share
        features = {
            "level": self.mean + mf + uf + gf - _MIDPOINT_RATING,
            "doubt": (
                MOVIE_SHRINKAGE / movie_weight + DEFAULT_LAMBDAS.user / user_weight
            )
            / 2,
            "habit": log(smoothed_halves / (user["n"] + 2 - smoothed_halves)),
            "gives_halves": (user["halves"] > 0).cast("double"),
        }
        limits = {name: lit(limit) for name, (_, limit) in _FEATURE_GRID.items()}
        clipped = {
            name: greatest(-limit, least(features[name], limit))
            for name, limit in limits.items()
        }
        return with_columns_evaluated_once(df, clipped)


def fit_rating_probabilities(
    ratings: DataFrame, movies: DataFrame
) -> RatingProbabilityModel:
    """Fit the model on valid ratings. Empty input yields a uniform distribution over the ten rating values."""
    rating = col("rating")
    count_cols = [f"count_{step}" for step in range(len(RATING_SCALE))]
    count_exprs = [
        count_if(rating == value).alias(name)
        for name, value in zip(count_cols, RATING_SCALE)
    ]
    sum_exprs = (
        count("*").alias("n"),
        F.sum(rating).alias("total"),
        count_if(rating % 1 != 0).alias("halves"),
    )
    pairs = materialize(
        ratings.groupBy("user_id", "movie_id").agg(*sum_exprs, *count_exprs)
    )
    n, total, n_half_stars = pairs.agg(
        *(null_to_zero(F.sum(name)) for name in _SUM_COLUMNS)
    ).first()
    mean = total / n if n else _MIDPOINT_RATING

    def center_sums(baseline: Column | float) -> Column:
        return struct(
            "n", (col("total") - col("n") * baseline).alias("total"), "halves"
        )

    by_movie = _aggregate_sums(
        pairs.withColumn("own", center_sums(mean)), "own", "movie"
    )
    movie_baseline = mean + col("movie.total") / (col("movie.n") + MOVIE_SHRINKAGE)
    baselines = materialize(
        with_genre_key(
            by_movie.select("movie_id", movie_baseline.alias("movie_level")), movies
        )
    )
    centered_pairs = materialize(
        lookup_join(pairs, "movie_id", baselines).withColumn(
            "own", center_sums(col("movie_level"))
        )
    )
    by_cell = _aggregate_sums(centered_pairs, "own", "cell")
    tables = {
        "movie": by_movie,
        "user": _aggregate_sums(by_cell, "cell", "user"),
        "cell": by_cell,
    }
    model = RatingProbabilityModel(mean, (n_half_stars + 1) / (n + 2), tables)

    binned_features = [
        (F.round(col(name) / step) * step).alias(name)
        for name, (step, _) in _FEATURE_GRID.items()
    ]
    histogram = (
        model._described(centered_pairs, centered_pairs, left_out="own")
        .groupBy(*binned_features)
        .sum(*count_cols)
        .toArrow()
    )
    release(pairs, baselines, centered_pairs)
    columns = [column.to_numpy() for column in histogram.columns]
    return replace(
        model,
        weights=_fit_map_weights(
            dict(zip(_FEATURE_GRID, columns)),
            np.column_stack(columns[len(_FEATURE_GRID) :]),
        ),
    )


def _aggregate_sums(df: DataFrame, struct_col: str, group_name: str) -> DataFrame:
    sums = struct(
        *(F.sum(col(struct_col)[field]).alias(field) for field in _SUM_COLUMNS)
    )
    return materialize(df.groupBy(*_GROUP_KEYS[group_name]).agg(sums.alias(group_name)))


def _terms(rating: float, features: Mapping[str, Any]) -> list:
    """Return the regression terms of a rating's log odds. Features may be Spark columns or NumPy arrays."""
    level, uncertainty, half_log_odds, gives_halves = (
        features[name] for name in _FEATURE_GRID
    )
    offset = rating - _MIDPOINT_RATING
    is_half = 2 * rating % 2
    shape_terms = (
        level * offset,
        uncertainty * offset,
        level * uncertainty * offset,
        uncertainty * offset**2,
    )
    half_star_terms = (
        half_log_odds * is_half,
        gives_halves * is_half,
        gives_halves * half_log_odds * is_half,
    )
    return [
        *(float(rating == value) for value in RATING_SCALE),
        *shape_terms,
        *half_star_terms,
    ]


def _fit_map_weights(
    features: Mapping[str, np.ndarray], counts: np.ndarray
) -> tuple[float, ...]:
    """Fit MAP weights by Newton's method. A standard normal prior gives unobserved ratings nonzero probability."""
    terms = np.stack(
        [
            np.column_stack(np.broadcast_arrays(*_terms(rating, features)))
            for rating in RATING_SCALE
        ],
        axis=1,
    )
    weights = np.zeros(terms.shape[2])
    n = counts.sum(axis=1, keepdims=True)
    for _ in range(_NEWTON_STEPS):
        log_odds = terms @ weights
        probabilities = np.exp(
            log_odds - np.logaddexp.reduce(log_odds, axis=1, keepdims=True)
        )
        centered = (
            terms - (probabilities[..., None] * terms).sum(axis=1, keepdims=True)
        ).reshape(-1, len(weights))
        hessian = (centered.T * (n * probabilities).ravel()) @ centered + np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, counts.ravel() @ centered - weights)
        weights += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return tuple(weights.tolist())
