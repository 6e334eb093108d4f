"""Break down the forecasts for individual ratings of a split into their model terms.

Cell aggregates identify the relevant keys and provide their coefficients, so only the ratings
for those keys are scored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starcast.evaluation.trials import SplitCells
from starcast.functions.metrics import (
    COMPARISON_DECIMALS,
    round_for_comparison,
    residual,
)
from starcast.functions.ratings import CELL_KEY, genre_key, user_genre_key
from starcast.models.additive import (
    DEFAULT_LAMBDAS,
    ZERO_LAMBDAS,
    AdditiveModel,
    Lambdas,
)
from starcast.operators.enrich import with_catalog
from starcast.operators.splits import Split
from starcast.session import create_small_df
from starcast.toolkit.joins import LookupJoiner, lookup_join
from starcast.toolkit.ordering import top_k_rows
from starcast.toolkit.scratch import materialize
from starcast.toolkit.sizing import with_reliable_size

TERM_COLUMNS = ("br", "mf", "uf", "gf", "fcast_rating", "resid")
_TIE_TOLERANCE = 2 * 10.0**-COMPARISON_DECIMALS


class ForecastExplainer:
    """Explains forecasts of the standard model fitted on a split's full training set.

    Results include `title`, the user-genre key `guk`, that key's training count `n_train`, and TERM_COLUMNS.
    """

    def __init__(
        self, split: Split, movies: DataFrame, lambdas: Lambdas = ZERO_LAMBDAS
    ):
        cells = SplitCells.of(split, movies)
        cell_stats = (
            cells.trial["train_n"],
            *cells.trial.effects(lambdas),
            cells.trial.largest_residual(lambdas),
        )
        fitted_cells = cells.rows.select(*CELL_KEY, *cell_stats).toDF(
            *CELL_KEY, "n_train", "uf", "gf", "worst"
        )
        self._cells = materialize(fitted_cells)
        self._split = split
        self._movies = movies
        self._movie_model = cells.movie_model()

    def most_underestimated(self, k: int = 6) -> DataFrame:
        """Return the `k` held-out ratings with the highest signed residual, with their rank in `place`."""
        max_residual = col("worst")
        threshold = (
            self._cells.orderBy(max_residual.desc())
            .limit(k)
            .agg(F.min(max_residual) - _TIE_TOLERANCE)
            .first()[0]
        )
        sort_keys = [
            round_for_comparison(col("resid")).desc(),
            "user_id",
            "movie_id",
            "rated_at",
        ]
        return top_k_rows(
            self._explain(
                self._split.test, self._cells.filter(max_residual >= threshold)
            ),
            sort_keys,
            k,
        )

    def of_keys(self, guks: DataFrame | str) -> DataFrame:
        """Explain the training and test ratings that exactly match a key, or any key in a DataFrame's `guk` column."""
        if isinstance(guks, str):
            guks = create_small_df(self._cells.sparkSession, [(guks,)], "guk string")
        join_condition = user_genre_key("genre_key") == col("guk")
        return self._explain(
            self._split.rows,
            self._cells.join(
                guks.select("guk").distinct(), join_condition, "left_semi"
            ),
        )

    def _explain(self, ratings: DataFrame, cells: DataFrame) -> DataFrame:
        cells = with_reliable_size(cells.drop("worst"))
        user_ratings = materialize(
            lookup_join(
                ratings, "user_id", cells.select("user_id").distinct(), how="left_semi"
            )
        )
        return _add_model_terms(user_ratings, self._movies, self._movie_model, cells)


def explain_held_out(
    split: Split, movies: DataFrame, lambdas: Lambdas = DEFAULT_LAMBDAS
) -> DataFrame:
    """Return every held-out rating with its catalog columns and TERM_COLUMNS.

    Only cells that contain held-out ratings are materialized.
    """
    cells = SplitCells.of(split, movies)
    uf, gf = cells.trial.effects(lambdas)
    test_cells = cells.rows.filter(cells.trial["test_n"] > 0).select(
        *CELL_KEY, uf.alias("uf"), gf.alias("gf")
    )
    return _add_model_terms(
        split.test, movies, cells.movie_model(), materialize(test_cells)
    )


def _add_model_terms(
    ratings: DataFrame, movies: DataFrame, movie_model: AdditiveModel, cells: DataFrame
) -> DataFrame:
    """Score the ratings that belong to `cells`, using each cell's `uf` and `gf`."""
    scored = movie_model.score(with_catalog(ratings, movies)).withColumn(
        "genre_key", genre_key()
    )
    return (
        LookupJoiner(ratings, CELL_KEY)(scored, cells, how="inner")
        .withColumn("fcast_rating", col("fcast_rating") + col("uf") + col("gf"))
        .withColumn("resid", residual())
    )
