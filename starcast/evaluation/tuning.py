"""Tune the regularization parameters without refitting for each value."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, row_number, sqrt, try_divide

from starcast.evaluation.trials import TEST, SplitCells, Trial, build_trial_cells
from starcast.functions.metrics import round_for_comparison, null_to_zero, shrunk_mean
from starcast.models.additive import DEFAULT_LAMBDAS, Lambdas
from starcast.operators.splits import Split
from starcast.session import create_small_df
from starcast.toolkit.reshape import union_all, build_summary_table
from starcast.toolkit.scratch import materialize

DEFAULT_GRID = tuple(range(1, 11))
# An infinite lambda shrinks an effect to zero, which disables it.
_DISABLED_EFFECT_LAMBDA = math.inf
_SEARCH_POINTS = 25
_SEARCH_STEPS = 4
_SEARCH_MARGIN = 2


class ErrorSurface:
    """The test RMSE of the standard model as a function of both lambdas.

    A cell's `uf + gf` is `a * user_sum + b * cell_sum`, where the weights depend only on the lambdas
    and on the training counts of the user and the cell. The squared error is quadratic in those
    weights, so seven sums per pair of counts are sufficient statistics. The ratings are scanned
    once, and a grid of any size is then evaluated on that small table.
    """

    def __init__(self, cells: SplitCells):
        trial = cells.trial
        user_sum = null_to_zero(trial["user_sum"])
        cell_sum = null_to_zero(trial["train_sum"])
        test_sum, n = trial["test_sum"], trial["test_n"]
        moment_exprs = {
            "n": n,
            "squares": trial["test_squares"],
            "user_test": user_sum * test_sum,
            "cell_test": cell_sum * test_sum,
            "user_user": n * user_sum * user_sum,
            "user_cell": n * user_sum * cell_sum,
            "cell_cell": n * cell_sum * cell_sum,
        }
        moments = (
            cells.rows.filter(n > 0)
            .groupBy(trial["user_n"].alias("user_n"), trial["train_n"].alias("cell_n"))
            .agg(*(F.sum(value).alias(name) for name, value in moment_exprs.items()))
        )
        # A zero-count placeholder row keeps every grid point in the result, with a null RMSE, if the test set is empty.
        placeholder = create_small_df(moments.sparkSession, [(0,)], "n bigint")
        self._moments = materialize(moments).unionByName(
            placeholder, allowMissingColumns=True
        )

    def grid(
        self,
        user_grid: Sequence[float] = DEFAULT_GRID,
        guk_grid: Sequence[float] = DEFAULT_GRID,
    ) -> DataFrame:
        """Return the `rmse` for every combination of `lambda_user` and `lambda_guk`."""
        b = shrunk_mean(lit(1.0), col("cell_n"), col("lambda_guk"))
        a = shrunk_mean(1 - col("cell_n") * b, col("user_n"), col("lambda_user"))
        squared_error = (
            col("squares")
            + a * (a * col("user_user") - 2 * col("user_test"))
            + b * (b * col("cell_cell") - 2 * col("cell_test"))
            + 2 * a * b * col("user_cell")
        )
        return (
            self._moments.withColumn(
                "lambda_user", explode(lit(_validate_grid(user_grid)))
            )
            .withColumn("lambda_guk", explode(lit(_validate_grid(guk_grid))))
            .groupBy("lambda_user", "lambda_guk")
            .agg(
                sqrt(try_divide(F.abs(F.sum(squared_error)), F.sum("n"))).alias("rmse")
            )
        )

    def user_curve(self, grid: Sequence[float] = DEFAULT_GRID) -> DataFrame:
        """Return the `rmse` of `br + mf + uf` for each `reg_param` of the user effect."""
        return self.grid(grid, [_DISABLED_EFFECT_LAMBDA]).select(
            col("lambda_user").alias("reg_param"), "rmse"
        )

    def guk_curve(
        self,
        grid: Sequence[float] = DEFAULT_GRID,
        lambda_user: float = DEFAULT_LAMBDAS.user,
    ) -> DataFrame:
        """Return the `rmse` of the full model for each `reg_param` of the user-genre effect."""
        return self.grid([lambda_user], grid).select(
            col("lambda_guk").alias("reg_param"), "rmse"
        )

    def curves(
        self,
        grid: Sequence[float] = DEFAULT_GRID,
        lambda_user: float = DEFAULT_LAMBDAS.user,
    ) -> DataFrame:
        """Return both tuning curves, labelled by `effect`, with each minimum flagged in `is_best`."""
        curves = {"uf": self.user_curve(grid), "gf": self.guk_curve(grid, lambda_user)}
        return union_all(
            [
                mark_best(curve).select(lit(name).alias("effect"), "*")
                for name, curve in curves.items()
            ]
        )

    def minimum(self, max_lambda: float = 100.0) -> DataFrame:
        """Find the best real-valued lambdas between 0 and `max_lambda` by coarse-to-fine grid search.

        The grid is evenly spaced in log(1 + lambda), because the error changes fastest near 0.
        """
        log_max = math.log1p(max_lambda)
        search_bounds = [(0.0, log_max), (0.0, log_max)]
        for _ in range(_SEARCH_STEPS):
            axes = [
                np.expm1(np.linspace(*bounds, _SEARCH_POINTS))
                .clip(0, max_lambda)
                .tolist()
                for bounds in search_bounds
            ]
            best = self.grid(*axes).orderBy("rmse", "lambda_user", "lambda_guk").first()
            search_bounds = [
                _search_bounds(math.log1p(value), bounds, log_max)
                for value, bounds in zip(best, search_bounds)
            ]
        return create_small_df(
            self._moments.sparkSession,
            [best],
            "lambda_user double, lambda_guk double, rmse double",
        )


def mark_best(errors: DataFrame) -> DataFrame:
    """Flag the row with the lowest `rmse` in `is_best`, breaking ties by the smallest parameter values.

    Expects one row per grid point.
    """
    param_columns = [name for name in errors.columns if name != "rmse"]
    window = Window.orderBy(round_for_comparison(col("rmse")), *param_columns)
    return errors.withColumn("is_best", row_number().over(window) == 1)


def best_reg_param(curve: DataFrame) -> float:
    """Return the `reg_param` with the lowest RMSE on a tuning curve."""
    return mark_best(curve).filter("is_best").first().reg_param


def compute_movie_tuning_curve(
    split: Split,
    movies: DataFrame,
    grid: Sequence[float],
    lambdas: Lambdas = DEFAULT_LAMBDAS,
) -> DataFrame:
    """Return the test `rmse` for each `reg_param` of the movie effect, recomputing `uf` and `gf` for each `mf`."""
    held_out = split.held_out
    trials = [
        Trial(held_out, label, value)
        for label, value in enumerate(_validate_grid(grid))
    ]
    metrics = [
        {"reg_param": trial.lambda_movie, "rmse": trial.rmse(TEST, lambdas)}
        for trial in trials
    ]
    return build_summary_table(build_trial_cells(split.rows, movies, trials), metrics)


def _validate_grid(grid: Sequence[float]) -> list[float]:
    if not grid or not all(value >= 0 for value in grid):
        raise ValueError(f"A grid needs at least one value, and none below 0: {grid}")
    return sorted(set(grid))


def _search_bounds(
    center: float, bounds: tuple[float, float], upper_limit: float
) -> tuple[float, float]:
    radius = _SEARCH_MARGIN * (bounds[1] - bounds[0]) / (_SEARCH_POINTS - 1)
    return max(center - radius, 0.0), min(center + radius, upper_limit)
