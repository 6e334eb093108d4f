"""Variance components of ratings, implied regularization parameters, and significance tests for lambdas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sqrt, try_divide, var_pop, when

from starcast.evaluation.trials import TEST, SplitCells
from starcast.functions.ratings import CELL_KEY
from starcast.models.additive import (
    DEFAULT_LAMBDAS,
    Lambdas,
    fit_movie_effects,
    compute_movie_residuals,
)
from starcast.toolkit.reshape import build_summary_table

# Two-sided critical z-value at the 95% confidence level.
Z_THRESHOLD = 1.96


def compare_lambdas(
    cells: SplitCells,
    challengers: Sequence[Lambdas],
    incumbent: Lambdas = DEFAULT_LAMBDAS,
    z_threshold: float = Z_THRESHOLD,
) -> DataFrame:
    """Classify each challenger as `better`, `worse` or `undecided` relative to the incumbent lambdas.

    `gain` is the reduction in mean squared error on the same held-out ratings. A user's errors
    are not independent, so the `standard_error` of the gain is clustered by user.
    """
    if not challengers:
        raise ValueError("There must be at least one challenger")
    trial, n = cells.trial, col("n")
    lambdas_by_loss_col = {
        f"loss_{index}": lambdas for index, lambdas in enumerate(challengers)
    }
    user_losses_df = (
        cells.rows.filter(trial["test_n"] > 0)
        .groupBy("user_id")
        .agg(
            trial.n(TEST).alias("n"),
            F.sum(trial.squared_error(TEST, incumbent)).alias("incumbent_loss"),
            *(
                F.sum(trial.squared_error(TEST, lambdas)).alias(loss_col)
                for loss_col, lambdas in lambdas_by_loss_col.items()
            ),
        )
    )

    def build_comparison_row(
        loss_col: str, lambdas: Lambdas
    ) -> dict[str, Column | float]:
        loss_diff = col("incumbent_loss") - col(loss_col)
        gain = F.sum(loss_diff) / F.sum(n)
        sum_squares = (
            F.sum(loss_diff * loss_diff)
            - 2 * gain * F.sum(loss_diff * n)
            + gain * gain * F.sum(F.pow(n, 2))
        )
        standard_error = sqrt(
            F.abs(sum_squares) * try_divide(count("*"), count("*") - 1)
        ) / F.sum(n)
        margin = z_threshold * standard_error
        return {
            "lambda_user": float(lambdas.user),
            "lambda_guk": float(lambdas.guk),
            "rmse": sqrt(F.sum(loss_col) / F.sum(n)),
            "gain": gain,
            "standard_error": standard_error,
            "verdict": when(gain > margin, "better")
            .when(gain < -margin, "worse")
            .otherwise("undecided"),
        }

    return build_summary_table(
        user_losses_df,
        [build_comparison_row(*item) for item in lambdas_by_loss_col.items()],
    )


def estimate_variance_components(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Decompose the `variance` around the movie means by `source`: `uf`, `gf` and `noise`.

    An effect's implied `reg_param` is the ratio of the variance it cannot explain to its own variance,
    or null if its own is 0. No holdout or grid search is needed: this is an unbalanced nested ANOVA
    (Searle, Casella and McCulloch 1992, Variance Components), with negative estimates clipped to 0.
    Movie means are treated as known, which underestimates noise for movies with few ratings.
    """
    n, total = col("n"), col("total")
    cell_stats_df = (
        compute_movie_residuals(ratings, fit_movie_effects(ratings), movies)
        .groupBy(*CELL_KEY)
        .agg(
            count("*").alias("n"),
            F.sum(total).alias("total"),
            var_pop(total).alias("spread"),
        )
    )
    user_stats_df = cell_stats_df.groupBy("user_id").agg(
        count("*").alias("cells"),
        F.sum(n).alias("n"),
        F.sum(total).alias("total"),
        F.sum(n * col("spread")).alias("within_cells"),
        F.sum(total * total / n).alias("cell_squares"),
        F.sum(F.pow(n, 2)).alias("size_squares"),
    )
    n_ratings = F.sum(n)
    n_cells = F.sum("cells")
    n_users = count("*")
    ss_between_cells = F.sum(col("cell_squares") - total * total / n)
    ss_between_users = F.sum(total * total / n) - F.pow(F.sum(total), 2) / n_ratings
    weighted_cell_size_sum = F.sum(col("size_squares") / n)
    weighted_cell_size = F.sum("size_squares") / n_ratings
    weighted_user_size = F.sum(F.pow(n, 2)) / n_ratings

    noise_var = try_divide(F.sum("within_cells"), n_ratings - n_cells)
    raw_gf_var = try_divide(
        ss_between_cells - (n_cells - n_users) * noise_var,
        n_ratings - weighted_cell_size_sum,
    )
    expected_null_ss = (weighted_cell_size_sum - weighted_cell_size) * raw_gf_var + (
        n_users - 1
    ) * noise_var
    gf_var = _clip_at_zero(raw_gf_var)
    uf_var = _clip_at_zero(
        try_divide(ss_between_users - expected_null_ss, n_ratings - weighted_user_size)
    )
    summary_rows = [
        {
            "source": "uf",
            "variance": uf_var,
            "reg_param": try_divide(gf_var + noise_var, uf_var),
        },
        {
            "source": "gf",
            "variance": gf_var,
            "reg_param": try_divide(noise_var, gf_var),
        },
        {"source": "noise", "variance": noise_var, "reg_param": None},
    ]
    return build_summary_table(user_stats_df, summary_rows)


def _clip_at_zero(value: Column) -> Column:
    return when(value < 0, 0.0).otherwise(value)
