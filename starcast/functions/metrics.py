"""Column expressions for error metrics and the regularized mean."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    floor,
    isnan,
    lit,
    sqrt,
    when,
)

# Acceptance threshold: a model's validation RMSE must be strictly below this value.
TARGET_RMSE = 0.8649
COMPARISON_DECIMALS = 9


def residual() -> Column:
    """Return rating minus forecast, which is positive where the model underestimates."""
    return col("rating") - col("fcast_rating")


def is_missing(value: Column) -> Column:
    """Check whether a number is null or NaN."""
    return value.isNull() | isnan(value)


def rmse(error: Column) -> Column:
    """Aggregate errors into the root mean squared error, with divisor n.

    The result is null if any error is null or NaN. Skipping missing errors, as SQL aggregates do,
    would understate the error of a model that fails to forecast its hardest rows.
    """
    return when(~bool_or(is_missing(error)), sqrt(avg(error * error)))


def shrunk_mean(total: Column, n: Column, shrinkage: float | Column) -> Column:
    """Return the regularized mean `total / (shrinkage + n)`, which shrinks toward 0 for small `n` and is 0 without data."""
    return when(n > 0, total / (n + shrinkage)).otherwise(0.0)


def round_for_comparison(value: Column) -> Column:
    """Round off floating-point noise so that ties are broken deterministically."""
    return F.round(value, COMPARISON_DECIMALS)


def forecast_band() -> Column:
    """Return the forecast's half-star bin index, e.g. 7 for [3.5, 4)."""
    return floor(2 * round_for_comparison(col("fcast_rating"))).cast("int")


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))
