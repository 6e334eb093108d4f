"""Match forecast requests to the ratings that users submit afterwards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    count,
    explode,
    last,
    lit,
    min_by,
    try_subtract,
    when,
)

from starcast.functions.dates import WEEK, period_number
from starcast.toolkit.joins import tiled_join

_JOIN_KEYS = ["user_id", "movie_id"]


def join_new_outcomes(
    requests: DataFrame, ratings: DataFrame, is_new: Column, horizon: int = WEEK
) -> DataFrame:
    """Join each request to all ratings for the same user and movie up to `horizon` seconds later.

    Only pairs where the request or the rating satisfies `is_new` are produced. The join key includes a
    time bucket, so a request is compared with only two periods of ratings, however long the user's history.
    """
    bucketed_requests = requests.withColumns(
        {"period": period_number(col("requested_at"), horizon), "new_request": is_new}
    )
    new_request_flags = explode(when(is_new, lit([True, False])).otherwise(lit([True])))
    bucketed_ratings = ratings.withColumn(
        "period", _explode_time_buckets(horizon)
    ).withColumn("new_request", new_request_flags)
    join_keys = [*_JOIN_KEYS, "period", "new_request"]
    wait_seconds = try_subtract("rated_at", "requested_at")
    pairs = tiled_join(
        bucketed_requests.select(*join_keys, "request_id", "requested_at"),
        bucketed_ratings.select(*join_keys, "event_id", "rating", "rated_at"),
        join_keys,
    )
    outcomes = pairs.filter(wait_seconds.between(0, horizon))
    return outcomes.select(
        "request_id",
        "event_id",
        *_JOIN_KEYS,
        "rating",
        wait_seconds.alias("wait_seconds"),
    )


def match_first_outcomes(
    requests: DataFrame, ratings: DataFrame, horizon: int = WEEK
) -> DataFrame:
    """Count requests per user, movie and second, and attach the first `rating` that follows within `horizon`.

    This is a forward as-of join implemented with a union and a window. Both inputs are first aggregated
    to one row per key and second, so the period length bounds the size of each window partition.
    """
    second = col("second")
    request_counts = (
        requests.dropna(subset=_JOIN_KEYS)
        .groupBy(*_JOIN_KEYS, col("requested_at").alias("second"))
        .agg(count("*").alias("n_requests"))
        .withColumn("period", period_number(second, horizon))
    )
    deduplicated_ratings = (
        ratings.groupBy(*_JOIN_KEYS, "rated_at")
        .agg(min_by("rating", "event_id").alias("rating"))
        .withColumns(
            {"second": col("rated_at"), "period": _explode_time_buckets(horizon)}
        )
    )
    descending_window = (
        Window.partitionBy(*_JOIN_KEYS, "period")
        .orderBy(second.desc(), asc_nulls_first("n_requests"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    next_rated_at, next_rating = (
        last(name, ignorenulls=True).over(descending_window)
        for name in ("rated_at", "rating")
    )
    outcome = when(next_rated_at - second <= horizon, next_rating)
    return (
        request_counts.unionByName(deduplicated_ratings, allowMissingColumns=True)
        .select(
            *_JOIN_KEYS,
            second.alias("requested_at"),
            "n_requests",
            outcome.alias("rating"),
        )
        .filter(col("n_requests").isNotNull())
    )


def _explode_time_buckets(horizon: int) -> Column:
    period = period_number(col("rated_at"), horizon)
    return explode(array(period, period - 1))
