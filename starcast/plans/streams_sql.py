"""Reference SQL for the output of each streaming job once all input is processed."""

from starcast.plans.common_sql import (
    CURRENT_RATINGS_CTES,
    FEED_CTE,
    IN_CALENDAR,
    RATING_COLUMNS,
    RATING_DAY,
    REQUESTS_CTE,
    RMSE,
    SCORED_FEED_CTES,
    SCORED_REQUESTS_CTES,
    STORED_CTE,
    digest,
    parsed_ratings,
    build_statement,
)

STREAM_INGEST_RATING_LINES = build_statement(
    parsed_ratings("rating_lines"),
    """
SELECT file_name, count(*) FILTER (status = 'ok') AS n_loaded, count(*) FILTER (status <> 'ok') AS n_rejected,
    coalesce(sum(rating) FILTER (status = 'ok'), 0) AS rating_sum,
    max(rated_at) FILTER (status = 'ok') AS last_rated_at
FROM parsed_ratings GROUP BY file_name""",
)

STREAM_HOLDOUT_ROUTING = build_statement(
    STORED_CTE,
    FEED_CTE,
    f"""
SELECT event_id, {RATING_COLUMNS},
    if(('0x' || {digest(1)}[:8])::BIGINT % 10 = 0 AND user_id IN (SELECT user_id FROM stored)
        AND movie_id IN (SELECT movie_id FROM stored), 'validation', 'train') AS dataset
FROM feed""",
)

STREAM_REQUEST_OUTCOMES = build_statement(
    REQUESTS_CTE,
    FEED_CTE,
    """
SELECT request_id, event_id, user_id, movie_id, feed.rating, rated_at - requested_at AS wait_seconds
FROM requests JOIN feed USING (user_id, movie_id) WHERE rated_at::HUGEINT - requested_at BETWEEN 0 AND 604800""",
)

STREAM_FORECAST_REQUESTS = build_statement(
    SCORED_REQUESTS_CTES,
    "SELECT request_id, user_id, movie_id, requested_at, fcast_rating FROM scored",
)

STREAM_DAILY_RMSE = build_statement(
    SCORED_FEED_CTES,
    f"""
SELECT {RATING_DAY} AS rating_day, count(*) AS n,
    count(*) FILTER (epoch_us(logged_at) - rated_at::HUGEINT * 1000000 > 3600000000) AS n_late,
    avg(resid) AS bias, {RMSE} AS rmse, rmse < 0.8649 AS meets_target
FROM scored WHERE {IN_CALENDAR} GROUP BY 1""",
)

STREAM_MOVIE_EFFECTS = build_statement(
    CURRENT_RATINGS_CTES,
    """
SELECT movie_id, count(*) AS n, avg(rating) AS mean_rating,
    avg(rating) - (SELECT avg(rating) FROM current_ratings) AS mf
FROM current_ratings GROUP BY movie_id""",
)

STREAM_USER_EFFECTS = build_statement(
    SCORED_FEED_CTES,
    """
deviations AS (
    SELECT user_id, guk, resid AS x FROM model_1 UNION ALL SELECT user_id, guk, rating - br - mf FROM scored),
users AS (SELECT user_id, sum(x) / (5 + count(*)) AS uf FROM deviations GROUP BY user_id)""",
    """
SELECT guk, user_id, count(*) AS n, uf, sum(x - uf) / (5 + count(*)) AS gf
FROM deviations JOIN users USING (user_id) WHERE user_id IN (SELECT user_id FROM feed) GROUP BY guk, user_id, uf""",
)

STREAM_TEST_THEN_LEARN = build_statement(
    SCORED_FEED_CTES,
    """
days AS (SELECT *, make_timestamp(epoch_us(logged_at))::DATE AS log_day FROM scored),
history AS (
    SELECT d.log_day, movie_id, rating
    FROM (SELECT DISTINCT log_day FROM days) d JOIN (
        SELECT DATE '-infinity' AS since, movie_id, rating FROM stored
        UNION ALL SELECT log_day, movie_id, rating FROM days) ON since < d.log_day),
movie_means AS (SELECT log_day, movie_id, avg(rating) AS movie_mean FROM history GROUP BY 1, 2),
overall_means AS (SELECT log_day, avg(rating) AS overall FROM history GROUP BY 1)""",
    """
SELECT log_day, count(*) AS n, sqrt(avg(pow(rating - coalesce(movie_mean, overall), 2))) AS rmse,
    sqrt(avg(pow(rating - br - mf, 2))) AS frozen_rmse
FROM days LEFT JOIN movie_means USING (log_day, movie_id) LEFT JOIN overall_means USING (log_day) GROUP BY log_day""",
)
