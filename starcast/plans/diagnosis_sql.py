"""Reference SQL for the diagnosis queries."""

from starcast.plans.common_sql import (
    HOLDOUT_CTES,
    INNER_SPLIT_CTES,
    RATING_COLUMNS,
    REQUESTS_CTE,
    RMSE,
    SCORED_FEED_CTES,
    SINGLE_GENRES,
    SCORE_COLUMNS,
    fit,
    score,
    standard_effects,
    build_statement,
)

_TOP_RESIDUALS_CTES = f"""{INNER_SPLIT_CTES},{fit("inner_train", standard_effects(0, 0))},{score("inner_split")},
worst AS (
    SELECT row_number() OVER (ORDER BY round(resid, 9) DESC, user_id, movie_id, rated_at)::INT AS place, *
    FROM scored WHERE dataset = 'inner_test')"""

TOP_RESIDUALS = build_statement(
    _TOP_RESIDUALS_CTES,
    f"SELECT place, {RATING_COLUMNS}, guk, {SCORE_COLUMNS} FROM worst WHERE place <= 6",
)

RESIDUAL_DRILLDOWN = build_statement(
    _TOP_RESIDUALS_CTES,
    f"SELECT dataset, {RATING_COLUMNS}, guk, {SCORE_COLUMNS} FROM scored WHERE guk = (SELECT guk FROM worst WHERE place = 1)",
)

INSPECT_CHOSEN_KEYS = build_statement(
    _TOP_RESIDUALS_CTES,
    REQUESTS_CTE,
    f"""
SELECT dataset, {RATING_COLUMNS}, title, guk, count(*) FILTER (dataset = 'inner_train') OVER (PARTITION BY guk) AS n_train,
    {SCORE_COLUMNS}
FROM scored LEFT JOIN movies USING (movie_id) WHERE guk IN (SELECT guk FROM requests WHERE user_id IS NOT NULL)""",
)

ERROR_BAND_COVERAGE = build_statement(
    HOLDOUT_CTES,
    fit("train"),
    score("validation"),
    f"bands AS (SELECT resid, unnest([1, 2, 3]) AS multiple, (SELECT {RMSE} FROM scored) AS rmse FROM scored)",
    """
SELECT multiple, multiple * rmse AS half_width, count(*) FILTER (resid < -multiple * rmse) AS n_below,
    count(*) FILTER (abs(resid) <= multiple * rmse) AS n_within,
    count(*) FILTER (resid > multiple * rmse) AS n_above, n_within / count(*) AS coverage
FROM bands GROUP BY multiple, rmse""",
)

COLD_START_BREAKDOWN = build_statement(
    SCORED_FEED_CTES,
    f"""
SELECT mf IS NOT NULL AS movie_known, uf IS NOT NULL AS user_known, gf IS NOT NULL AS guk_known, count(*) AS n,
    count(*) / (SELECT count(*) FROM feed) AS rating_share, avg(resid) AS bias, {RMSE} AS rmse
FROM (SELECT *, rating - fcast_rating AS resid FROM scored_terms) GROUP BY 1, 2, 3""",
)

ERROR_BY_SUPPORT = build_statement(
    SCORED_FEED_CTES,
    fit("stored", standard_effects(0, 0), "raw"),
    score("feed", model="raw", name="raw_scored"),
    """
SELECT least(coalesce(model_gf.n, 0), 10)::INT AS support, count(*) AS n,
    sqrt(avg(r.resid * r.resid)) AS rmse_raw, sqrt(avg(s.resid * s.resid)) AS rmse_shrunk
FROM scored s JOIN raw_scored r USING (event_id, guk) LEFT JOIN model_gf USING (guk) GROUP BY 1""",
)

ERROR_BY_SEGMENT = build_statement(
    SCORED_FEED_CTES,
    f"""segments AS (
    SELECT 'genre' AS segment_type, unnest({SINGLE_GENRES}) AS segment, resid FROM scored
    UNION ALL SELECT 'rating', printf('%.1f', rating), resid FROM scored
    UNION ALL SELECT 'all', 'all', resid FROM scored)""",
    f"""
SELECT segment_type, segment, count(*) AS n, avg(resid) AS bias, avg(abs(resid)) AS mae, {RMSE} AS rmse
FROM segments GROUP BY 1, 2""",
)

FORECAST_CALIBRATION = build_statement(
    SCORED_FEED_CTES,
    f"""
SELECT floor(2 * round(fcast_rating, 9))::INT AS band, count(*) AS n, avg(fcast_rating) AS mean_forecast,
    avg(rating) AS mean_rating, {RMSE} AS rmse,
    sqrt(avg(pow(rating - least(5, greatest(0.5, fcast_rating)), 2)) FILTER (resid IS NOT NULL)) AS clamped_rmse
FROM scored GROUP BY 1""",
)

RANKING_QUALITY = build_statement(
    SCORED_FEED_CTES,
    """ranked AS (
    SELECT user_id, rating,
        row_number() OVER (PARTITION BY user_id ORDER BY round(fcast_rating, 9) DESC, event_id) AS place,
        row_number() OVER (PARTITION BY user_id ORDER BY rating DESC) AS ideal
    FROM scored)""",
    """
SELECT user_id, count(*) AS n,
    sum(rating / log2(1 + place)) FILTER (place <= 10) / sum(rating / log2(1 + ideal)) FILTER (ideal <= 10) AS ndcg
FROM ranked GROUP BY user_id HAVING count(*) >= 2""",
)

MOVIE_DRIFT = build_statement(
    SCORED_FEED_CTES,
    f"""
SELECT movie_id, coalesce(any_value(n), 0) AS n_stored, count(*) AS n_feed, avg(resid) AS bias,
    if(s = 0, 0, bias * sqrt(n_feed) / s) AS z_score, abs(z_score) > 3 AS drifted
FROM (SELECT *, (SELECT {RMSE} FROM scored) AS s FROM scored) LEFT JOIN model_mf USING (movie_id)
GROUP BY movie_id, s""",
)
