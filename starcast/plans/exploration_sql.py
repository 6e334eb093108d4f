"""Reference SQL for the exploration queries."""

from starcast.plans.common_sql import (
    GUK,
    HOLDOUT_CTES,
    IN_CALENDAR,
    RATING_COLUMNS,
    RATING_DAY,
    RELEASE_YEAR,
    STORED_CTE,
    profile,
    build_statement,
)

ENRICH_RATINGS = f"""
SELECT r.*, title, genres, {GUK} AS guk, m.movie_id IS NOT NULL AS catalogued
FROM ratings r LEFT JOIN movies m ON r.movie_id = m.movie_id"""

TITLE_RELEASE_YEAR = rf"""
SELECT movie_id, title, {RELEASE_YEAR} AS release_year,
    if(release_year IS NULL, title, trim(regexp_replace(title, '\([^(]*$', ''), ' ')) AS bare_title
FROM movies"""

PREVIEW_USER_GENRE_ROWS = build_statement(
    STORED_CTE,
    f"""
SELECT row_number() OVER (ORDER BY rated_at, movie_id, rating)::INT AS place, {RATING_COLUMNS}, title, genres, guk
FROM stored WHERE guk = (SELECT guk FROM stored GROUP BY guk ORDER BY count(*) DESC, guk LIMIT 1)
QUALIFY place <= 6""",
)

TRAINING_SET_PROFILE = build_statement(HOLDOUT_CTES, profile("train"))

CATALOG_COVERAGE = build_statement(
    STORED_CTE,
    """
SELECT coalesce(s.movie_id, m.movie_id) AS movie_id,
    CASE WHEN s.movie_id IS NULL THEN 'unrated' WHEN m.movie_id IS NULL THEN 'uncatalogued' ELSE 'rated' END AS status,
    count(rating) AS n, count(DISTINCT user_id) AS n_users,
    min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM stored s FULL JOIN movies m ON s.movie_id = m.movie_id GROUP BY 1, 2""",
)

KEY_SUPPORT_HISTOGRAM = build_statement(
    STORED_CTE,
    """supports AS (
    SELECT 'movie' AS key_type, count(*) AS n FROM stored GROUP BY movie_id
    UNION ALL SELECT 'user', count(*) FROM stored GROUP BY user_id
    UNION ALL SELECT 'guk', count(*) FROM stored GROUP BY guk)""",
    """
SELECT key_type, pow(2, floor(log2(n + 0.5)))::BIGINT AS support_from, count(*) AS n_keys,
    sum(n)::BIGINT AS n_ratings, sum(n) / (SELECT count(*) FROM stored) AS rating_share
FROM supports GROUP BY 1, 2""",
)

RATINGS_BY_RELEASE_YEAR = build_statement(
    STORED_CTE,
    f"""
SELECT coalesce({RELEASE_YEAR}, -1) AS release_year, year({RATING_DAY})::INT AS rating_year, count(*) AS n,
    count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating, stddev_pop(rating) AS sd_rating
FROM stored WHERE {IN_CALENDAR} GROUP BY 1, 2""",
)

APPROX_MOST_RATED_MOVIES = build_statement(
    STORED_CTE,
    """
SELECT movie_id, count(*) AS n_estimate, (SELECT count(*) FROM stored) AS n_total
FROM stored GROUP BY movie_id HAVING 500 * count(*) >= (SELECT count(*) FROM stored)""",
)
