"""Reference SQL for the individual pipeline steps."""

from starcast.plans import common_sql, ingestion_sql
from starcast.plans.common_sql import (
    FEED_CTE,
    HOLDOUT_CTES,
    INNER_SPLIT_CTES,
    IS_VALID,
    RATING_COLUMNS,
    RELEASE_YEAR,
    SCORED_FEED_CTES,
    STORED_CTE,
    SCORE_COLUMNS,
    enriched_cte,
    fit,
    parsed_movies,
    parsed_ratings,
    profile,
    score,
    standard_effects,
    build_statement,
)

_MOVIE_LINES_CTES = parsed_movies("movie_lines")

SCAN_RATINGS = build_statement(
    parsed_ratings("rating_lines"), "SELECT * FROM good_ratings"
)

SCAN_MOVIES = build_statement(
    _MOVIE_LINES_CTES,
    "SELECT movie_id, title, genres FROM parsed_movies WHERE movie_id IS NOT NULL",
)

SCAN_CSV = (
    f"SELECT {RATING_COLUMNS}, title, genres FROM ({ingestion_sql.LOAD_SAVED_SPLITS})"
)

SINK_CSV = f"SELECT {RATING_COLUMNS}, title, genres FROM ratings LEFT JOIN movies USING (movie_id)"

REPLACE_DELIMITER = (
    "SELECT line_id, replace(raw_line, '::', chr(9)) AS tab_line FROM rating_lines"
)

SPLIT_FIXED = build_statement(
    _MOVIE_LINES_CTES,
    "SELECT line_id, id_text AS movie_id, title, genres FROM parsed_movies",
)

CAST_COLUMNS = build_statement(
    _MOVIE_LINES_CTES,
    "SELECT line_id, id_text, movie_id, if(movie_id IS NULL, 'bad_movie_id', 'ok') AS status FROM parsed_movies",
)

TITLE_YEAR = build_statement(
    _MOVIE_LINES_CTES,
    f"SELECT line_id, movie_id, title, {RELEASE_YEAR} AS release_year FROM parsed_movies WHERE movie_id IS NOT NULL",
)

PARTITION_ROWS = f"SELECT {RATING_COLUMNS}, if({IS_VALID}, 'valid', 'invalid') AS dataset FROM ratings"

SELECT_COLUMNS = f"SELECT user_id, movie_id, rating FROM ratings WHERE {IS_VALID}"

UNION_ALL = build_statement(
    STORED_CTE,
    FEED_CTE,
    f"SELECT {RATING_COLUMNS} FROM stored UNION ALL SELECT {RATING_COLUMNS} FROM feed",
)

JOIN_LEFT_CATALOG = build_statement(STORED_CTE, "SELECT * FROM stored")

COMPOSITE_KEY = build_statement(
    STORED_CTE, "SELECT DISTINCT user_id, genres, guk FROM stored"
)

FILTER_EQUALS = build_statement(
    STORED_CTE,
    "SELECT * FROM stored WHERE guk = (SELECT guk FROM stored GROUP BY guk ORDER BY count(*) DESC, guk LIMIT 1)",
)

PREVIEW = build_statement(
    STORED_CTE,
    f"SELECT row_number() OVER (ORDER BY {RATING_COLUMNS})::INT AS place, * FROM stored QUALIFY place <= 6",
)

TABLE_PROFILE = build_statement(enriched_cte("log", "ratings"), profile("log"))

COUNT_DISTINCT = build_statement(
    STORED_CTE,
    """
SELECT count(DISTINCT movie_id) AS n_movies, count(DISTINCT user_id) AS n_users, count(DISTINCT [genres]) AS n_genres
FROM stored""",
)

SPLIT_BY_RATING = build_statement(
    HOLDOUT_CTES, f"SELECT {RATING_COLUMNS}, stratum, drawn FROM outer_draw"
)

JOIN_SEMI_COVERAGE = build_statement(
    HOLDOUT_CTES, f"SELECT {RATING_COLUMNS} FROM validation"
)

JOIN_ANTI_NATURAL = build_statement(
    HOLDOUT_CTES,
    f"SELECT {RATING_COLUMNS} FROM outer_draw ANTI JOIN validation USING ({RATING_COLUMNS}) WHERE drawn",
)

HOLDOUT_REPAIR = build_statement(
    HOLDOUT_CTES, f"SELECT dataset, {RATING_COLUMNS} FROM split"
)

SPLIT_BY_MOVIE_ID = build_statement(
    INNER_SPLIT_CTES, f"SELECT {RATING_COLUMNS}, stratum, drawn FROM inner_draw"
)

GLOBAL_MEAN = build_statement(
    STORED_CTE, "SELECT count(*) AS n, avg(rating) AS br FROM stored"
)

GROUP_MEAN = build_statement(
    STORED_CTE,
    "SELECT movie_id, avg(rating) AS mean_rating FROM stored GROUP BY movie_id",
)

GROUP_SHRUNK_MEAN = build_statement(
    STORED_CTE,
    "SELECT user_id, count(*) AS n, sum(rating) AS total, total / (5 + n) AS shrunk_mean FROM stored GROUP BY 1",
)

USER_EFFECTS_REGULARIZED = build_statement(
    HOLDOUT_CTES, fit("train"), "SELECT user_id, uf FROM model_uf"
)

USER_GENRE_EFFECTS_REGULARIZED = build_statement(
    HOLDOUT_CTES, fit("train"), "SELECT guk, gf FROM model_gf"
)

BASELINE_FORECAST = build_statement(
    HOLDOUT_CTES,
    f"""
SELECT dataset, {RATING_COLUMNS}, br, br AS fcast_rating, rating - br AS resid
FROM (SELECT *, (SELECT avg(rating) FROM train) AS br FROM split)""",
)

DERIVE_COLUMNS = build_statement(
    STORED_CTE,
    fit("stored"),
    score("stored", standard_effects()[:1]),
    f"SELECT {RATING_COLUMNS}, br, mf, fcast_rating, resid FROM scored",
)

JOIN_LEFT_COEFFICIENTS = build_statement(
    SCORED_FEED_CTES, "SELECT event_id, mf, uf, gf FROM scored_terms"
)

FILL_MISSING = build_statement(
    SCORED_FEED_CTES, "SELECT event_id, mf, uf, gf FROM scored"
)

SCORE_RATINGS = build_statement(
    SCORED_FEED_CTES, f"SELECT event_id, {RATING_COLUMNS}, {SCORE_COLUMNS} FROM scored"
)

ERROR_TERMS = build_statement(
    SCORED_FEED_CTES, "SELECT event_id, resid, resid * resid AS sq_error FROM scored"
)

RMSE = build_statement(
    SCORED_FEED_CTES, f"SELECT {common_sql.RMSE} AS rmse FROM scored"
)
