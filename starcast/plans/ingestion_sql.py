"""Reference SQL for the ingestion queries."""

from starcast.plans.common_sql import (
    CURRENT_RATINGS_CTES,
    GUK,
    IS_VALID,
    IS_ON_SCALE,
    RATING_COLUMNS,
    STORED_CTE,
    parsed_movies,
    parsed_ratings,
    build_statement,
)

PARSE_RATING_LINES = build_statement(
    parsed_ratings("rating_lines"),
    f"SELECT line_id, status, {RATING_COLUMNS} FROM parsed_ratings",
)

PARSE_MOVIE_LINES = build_statement(
    parsed_movies("movie_lines"),
    "SELECT line_id, movie_id, title, genres FROM parsed_movies",
)

INGEST_TEXT_DELIVERY = build_statement(
    parsed_ratings("rating_lines"),
    parsed_movies("movie_lines"),
    f"SELECT {RATING_COLUMNS}, title, genres, {GUK} AS guk FROM good_ratings LEFT JOIN delivered_movies USING (movie_id)",
)

LOAD_SAVED_SPLITS = build_statement(
    """
quoted AS (
    SELECT file_name, regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS fields
    FROM saved_split_lines
    WHERE NOT starts_with(raw_line, '"",') AND regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),){7}')),
unquoted AS (
    SELECT file_name, [nullif(if(x[1] = '"', replace(x[2:-2], '""', '"'), x), 'NA') FOR x IN fields] AS f
    FROM quoted)""",
    rf"""
SELECT file_name, try_cast(f[2] AS BIGINT) AS user_id, try_cast(f[3] AS BIGINT) AS movie_id,
    try_cast(f[4] AS DOUBLE) AS rating, try_cast(f[5] AS BIGINT) AS rated_at, f[6] AS title, f[7] AS genres,
    {GUK} AS guk
FROM unquoted
WHERE [x FOR x IN f[2:5] IF NOT regexp_full_match(x, '([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)?')] = []
    AND [x FOR x IN [f[2], f[3], f[5]]
        IF x <> '' AND (try_cast(x AS BIGINT) IS NULL OR try_cast(x AS DOUBLE) % 1 <> 0)] = []""",
)

VALIDATE_RATINGS = build_statement(
    STORED_CTE,
    f"""
SELECT 'total' AS check_name, count(*) AS n FROM ratings
UNION ALL SELECT 'null_user_id', count(*) FROM ratings WHERE user_id IS NULL
UNION ALL SELECT 'null_movie_id', count(*) FROM ratings WHERE movie_id IS NULL
UNION ALL SELECT 'null_rating', count(*) FROM ratings WHERE rating IS NULL
UNION ALL SELECT 'null_rated_at', count(*) FROM ratings WHERE rated_at IS NULL
UNION ALL SELECT 'off_scale', count(*) FROM ratings WHERE NOT {IS_ON_SCALE}
UNION ALL SELECT 'invalid', count(*) FROM ratings WHERE NOT {IS_VALID}
UNION ALL SELECT 'valid', count(*) FROM stored
UNION ALL SELECT 'uncatalogued', count(*) FROM stored ANTI JOIN movies USING (movie_id)
UNION ALL SELECT 'repeated_row', count(*) - count(DISTINCT ({RATING_COLUMNS})) FROM stored
UNION ALL SELECT 'repeated_pair', count(*) - count(DISTINCT (user_id, movie_id)) FROM stored""",
)

APPEND_NEW_RATINGS = build_statement(
    parsed_ratings("rating_lines"),
    f"""
SELECT {RATING_COLUMNS}, 'stored' AS origin FROM ratings
UNION ALL SELECT {RATING_COLUMNS}, 'delivery' FROM good_ratings ANTI JOIN ratings USING ({RATING_COLUMNS})""",
)

MERGE_RATING_FEED = build_statement(
    CURRENT_RATINGS_CTES, "SELECT * FROM current_ratings"
)

UPSERT_CATALOG = build_statement(
    parsed_movies("movie_lines"),
    """
SELECT d.*, CASE WHEN m.movie_id IS NULL THEN 'inserted'
    WHEN d.title = m.title AND d.genres = m.genres THEN 'unchanged' ELSE 'updated' END AS outcome
FROM delivered_movies d LEFT JOIN movies m ON d.movie_id = m.movie_id
UNION ALL SELECT *, 'unchanged' FROM movies ANTI JOIN delivered_movies USING (movie_id)""",
)
