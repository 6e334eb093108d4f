"""Reference SQL for the serving queries. These score every candidate by brute force, so use them on small data only."""

from starcast.plans.common_sql import (
    FEED_CTE,
    NEIGHBORS_CTES,
    SCORED_REQUESTS_CTES,
    SINGLE_GENRES,
    STORED_CTE,
    enriched_cte,
    fit,
    score,
    build_statement,
)

FORECAST_REQUESTS = build_statement(
    SCORED_REQUESTS_CTES,
    "SELECT request_id, user_id, movie_id, br, mf, uf, gf, fcast_rating FROM scored_terms",
)

FORECAST_UPTAKE = build_statement(
    SCORED_REQUESTS_CTES,
    FEED_CTE,
    """outcomes AS (
    SELECT fcast_rating, f.rating
    FROM scored s LEFT JOIN feed f
        ON s.user_id = f.user_id AND s.movie_id = f.movie_id AND rated_at::HUGEINT - requested_at BETWEEN 0 AND 604800
    WHERE s.user_id IS NOT NULL AND s.movie_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY rated_at, event_id) = 1)""",
    """
SELECT floor(2 * round(fcast_rating, 9))::INT AS band, count(*) AS n_requests, count(rating) AS n_rated,
    n_rated / n_requests AS uptake, avg(rating) AS mean_rating, sqrt(avg(pow(rating - fcast_rating, 2))) AS rmse
FROM outcomes GROUP BY 1""",
)

_CANDIDATE_CTES = (
    STORED_CTE,
    fit("stored"),
    """offered AS (
    SELECT user_id, NULL::DOUBLE AS rating,
        unnest((SELECT list(movie_id) FROM model_mf SEMI JOIN movies USING (movie_id) WHERE n >= 20)) AS movie_id
    FROM model_uf)""",
    enriched_cte(
        "candidates",
        "(SELECT * FROM offered ANTI JOIN stored USING (user_id, movie_id))",
    ),
    score("candidates"),
)

RECOMMEND_TOP_MOVIES = build_statement(
    *_CANDIDATE_CTES,
    """
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(fcast_rating, 9) DESC, movie_id)::INT AS place,
    movie_id, fcast_rating
FROM scored QUALIFY place <= 10""",
)

RECOMMENDATION_HIT_RATE = build_statement(
    *_CANDIDATE_CTES,
    FEED_CTE,
    """ranked AS (
    SELECT strategy, user_id, movie_id, liked,
        row_number() OVER (PARTITION BY strategy, user_id ORDER BY merit DESC, movie_id) <= 10 AS listed
    FROM (
        SELECT user_id, movie_id, liked, unnest(['forecast', 'popular']) AS strategy,
            unnest([round(fcast_rating, 9), n]) AS merit
        FROM scored JOIN model_mf USING (movie_id)
        LEFT JOIN (SELECT DISTINCT user_id, movie_id, true AS liked FROM feed WHERE rating >= 4)
            USING (user_id, movie_id))),
judged AS (
    SELECT strategy, count(*) AS likes, count(*) FILTER (listed) AS hits
    FROM ranked WHERE liked GROUP BY strategy, user_id)""",
    """
SELECT strategy, count(likes) AS n_users, coalesce(sum(hits), 0)::BIGINT AS n_hits, avg((hits > 0)::INT) AS hit_rate,
    avg(hits / likes) AS recall,
    (SELECT count(DISTINCT movie_id) FROM ranked r WHERE listed AND r.strategy = s.strategy) AS n_movies
FROM (SELECT unnest(['forecast', 'popular']) AS strategy) s LEFT JOIN judged USING (strategy) GROUP BY s.strategy""",
)

TOP_MOVIES_PER_GENRE = build_statement(
    STORED_CTE,
    """contenders AS (
    SELECT movie_id, title, genres, count(*) AS n, sum(rating) / count(*) AS mean_rating
    FROM stored GROUP BY 1, 2, 3 HAVING count(*) >= 20)""",
    f"""
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY mean_rating DESC, n DESC, movie_id)::INT AS place,
    movie_id, title, n, mean_rating
FROM (SELECT *, unnest({SINGLE_GENRES}) AS genre FROM contenders) QUALIFY place <= 10""",
)

SIMILAR_MOVIES = build_statement(
    STORED_CTE,
    NEIGHBORS_CTES,
    "SELECT movie_id, place, neighbor_id, n_common, similarity FROM neighbors",
)
