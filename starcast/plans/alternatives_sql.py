"""Reference SQL for the alternative models that have exact results."""

from starcast.plans.common_sql import (
    FEED_CTE,
    IN_CALENDAR,
    NEIGHBORS_CTES,
    PAIR_FOLD,
    RATING_DAY,
    RELEASE_YEAR,
    SCORED_FEED_CTES,
    SINGLE_GENRES,
    STORED_CTE,
    rmse_subquery,
    fit,
    score,
    standard_effects,
    build_statement,
    union,
)


def _variant_sql(order: str) -> str:
    effects = [
        effect
        for name in order.split(",")
        for effect in standard_effects()
        if effect[0] == name
    ]
    return f"""SELECT '{order}' AS variant_name, {rmse_subquery("stored", "stored", effects)} AS train_rmse,
    {rmse_subquery("stored", "feed", effects)} AS feed_rmse"""


COMPARE_EFFECT_ORDERS = build_statement(
    STORED_CTE,
    FEED_CTE,
    union(
        map(
            _variant_sql,
            ["mf,uf,gf", "uf,mf,gf", "mf,gf,uf", "mf,uf", "mf,gf", "uf,gf"],
        )
    ),
)

_EFFECTS_WITH_TIME = [
    *standard_effects(),
    ("age_term", "age_key", 5),
    ("month_term", "month_key", 5),
]
TIME_EFFECTS_MODEL = build_statement(
    STORED_CTE,
    f"""dated AS (
    SELECT *, {PAIR_FOLD} = 0 AS is_test, strftime({RATING_DAY}, '%Y-%m') AS month_key,
        coalesce((year({RATING_DAY}) - {RELEASE_YEAR})::VARCHAR, 'unknown') AS age_key
    FROM stored WHERE {IN_CALENDAR})""",
    fit("(SELECT * FROM dated WHERE NOT is_test)", _EFFECTS_WITH_TIME),
    score("dated", _EFFECTS_WITH_TIME),
    """staged AS (
    SELECT is_test, unnest(['gf', 'age', 'month']) AS stage,
        unnest([resid + age_term + month_term, resid + month_term, resid]) AS miss
    FROM scored)""",
    """
SELECT stage, sqrt(avg(miss * miss) FILTER (NOT is_test)) AS train_rmse,
    sqrt(avg(miss * miss) FILTER (is_test)) AS test_rmse
FROM (SELECT unnest(['gf', 'age', 'month']) AS stage) LEFT JOIN staged USING (stage) GROUP BY stage""",
)

SINGLE_GENRE_FORECASTS = build_statement(
    SCORED_FEED_CTES,
    f"""
tastes AS (
    SELECT user_id, genre, sum(resid) / (5 + count(*)) AS liking
    FROM (SELECT *, unnest({SINGLE_GENRES}) AS genre FROM model_2) GROUP BY 1, 2),
means AS (
    SELECT event_id, avg(coalesce(liking, 0)) AS liking
    FROM (SELECT *, unnest({SINGLE_GENRES}) AS genre FROM feed) LEFT JOIN tastes USING (user_id, genre) GROUP BY 1)""",
    """
SELECT event_id, user_id, movie_id, rating, coalesce(liking, 0) AS taste, br + mf + uf + taste AS fcast_rating
FROM scored LEFT JOIN means USING (event_id)""",
)

NEIGHBOR_FORECASTS = build_statement(
    SCORED_FEED_CTES,
    NEIGHBORS_CTES,
    """votes AS (
    SELECT event_id, count(*) AS n, sum(similarity * x) / sum(similarity) AS shift
    FROM feed f JOIN neighbors USING (movie_id) JOIN centered c ON c.user_id = f.user_id AND c.movie_id = neighbor_id
    GROUP BY event_id)""",
    """
SELECT event_id, rating, coalesce(n, 0)::INT AS n_neighbors, coalesce(user_mean + shift, br + mf) AS fcast_rating
FROM scored LEFT JOIN votes USING (event_id) LEFT JOIN user_means USING (user_id)""",
)
