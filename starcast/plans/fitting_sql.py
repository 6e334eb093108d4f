"""Reference SQL for the model fitting queries."""

from starcast.plans.common_sql import (
    CURRENT_RATINGS_CTES,
    FEED_CTE,
    RATING_COLUMNS,
    STORED_CTE,
    coefficients,
    enriched_cte,
    rmse_subquery,
    fit,
    standard_effects,
    build_statement,
    union,
)


def _backfitting_step(step: int) -> str:
    effect, key, shrinkage = standard_effects()[step % 3]
    other_effects = " - ".join(name for name in ("mf", "uf", "gf") if name != effect)
    return f"""step_{step + 1} AS MATERIALIZED (
    SELECT * REPLACE (sum(x - {other_effects}) OVER same_key / ({shrinkage} + count(*) OVER same_key) AS {effect})
    FROM step_{step} WINDOW same_key AS (PARTITION BY {key}))"""


FIT_RATING_MODEL = build_statement(
    STORED_CTE, fit("stored"), f"SELECT * FROM {coefficients('model')}"
)

MOVIE_EFFECTS = build_statement(
    STORED_CTE,
    """
SELECT movie_id, count(*) AS n, avg(rating) AS mean_rating, any_value(mean) AS br, avg(rating - mean) AS mf
FROM (SELECT *, avg(rating) OVER () AS mean FROM stored) GROUP BY movie_id""",
)

USER_EFFECTS = build_statement(
    STORED_CTE,
    """
SELECT user_id, count(*) AS n, sum(x) AS total, avg(x) AS uf_raw, sum(x) / (5 + count(*)) AS uf
FROM (SELECT user_id, rating - avg(rating) OVER (PARTITION BY movie_id) AS x FROM stored) GROUP BY user_id""",
)

USER_GENRE_EFFECTS = build_statement(
    STORED_CTE,
    fit("stored"),
    fit("stored", standard_effects(0, 0), "raw"),
    """
SELECT guk, split_part(guk, ' ', 1)::BIGINT AS user_id, model_gf.n, raw_gf.gf AS gf_raw, model_gf.gf
FROM model_gf JOIN raw_gf USING (guk)""",
)

REFRESH_MODEL = build_statement(
    STORED_CTE,
    FEED_CTE,
    f"together AS (SELECT {RATING_COLUMNS}, guk FROM stored UNION ALL SELECT {RATING_COLUMNS}, guk FROM feed)",
    fit("stored", name="earlier"),
    fit("together", name="later"),
    f"""
SELECT l.*, e.coefficient AS old_coefficient
FROM {coefficients("later")} l LEFT JOIN {coefficients("earlier")} e USING (effect, effect_key)""",
)

BACKFIT_EFFECTS = build_statement(
    STORED_CTE,
    """step_0 AS (
    SELECT user_id, movie_id, guk, rating - avg(rating) OVER () AS x, 0e0 AS mf, 0e0 AS uf, 0e0 AS gf FROM stored)""",
    *(_backfitting_step(step) for step in range(30)),
    union(
        f"""SELECT '{effect}' AS effect, {key}::VARCHAR AS effect_key, first_round, coefficient
FROM (SELECT {key}, any_value({effect}) AS first_round FROM step_3 GROUP BY {key})
JOIN (SELECT {key}, any_value({effect}) AS coefficient FROM step_30 GROUP BY {key}) USING ({key})"""
        for effect, key, _ in standard_effects()
    ),
)

_IS_BEFORE_CUTOFF = "epoch_us(logged_at) < epoch_us(TIMESTAMP '2025-01-22')"

RETRAIN_AND_PUBLISH = build_statement(
    STORED_CTE,
    FEED_CTE,
    CURRENT_RATINGS_CTES.replace(
        "rating_feed", f"(SELECT * FROM rating_feed WHERE {_IS_BEFORE_CUTOFF})"
    ),
    enriched_cte("corrected", "current_ratings"),
    f"trial AS (SELECT * FROM feed WHERE NOT {_IS_BEFORE_CUTOFF})",
    f"""models AS MATERIALIZED (
    SELECT 'serving' AS model_name, (SELECT count(*) FROM stored) AS n_train, {rmse_subquery("stored", "trial")} AS rmse
    UNION ALL SELECT 'candidate', (SELECT count(*) FROM corrected), {rmse_subquery("corrected", "trial")})""",
    """
SELECT model_name, n_train, (SELECT count(*) FROM trial) AS n_trial, rmse,
    model_name = (SELECT if(count(rmse) = 2, first(model_name ORDER BY round(rmse, 9), model_name DESC), 'serving')
        FROM models) AS published
FROM models""",
)

_PRECEDING_WINDOW = (
    "ORDER BY rated_at GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)

POINT_IN_TIME_FEATURES = build_statement(
    STORED_CTE,
    f"""of_movie AS (
    SELECT *, count(*) OVER movie AS n_movie, avg(rating) OVER ({_PRECEDING_WINDOW}) AS br,
        coalesce(avg(rating) OVER movie - br, 0) AS mf
    FROM stored WINDOW movie AS (PARTITION BY movie_id {_PRECEDING_WINDOW}))""",
    f"""of_user AS (
    SELECT *, count(*) OVER past AS n_user, coalesce(sum(rating - br - mf) OVER past, 0) / (5 + n_user) AS uf
    FROM of_movie WINDOW past AS (PARTITION BY user_id {_PRECEDING_WINDOW}))""",
    f"""of_cell AS (
    SELECT *, count(*) OVER past AS n_guk, coalesce(sum(rating - br - mf - uf) OVER past, 0) / (5 + n_guk) AS gf
    FROM of_user WINDOW past AS (PARTITION BY guk {_PRECEDING_WINDOW}))""",
    "SELECT user_id, movie_id, rating, rated_at, n_movie, n_user, n_guk, br, mf, uf, gf FROM of_cell",
)
