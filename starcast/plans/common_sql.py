"""Common table expressions (CTEs) shared by the reference SQL statements (DuckDB dialect)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

RATING_COLUMNS = "user_id, movie_id, rating, rated_at"
IS_ON_SCALE = "rating IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)"
HAS_KEYS = "user_id IS NOT NULL AND movie_id IS NOT NULL AND rated_at IS NOT NULL"
IS_VALID = f"coalesce({HAS_KEYS} AND {IS_ON_SCALE}, false)"
GUK = "coalesce(user_id::VARCHAR, 'NA') || ' ' || coalesce(genres, 'NA')"
IN_CALENDAR = "rated_at BETWEEN 0 AND 253402300799"
RATING_DAY = (
    f"(DATE '1970-01-01' + (CASE WHEN {IN_CALENDAR} THEN rated_at // 86400 END)::INT)"
)
RELEASE_YEAR = (
    r"try_cast(regexp_extract(title, '\(([0-9]{4})\)[ \t\n\v\f\r]*$', 1) AS INT)"
)
SINGLE_GENRES = (
    "list_distinct([name FOR name IN string_split(genres, '|') IF name <> ''])"
)
PAIR_FOLD = "(('0x' || md5(user_id || ':' || movie_id)[:8])::BIGINT % 5)::INT"
RMSE = "sqrt(avg(resid * resid))"
SCORE_COLUMNS = "br, mf, uf, gf, fcast_rating, resid"


def build_statement(*parts: str) -> str:
    """Build a statement from CTEs followed by a final SELECT."""
    return "WITH RECURSIVE\n" + ",\n".join(parts[:-1]) + "\n" + parts[-1]


def enriched_cte(name: str, source: str) -> str:
    """Build a CTE that adds the movie's title and genres and the user-genre key (`guk`) to each row."""
    return f"""{name} AS MATERIALIZED (
    SELECT r.*, title, genres, {GUK} AS guk FROM {source} r LEFT JOIN movies USING (movie_id))"""


def digest(seed: int) -> str:
    """Build an expression for the seeded MD5 hash of a rating."""
    return (
        f"md5(concat_ws(':', {seed}, user_id, movie_id, rated_at, (rating * 2)::INT))"
    )


def draw(
    name: str, source: str, stratify_by: str, sample_tenths: int, seed: int
) -> str:
    """Build stratified sampling CTEs that add each row's `stratum` and a `drawn` flag for sampled rows."""
    return f"""
{name}_cuts AS (
    SELECT DISTINCT cut FROM (SELECT unnest(quantile_cont({stratify_by}, [0.25, 0.5, 0.75])) AS cut FROM {source})
    WHERE cut > (SELECT min({stratify_by}) FROM {source})),
{name}_ranges AS (SELECT *, (SELECT count(*) FROM {name}_cuts WHERE cut < {stratify_by}) AS cuts_below FROM {source}),
{name} AS MATERIALIZED (
    SELECT * EXCLUDE (cuts_below), dense_rank() OVER (ORDER BY cuts_below)::INT AS stratum,
        row_number() OVER (PARTITION BY cuts_below ORDER BY {digest(seed)}, guk)
            <= (count(*) OVER (PARTITION BY cuts_below) * {sample_tenths} + 9) // 10 AS drawn
    FROM {name}_ranges)"""


def holdout(seed: int = 1) -> str:
    """Build the `split`, `train` and `validation` CTEs from `stored`."""
    return f"""{draw("outer_draw", "stored", "rating", 1, seed)},
judged AS (
    SELECT *,
        user_id IN (SELECT user_id FROM outer_draw WHERE NOT drawn) AS user_seen,
        movie_id IN (SELECT movie_id FROM outer_draw WHERE NOT drawn) AS movie_seen
    FROM outer_draw),
split AS MATERIALIZED (
    SELECT if(drawn AND user_seen AND movie_seen, 'validation', 'train') AS dataset, {RATING_COLUMNS}, title, genres, guk
    FROM judged),
train AS (SELECT * EXCLUDE (dataset) FROM split WHERE dataset = 'train'),
validation AS (SELECT * EXCLUDE (dataset) FROM split WHERE dataset = 'validation')"""


def standard_effects(
    user_lambda: float | str = 5,
    guk_lambda: float | str = 5,
    movie_lambda: float | str = 0,
) -> list[tuple[str, str, float | str]]:
    """Return the standard effects as (name, key, lambda) tuples."""
    return [
        ("mf", "movie_id", movie_lambda),
        ("uf", "user_id", user_lambda),
        ("gf", "guk", guk_lambda),
    ]


def fit(
    source: str, effects: Sequence[tuple] = standard_effects(), name: str = "model"
) -> str:
    """Build the `<name>_br` CTE and one `<name>_<effect>` CTE per effect, fitted sequentially on `source`."""
    ctes = [
        f"{name}_br AS (SELECT count(*) AS n, avg(rating) AS br FROM {source})",
        f"{name}_0 AS (SELECT *, rating - (SELECT br FROM {name}_br) AS resid FROM {source})",
    ]
    for step, (effect, key, reg_param) in enumerate(effects):
        ctes += [
            f"""{name}_{effect} AS MATERIALIZED (
    SELECT {key}, count(*) AS n, sum(resid) / ({reg_param} + count(*)) AS {effect}
    FROM {name}_{step} GROUP BY {key})""",
            f"""{name}_{step + 1} AS (
    SELECT r.* REPLACE (resid - {effect} AS resid) FROM {name}_{step} r JOIN {name}_{effect} USING ({key}))""",
        ]
    return ",\n".join(ctes)


def score(
    source: str,
    effects: Sequence[tuple] = standard_effects(),
    model: str = "model",
    name: str = "scored",
) -> str:
    """Build the scoring CTEs.

    `<name>_terms` has null effects for unseen keys; `<name>` fills them with 0 and adds the residual.
    """
    effect_names = [effect for effect, _, _ in effects]
    joins = " ".join(
        f"LEFT JOIN {model}_{effect} USING ({key})" for effect, key, _ in effects
    )
    effect_sum = " + ".join(f"coalesce({effect}, 0)" for effect in effect_names)
    filled_effects = ", ".join(
        f"coalesce({effect}, 0) AS {effect}" for effect in effect_names
    )
    return f"""
{name}_terms AS (
    SELECT r.*, {", ".join(effect_names)}, br + {effect_sum} AS fcast_rating
    FROM (SELECT *, (SELECT br FROM {model}_br) AS br FROM {source}) r {joins}),
{name} AS (SELECT * REPLACE ({filled_effects}), rating - fcast_rating AS resid FROM {name}_terms)"""


def rmse_subquery(
    train: str, test: str, effects: Sequence[tuple] = standard_effects()
) -> str:
    """Build a scalar subquery that fits a separate model on `train` and returns its RMSE on `test`."""
    return f"({build_statement(fit(train, effects), score(test, effects), f'SELECT {RMSE} FROM scored')})"


def coefficients(model: str) -> str:
    """Build a subquery that returns all coefficients of a standard model in one table."""
    return f"""(
    SELECT 'br' AS effect, '' AS effect_key, n, br AS coefficient FROM {model}_br WHERE n > 0
    UNION ALL SELECT 'mf', movie_id::VARCHAR, n, mf FROM {model}_mf
    UNION ALL SELECT 'uf', user_id::VARCHAR, n, uf FROM {model}_uf
    UNION ALL SELECT 'gf', guk, n, gf FROM {model}_gf)"""


def union(selects: Iterable[str]) -> str:
    """Combine SELECT statements with UNION ALL."""
    return "\nUNION ALL ".join(f"({select})" for select in selects)


def profile(source: str) -> str:
    """Build a SELECT that profiles enriched ratings, with one row per column."""
    types = {"rating": "double", "title": "string", "genres": "string"}
    return union(
        f"""SELECT '{name}' AS column_name, '{types.get(name, "bigint")}' AS data_type, count(*) AS n_rows,
    6 AS n_columns, count(*) - count({name}) AS n_null, count(DISTINCT [{name}]) AS n_distinct FROM {source}"""
        for name in ("user_id", "movie_id", "rating", "rated_at", "title", "genres")
    )


def parsed_ratings(source: str) -> str:
    """Build the `parsed_ratings` CTE (each line's status and parsed values) and `good_ratings` (valid rows only)."""
    return rf"""
rating_fields AS (
    SELECT *, [trim(field, ' ') FOR field IN string_split(replace(raw_line, '::', chr(9)), chr(9))] AS f
    FROM {source}),
rating_shapes AS (
    SELECT *, len(f) = 4 AND regexp_full_match(f[1], '[0-9]{{1,18}}') AND regexp_full_match(f[2], '[0-9]{{1,18}}')
        AND regexp_full_match(f[3], '[0-9]+(\.[0-9]+)?') AND regexp_full_match(f[4], '[0-9]{{1,18}}') AS is_numeric
    FROM rating_fields),
rating_values AS (
    SELECT *,
        if(is_numeric, try_cast(f[1] AS BIGINT), NULL) AS user_id,
        if(is_numeric, try_cast(f[2] AS BIGINT), NULL) AS movie_id,
        if(is_numeric, try_cast(f[3] AS DOUBLE), NULL) AS rating,
        if(is_numeric, try_cast(f[4] AS BIGINT), NULL) AS rated_at
    FROM rating_shapes),
parsed_ratings AS (
    SELECT *, CASE WHEN len(f) <> 4 THEN 'field_count' WHEN NOT is_numeric THEN 'bad_number'
        WHEN NOT {IS_ON_SCALE} THEN 'off_scale' ELSE 'ok' END AS status
    FROM rating_values),
good_ratings AS (SELECT {RATING_COLUMNS} FROM parsed_ratings WHERE status = 'ok')"""


def parsed_movies(source: str, dedup_order: str = "line_id DESC") -> str:
    """Build the `parsed_movies` CTE (parsed catalog lines) and `delivered_movies` (the latest record per movie)."""
    return f"""
movie_fields AS (SELECT *, string_split(raw_line, '::') AS f FROM {source}),
parsed_movies AS (
    SELECT *, f[1] AS id_text,
        if(regexp_full_match(f[1], ' *[0-9]{{1,18}} *'), try_cast(f[1] AS BIGINT), NULL) AS movie_id,
        coalesce(f[2], '') AS title, coalesce(array_to_string(f[3:], '::'), '') AS genres
    FROM movie_fields),
delivered_movies AS (
    SELECT movie_id, title, genres FROM parsed_movies WHERE movie_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY {dedup_order}) = 1)"""


STORED_CTE = enriched_cte("stored", f"(SELECT * FROM ratings WHERE {IS_VALID})")
FEED_CTE = enriched_cte(
    "feed", f"(SELECT DISTINCT * FROM rating_feed WHERE op = 'rate' AND {IS_VALID})"
)
REQUESTS_CTE = enriched_cte(
    "requests", "(SELECT DISTINCT *, NULL::DOUBLE AS rating FROM score_requests)"
)
HOLDOUT_CTES = f"{STORED_CTE},{holdout()}"
INNER_SPLIT_CTES = f"""{HOLDOUT_CTES},{draw("inner_draw", "train", "movie_id", 3, 42)},
inner_split AS (SELECT if(drawn, 'inner_test', 'inner_train') AS dataset, {RATING_COLUMNS}, guk FROM inner_draw),
inner_train AS (SELECT * FROM inner_split WHERE dataset = 'inner_train'),
inner_test AS (SELECT * FROM inner_split WHERE dataset = 'inner_test')"""
SCORED_FEED_CTES = f"{STORED_CTE},\n{FEED_CTE},\n{fit('stored')},{score('feed')}"
SCORED_REQUESTS_CTES = (
    f"{STORED_CTE},\n{REQUESTS_CTE},\n{fit('stored')},{score('requests')}"
)
STAGED_RESIDUALS_CTE = """staged AS (
    SELECT dataset, unnest(['br', 'mf', 'uf', 'gf']) AS stage,
        rating - unnest([br, br + mf, br + mf + uf, br + mf + uf + gf]) AS resid
    FROM scored)"""
CURRENT_RATINGS_CTES = f"""
entries AS (
    SELECT {RATING_COLUMNS}, 'stored' AS origin, 0 AS event_id FROM ratings WHERE {IS_VALID}
    UNION ALL
    SELECT user_id, movie_id, if(op = 'rate', rating, NULL), rated_at, 'feed', event_id FROM rating_feed
    WHERE {HAS_KEYS} AND (op = 'delete' OR op = 'rate' AND {IS_ON_SCALE})),
current_ratings AS (
    SELECT {RATING_COLUMNS}, origin FROM entries
    QUALIFY rating IS NOT NULL AND 1 = row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY rated_at DESC, origin = 'feed' DESC, event_id DESC, rating DESC))"""
NEIGHBORS_CTES = """
user_means AS (SELECT user_id, sum(rating) / count(*) AS user_mean FROM stored GROUP BY user_id),
centered AS MATERIALIZED (
    SELECT user_id, movie_id, sum(rating) / count(*) - any_value(user_mean) AS x
    FROM stored JOIN user_means USING (user_id) GROUP BY user_id, movie_id),
cosines AS (
    SELECT a.movie_id, b.movie_id AS neighbor_id, count(*) AS n_common,
        sum(a.x * b.x) / nullif(sqrt(sum(a.x * a.x) * sum(b.x * b.x)), 0) AS similarity
    FROM centered a JOIN centered b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id HAVING count(*) >= 10),
neighbors AS (
    SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, neighbor_id)::INT AS place
    FROM cosines WHERE round(similarity, 9) > 0 QUALIFY place <= 10)"""
