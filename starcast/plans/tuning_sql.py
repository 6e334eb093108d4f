"""Reference SQL for the tuning queries. Each grid point is fitted and scored at row level."""

from starcast.plans.common_sql import (
    HOLDOUT_CTES,
    INNER_SPLIT_CTES,
    rmse_subquery,
    standard_effects,
    build_statement,
)

_LAMBDA_GRID = "range(1, 11)"
_DISABLED_EFFECT_GRID = "['infinity'::DOUBLE]"


def _grid_search_cte(
    name: str, movie: str = "[0]", user: str = "[5]", guk: str = "[5]"
) -> str:
    """Build CTE `<name>` with the inner test `rmse` for each combination (`m`, `u`, `g`) of the three lambda lists."""
    return f"""
{name}_rows AS (
    SELECT *, if(dataset = 'inner_train', rating, NULL) AS known, (SELECT avg(rating) FROM inner_train) AS br
    FROM (SELECT *, unnest({guk}) AS g FROM (SELECT *, unnest({user}) AS u
        FROM (SELECT *, unnest({movie}) AS m FROM (SELECT 1) LEFT JOIN inner_split ON true)))),
{name}_mf AS (
    SELECT *, coalesce(sum(known - br) OVER w / (m + count(known) OVER w), 0) AS mf
    FROM {name}_rows WINDOW w AS (PARTITION BY m, u, g, movie_id)),
{name}_uf AS (
    SELECT *, coalesce(sum(known - br - mf) OVER w / (u + count(known) OVER w), 0) AS uf
    FROM {name}_mf WINDOW w AS (PARTITION BY m, u, g, user_id)),
{name}_gf AS (
    SELECT *, coalesce(sum(known - br - mf - uf) OVER w / (g + count(known) OVER w), 0) AS gf
    FROM {name}_uf WINDOW w AS (PARTITION BY m, u, g, guk)),
{name} AS MATERIALIZED (
    SELECT m, u, g, sqrt(avg(pow(rating - br - mf - uf - gf, 2))) AS rmse,
        row_number() OVER (ORDER BY round(rmse, 9), m, u, g) = 1 AS is_best
    FROM {name}_gf WHERE known IS NULL GROUP BY m, u, g)"""


SWEEP_USER_LAMBDA = build_statement(
    INNER_SPLIT_CTES,
    _grid_search_cte("curve", user=_LAMBDA_GRID, guk=_DISABLED_EFFECT_GRID),
    "SELECT u::INT AS reg_param, rmse FROM curve",
)

SWEEP_USER_GENRE_LAMBDA = build_statement(
    INNER_SPLIT_CTES,
    _grid_search_cte("curve", guk=_LAMBDA_GRID),
    "SELECT g::INT AS reg_param, rmse FROM curve",
)

SWEEP_MOVIE_LAMBDA = build_statement(
    INNER_SPLIT_CTES,
    _grid_search_cte("curve", movie="range(11)"),
    "SELECT m::INT AS reg_param, rmse FROM curve",
)

BEST_LAMBDA = build_statement(
    INNER_SPLIT_CTES,
    _grid_search_cte("user_curve", user=_LAMBDA_GRID, guk=_DISABLED_EFFECT_GRID),
    _grid_search_cte("guk_curve", guk=_LAMBDA_GRID),
    """
SELECT 'uf' AS effect, u::INT AS reg_param, rmse, is_best FROM user_curve
UNION ALL SELECT 'gf', g::INT, rmse, is_best FROM guk_curve""",
)

LAMBDA_GRID_SEARCH = build_statement(
    INNER_SPLIT_CTES,
    _grid_search_cte("surface", user=_LAMBDA_GRID, guk=_LAMBDA_GRID),
    "SELECT u::INT AS lambda_user, g::INT AS lambda_guk, rmse, is_best FROM surface",
)

_TUNED_MODEL = standard_effects("(SELECT u FROM chosen)", "(SELECT g FROM chosen)")
TUNE_AND_REFIT = build_statement(
    INNER_SPLIT_CTES,
    _grid_search_cte("user_curve", user=_LAMBDA_GRID, guk=_DISABLED_EFFECT_GRID),
    _grid_search_cte(
        "guk_curve", user="(SELECT [u] FROM user_curve WHERE is_best)", guk=_LAMBDA_GRID
    ),
    "chosen AS (SELECT * FROM guk_curve WHERE is_best)",
    f"""
SELECT u::INT AS lambda_user, g::INT AS lambda_guk, {rmse_subquery("train", "train", _TUNED_MODEL)} AS train_rmse,
    {rmse_subquery("train", "validation", _TUNED_MODEL)} AS validation_rmse
FROM chosen""",
)

LAMBDA_SIGNIFICANCE = build_statement(
    INNER_SPLIT_CTES,
    _grid_search_cte("tried", user="[2, 5, 8]", guk="[2, 5, 8]"),
    """losses AS MATERIALIZED (
    SELECT u, g, user_id, count(*) AS n, sum(pow(rating - br - mf - uf - gf, 2)) AS loss
    FROM tried_gf WHERE known IS NULL GROUP BY u, g, user_id)""",
    """paired AS (
    SELECT c.*, i.loss - c.loss AS saved, sum(i.loss - c.loss) OVER w / sum(c.n) OVER w AS mean_saved
    FROM losses c JOIN losses i ON c.user_id = i.user_id AND i.u = 5 AND i.g = 5
    WHERE (c.u = 5) <> (c.g = 5) WINDOW w AS (PARTITION BY c.u, c.g))""",
    """gains AS (
    SELECT u::DOUBLE AS lambda_user, g::DOUBLE AS lambda_guk, sqrt(sum(loss) / sum(n)) AS rmse,
        any_value(mean_saved) AS gain, stddev_samp(saved - n * mean_saved) * sqrt(count(*)) / sum(n) AS standard_error
    FROM paired GROUP BY u, g)""",
    """SELECT *, CASE WHEN gain > 1.96 * standard_error THEN 'better' WHEN gain < -1.96 * standard_error THEN 'worse'
    ELSE 'undecided' END AS verdict FROM gains""",
)

ESTIMATE_LAMBDAS = build_statement(
    HOLDOUT_CTES,
    "deviations AS (SELECT user_id, guk, rating - avg(rating) OVER (PARTITION BY movie_id) AS x FROM train)",
    """nested AS (
    SELECT *, avg(x) OVER () AS mean, avg(x) OVER u AS user_mean, avg(x) OVER c AS cell_mean,
        count(*) OVER u AS user_n, count(*) OVER c AS cell_n
    FROM deviations WINDOW u AS (PARTITION BY user_id), c AS (PARTITION BY guk))""",
    """squares AS (
    SELECT count(*) AS n, count(DISTINCT guk) AS cells, count(DISTINCT user_id) AS users,
        sum(pow(x - cell_mean, 2)) AS within_cells, sum(pow(cell_mean - user_mean, 2)) AS between_cells,
        sum(pow(user_mean - mean, 2)) AS between_users,
        avg(user_n) AS user_size, avg(cell_n) AS cell_size, sum(cell_n / user_n) AS shares
    FROM nested)""",
    """components AS (
    SELECT within_cells / (n - cells) AS noise,
        (between_cells - (cells - users) * noise) / (n - shares) AS of_cells, greatest(of_cells, 0) AS gf,
        greatest((between_users - (shares - cell_size) * of_cells - (users - 1) * noise) / (n - user_size), 0) AS uf
    FROM squares)""",
    """SELECT unnest(['uf', 'gf', 'noise']) AS source, unnest([uf, gf, noise]) AS variance,
    unnest([(gf + noise) / nullif(uf, 0), noise / nullif(gf, 0), NULL]) AS reg_param FROM components""",
)
