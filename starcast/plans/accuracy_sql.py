"""Reference SQL for the accuracy queries. Each metric is computed from a separate fit and row-level scores."""

from starcast.plans import diagnosis_sql, exploration_sql, holdouts_sql, tuning_sql
from starcast.plans.common_sql import (
    HOLDOUT_CTES,
    IN_CALENDAR,
    INNER_SPLIT_CTES,
    PAIR_FOLD,
    RATING_COLUMNS,
    RATING_DAY,
    RMSE,
    STAGED_RESIDUALS_CTE,
    STORED_CTE,
    SCORE_COLUMNS,
    rmse_subquery,
    fit,
    holdout,
    score,
    standard_effects,
    build_statement,
    union,
)

FINAL_MODEL_RMSE = build_statement(
    HOLDOUT_CTES,
    fit("train"),
    score("split"),
    f"SELECT dataset, count(*) AS n, {RMSE} AS rmse FROM scored GROUP BY dataset",
)

RMSE_BY_STAGE = build_statement(
    HOLDOUT_CTES,
    fit("train", standard_effects(0, 0)),
    score("split"),
    STAGED_RESIDUALS_CTE,
    f"SELECT stage, dataset, count(*) AS n, {RMSE} AS rmse FROM staged GROUP BY stage, dataset",
)

OVERFIT_CHECK = build_statement(
    INNER_SPLIT_CTES,
    fit("inner_train", standard_effects(0, 0)),
    score("inner_split"),
    STAGED_RESIDUALS_CTE,
    """
SELECT stage, sqrt(avg(resid * resid) FILTER (dataset = 'inner_train')) AS train_rmse,
    sqrt(avg(resid * resid) FILTER (dataset = 'inner_test')) AS test_rmse, test_rmse - train_rmse AS gap
FROM (SELECT unnest(['br', 'mf', 'uf', 'gf']) AS stage) LEFT JOIN staged USING (stage) GROUP BY stage""",
)

ERROR_SUMMARY = build_statement(
    HOLDOUT_CTES,
    fit("train"),
    score("validation"),
    f"""
SELECT {RMSE} AS rmse, 2 * rmse AS error_band, rmse / avg(rating) AS cv, 0.8649::DOUBLE AS target,
    rmse < 0.8649 AS meets_target
FROM scored HAVING count(*) > 0""",
)

SCORE_VALIDATION_ROWS = build_statement(
    HOLDOUT_CTES,
    fit("train"),
    score("validation"),
    f"SELECT {RATING_COLUMNS}, title, genres, guk, {SCORE_COLUMNS} FROM scored",
)

BASELINE_RMSE_BY_MOVIE = build_statement(
    STORED_CTE,
    """
SELECT movie_id, count(*) AS n, count(*) FILTER (rating IS NULL OR isnan(rating)) AS n_missing, br,
    if(n_missing = 0, sqrt(avg((rating - br) * (rating - br))), NULL) AS rmse
FROM (SELECT *, (SELECT avg(rating) FROM stored) AS br FROM ratings)
WHERE movie_id IS NOT NULL GROUP BY movie_id, br""",
)

CROSS_VALIDATE_MODEL = build_statement(
    STORED_CTE,
    f"folded AS MATERIALIZED (SELECT *, {PAIR_FOLD} AS part FROM stored)",
    union(
        build_statement(
            fit(f"(SELECT * FROM folded WHERE part <> {fold})"),
            score("folded"),
            f"""
SELECT {fold} AS fold, count(*) FILTER (part <> {fold}) AS n_train, count(*) FILTER (part = {fold}) AS n_test,
    sqrt(avg(resid * resid) FILTER (part <> {fold})) AS train_rmse,
    sqrt(avg(resid * resid) FILTER (part = {fold})) AS test_rmse
FROM scored HAVING n_train > 0 AND n_test > 0""",
        )
        for fold in range(5)
    ),
)

HOLDOUT_SEED_STABILITY = build_statement(
    STORED_CTE,
    "seeds AS ({})".format(
        union(
            build_statement(
                holdout(seed),
                f"""
SELECT {seed} AS seed, (SELECT count(*) FROM train) AS n_train, (SELECT count(*) FROM validation) AS n_validation,
    {rmse_subquery("train", "validation")} AS rmse""",
            )
            for seed in range(1, 6)
        )
    ),
    "SELECT *, rmse < 0.8649 AS meets_target FROM seeds",
)

YEARLY_BACKTEST = build_statement(
    STORED_CTE,
    f"""
dated AS (SELECT *, year({RATING_DAY})::INT AS rating_year FROM stored WHERE {IN_CALENDAR}),
repeated AS (
    SELECT *, if(rating_year < test_year, rating, NULL) AS known
    FROM dated JOIN (SELECT DISTINCT rating_year AS test_year FROM dated) ON rating_year <= test_year),
with_br AS (SELECT *, avg(known) OVER (PARTITION BY test_year) AS br FROM repeated),
with_mf AS (SELECT *, coalesce(avg(known - br) OVER (PARTITION BY test_year, movie_id), 0) AS mf FROM with_br),
with_uf AS (
    SELECT *, coalesce(sum(known - br - mf) OVER w / (5 + count(known) OVER w), 0) AS uf
    FROM with_mf WINDOW w AS (PARTITION BY test_year, user_id)),
with_gf AS (
    SELECT *, coalesce(sum(known - br - mf - uf) OVER w / (5 + count(known) OVER w), 0) AS gf
    FROM with_uf WINDOW w AS (PARTITION BY test_year, guk))""",
    """
SELECT test_year, count(known) AS n_train, count(*) - count(known) AS n_test,
    sqrt(avg(pow(rating - br - mf - uf - gf, 2)) FILTER (known IS NULL)) AS rmse,
    sqrt(avg(pow(rating - br, 2)) FILTER (known IS NULL)) AS baseline_rmse
FROM with_gf GROUP BY test_year HAVING n_train > 0""",
)

ANALYSIS_REPORT = build_statement(
    f"columns_of_train AS ({exploration_sql.TRAINING_SET_PROFILE})",
    f"gaps AS ({OVERFIT_CHECK})",
    f"""
SELECT 'profile' AS section, 'rows' AS item, 'train' AS dataset, max(n_rows)::DOUBLE AS figure FROM columns_of_train
UNION ALL SELECT 'profile', column_name, 'train', n_distinct FROM columns_of_train
    WHERE column_name IN ('user_id', 'movie_id', 'genres')
UNION ALL SELECT 'stages', stage, dataset, rmse FROM ({RMSE_BY_STAGE})
UNION ALL SELECT 'overfit', stage, 'inner_train', train_rmse FROM gaps
UNION ALL SELECT 'overfit', stage, 'inner_test', test_rmse FROM gaps
UNION ALL SELECT 'residual', 'largest', 'inner_test', resid FROM ({diagnosis_sql.TOP_RESIDUALS}) WHERE place = 1
UNION ALL SELECT 'sweep_uf', reg_param::VARCHAR, 'inner_test', rmse FROM ({tuning_sql.SWEEP_USER_LAMBDA})
UNION ALL SELECT 'sweep_gf', reg_param::VARCHAR, 'inner_test', rmse FROM ({tuning_sql.SWEEP_USER_GENRE_LAMBDA})
UNION ALL SELECT 'final', 'rmse', dataset, rmse FROM ({FINAL_MODEL_RMSE})""",
)

REPORT_FROM_SAVED_SPLITS = ANALYSIS_REPORT.replace(
    HOLDOUT_CTES, holdouts_sql.SAVED_SPLITS_CTES
)
