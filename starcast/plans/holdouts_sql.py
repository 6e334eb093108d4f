"""Reference SQL for the holdout queries."""

from starcast.plans.common_sql import (
    HOLDOUT_CTES,
    INNER_SPLIT_CTES,
    IS_VALID,
    RATING_COLUMNS,
    build_statement,
)
from starcast.plans.ingestion_sql import LOAD_SAVED_SPLITS

# Replaces HOLDOUT_CTES in queries that use the splits saved by the legacy tool.
SAVED_SPLITS_CTES = f"""
split AS MATERIALIZED (
    SELECT string_split(file_name, '/')[-1][:-5] AS dataset, regexp_extract(file_name, '(?s)^(.*)/', 1) AS folder, *
    FROM ({LOAD_SAVED_SPLITS})
    WHERE {IS_VALID} AND string_split(file_name, '/')[-1] IN ('train.csv', 'validation.csv')),
train AS (SELECT * EXCLUDE (dataset) FROM split WHERE dataset = 'train'),
validation AS (SELECT * EXCLUDE (dataset) FROM split WHERE dataset = 'validation')"""

HOLDOUT_SPLIT = build_statement(HOLDOUT_CTES, "SELECT * FROM split")

SAVE_AND_RELOAD_SPLITS = HOLDOUT_SPLIT

AUDIT_SAVED_SPLITS = build_statement(
    SAVED_SPLITS_CTES,
    f"""
SELECT folder, count(*) FILTER (dataset = 'train') AS n_train, count(*) - n_train AS n_validation,
    n_validation / count(*) AS validation_share,
    (SELECT count(*) FROM validation v ANTI JOIN train USING (folder, user_id) WHERE v.folder = s.folder)
        AS n_unseen_user,
    (SELECT count(*) FROM validation v ANTI JOIN train USING (folder, movie_id) WHERE v.folder = s.folder)
        AS n_unseen_movie,
    (SELECT count(*) FROM validation v SEMI JOIN train USING (folder, {RATING_COLUMNS}) WHERE v.folder = s.folder) AS n_leaked
FROM split s GROUP BY folder""",
)

HOLDOUT_REPAIR_AUDIT = build_statement(
    HOLDOUT_CTES,
    f"""
SELECT {RATING_COLUMNS}, CASE WHEN movie_seen THEN 'user' WHEN user_seen THEN 'movie' ELSE 'both' END AS reason
FROM judged WHERE drawn AND NOT (user_seen AND movie_seen)""",
)

TUNING_SPLIT = build_statement(
    INNER_SPLIT_CTES, f"SELECT dataset, {RATING_COLUMNS} FROM inner_split"
)
