"""Reference SQL for the expected results of `tarn.queries.storage`."""

from tarn.queries.common_sql import (
    HOUR,
    LANDING_TIME,
    LANDED_MESSAGE,
    WITH_TABLES,
    normalize_text,
)

ROWS_PER_RAW_FOLDER = f"""{WITH_TABLES}
SELECT printf('raw/topic1/year=%d/month=%02d/day=%02d/hour=%02d/', {HOUR}) AS folder,
    count(*) AS n_rows
FROM raw GROUP BY ALL
"""

HOURS_FROM_PATHS = f"{WITH_TABLES} SELECT path, {HOUR} FROM hour_objects"

LISTED_HOURS = f"""{WITH_TABLES}
SELECT regexp_extract(path, '^(raw/topic1|silver/users)/') AS prefix, {HOUR}, count(*) AS n_objects
FROM hour_objects WHERE prefix <> '' GROUP BY ALL
"""

PENDING_HOURS = f"""{WITH_TABLES},
pending AS (
    SELECT {HOUR} FROM hour_objects WHERE starts_with(path, 'raw/topic1/')
    EXCEPT SELECT {HOUR} FROM hour_objects WHERE starts_with(path, 'silver/users/'))
SELECT *, (row_number() OVER (ORDER BY {HOUR}))::INT AS task_no,
    printf('raw/topic1/year=%d/month=%02d/day=%02d/hour=%02d/', {HOUR}) AS raw_path
FROM pending ORDER BY task_no
"""

UNFINISHED_HOURS = f"""{WITH_TABLES},
objects AS (
    SELECT *, size_bytes > 0 AND NOT regexp_matches('/' || path, '/[_.]') AS is_data
    FROM hour_objects),
written AS (
    SELECT {HOUR}, max(last_modified) FILTER (is_data) AS silver_written
    FROM objects WHERE starts_with(path, 'silver/users/') GROUP BY ALL)
SELECT {HOUR}, if(silver_written IS NULL, 'leftovers_only', 'late_files') AS reason, silver_written,
    count(*) AS n_files, sum(size_bytes)::BIGINT AS n_bytes
FROM objects JOIN written USING ({HOUR})
WHERE starts_with(path, 'raw/topic1/') AND is_data
    AND (silver_written IS NULL OR last_modified > silver_written)
GROUP BY ALL
"""

FOLDER_SIZES = f"""{WITH_TABLES},
beginnings AS (SELECT *, path[1:unnest(range(length(path) + 1))] AS folder FROM listing)
SELECT folder, (length(folder) - length(replace(folder, '/', '')))::INT AS depth,
    count(*) AS n_objects, sum(size_bytes)::BIGINT AS n_bytes,
    count(*) FILTER (size_bytes BETWEEN 1 AND 1048575) AS n_small,
    max(last_modified) AS last_modified
FROM beginnings WHERE folder = '' OR ends_with(folder, '/') GROUP BY ALL
"""

RETENTION_OUTCOMES = f"""{WITH_TABLES},
hours AS (
    SELECT {HOUR}, count(*) AS n_rows,
        count(DISTINCT (kafka_partition, kafka_offset)) FILTER (ingest_dts IS NULL) AS n_unrefined
    FROM raw LEFT JOIN silver USING ({LANDED_MESSAGE}) GROUP BY ALL)
SELECT *, CASE WHEN {LANDING_TIME} >= TIMESTAMP '2026-10-02' THEN 'recent'
    WHEN n_unrefined > 0 THEN 'blocked' ELSE 'expired' END AS outcome,
    if(outcome = 'expired', 0, n_rows) AS n_rows_after
FROM hours
"""

ERASED_ROW_COUNTS = f"""{WITH_TABLES},
personal AS (
    SELECT 'raw_messages' AS table_name, sha256(uuid) AS key, email FROM parsed
    UNION ALL SELECT 'silver_users', user_hk, email FROM hashed
    UNION ALL SELECT 'hub_user', user_hk, NULL FROM hub
    UNION ALL SELECT 'sat_user_profile', user_hk, email FROM satellite),
judged AS (
    SELECT table_name, coalesce(ends_with({normalize_text("email")}, '@qa.example'), false) AS matches,
        if(key IS NULL, matches, bool_or(matches) OVER (PARTITION BY key)) AS erased
    FROM personal)
SELECT table_name, count(erased) AS n_before, count(*) FILTER (erased) AS n_removed,
    count(*) FILTER (NOT erased) AS n_after
FROM unnest(['raw_messages', 'silver_users', 'hub_user', 'sat_user_profile']) AS t(table_name)
LEFT JOIN judged USING (table_name) GROUP BY ALL
"""
