"""Reference SQL for the expected final results of `tarn.queries.streams`."""

from tarn.queries.common_sql import (
    ATTRIBUTES,
    HOUR,
    LANDING_TIME,
    LANDED_MESSAGE,
    WITH_TABLES,
)

SILVER_WITHOUT_LOAD_TIMES = f"{WITH_TABLES} SELECT * EXCLUDE (ingest_dts) FROM refined"

FIRST_DELIVERIES = f"""{WITH_TABLES}
FROM raw QUALIFY row_number() OVER (PARTITION BY kafka_partition, kafka_offset ORDER BY {HOUR}) = 1
"""

VAULT_ROWS_ADDED_FROM_RAW = f"""{WITH_TABLES},
seen AS (
    SELECT uuid, sha256(uuid) AS user_hk, sha256(concat_ws('|', {ATTRIBUTES})) AS hashdiff
    FROM parsed)
SELECT 'hub_user' AS table_name, user_hk, NULL::VARCHAR AS hashdiff, uuid AS user_bk
FROM seen ANTI JOIN hub ON seen.user_hk IS NOT DISTINCT FROM hub.user_hk
UNION
SELECT 'sat_user_profile', user_hk, hashdiff, NULL FROM seen ANTI JOIN satellite s
ON seen.user_hk IS NOT DISTINCT FROM s.user_hk AND seen.hashdiff = s.hashdiff
"""

MART_FROM_RAW = f"""{WITH_TABLES}
SELECT country, gender, count(*) AS users_count FROM refined GROUP BY ALL
"""

EVENT_HOUR_COUNTS = f"""{WITH_TABLES}
SELECT date_trunc('hour', kafka_timestamp) AS window_start, country, count(*) AS n_messages
FROM refined WHERE {LANDING_TIME} BETWEEN window_start AND window_start + INTERVAL 2 HOUR GROUP BY ALL
"""

USER_STATE = f"""{WITH_TABLES},
sightings AS (
    SELECT uuid, count(*) AS n_rows, min(kafka_timestamp) AS first_seen,
        max(kafka_timestamp) AS last_seen
    FROM silver GROUP BY ALL)
SELECT sightings.*, email, country, city FROM sightings JOIN latest USING (uuid)
"""

_CHANGED_NAMES = ", ".join(
    f"CASE WHEN {name} IS DISTINCT FROM lag({name}) OVER by_user THEN '{name}' END"
    for name in ATTRIBUTES.split(", ")
)

PROFILE_CHANGE_EVENTS = f"""{WITH_TABLES}
SELECT {LANDED_MESSAGE}, uuid, if(row_number() OVER by_user = 1, 'new', 'changed') AS change_kind,
    if(change_kind = 'new', '', concat_ws(',', {_CHANGED_NAMES})) AS changed_columns
FROM silver WHERE uuid IS NOT NULL
WINDOW by_user AS (
    PARTITION BY uuid ORDER BY {HOUR}, kafka_timestamp NULLS FIRST, kafka_partition, kafka_offset)
QUALIFY change_kind = 'new' OR changed_columns <> ''
"""
