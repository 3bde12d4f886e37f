"""Reference SQL for the queries in `tarn.queries.silver`."""

from tarn.queries.common_sql import (
    ATTRIBUTES,
    HOUR,
    LANDING_TIME,
    LANDED_MESSAGE,
    LOAD_TIME,
    PROFILE,
    PROFILE_TIMESTAMPS,
    PROFILE_STRINGS,
    WITH_TABLES,
)

SILVER_WITH_ONE_HOUR_REBUILT = f"""{WITH_TABLES}
FROM silver WHERE ({HOUR}) <> (2026, 9, 30, 9)
UNION ALL FROM refined WHERE ({HOUR}) = (2026, 9, 30, 9)
"""

SILVER_CAUGHT_UP = f"{WITH_TABLES} FROM caught_up"

SILVER_UNCHANGED = f"{WITH_TABLES} FROM silver"

SILVER_WITH_LATE_HOURS_REBUILT = f"""{WITH_TABLES},
stale AS (
    SELECT DISTINCT {HOUR}
    FROM (FROM raw SEMI JOIN silver USING ({HOUR})) ANTI JOIN silver USING ({LANDED_MESSAGE}))
FROM silver ANTI JOIN stale USING ({HOUR})
UNION ALL FROM refined SEMI JOIN stale USING ({HOUR})
"""

BACKFILLED_FIELDS = f"""{WITH_TABLES}
SELECT DISTINCT {LANDED_MESSAGE}, uuid, document->>'$.login.username' AS username,
    document->>'$.phone' AS phone, document->>'$.location.postcode' AS postcode,
    {LOAD_TIME} AS ingest_dts
FROM parsed
UNION ALL
SELECT {LANDED_MESSAGE}, uuid, NULL, NULL, NULL, ingest_dts FROM silver ANTI JOIN raw USING ({HOUR})
"""

MESSAGE_VERDICTS = rf"""{WITH_TABLES}
SELECT DISTINCT {LANDED_MESSAGE}, uuid, CASE
    WHEN regexp_full_match(coalesce(payload, ''), '[ \t\r\n]*') THEN 'empty'
    WHEN document IS NULL THEN 'malformed'
    WHEN coalesce(uuid, '') = '' THEN 'no_uuid'
    WHEN (document->>'$.registered.date') IS NOT NULL AND registered_date IS NULL THEN 'bad_date'
    WHEN (document->>'$.dob.date') IS NOT NULL AND dob_date IS NULL THEN 'bad_date'
    ELSE 'ok' END AS verdict
FROM parsed
"""

UNWRAPPED_PROFILES = f"""{WITH_TABLES},
envelopes AS (
    SELECT DISTINCT {LANDED_MESSAGE}, kafka_timestamp, CASE WHEN json_valid(payload) THEN
        json_extract(payload, '$.results[*]') || json_extract(payload, '$[*]') END AS items
    FROM raw),
items AS (
    SELECT * EXCLUDE (items), unnest(range(len(items)))::INT AS item_no, unnest(items) AS document
    FROM envelopes)
SELECT * REPLACE ({PROFILE_TIMESTAMPS})
FROM (SELECT * EXCLUDE (document), {PROFILE_STRINGS} FROM items) WHERE uuid <> ''
"""

MART_AFTER_CATCH_UP = f"""{WITH_TABLES}
SELECT country, gender, count(*) AS users_count FROM caught_up GROUP BY ALL
"""

TABLE_SIZES_FROM_RAW = f"""{WITH_TABLES},
keys AS (
    SELECT 'silver_users' AS table_name, uuid IS NULL AS keyless FROM refined
    UNION ALL SELECT 'hub_user', uuid IS NULL FROM refined GROUP BY uuid
    UNION ALL SELECT 'sat_user_profile', uuid IS NULL FROM refined
        GROUP BY uuid, concat_ws('|', {ATTRIBUTES})
    UNION ALL SELECT 'users_by_country_gender', country IS NULL FROM refined
        GROUP BY country, gender)
SELECT table_name, count(keyless) AS n_rows, count(*) FILTER (keyless) AS n_null_key
FROM unnest(['silver_users', 'hub_user', 'sat_user_profile', 'users_by_country_gender'])
    AS t(table_name)
LEFT JOIN keys USING (table_name) GROUP BY ALL
"""

EARLIEST_SILVER_COPIES = f"""{WITH_TABLES}
SELECT *, count(*) OVER (PARTITION BY kafka_partition, kafka_offset) AS n_hours FROM silver
QUALIFY row_number() OVER (PARTITION BY kafka_partition, kafka_offset ORDER BY {HOUR}) = 1
"""

EVENT_HOUR_SIZES = f"""{WITH_TABLES},
refiled AS (
    SELECT {LANDING_TIME} AS landed, coalesce(date_trunc('hour', kafka_timestamp), landed) AS event_hour
    FROM silver)
SELECT event_hour, count(*) AS n_rows, count(*) FILTER (landed <> event_hour) AS n_moved,
    count(DISTINCT landed) AS n_landing_hours
FROM refiled GROUP BY ALL
"""

CURRENT_USERS = f"""{WITH_TABLES},
candidates AS (SELECT *, false AS is_raw FROM silver UNION ALL SELECT *, true FROM refined)
SELECT {PROFILE}, kafka_partition, kafka_offset, kafka_timestamp, CASE
    WHEN bool_and(is_raw) OVER (PARTITION BY uuid) THEN 'inserted'
    WHEN is_raw THEN 'updated' ELSE 'kept' END AS outcome
FROM candidates WHERE uuid IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY uuid
    ORDER BY kafka_timestamp DESC NULLS LAST, kafka_partition DESC, kafka_offset DESC,
        is_raw, {HOUR}) = 1
"""
