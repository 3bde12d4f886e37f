"""Reference SQL for the expected results of `tarn.queries.steps`."""

from tarn.queries.common_sql import (
    ATTRIBUTES,
    HOUR,
    LANDED_MESSAGE,
    LOAD_TIME,
    PROFILE,
    RECORD_SOURCE,
    WITH_TABLES,
)
from tarn.queries.vault_sql import WITH_UNSEEN

RAW_UNCHANGED = f"{WITH_TABLES} FROM raw"

HUB_ONLY_KEYS = (
    f"{WITH_TABLES} SELECT 'hub_user' AS table_name, user_hk, load_dts FROM hub"
)

SILVER_WITH_RAW_HOURS_REBUILT = f"{WITH_TABLES} FROM rebuilt"

HUB_WITH_KEYS_OF_RAW = f"""{WITH_TABLES}
FROM hub UNION ALL
SELECT DISTINCT sha256(uuid), uuid, {LOAD_TIME}, {RECORD_SOURCE}
FROM parsed ANTI JOIN hub ON sha256(uuid) IS NOT DISTINCT FROM user_hk
"""

DISTINCT_KEYS = f"{WITH_TABLES} SELECT DISTINCT user_hk, uuid AS user_bk FROM hashed"

HUB_FROM_SILVER_ONLY = f"""
SELECT *, {LOAD_TIME} AS load_dts, {RECORD_SOURCE} AS record_source FROM ({DISTINCT_KEYS})
"""

READABLE_PAYLOADS = f"""{WITH_TABLES}
SELECT {LANDED_MESSAGE}, document IS NOT NULL AS is_object, uuid FROM texts
"""

PAYLOAD_STRINGS = f"{WITH_TABLES} SELECT {LANDED_MESSAGE}, {PROFILE} FROM texts"

PAYLOAD_DATES = (
    f"{WITH_TABLES} SELECT {LANDED_MESSAGE}, registered_date, dob_date FROM parsed"
)

VAULT_COLUMNS = f"{WITH_TABLES} SELECT uuid AS user_bk, {ATTRIBUTES} FROM silver"

DELIVERIES_WITH_AUDIT_COLUMNS = f"""{WITH_TABLES}
SELECT {LANDED_MESSAGE}, {LOAD_TIME} AS ingest_dts, {RECORD_SOURCE} AS record_source FROM raw
"""

SILVER_IN_SATELLITE_FORM = f"""{WITH_TABLES}
SELECT user_hk, {LOAD_TIME} AS load_dts, hashdiff, {ATTRIBUTES} FROM hashed
"""

ROWS_FILTERED_BY_COUNTRY = f"{WITH_TABLES} FROM silver WHERE country = 'Ukraine'"

HASH_KEYS = f"{WITH_TABLES} SELECT {LANDED_MESSAGE}, uuid, user_hk FROM hashed"

HASHDIFFS = f"{WITH_TABLES} SELECT {LANDED_MESSAGE}, hashdiff FROM hashed"

DISTINCT_DELIVERIES = f"{WITH_TABLES} SELECT DISTINCT * FROM raw"

DISTINCT_VERSIONS = f"{WITH_TABLES} FROM versions"

KEYS_NOT_IN_HUB = f"{DISTINCT_KEYS} ANTI JOIN hub USING (user_hk)"

VERSIONS_NOT_IN_SATELLITE = (
    f"{DISTINCT_VERSIONS} ANTI JOIN satellite USING (user_hk, hashdiff)"
)

UNSEEN_ROW_COUNTS = f"""{WITH_UNSEEN}
SELECT 'hub_user' AS table_name, count(*) AS n_inserted FROM unseen_keys
UNION ALL SELECT 'sat_user_profile', count(*) FROM unseen_versions
"""

FIRST_NAME_COUNTS = f"""{WITH_TABLES}
SELECT first_name, count(*) AS name_count FROM silver
GROUP BY ALL ORDER BY name_count DESC, first_name NULLS FIRST
"""

MOST_COMMON_FIRST_NAMES = f"{FIRST_NAME_COUNTS} LIMIT 100"

NEWEST_SATELLITE_ROWS = f"""{WITH_TABLES}
FROM satellite ORDER BY load_dts DESC, user_hk DESC NULLS LAST, hashdiff DESC LIMIT 3
"""

NUMBERED_HOURS = f"""{WITH_TABLES}
SELECT {HOUR}, (row_number() OVER (ORDER BY {HOUR}))::INT AS task_no
FROM hour_objects GROUP BY {HOUR} ORDER BY task_no
"""

DELIVERY_PARTITION_PATHS = f"""{WITH_TABLES}
SELECT {LANDED_MESSAGE},
    printf('raw/topic1/year=%d/month=%02d/day=%02d/hour=%02d/', {HOUR}) AS raw_path,
    printf('silver/users/year=%d/month=%d/day=%d/hour=%d/', {HOUR}) AS silver_path
FROM raw
"""
