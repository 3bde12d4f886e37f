"""Shared SQL fragments and CTEs for this package's reference queries.

The queries run on DuckDB against views named after the export tables. They define the expected
results as simply as possible and are not optimized for scale. Timestamps are timezone-naive
UTC.
"""

from string import ascii_lowercase, ascii_uppercase

HOUR = "year, month, day, hour"
LANDED_MESSAGE = f"{HOUR}, kafka_partition, kafka_offset"
ATTRIBUTES = (
    "gender, first_name, last_name, email, country, city, registered_date, dob_date"
)
PROFILE = "uuid, first_name, last_name, gender, email, country, city, registered_date, dob_date"
LANDING_TIME = "make_timestamp(year, month, day, hour, 0, 0)"
OLDEST_FIRST = (
    f"kafka_timestamp NULLS FIRST, kafka_partition, kafka_offset, {LANDING_TIME}"
)
NEWEST_FIRST = f"kafka_timestamp DESC NULLS LAST, kafka_partition DESC, kafka_offset DESC, {LANDING_TIME} DESC"
LOAD_TIME = "TIMESTAMP '2026-10-03 06:00:00'"
RERUN_TIME = "TIMESTAMP '2026-10-03 07:00:00'"
RECORD_SOURCE = "'randomuser.api'"


def normalize_text(expr: str) -> str:
    """Return SQL that trims surrounding spaces from `expr` and lowercases only ASCII letters."""
    return f"translate(trim({expr}, ' '), '{ascii_uppercase}', '{ascii_lowercase}')"


def _select_in_utc(table: str, *columns: str) -> str:
    converted = ", ".join(
        f"make_timestamp(epoch_us({name})) AS {name}" for name in columns
    )
    return f"SELECT * REPLACE ({converted}) FROM {table}"


def _parse_timestamp(name: str) -> str:
    return rf"""CASE
        WHEN regexp_full_match({name}, '\d{{4}}-\d\d-\d\d(T[\d:.]+)?')
            THEN try_cast({name} AS TIMESTAMP)
        WHEN regexp_full_match({name}, '\d{{4}}-\d\d-\d\dT[\d:.]+(Z|[+-]\d\d:\d\d)')
            THEN make_timestamp(epoch_us(try_cast({name} AS TIMESTAMPTZ)))
        END AS {name}"""


# Extract the nine declared fields from the JSON `document`, and parse the two timestamp fields.
PROFILE_STRINGS = """document->>'$.login.uuid' AS uuid,
    document->>'$.name.first' AS first_name, document->>'$.name.last' AS last_name,
    document->>'$.gender' AS gender, document->>'$.email' AS email,
    document->>'$.location.country' AS country, document->>'$.location.city' AS city,
    document->>'$.registered.date' AS registered_date, document->>'$.dob.date' AS dob_date"""
PROFILE_TIMESTAMPS = (
    f"{_parse_timestamp('registered_date')}, {_parse_timestamp('dob_date')}"
)

WITH_TABLES = f"""
WITH RECURSIVE
raw AS ({_select_in_utc("raw_messages", "kafka_timestamp")}),
silver AS (
    {_select_in_utc("silver_users", "registered_date", "dob_date", "kafka_timestamp", "ingest_dts")}),
hub AS ({_select_in_utc("hub_user", "load_dts")}),
satellite AS ({_select_in_utc("sat_user_profile", "load_dts", "registered_date", "dob_date")}),
listing AS ({_select_in_utc("lake_objects", "last_modified")}),
documents AS (
    SELECT *, CASE WHEN json_valid(payload) THEN
        CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END AS document
    FROM raw),
texts AS (SELECT *, {PROFILE_STRINGS} FROM documents),
parsed AS (SELECT * REPLACE ({PROFILE_TIMESTAMPS}) FROM texts),
refined AS (
    SELECT DISTINCT {PROFILE}, kafka_partition, kafka_offset, kafka_timestamp, {HOUR},
        {LOAD_TIME} AS ingest_dts, {RECORD_SOURCE} AS record_source
    FROM parsed),
caught_up AS (
    FROM silver UNION ALL FROM refined ANTI JOIN silver USING ({HOUR})),
rebuilt AS (
    FROM refined UNION ALL FROM silver ANTI JOIN raw USING ({HOUR})),
hashed AS (
    SELECT *, sha256(uuid) AS user_hk, sha256(concat_ws('|', {ATTRIBUTES})) AS hashdiff
    FROM silver),
versions AS (
    SELECT user_hk, hashdiff, {ATTRIBUTES} FROM hashed
    QUALIFY row_number() OVER (
        PARTITION BY user_hk, hashdiff
        ORDER BY {ATTRIBUTES.replace(",", " NULLS FIRST,")} NULLS FIRST) = 1),
latest AS (
    FROM silver WHERE uuid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY {NEWEST_FIRST}) = 1),
hour_objects AS (
    SELECT * FROM (
        SELECT path, size_bytes, last_modified,
            try_cast(found.y AS INT) AS year, try_cast(found.m AS INT) AS month,
            try_cast(found.d AS INT) AS day, try_cast(found.h AS INT) AS hour
        FROM (
            SELECT *, regexp_extract(
                path, 'year=([0-9]+)/month=([0-9]+)/day=([0-9]+)/hour=([0-9]+)/',
                ['y', 'm', 'd', 'h']) AS found
            FROM listing))
    WHERE COLUMNS(*) IS NOT NULL)
"""
