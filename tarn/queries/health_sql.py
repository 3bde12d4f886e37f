"""Reference SQL for the queries in `tarn.queries.health`."""

from tarn.queries.common_sql import (
    HOUR,
    LANDING_TIME,
    LANDED_MESSAGE,
    PROFILE,
    WITH_TABLES,
)

RAW_SILVER_RECONCILIATION = f"""{WITH_TABLES},
messages AS (SELECT {LANDED_MESSAGE}, count(*) AS copies FROM raw GROUP BY ALL),
hours AS (
    SELECT {HOUR}, coalesce(sum(copies), 0)::BIGINT AS n_raw_rows, count(copies) AS n_raw_messages,
        count(ingest_dts) AS n_silver_rows, count(*) FILTER (ingest_dts IS NULL) AS n_missing,
        count(*) FILTER (copies IS NULL) AS n_extra
    FROM messages FULL JOIN silver USING ({LANDED_MESSAGE}) GROUP BY ALL)
SELECT *, CASE WHEN n_silver_rows = 0 THEN 'pending' WHEN n_raw_rows = 0 THEN 'silver_only'
    WHEN n_missing = 0 AND n_extra = 0 THEN 'complete' ELSE 'differs' END AS state
FROM hours
"""

_COMPARED_COLUMNS = [*PROFILE.split(", "), "kafka_timestamp"]
_MISMATCH_CONDITIONS = {
    name: f"silver.{name} IS DISTINCT FROM refined.{name}" for name in _COMPARED_COLUMNS
}

CONTENT_DIFFERENCES = f"""{WITH_TABLES}
SELECT {HOUR}, count(*) AS n_compared,
    count(*) FILTER ({" OR ".join(_MISMATCH_CONDITIONS.values())}) AS n_different,
    {", ".join(f"count(*) FILTER ({condition}) AS n_{name}" for name, condition in _MISMATCH_CONDITIONS.items())}
FROM silver JOIN refined USING ({LANDED_MESSAGE}) GROUP BY ALL
"""

REDELIVERIES = f"""{WITH_TABLES}
SELECT kafka_partition, count(*) AS n_deliveries, count(DISTINCT kafka_offset) AS n_messages,
    n_deliveries - count(DISTINCT (kafka_offset, {HOUR})) AS n_same_hour_copies,
    n_deliveries - n_messages - n_same_hour_copies AS n_later_hour_copies,
    max(deliveries) AS max_deliveries
FROM (SELECT *, count(*) OVER (PARTITION BY kafka_partition, kafka_offset) AS deliveries FROM raw)
GROUP BY kafka_partition
"""

OFFSET_GAPS = f"""{WITH_TABLES},
offsets AS (
    SELECT kafka_partition, kafka_offset FROM raw
    UNION SELECT kafka_partition, kafka_offset FROM silver)
SELECT kafka_partition,
    lag(kafka_offset) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset) + 1
        AS first_missing,
    kafka_offset - 1 AS last_missing, kafka_offset - first_missing AS n_missing
FROM offsets QUALIFY n_missing > 0
"""

LANDING_DELAYS = f"""{WITH_TABLES},
delays AS (
    SELECT DISTINCT {LANDED_MESSAGE},
        date_diff('hour', date_trunc('hour', kafka_timestamp), {LANDING_TIME}) AS delay
    FROM raw),
hours AS (
    SELECT {HOUR}, count(*) AS n_messages, count(*) - count(delay) AS n_unknown,
        count(*) FILTER (delay < 0) AS n_early, count(*) FILTER (delay > 0) AS n_late,
        list(delay ORDER BY delay) FILTER (delay IS NOT NULL) AS known
    FROM delays GROUP BY ALL)
SELECT * EXCLUDE (known), known[(len(known) + 1) // 2] AS p50_delay,
    known[(99 * len(known) + 99) // 100] AS p99_delay, known[-1] AS max_delay
FROM hours
"""

VOLUME_ALERTS = f"""{WITH_TABLES},
messages AS (
    SELECT {LANDING_TIME} AS hour_start, kafka_partition, kafka_offset FROM raw
    UNION SELECT {LANDING_TIME}, kafka_partition, kafka_offset FROM silver),
calendar AS (
    SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM messages),
hours AS (
    SELECT hour_start, count(kafka_offset) AS n_messages
    FROM calendar LEFT JOIN messages USING (hour_start) GROUP BY ALL)
SELECT *, sum(n_messages) OVER day_before / nullif(count(*) OVER day_before, 0) AS baseline,
    CASE WHEN n_messages = 0 THEN 'empty' WHEN n_messages > 2 * baseline THEN 'surge'
        WHEN n_messages < baseline / 4 THEN 'drop' ELSE 'none' END AS alert
FROM hours WINDOW day_before AS (ORDER BY hour_start ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
"""

PAYLOAD_MEMBERS = f"""{WITH_TABLES},
members AS (
    SELECT row_number() OVER () AS row_id, {LANDING_TIME} AS landed, NULL::VARCHAR AS field_path,
        document AS member
    FROM documents WHERE document IS NOT NULL
    UNION ALL
    SELECT row_id, landed, concat_ws('.', field_path, entry.key), coalesce(entry.value, 'null')
    FROM (
        SELECT *, unnest(map_entries(member::MAP(VARCHAR, JSON))) AS entry
        FROM members WHERE json_type(member) = 'OBJECT'))
SELECT field_path,
    CASE WHEN json_type(member) = 'VARCHAR' THEN 'string'
        WHEN json_type(member) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(json_type(member)) END AS json_type,
    count(DISTINCT row_id) AS n_rows, min(landed) AS first_hour, max(landed) AS last_hour,
    field_path IN ('gender', 'email', 'name.first', 'name.last', 'login.uuid', 'location.country',
        'location.city', 'registered.date', 'dob.date') AS is_declared
FROM members WHERE field_path IS NOT NULL GROUP BY ALL
"""

COLUMN_PROFILE = WITH_TABLES + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, coalesce(max(n) FILTER (cell IS NULL), 0) AS n_null,
        coalesce(max(n) FILTER (cell = ''), 0) AS n_empty, count(cell) AS n_distinct,
        max(length(cell))::INT AS max_length,
        first(cell ORDER BY n DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
        coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count
    FROM (SELECT {name} AS cell, count(*) AS n FROM silver GROUP BY ALL)
    """
    for name in (
        "uuid",
        "first_name",
        "last_name",
        "gender",
        "email",
        "country",
        "city",
    )
)

RULE_FAILURES = f"""{WITH_TABLES},
checked AS (
    SELECT {HOUR},
        regexp_full_match(uuid, '[0-9a-f]{{8}}-([0-9a-f]{{4}}-){{3}}[0-9a-f]{{12}}')
            IS TRUE AS uuid_ok,
        (email LIKE '_%@%_' AND email NOT LIKE '%@%@%' AND email NOT LIKE '% %')
            IS TRUE AS email_ok,
        (replace(country, ' ', '') <> '') IS TRUE AS country_ok,
        (dob_date <= registered_date AND registered_date < {LANDING_TIME} + INTERVAL 1 HOUR)
            IS TRUE AS dates_ok
    FROM silver)
SELECT {HOUR}, count(*) AS n_rows, count(*) FILTER (NOT uuid_ok) AS bad_uuid,
    count(*) FILTER (NOT email_ok) AS bad_email, count(*) FILTER (NOT country_ok) AS bad_country,
    count(*) FILTER (NOT dates_ok) AS bad_dates,
    count(*) FILTER (uuid_ok AND email_ok AND country_ok AND dates_ok) AS n_clean
FROM checked GROUP BY ALL
"""
