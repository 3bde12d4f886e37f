"""Reference SQL for the expected results of `tarn.queries.vault`."""

from tarn.queries.common_sql import (
    ATTRIBUTES,
    LANDED_MESSAGE,
    LOAD_TIME,
    RECORD_SOURCE,
    RERUN_TIME,
    WITH_TABLES,
    normalize_text,
)

WITH_UNSEEN = f"""{WITH_TABLES},
unseen_keys AS (
    SELECT DISTINCT user_hk, uuid AS user_bk
    FROM hashed ANTI JOIN hub ON hashed.user_hk IS NOT DISTINCT FROM hub.user_hk),
unseen_versions AS (
    FROM versions v ANTI JOIN satellite s
    ON v.user_hk IS NOT DISTINCT FROM s.user_hk AND v.hashdiff = s.hashdiff)
"""

LOADED_HUB = f"""{WITH_UNSEEN}
FROM hub UNION ALL SELECT *, {LOAD_TIME}, {RECORD_SOURCE} FROM unseen_keys
"""

LOADED_SATELLITE = f"""{WITH_UNSEEN}
FROM satellite UNION ALL BY NAME SELECT *, {LOAD_TIME} AS load_dts FROM unseen_versions
"""

ROWS_ADDED_BY_TWO_LOADS = f"""{WITH_UNSEEN},
loads AS (
    SELECT 'hub_user' AS table_name, count(*) AS added, (SELECT count(*) FROM hub) AS stored
    FROM unseen_keys
    UNION ALL
    SELECT 'sat_user_profile', count(*), (SELECT count(*) FROM satellite) FROM unseen_versions)
SELECT 1 AS run_no, table_name, added AS n_inserted, stored + added AS n_total FROM loads
UNION ALL SELECT 2, table_name, 0, stored + added FROM loads
"""

VAULT_LOADED_IN_TWO_RUNS = f"""{WITH_TABLES}
SELECT DISTINCT user_hk, hashdiff, uuid AS user_bk,
    {LOAD_TIME} AS hub_load_dts, {RERUN_TIME} AS sat_load_dts
FROM hashed
"""

VAULT_LOADED_EVERY_MIDNIGHT = f"""{WITH_TABLES},
loads AS (SELECT *, make_date(year, month, day) + INTERVAL 1 DAY AS midnight FROM hashed)
SELECT DISTINCT user_hk, hashdiff,
    min(midnight) OVER (PARTITION BY user_hk) AS hub_load_dts,
    min(midnight) OVER (PARTITION BY user_hk, hashdiff) AS sat_load_dts
FROM loads
"""

LOCATION_LINKS = f"""{WITH_TABLES},
links AS (
    SELECT sha256(uuid) AS user_hk, sha256(sha256(country) || sha256(city)) AS location_hk,
        country, city,
        min(CASE WHEN make_date(year, month, day) < DATE '2026-09-28'
            THEN {LOAD_TIME} ELSE {RERUN_TIME} END) AS load_dts
    FROM silver WHERE uuid IS NOT NULL AND country IS NOT NULL AND city IS NOT NULL GROUP BY ALL)
SELECT sha256(user_hk || location_hk) AS link_hk, * FROM links
"""

UNMATCHED_CANDIDATES = f"""{WITH_TABLES}
SELECT 'hub_user' AS table_name, user_hk, NULL::VARCHAR AS hashdiff, count(*) AS n_rows
FROM hashed ANTI JOIN hub USING (user_hk) GROUP BY user_hk
UNION ALL
SELECT 'sat_user_profile', user_hk, hashdiff, count(*)
FROM hashed ANTI JOIN satellite USING (user_hk, hashdiff) GROUP BY ALL
"""

VAULT_FINDINGS = f"""{WITH_TABLES},
h AS (FROM hub WHERE user_hk IS NOT NULL),
s AS (FROM satellite WHERE user_hk IS NOT NULL),
offending AS (
    SELECT 'hub_null_key' AS finding, user_hk FROM hub WHERE user_hk IS NULL
    UNION ALL SELECT 'sat_null_key', user_hk FROM satellite WHERE user_hk IS NULL
    UNION ALL SELECT 'hub_repeated_key', user_hk FROM h
        QUALIFY row_number() OVER (PARTITION BY user_hk) > 1
    UNION ALL SELECT 'hub_wrong_hash', user_hk FROM h
        WHERE user_hk IS DISTINCT FROM sha256(user_bk)
    UNION ALL SELECT 'hub_without_version', user_hk FROM h ANTI JOIN s USING (user_hk)
    UNION ALL SELECT 'sat_orphan', user_hk FROM s ANTI JOIN h USING (user_hk)
    UNION ALL SELECT 'sat_repeated_version', user_hk FROM s
        QUALIFY row_number() OVER (PARTITION BY user_hk, hashdiff) > 1
    UNION ALL SELECT 'sat_wrong_hashdiff', user_hk FROM s
        WHERE hashdiff <> sha256(concat_ws('|', {ATTRIBUTES})))
SELECT finding, user_hk, count(*) AS n_rows FROM offending GROUP BY ALL
"""

HASHDIFF_COLLISIONS = f"""{WITH_TABLES}
SELECT uuid, hashdiff, count(DISTINCT ({ATTRIBUTES})) AS n_profiles, count(*) AS n_rows
FROM hashed GROUP BY ALL HAVING n_profiles > 1
"""

KEY_VARIANTS = f"""{WITH_TABLES},
spellings AS (SELECT uuid FROM silver UNION SELECT user_bk FROM hub)
SELECT {normalize_text("uuid")} AS plain_key, uuid, sha256(uuid) AS user_hk,
    (SELECT count(*) FROM silver WHERE silver.uuid = spellings.uuid) AS n_rows,
    EXISTS (FROM hub WHERE user_bk = spellings.uuid) AS in_hub,
    count(*) OVER (PARTITION BY plain_key) AS n_spellings
FROM spellings WHERE uuid IS NOT NULL QUALIFY n_spellings > 1
"""

SPLIT_SATELLITES = WITH_TABLES + " UNION ALL BY NAME ".join(
    f"""
    SELECT '{name}' AS table_name, user_hk, load_dts,
        sha256(concat_ws('|', {attributes})) AS hashdiff, {attributes}
    FROM satellite
    QUALIFY row_number() OVER (
        PARTITION BY user_hk, concat_ws('|', {attributes})
        ORDER BY load_dts, {attributes.replace(",", " NULLS FIRST,")} NULLS FIRST) = 1
    """
    for name, attributes in [
        ("sat_user_personal", "first_name, last_name, email, dob_date"),
        ("sat_user_general", "gender, country, city, registered_date"),
    ]
)

REHASHED_SATELLITE = f"""{WITH_TABLES}
SELECT user_hk, min(load_dts) AS load_dts,
    sha256(array_to_string([
        coalesce(length(piece) || ':' || piece, '-')
        FOR piece IN [gender, first_name, last_name, email, country, city,
            epoch_us(registered_date)::VARCHAR, epoch_us(dob_date)::VARCHAR]], '|')) AS hashdiff,
    {ATTRIBUTES}, count(*) AS n_merged
FROM satellite GROUP BY user_hk, {ATTRIBUTES}
"""

REPAIRED_HUB = f"""{WITH_TABLES},
keys AS (
    SELECT user_hk, min(load_dts) AS load_dts, count(DISTINCT hashdiff) AS n_versions
    FROM satellite GROUP BY ALL),
repaired AS (
    SELECT *, false AS is_restored FROM hub
    QUALIFY row_number() OVER (PARTITION BY user_hk ORDER BY load_dts) = 1
    UNION ALL
    SELECT user_hk, (SELECT min(uuid) FROM hashed WHERE hashed.user_hk = keys.user_hk),
        load_dts, {RECORD_SOURCE}, true
    FROM keys ANTI JOIN hub ON keys.user_hk IS NOT DISTINCT FROM hub.user_hk)
SELECT repaired.*, coalesce(n_versions, 0) AS n_versions
FROM repaired LEFT JOIN keys ON repaired.user_hk IS NOT DISTINCT FROM keys.user_hk
"""

CURRENT_PROFILES = f"""{WITH_TABLES},
users AS (
    FROM hub WHERE user_hk IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_hk ORDER BY load_dts) = 1),
newest AS (
    SELECT *, count(*) OVER (PARTITION BY user_hk, load_dts) AS n_tied FROM satellite
    QUALIFY row_number() OVER (PARTITION BY user_hk ORDER BY load_dts DESC, hashdiff DESC) = 1)
SELECT user_hk, user_bk, users.load_dts AS hub_load_dts, hashdiff, newest.load_dts AS sat_load_dts,
    {ATTRIBUTES}, coalesce(n_tied, 0) AS n_tied
FROM users LEFT JOIN newest USING (user_hk)
"""

POINT_IN_TIME = f"""{WITH_TABLES},
days AS (
    SELECT load_dts::DATE AS snapshot_date FROM hub UNION SELECT load_dts::DATE FROM satellite),
known AS (
    SELECT DISTINCT snapshot_date, user_hk FROM hub JOIN days ON load_dts::DATE <= snapshot_date
    WHERE user_hk IS NOT NULL)
SELECT snapshot_date, known.user_hk, load_dts AS sat_load_dts, hashdiff
FROM known
LEFT JOIN satellite ON known.user_hk = satellite.user_hk AND load_dts::DATE <= snapshot_date
QUALIFY row_number() OVER (
    PARTITION BY snapshot_date, known.user_hk ORDER BY load_dts DESC, hashdiff DESC) = 1
"""

MESSAGES_AS_OF_VAULT = f"""{WITH_TABLES}
SELECT {LANDED_MESSAGE}, uuid, s.load_dts AS known_since, s.hashdiff AS known_hashdiff,
    s.country AS known_country, s.city AS known_city
FROM silver LEFT JOIN satellite s ON s.user_hk = sha256(uuid) AND s.load_dts <= kafka_timestamp
QUALIFY row_number() OVER (
    PARTITION BY {LANDED_MESSAGE} ORDER BY s.load_dts DESC, s.hashdiff DESC) = 1
"""

VAULT_GROWTH = f"""{WITH_TABLES},
loads AS (
    SELECT load_dts::DATE AS load_date, user_hk,
        row_number() OVER (PARTITION BY user_hk ORDER BY load_dts) = 1 AS new_user,
        false AS new_version, false AS had_version
    FROM hub WHERE user_hk IS NOT NULL
    UNION ALL
    SELECT load_dts::DATE, user_hk, false,
        row_number() OVER (PARTITION BY user_hk, hashdiff ORDER BY load_dts) = 1,
        load_dts::DATE > min(load_dts::DATE) OVER (PARTITION BY user_hk)
    FROM satellite WHERE user_hk IS NOT NULL),
days AS (
    SELECT load_date, count(*) FILTER (new_user) AS new_users,
        count(*) FILTER (new_version) AS new_versions,
        count(DISTINCT user_hk) FILTER (new_version AND had_version) AS changed_users
    FROM loads GROUP BY ALL)
SELECT *, (sum(new_users) OVER so_far)::BIGINT AS total_users,
    (sum(new_versions) OVER so_far)::BIGINT AS total_versions
FROM days WINDOW so_far AS (ORDER BY load_date)
"""

ROLLED_BACK_ROWS = f"""{WITH_TABLES},
stored AS (
    SELECT *, load_dts >= TIMESTAMP '2026-09-25' AS undone FROM (
        SELECT 'sat_user_profile' AS table_name, user_hk, hashdiff, load_dts FROM satellite
        UNION ALL SELECT 'hub_user', user_hk, NULL, load_dts FROM hub)),
loadable AS (SELECT user_hk, hashdiff FROM hashed UNION SELECT user_hk, NULL FROM hashed)
SELECT table_name, user_hk, hashdiff, load_dts, CASE
    WHEN NOT bool_and(undone) OVER (PARTITION BY user_hk, hashdiff) THEN 'still_stored'
    WHEN EXISTS (
        FROM loadable l WHERE l.user_hk IS NOT DISTINCT FROM s.user_hk
        AND l.hashdiff IS NOT DISTINCT FROM s.hashdiff) THEN 'reloadable'
    ELSE 'not_in_silver' END AS outcome
FROM stored s QUALIFY undone
"""
