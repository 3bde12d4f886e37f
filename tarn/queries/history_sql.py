"""Reference SQL for the queries in `tarn.queries.history`."""

from tarn.queries.common_sql import (
    ATTRIBUTES,
    LANDED_MESSAGE,
    OLDEST_FIRST,
    WITH_TABLES,
)

_BY_USER = f"(PARTITION BY uuid ORDER BY {OLDEST_FIRST})"


def _build_history_sql(messages_sql: str, attributes: str = ATTRIBUTES) -> str:
    return f"""{WITH_TABLES},
    marked AS (
        SELECT *, row_number() OVER by_user AS position, position = 1
            OR lag(({attributes})) OVER by_user IS DISTINCT FROM ({attributes}) AS starts
        FROM ({messages_sql}) WHERE uuid IS NOT NULL WINDOW by_user AS {_BY_USER}),
    numbered AS (
        SELECT *, count(*) FILTER (starts) OVER (PARTITION BY uuid ORDER BY position) AS version_no
        FROM marked),
    sized AS (SELECT *, count(*) OVER (PARTITION BY uuid, version_no) AS n_rows FROM numbered)
    SELECT uuid, version_no, {attributes}, kafka_timestamp AS valid_from,
        lead(kafka_timestamp) OVER by_version AS valid_to,
        lead(version_no) OVER by_version IS NULL AS is_current, n_rows
    FROM sized WHERE starts WINDOW by_version AS (PARTITION BY uuid ORDER BY version_no)
    """


def _build_change_counts_sql(name: str) -> str:
    return f"""
    SELECT '{name}' AS attribute_name, count(*) FILTER (earlier <> later) AS n_changed,
        count(*) FILTER (earlier IS NULL) AS n_filled, count(*) FILTER (later IS NULL) AS n_cleared,
        count(DISTINCT uuid) AS n_users
    FROM (
        SELECT uuid, {name} AS later, lag({name}) OVER by_user AS earlier
        FROM silver WHERE uuid IS NOT NULL WINDOW by_user AS {_BY_USER}
        QUALIFY row_number() OVER by_user > 1 AND earlier IS DISTINCT FROM later)
    """


PROFILE_HISTORY = _build_history_sql("FROM silver")

_SILVER_AND_RAW = (
    f"FROM silver UNION ALL FROM refined ANTI JOIN silver USING ({LANDED_MESSAGE})"
)

MERGED_PROFILE_HISTORY = (
    f"SELECT * EXCLUDE (n_rows) FROM ({_build_history_sql(_SILVER_AND_RAW)})"
)

_LOCATION_HISTORY = _build_history_sql(
    "FROM silver WHERE country IS NOT NULL AND city IS NOT NULL", "country, city"
)

LOCATION_EFFECTIVITY = f"""
SELECT sha256(uuid) AS user_hk, sha256(sha256(country) || sha256(city)) AS location_hk,
    sha256(user_hk || location_hk) AS link_hk, version_no, valid_from, valid_to, is_current
FROM ({_LOCATION_HISTORY})
"""

ATTRIBUTE_CHANGES = WITH_TABLES + " UNION ALL ".join(
    map(_build_change_counts_sql, ATTRIBUTES.split(", "))
)

COUNTRY_MOVES = f"""{WITH_TABLES},
moves AS (
    SELECT uuid, lag(country) OVER {_BY_USER} AS from_country, country AS to_country
    FROM silver WHERE uuid IS NOT NULL AND country IS NOT NULL QUALIFY from_country <> to_country)
SELECT from_country, to_country, count(*) AS n_moves, count(DISTINCT uuid) AS n_users, count(*) - (
    SELECT count(*) FROM moves back
    WHERE back.from_country = moves.to_country AND back.to_country = moves.from_country
) AS net_moves
FROM moves GROUP BY from_country, to_country
"""
