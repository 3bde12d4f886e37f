"""Reference SQL for the exact queries in `tarn.queries.people`."""

from tarn.queries.common_sql import (
    ATTRIBUTES,
    NEWEST_FIRST,
    WITH_TABLES,
    normalize_text,
)

# DuckDB computes edit distance in bytes, so first map each name pair to single-byte characters.
SIMILAR_USERS = f"""{WITH_TABLES},
named AS (
    SELECT uuid, country, dob_date::DATE AS born,
        string_split(first_name || ' ' || last_name, '') AS letters
    FROM latest),
pairs AS (
    SELECT a.uuid AS uuid_a, b.uuid AS uuid_b, a.letters AS x, b.letters AS y,
        list_distinct(a.letters || b.letters) AS alphabet
    FROM named a JOIN named b USING (country, born) WHERE a.uuid < b.uuid)
SELECT uuid_a, uuid_b, levenshtein(
    array_to_string([chr(list_position(alphabet, letter)) FOR letter IN x], ''),
    array_to_string([chr(list_position(alphabet, letter)) FOR letter IN y], '')
)::INT AS name_distance
FROM pairs WHERE name_distance <= 2
"""

_WITH_MASTERS = f"""{WITH_TABLES},
traits AS (
    SELECT uuid, [{normalize_text("email")}] AS trait
    FROM silver WHERE trim(email, ' ') <> ''
    UNION
    SELECT uuid, [first_name, last_name, dob_date::VARCHAR] FROM silver
    WHERE first_name <> '' AND last_name <> '' AND dob_date IS NOT NULL),
links AS (
    SELECT DISTINCT a.uuid AS one, b.uuid AS other
    FROM traits a JOIN traits b USING (trait) WHERE a.uuid <> b.uuid),
reach AS (
    SELECT uuid, uuid AS reached FROM latest
    UNION SELECT uuid, other FROM reach JOIN links ON reached = one),
masters AS (
    SELECT uuid, min(reached) AS master_uuid, count(*) AS cluster_size FROM reach GROUP BY ALL)
"""

IDENTITY_CLUSTERS = f"{_WITH_MASTERS} FROM masters"

_LAST_VALUES = ", ".join(
    f"first({name} ORDER BY {NEWEST_FIRST}) FILTER ({name} IS NOT NULL) AS {name}"
    for name in ATTRIBUTES.split(", ")
)

GOLDEN_RECORDS = f"""{_WITH_MASTERS}
SELECT master_uuid, count(DISTINCT uuid) AS n_users, count(*) AS n_rows, {_LAST_VALUES}
FROM silver JOIN masters USING (uuid) GROUP BY master_uuid
"""
