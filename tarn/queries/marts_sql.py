"""Reference SQL for the queries in `tarn.queries.marts`."""

from tarn.queries.common_sql import LANDING_TIME, WITH_TABLES
from tarn.queries.vault_sql import CURRENT_PROFILES

ROWS_BY_COUNTRY_AND_GENDER = f"""{WITH_TABLES}
SELECT country, gender, count(*) AS users_count FROM silver GROUP BY ALL
"""

USERS_WITH_SUBTOTALS = f"""{WITH_TABLES},
grains AS (
    SELECT 'country_gender' AS grain, country, gender, uuid FROM silver
    UNION ALL SELECT 'country', country, NULL, uuid FROM silver
    UNION ALL SELECT 'gender', NULL, gender, uuid FROM silver
    UNION ALL SELECT 'all', NULL, NULL, uuid FROM silver)
SELECT grain, country, gender, count(*) AS users_count, count(DISTINCT uuid) AS distinct_users
FROM grains GROUP BY ALL
"""

VAULT_USERS_BY_COUNTRY_AND_GENDER = f"""
SELECT country, gender, count(*) AS users_count FROM ({CURRENT_PROFILES}) GROUP BY ALL
"""

MART_WITH_CHANGES = f"""{WITH_TABLES}
SELECT country, gender, count(*) AS users_count, count(*) - (
    SELECT count(*) FROM silver
    WHERE silver.country IS NOT DISTINCT FROM rebuilt.country
        AND silver.gender IS NOT DISTINCT FROM rebuilt.gender) AS count_change
FROM rebuilt GROUP BY country, gender
"""

NAME_FREQUENCY = f"""{WITH_TABLES}
SELECT first_name, count(*) AS name_count FROM silver WHERE country = 'Ukraine'
GROUP BY ALL ORDER BY name_count DESC, first_name NULLS FIRST
"""

TOP_FIRST_NAMES = f"""
SELECT *, (row_number() OVER (ORDER BY name_count DESC, first_name NULLS FIRST))::INT AS name_rank
FROM ({NAME_FREQUENCY}) ORDER BY name_rank LIMIT 100
"""

TOP_NAMES_PER_COUNTRY = f"""{WITH_TABLES}
SELECT country, first_name, count(*) AS name_count,
    (rank() OVER (PARTITION BY country ORDER BY count(*) DESC))::INT AS name_rank,
    count(*) / sum(count(*)) OVER (PARTITION BY country) AS name_share
FROM silver GROUP BY country, first_name QUALIFY name_rank <= 10
"""

NEWEST_SILVER_ROWS = f"""{WITH_TABLES}
FROM silver
ORDER BY {LANDING_TIME} DESC, kafka_timestamp DESC NULLS LAST, kafka_partition DESC, kafka_offset DESC
LIMIT 20
"""

AGE_BANDS = f"""{WITH_TABLES}
SELECT country, gender,
    CASE WHEN dob_date::DATE <= DATE '2026-10-03'
        THEN (year(age(DATE '2026-10-03', dob_date::DATE)) // 10 * 10)::INT END AS age_from,
    count(*) AS n_users
FROM latest GROUP BY ALL
"""

REGISTRATION_COHORTS = f"""{WITH_TABLES}
SELECT country, date_trunc('month', registered_date)::DATE AS cohort_month, count(*) AS n_users,
    (sum(count(*)) OVER (PARTITION BY country ORDER BY cohort_month))::BIGINT AS total_users
FROM latest WHERE registered_date IS NOT NULL GROUP BY country, cohort_month
"""

RETURNING_USERS = f"""{WITH_TABLES},
visits AS (
    SELECT uuid, make_date(year, month, day) AS seen,
        min(seen) OVER (PARTITION BY uuid) AS first_day
    FROM silver WHERE uuid IS NOT NULL),
cohorts AS (
    SELECT first_day, (seen - first_day)::INT AS days_later, count(DISTINCT uuid) AS n_users
    FROM visits GROUP BY ALL)
SELECT *, n_users / first(n_users) OVER (PARTITION BY first_day ORDER BY days_later) AS user_share
FROM cohorts
"""
