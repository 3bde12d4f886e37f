"""Feed, Data Vault and data mart definitions for the user-profile lake."""

from tarn.model import (
    HOUR_COLUMNS,
    HOUR_TYPES,
    KAFKA_TYPES,
    Feed,
    Field,
    Hub,
    Link,
    Mart,
    Satellite,
    TableSpec,
)

# Source system identifier recorded on stored rows.
RECORD_SOURCE = "randomuser.api"

# Fields extracted from a profile message into the silver table.
PROFILE_FIELDS = (
    Field("uuid", "login.uuid"),
    Field("first_name", "name.first"),
    Field("last_name", "name.last"),
    Field("gender", "gender"),
    Field("email", "email"),
    Field("country", "location.country"),
    Field("city", "location.city"),
    Field("registered_date", "registered.date", is_timestamp=True),
    Field("dob_date", "dob.date", is_timestamp=True),
)

# Descriptive user attributes, in the order used to compute the hashdiff.
ATTRIBUTES = {
    "gender": "string",
    "first_name": "string",
    "last_name": "string",
    "email": "string",
    "country": "string",
    "city": "string",
    "registered_date": "timestamp",
    "dob_date": "timestamp",
}

PROFILE_TYPES = {field.name: field.type for field in PROFILE_FIELDS}

RAW = TableSpec(
    name="raw_messages",
    folder="raw/topic1",
    columns={"payload": "string", **KAFKA_TYPES, "kafka_key": "string", **HOUR_TYPES},
    partition_by=HOUR_COLUMNS,
    padded=("month", "day", "hour"),
)

SILVER = TableSpec(
    name="silver_users",
    folder="silver/users",
    columns={
        **PROFILE_TYPES,
        **KAFKA_TYPES,
        **HOUR_TYPES,
        "ingest_dts": "timestamp",
        "record_source": "string",
    },
    partition_by=HOUR_COLUMNS,
)

USER_FEED = Feed(RAW, SILVER, PROFILE_FIELDS, RECORD_SOURCE)

USER_HUB = Hub("dv/hub_user", "user_hk", {"user_bk": "uuid"}, RECORD_SOURCE)
PROFILE_SATELLITE = Satellite("dv/sat_user_profile", USER_HUB, ATTRIBUTES)

# The profile satellite is split into PII and the general attributes that analysts may access.
PERSONAL_SATELLITE = PROFILE_SATELLITE.part(
    "dv/sat_user_personal", ("first_name", "last_name", "email", "dob_date")
)
GENERAL_SATELLITE = PROFILE_SATELLITE.part(
    "dv/sat_user_general", ("gender", "country", "city", "registered_date")
)

LOCATION_HUB = Hub(
    "dv/hub_location",
    "location_hk",
    {"country": "country", "city": "city"},
    RECORD_SOURCE,
)
LOCATION_LINK = Link(
    "dv/link_user_location", "link_hk", (USER_HUB, LOCATION_HUB), RECORD_SOURCE
)

USER_MART = Mart(
    "marts/users_by_country_gender",
    {"country": "string", "gender": "string"},
    "users_count",
)

HUB = USER_HUB.table
SATELLITE = PROFILE_SATELLITE.table
MART = USER_MART.table
