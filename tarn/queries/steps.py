"""Individual pipeline steps, each run over a full table so it can be inspected in isolation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnotnull, lit

from tarn.functions import payload
from tarn.functions.paths import partition_path
from tarn.model import HOUR_COLUMNS, LANDED_MESSAGE_KEY
from tarn.operators import counting, shaping
from tarn.operators.dedup import dedup
from tarn.operators.joins import filter_new_rows
from tarn.operators.partitions import number_hours, with_hour_from_path
from tarn.plans import messages, refine, vault
from tarn.queries.arguments import COUNTRY, LOAD_TIME
from tarn.sources.export import WorkingCopy, read_export
from tarn.sources.hours import list_stored_hours
from tarn.sources.listing import LISTING
from tarn.users import (
    ATTRIBUTES,
    HUB,
    PROFILE_FIELDS,
    PROFILE_SATELLITE,
    RAW,
    RECORD_SOURCE,
    SATELLITE,
    SILVER,
    USER_HUB,
    USER_MART,
)


def scan_hour(spark: SparkSession, export: str) -> DataFrame:
    """Read raw using the explicit, zero-padded path of each hourly partition."""
    raw = WorkingCopy(spark, export, copy=[RAW]).table(RAW)
    return raw.read_folders(list_stored_hours(raw))


def scan_table(spark: SparkSession, export: str) -> DataFrame:
    """Read the full silver table, deriving the partition columns from directory names."""
    return WorkingCopy(spark, export, copy=[SILVER]).read(SILVER)


def scan_if_exists(spark: SparkSession, export: str) -> DataFrame:
    """Read the keys of both vault tables when the hub exists but the satellite does not yet."""
    lake = WorkingCopy(spark, export, copy=[HUB])
    hub_keys, satellite_keys = (
        lake.table(spec)
        .read_or_empty()
        .select(lit(spec.name).alias("table_name"), "user_hk", "load_dts")
        for spec in (HUB, SATELLITE)
    )
    return hub_keys.union(satellite_keys)


def sink_overwrite_partitions(spark: SparkSession, export: str) -> DataFrame:
    """Overwrite only the silver partitions that exist in raw, and return silver."""
    silver = WorkingCopy(spark, export, copy=[SILVER]).table(SILVER)
    silver.overwrite_partitions(
        refine.refine_messages(read_export(spark, export, RAW), LOAD_TIME)
    )
    return silver.read()


def sink_append(spark: SparkSession, export: str) -> DataFrame:
    """Append new user keys from raw to the hub, and return the hub."""
    lake = WorkingCopy(spark, export, copy=[HUB])
    vault.load_hub(
        lake, messages.parse_messages(read_export(spark, export, RAW)), LOAD_TIME
    )
    return lake.read(HUB)


def sink_overwrite(spark: SparkSession, export: str) -> DataFrame:
    """Overwrite the entire hub with the user keys from silver, and return the hub."""
    keys = distinct_hub_keys(spark, export)
    hub_rows = shaping.with_audit_columns(keys, "load_dts", LOAD_TIME, RECORD_SOURCE)
    return WorkingCopy(spark, export, copy=[HUB]).publish(HUB, hub_rows)


def parse_json(spark: SparkSession, export: str) -> DataFrame:
    """Parse each raw payload, flag whether it is a JSON object and extract its user key."""
    documents = messages.with_document(read_export(spark, export, RAW))
    is_object = isnotnull("document").alias("is_object")
    return documents.select(*LANDED_MESSAGE_KEY, is_object, "document.login.uuid")


def flatten_payload(spark: SparkSession, export: str) -> DataFrame:
    """Flatten the nine declared fields of each raw payload into string columns."""
    documents = messages.with_document(read_export(spark, export, RAW))
    paths = {field.name: field.path for field in PROFILE_FIELDS}
    return shaping.flatten(documents, "document", paths).select(
        *LANDED_MESSAGE_KEY, *paths
    )


def parse_timestamp(spark: SparkSession, export: str) -> DataFrame:
    """Parse both date fields of each raw payload as timestamps; invalid values become null."""
    date_columns = (field.name for field in PROFILE_FIELDS if field.is_timestamp)
    timestamps = (
        payload.parse_timestamp(col(name)).alias(name) for name in date_columns
    )
    return flatten_payload(spark, export).select(*LANDED_MESSAGE_KEY, *timestamps)


def project_columns(spark: SparkSession, export: str) -> DataFrame:
    """Select the business key and attribute columns that the vault loads from silver."""
    columns = {**USER_HUB.business_key, **{name: name for name in ATTRIBUTES}}
    return shaping.project(read_export(spark, export, SILVER), columns)


def stamp_partition(spark: SparkSession, export: str) -> DataFrame:
    """Add hourly partition columns to each raw row, derived from its source file path."""
    raw = WorkingCopy(spark, export, copy=[RAW]).read(RAW).drop(*HOUR_COLUMNS)
    return shaping.with_partition_columns(raw, col("_metadata.file_path"))


def stamp_audit(spark: SparkSession, export: str) -> DataFrame:
    """Add the silver audit columns (load timestamp and record source) to each raw delivery."""
    deliveries = read_export(spark, export, RAW).select(*LANDED_MESSAGE_KEY)
    return shaping.with_audit_columns(
        deliveries, "ingest_dts", LOAD_TIME, RECORD_SOURCE
    )


def conform_schema(spark: SparkSession, export: str) -> DataFrame:
    """Conform silver rows to the column order and types of the satellite schema."""
    versions = vault.build_satellite_rows(read_export(spark, export, SILVER))
    return shaping.conform_to_schema(
        shaping.with_audit_columns(versions, "load_dts", LOAD_TIME), SATELLITE.columns
    )


def filter_equals(spark: SparkSession, export: str) -> DataFrame:
    """Filter silver to a single country."""
    return shaping.where_equals(read_export(spark, export, SILVER), "country", COUNTRY)


def hash_key(spark: SparkSession, export: str) -> DataFrame:
    """Compute the hash key of each silver row."""
    return read_export(spark, export, SILVER).select(
        *LANDED_MESSAGE_KEY, "uuid", vault.key_of(USER_HUB)
    )


def hashdiff(spark: SparkSession, export: str) -> DataFrame:
    """Compute the hashdiff of each silver row."""
    versions = vault.build_satellite_rows(
        read_export(spark, export, SILVER), keep=LANDED_MESSAGE_KEY
    )
    return versions.select(*LANDED_MESSAGE_KEY, "hashdiff")


def dedup_messages(spark: SparkSession, export: str) -> DataFrame:
    """Deduplicate raw messages within each landing hour."""
    return dedup(read_export(spark, export, RAW), LANDED_MESSAGE_KEY)


def distinct_hub_keys(spark: SparkSession, export: str) -> DataFrame:
    """Return the distinct user keys in silver."""
    return vault.hub_rows(read_export(spark, export, SILVER))


def distinct_sat_versions(spark: SparkSession, export: str) -> DataFrame:
    """Return the distinct profile versions in silver."""
    return vault.satellite_rows(read_export(spark, export, SILVER))


def anti_join_key(spark: SparkSession, export: str) -> DataFrame:
    """Anti-join silver user keys against the hub; null keys never match."""
    return filter_new_rows(
        distinct_hub_keys(spark, export), read_export(spark, export, HUB), ["user_hk"]
    )


def anti_join_composite(spark: SparkSession, export: str) -> DataFrame:
    """Anti-join silver profile versions against the satellite; null keys never match."""
    satellite = read_export(spark, export, SATELLITE)
    return filter_new_rows(
        distinct_sat_versions(spark, export), satellite, PROFILE_SATELLITE.key
    )


def count_new_rows(spark: SparkSession, export: str) -> DataFrame:
    """Return the number of rows a load inserts per vault table, counted during the write."""
    lake = WorkingCopy(spark, export, copy=[HUB, SATELLITE], link=[SILVER])
    loads = vault.load_vault(lake, LOAD_TIME, show=0)
    counts = [(load.table_name, load.n_inserted) for load in loads]
    return shaping.create_small_df(
        spark, counts, {"table_name": "string", "n_inserted": "bigint"}
    )


def count_by_country_gender(spark: SparkSession, export: str) -> DataFrame:
    """Count silver rows by country and gender."""
    silver = read_export(spark, export, SILVER)
    return counting.count_by(silver, list(USER_MART.dimensions), USER_MART.measure)


def count_by_first_name(spark: SparkSession, export: str) -> DataFrame:
    """Count silver rows by first name across all countries."""
    return counting.count_by(
        read_export(spark, export, SILVER), ["first_name"], "name_count"
    )


def sort_by_count(spark: SparkSession, export: str) -> DataFrame:
    """Sort all first names by descending count."""
    return counting.sort_by_measure(
        count_by_first_name(spark, export), "name_count", ["first_name"]
    )


def top_n(spark: SparkSession, export: str) -> DataFrame:
    """Return the 100 most common first names across all countries."""
    return counting.sort_by_measure(
        count_by_first_name(spark, export), "name_count", ["first_name"], 100
    )


def preview(spark: SparkSession, export: str) -> DataFrame:
    """Return the three most recently loaded satellite rows."""
    sort_order = [desc(name) for name in ("load_dts", *PROFILE_SATELLITE.key)]
    return counting.preview(read_export(spark, export, SATELLITE), 3, sort_order)


def sort_partitions(spark: SparkSession, export: str) -> DataFrame:
    """Number the hourly partitions in the listing in chronological order."""
    return number_hours(
        with_hour_from_path(read_export(spark, export, LISTING))
        .select(*HOUR_COLUMNS)
        .distinct()
    )


def format_partition_path(spark: SparkSession, export: str) -> DataFrame:
    """Build the source (raw) and target (silver) partition paths for each raw delivery."""
    paths = partition_path(RAW).alias("raw_path"), partition_path(SILVER).alias(
        "silver_path"
    )
    return read_export(spark, export, RAW).select(*LANDED_MESSAGE_KEY, *paths)
