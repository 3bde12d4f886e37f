"""Views over the Data Vault: current profiles, point-in-time snapshots and growth metrics.

Versions loaded by the same run share a load timestamp, so their order is unknown. This module
treats the greater hashdiff as newer, which is an arbitrary but deterministic tie-breaker.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    isnull,
    lead,
    lit,
    struct,
    unix_micros,
)

from tarn.functions.clock import landing_hour_number, utc_date
from tarn.functions.hashing import hash_key
from tarn.model import LANDED_MESSAGE_KEY, MESSAGE_KEY, TableSpec
from tarn.operators.counting import count_by, total
from tarn.operators.dedup import max_row_per_key, min_row_per_key
from tarn.operators.joins import lookup_join
from tarn.operators.timeline import Timeline, previous_value
from tarn.sources.lake import Lake
from tarn.users import ATTRIBUTES, HUB, PROFILE_SATELLITE, SATELLITE
from tarn.workspace import checkpoint

USER_DIMENSION = TableSpec.at(
    "marts/dim_user",
    {
        "user_hk": "string",
        "user_bk": "string",
        "hub_load_dts": "timestamp",
        "hashdiff": "string",
        "sat_load_dts": "timestamp",
        **ATTRIBUTES,
        "n_tied": "bigint",
    },
)

POINT_IN_TIME = TableSpec.at(
    "dv/pit_user",
    {
        "snapshot_date": "date",
        "user_hk": "string",
        "sat_load_dts": "timestamp",
        "hashdiff": "string",
    },
    partition_by=("snapshot_date",),
)


def join_hub_and_satellite(hub: DataFrame, satellite: DataFrame) -> DataFrame:
    """Left join the satellite to the hub, renaming `load_dts` to `sat_load_dts` and `hub_load_dts`."""
    versions = satellite.withColumnRenamed("load_dts", "sat_load_dts")
    return lookup_join(
        versions, hub.withColumnRenamed("load_dts", "hub_load_dts"), ["user_hk"], "left"
    )


def get_current_profiles(hub: DataFrame, satellite: DataFrame) -> DataFrame:
    """Return the latest version per hub key; `n_tied` counts versions with that load timestamp."""
    hub = _drop_null_keys(hub).drop("record_source")
    satellite = _drop_null_keys(satellite)
    users = min_row_per_key(hub, ["user_hk"], ["load_dts"])
    loads = max_row_per_key(
        satellite, ["user_hk", "load_dts"], ["hashdiff"], n_tied=count("*")
    )
    latest = max_row_per_key(loads, ["user_hk"], ["load_dts"])
    return (
        users.withColumnRenamed("load_dts", "hub_load_dts")
        .join(latest.withColumnRenamed("load_dts", "sat_load_dts"), "user_hk", "left")
        .fillna({"n_tied": 0})
        .select(*USER_DIMENSION.columns)
    )


def get_current_attributes(
    hub: DataFrame, satellite: DataFrame, attributes: list[str]
) -> DataFrame:
    """Return `attributes` from each hub key's latest version, or nulls if it has no version."""
    latest = max_row_per_key(
        satellite, ["user_hk"], ["load_dts", "hashdiff"], keep=attributes
    )
    return (
        _drop_null_keys(hub)
        .select("user_hk")
        .distinct()
        .join(latest, "user_hk", "left")
    )


def publish_user_dimension(lake: Lake) -> DataFrame:
    """Create or replace the user dimension table from `get_current_profiles`, and return it."""
    return lake.publish(
        USER_DIMENSION, get_current_profiles(lake.read(HUB), lake.read(SATELLITE))
    )


def build_point_in_time(hub: DataFrame, satellite: DataFrame) -> DataFrame:
    """Return the latest version at the end of each load date for every user in the hub by then.

    Events are first aggregated to one row per key and event date. Each row is then exploded into
    the snapshot dates preceding the key's next event, which avoids joining users with dates.
    """
    load_dates = sorted(row.day for row in _get_load_dates(hub, satellite).collect())
    day = utc_date("load_dts").alias("day")
    version = struct(col("load_dts").alias("sat_load_dts"), "hashdiff").alias("version")
    hub_keys = _drop_null_keys(hub).select("user_hk", day, lit(True).alias("in_hub"))
    versions = _drop_null_keys(satellite).select("user_hk", day, version)
    events = hub_keys.unionByName(versions, allowMissingColumns=True)
    daily_events = events.groupBy("user_hk", "day").agg(
        F.max("in_hub").alias("in_hub"), F.max("version").alias("version")
    )

    snapshot_dates = lit(load_dates).cast("array<date>")
    position = array_position(snapshot_dates, col("day")).cast("int")
    user_window = Window.partitionBy("user_hk").orderBy("day")
    spans = daily_events.select(
        "user_hk",
        F.max("in_hub").over(user_window).alias("in_hub"),
        F.max("version").over(user_window).alias("version"),
        position.alias("first"),
        (
            lead(position, default=len(load_dates) + 1).over(user_window) - position
        ).alias("length"),
    )
    snapshot_date = explode(F.slice(snapshot_dates, "first", "length")).alias(
        "snapshot_date"
    )
    return spans.where("in_hub").select(snapshot_date, "user_hk", "version.*")


def publish_point_in_time(lake: Lake) -> DataFrame:
    """Create or replace the point-in-time (PIT) table from `build_point_in_time`, and return it."""
    return lake.publish(
        POINT_IN_TIME, build_point_in_time(lake.read(HUB), lake.read(SATELLITE))
    )


def messages_as_of_vault(
    silver: DataFrame, satellite: DataFrame, slice_rows: int | None = None
) -> DataFrame:
    """As-of join each silver message to its user's satellite version at the message's event time.

    Loads and messages are unioned into one timeline per user, and the latest load is forward-filled
    onto each message. Cost scales with the sum of their row counts, whereas a range join would
    scale with the product.
    """
    version_cols = ["hashdiff", "country", "city"]
    loads = max_row_per_key(
        _drop_null_keys(satellite),
        ["user_hk", "load_dts"],
        ["hashdiff"],
        keep=version_cols,
    )
    version = struct(
        col("load_dts").alias("known_since"),
        *(col(name).alias(f"known_{name}") for name in version_cols),
    )
    # A message with a null uuid is partitioned by its message key, so it matches no version.
    partition_key = coalesce(hash_key("uuid"), concat_ws(":", *MESSAGE_KEY))
    events = silver.select(
        partition_key.alias("user_hk"),
        col("kafka_timestamp").alias("time"),
        *LANDED_MESSAGE_KEY,
        "uuid",
    ).unionByName(
        checkpoint(
            loads.select(
                "user_hk", col("load_dts").alias("time"), version.alias("load")
            )
        ),
        allowMissingColumns=True,
    )
    # Loads have a null Kafka partition and offset, so they sort before messages on timestamp ties.
    sort_keys = [unix_micros("time"), *map(col, MESSAGE_KEY), landing_hour_number()]
    filled = Timeline.of(events, "user_hk", sort_keys, slice_rows).look(
        known=previous_value(col("load"))
    )
    return filled.rows.where(isnull("load")).select(
        *LANDED_MESSAGE_KEY, "uuid", "known.*"
    )


def vault_growth(hub: DataFrame, satellite: DataFrame) -> DataFrame:
    """Count new users and versions per load date, with running totals. Duplicates count once."""
    hub = _drop_null_keys(hub)
    satellite = _drop_null_keys(satellite)
    first_load_date = utc_date(F.min("load_dts")).alias("day")
    new_users = count_by(
        hub.groupBy("user_hk").agg(first_load_date), ["day"], "new_users"
    )
    first_loads = satellite.groupBy(*PROFILE_SATELLITE.key).agg(first_load_date)
    has_prior_version = col("day") > F.min("day").over(Window.partitionBy("user_hk"))
    new_versions = count_by(first_loads, ["user_hk", "day"], "new_versions").select(
        "day", "new_versions", has_prior_version.cast("int").alias("changed_users")
    )
    daily_counts = (
        _get_load_dates(hub, satellite)
        .unionByName(new_users, allowMissingColumns=True)
        .unionByName(new_versions, allowMissingColumns=True)
        .groupBy(col("day").alias("load_date"))
        .agg(
            *(
                total(name).alias(name)
                for name in ("new_users", "new_versions", "changed_users")
            )
        )
    )
    running_window = Window.orderBy(
        "load_date"
    )  # Unpartitioned, but only one row per day
    return daily_counts.withColumns(
        {
            "total_users": F.sum("new_users").over(running_window),
            "total_versions": F.sum("new_versions").over(running_window),
        }
    )


def _drop_null_keys(df: DataFrame) -> DataFrame:
    return df.where(col("user_hk").isNotNull())


def _get_load_dates(hub: DataFrame, satellite: DataFrame) -> DataFrame:
    load_times = hub.select("load_dts").union(satellite.select("load_dts"))
    return load_times.select(utc_date("load_dts").alias("day")).distinct()
