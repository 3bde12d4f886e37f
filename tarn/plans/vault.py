"""Load the Data Vault from silver.

Loads are insert-only and idempotent, so a failed load can be completed by rerunning it. Key
matching is null-safe; otherwise every run would insert null keys again.
"""

import logging
from collections.abc import Sequence
from contextlib import nullcontext
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, lit

from tarn.functions.clock import landing_day, resolve_run_time, utc_midnight
from tarn.functions.hashing import combined_key, hash_key, hashdiff
from tarn.model import Hub, Link, Satellite, TableSpec
from tarn.operators.counting import count_by
from tarn.operators.dedup import dedup
from tarn.operators.joins import distinct_new_rows, filter_new_rows, rows_near
from tarn.operators.shaping import project, with_audit_columns
from tarn.sources.lake import Lake
from tarn.sources.rewrite import recover_table
from tarn.users import (
    ATTRIBUTES,
    HUB,
    LOCATION_HUB,
    LOCATION_LINK,
    PROFILE_SATELLITE,
    SATELLITE,
    SILVER,
    USER_HUB,
)
from tarn.workspace import scratch_copy

log = logging.getLogger(__name__)


class LoadResult(NamedTuple):
    """Inserted and total row counts for a vault table after a load."""

    table_name: str
    n_inserted: int
    n_total: int


def key_of(hub: Hub) -> Column:
    """Return an expression that computes the hub's hash key for a silver row."""
    return hash_key(*hub.business_key.values()).alias(hub.hash_key)


def with_link_keys(silver: DataFrame, link: Link) -> DataFrame:
    """Add hash key columns for a link and each of its hubs."""
    keyed_df = silver.select("*", *map(key_of, link.hubs))
    return keyed_df.withColumn(
        link.hash_key, combined_key(*(hub.hash_key for hub in link.hubs))
    )


def hub_rows(silver: DataFrame, hub: Hub = USER_HUB) -> DataFrame:
    """Return the distinct business keys with their hash keys, hashing each key only once."""
    keys_df = project(silver, hub.business_key).distinct()
    return keys_df.select(hash_key(*hub.business_key).alias(hub.hash_key), "*")


def build_satellite_rows(
    silver: DataFrame,
    satellite: Satellite = PROFILE_SATELLITE,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the hash key, hashdiff, attributes and `keep` columns for every silver row."""
    hashdiff_column = hashdiff(satellite.attributes).alias("hashdiff")
    return silver.select(
        key_of(satellite.hub), hashdiff_column, *satellite.attributes, *keep
    )


def satellite_rows(
    silver: DataFrame, satellite: Satellite = PROFILE_SATELLITE
) -> DataFrame:
    """Return satellite rows deduplicated by hash key and hashdiff."""
    return dedup(
        build_satellite_rows(silver, satellite),
        satellite.key,
        list(satellite.attributes),
    )


def insert_if_absent(
    lake: Lake,
    spec: TableSpec,
    candidates: DataFrame,
    keys: Sequence[str],
    is_batch: bool = False,
) -> int:
    """Insert one candidate row per key missing from the table and return the inserted row count.

    Among duplicates, the row that sorts first in the table's column order is kept. A missing table
    is treated as an initial load; any other error fails the job without overwriting data. Set
    `is_batch` to avoid shuffling the table when `candidates` is comparatively small and cheap to
    re-read.
    """
    table = recover_table(lake, spec)
    source_df = candidates.select(*spec.columns)
    target_df = table.read_or_empty().select(*keys)
    with (
        rows_near(target_df, source_df, keys) if is_batch else nullcontext(target_df)
    ) as existing_df:
        n_inserted = table.append(distinct_new_rows(source_df, existing_df, keys))
    log.info("added %d row(s) to %s", n_inserted, spec.name)
    return n_inserted


def load_hub(
    lake: Lake,
    silver: DataFrame,
    at: datetime | None = None,
    hub: Hub = USER_HUB,
    is_batch: bool = False,
) -> int:
    """Insert new business keys into the hub and return the inserted row count."""
    keys_df = with_audit_columns(
        hub_rows(silver, hub), "load_dts", at, hub.record_source
    )
    return insert_if_absent(lake, hub.table, keys_df, [hub.hash_key], is_batch)


def load_satellite(
    lake: Lake,
    silver: DataFrame,
    at: datetime | None = None,
    satellite: Satellite = PROFILE_SATELLITE,
    is_batch: bool = False,
) -> int:
    """Insert previously unseen versions into the satellite and return the inserted row count.

    A profile that changes from A to B and back to A produces two rows. For the order of changes,
    see `tarn.plans.history`.
    """
    versions_df = with_audit_columns(
        build_satellite_rows(silver, satellite), "load_dts", at
    )
    return insert_if_absent(lake, satellite.table, versions_df, satellite.key, is_batch)


def load_link(
    lake: Lake, silver: DataFrame, link: Link, at: datetime | None = None
) -> int:
    """Insert new key combinations into the link and return the inserted row count."""
    key_columns = (column for hub in link.hubs for column in hub.business_key.values())
    keys_df = with_link_keys(silver.select(*key_columns).distinct(), link)
    link_df = with_audit_columns(keys_df, "load_dts", at, link.record_source)
    return insert_if_absent(lake, link.table, link_df, [link.hash_key])


def load_vault(
    lake: Lake, at: datetime | None = None, show: int = 3
) -> list[LoadResult]:
    """Load the user hub and satellite from all of silver and print up to `show` rows of each.

    The hub is loaded first so that an interruption cannot leave orphaned satellite rows.
    """
    at = resolve_run_time(at)
    silver = lake.read(SILVER)
    inserted = [
        (HUB, load_hub(lake, silver, at)),
        (SATELLITE, load_satellite(lake, silver, at)),
    ]
    results = []
    for spec, n_inserted in inserted:
        table_df = lake.read(spec)
        results.append(LoadResult(spec.name, n_inserted, table_df.count()))
        if show:
            table_df.show(show, truncate=False)
    return results


def load_batch(
    lake: Lake, messages_df: DataFrame, at: datetime | None = None
) -> tuple[int, int]:
    """Incrementally load new messages and return the hub and satellite inserted row counts.

    The messages are evaluated once. The vault is scanned for their keys without being shuffled.
    """
    at = resolve_run_time(at)
    with scratch_copy(
        messages_df.select("uuid", *ATTRIBUTES).distinct()
    ) as profiles_df:
        n_keys = load_hub(lake, profiles_df, at, is_batch=True)
        return n_keys, load_satellite(lake, profiles_df, at, is_batch=True)


def filter_rows_with_location(silver: DataFrame) -> DataFrame:
    """Return the rows with a non-null uuid, country and city."""
    return silver.dropna(subset=["uuid", "country", "city"])


def load_locations(
    lake: Lake, silver: DataFrame, at: datetime | None = None
) -> tuple[int, int]:
    """Insert new locations into the location hub, then link them to the users who reported them.

    Returns the inserted row counts for the hub and the link. Silver is read once for both.
    """
    at = resolve_run_time(at)
    with scratch_copy(
        filter_rows_with_location(silver).select("uuid", "country", "city").distinct()
    ) as locations_df:
        n_locations = load_hub(lake, locations_df, at, LOCATION_HUB)
        return n_locations, load_link(lake, locations_df, LOCATION_LINK, at)


def replay_vault(lake: Lake) -> None:
    """Backfill the vault as if a load had run at midnight UTC after each landing day.

    A key or version is only inserted on the day it first appears, so a single pass is equivalent to
    daily loads. Like all loads, this is insert-only: to rebuild, replay into an empty vault.
    """
    silver = lake.read(SILVER).withColumn(
        "load_dts", utc_midnight(date_add(landing_day(), 1))
    )
    first_seen_df = silver.groupBy("uuid").agg(F.min("load_dts").alias("load_dts"))
    keys_df = first_seen_df.select(
        key_of(USER_HUB),
        col("uuid").alias("user_bk"),
        "load_dts",
        lit(USER_HUB.record_source).alias("record_source"),
    )
    insert_if_absent(lake, HUB, keys_df, [USER_HUB.hash_key])
    # `load_dts` precedes the attribute columns, so deduplication keeps each version's earliest row.
    insert_if_absent(
        lake,
        SATELLITE,
        build_satellite_rows(silver, keep=["load_dts"]),
        PROFILE_SATELLITE.key,
    )


def unmatched_candidates(
    silver: DataFrame, hub: DataFrame, satellite: DataFrame
) -> DataFrame:
    """Return the silver keys and versions with no match in the vault, and their silver row counts.

    Unlike in a load, matching is not null-safe, so rows with null keys are always reported.
    """
    keys_df = count_by(silver, ["uuid"], "n_rows").select(key_of(USER_HUB), "n_rows")
    versions_df = count_by(
        build_satellite_rows(silver), PROFILE_SATELLITE.key, "n_rows"
    )
    new_keys_df = filter_new_rows(keys_df, hub, ["user_hk"]).withColumn(
        "table_name", lit(HUB.name)
    )
    new_versions_df = filter_new_rows(
        versions_df, satellite, PROFILE_SATELLITE.key
    ).select(lit(SATELLITE.name).alias("table_name"), "user_hk", "hashdiff", "n_rows")
    return new_versions_df.unionByName(new_keys_df, allowMissingColumns=True)
