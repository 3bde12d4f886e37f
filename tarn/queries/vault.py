"""Queries that load, audit, repair and read the Data Vault."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tarn.functions.clock import landing_day
from tarn.operators.counting import count_by
from tarn.operators.joins import lookup_join
from tarn.operators.shaping import create_small_df
from tarn.plans import housekeeping, rollback, vault, vault_upkeep, vault_views
from tarn.queries.arguments import (
    FIRST_LINK_LOAD_BEFORE,
    LOAD_TIME,
    RERUN_TIME,
    ROLLBACK_SINCE,
)
from tarn.sources.export import WorkingCopy, read_export
from tarn.users import (
    GENERAL_SATELLITE,
    HUB,
    LOCATION_HUB,
    LOCATION_LINK,
    PERSONAL_SATELLITE,
    SATELLITE,
    SILVER,
)


def load_hub(spark: SparkSession, export: str) -> DataFrame:
    """Insert new user keys from silver and return the hub.

    The hub is insert-only, so each key keeps its original load timestamp.
    """
    lake = WorkingCopy(spark, export, copy=[HUB], link=[SILVER])
    vault.load_hub(lake, lake.read(SILVER), LOAD_TIME)
    return lake.read(HUB)


def load_satellite(spark: SparkSession, export: str) -> DataFrame:
    """Insert new profile versions from silver and return the satellite.

    Versions are identified by hashdiff; a version from any earlier load is not inserted again.
    """
    lake = WorkingCopy(spark, export, copy=[SATELLITE], link=[SILVER])
    vault.load_satellite(lake, lake.read(SILVER), LOAD_TIME)
    return lake.read(SATELLITE)


def load_vault(spark: SparkSession, export: str) -> DataFrame:
    """Load the vault twice and return the row counts for each run and table.

    The load is idempotent, so the second run inserts nothing.
    """
    lake = WorkingCopy(spark, export, copy=[SILVER, HUB, SATELLITE])
    loads = [
        (run_no, *load)
        for run_no, load_time in enumerate((LOAD_TIME, RERUN_TIME), start=1)
        for load in vault.load_vault(lake, load_time)
    ]
    schema = {
        "run_no": "int",
        "table_name": "string",
        "n_inserted": "bigint",
        "n_total": "bigint",
    }
    return create_small_df(spark, loads, schema)


def load_vault_resume(spark: SparkSession, export: str) -> DataFrame:
    """Simulate an initial load interrupted after the hub, then complete it with a regular load."""
    lake = WorkingCopy(spark, export, link=[SILVER])
    vault.load_hub(lake, lake.read(SILVER), LOAD_TIME)
    vault.load_vault(lake, RERUN_TIME, show=0)
    versions = vault_views.join_hub_and_satellite(lake.read(HUB), lake.read(SATELLITE))
    return versions.select(
        "user_hk", "hashdiff", "user_bk", "hub_load_dts", "sat_load_dts"
    )


def replay_vault_by_day(spark: SparkSession, export: str) -> DataFrame:
    """Rebuild the vault as if loaded daily at midnight and return the load timestamps.

    A regular initial load would give every row the same timestamp and lose the version order.
    """
    lake = WorkingCopy(spark, export, link=[SILVER])
    vault.replay_vault(lake)
    versions = vault_views.join_hub_and_satellite(lake.read(HUB), lake.read(SATELLITE))
    return versions.select("user_hk", "hashdiff", "hub_load_dts", "sat_load_dts")


def load_location_link(spark: SparkSession, export: str) -> DataFrame:
    """Load the user-location link from the earlier days of silver, then from the full table."""
    lake = WorkingCopy(spark, export, link=[SILVER])
    silver = lake.read(SILVER)
    vault.load_locations(
        lake, silver.where(landing_day() < FIRST_LINK_LOAD_BEFORE), LOAD_TIME
    )
    vault.load_locations(lake, silver, RERUN_TIME)
    locations = lake.read(LOCATION_HUB.table).select("location_hk", "country", "city")
    links = lookup_join(lake.read(LOCATION_LINK.table), locations, ["location_hk"])
    return links.select(
        "link_hk", "user_hk", "location_hk", "country", "city", "load_dts"
    )


def unmatched_vault_candidates(spark: SparkSession, export: str) -> DataFrame:
    """Return the silver keys and versions that match no existing vault row.

    This is a dry run that shows what a load would insert and how many rows have a null key.
    """
    return vault.unmatched_candidates(
        read_export(spark, export, SILVER), *_read_vault(spark, export)
    )


def vault_integrity_audit(spark: SparkSession, export: str) -> DataFrame:
    """Audit the vault for null keys, duplicates, orphaned rows and hash mismatches.

    Parquet has no constraints, so this is the only check for corruption from concurrent runs.
    """
    return vault_upkeep.audit_vault(*_read_vault(spark, export))


def hashdiff_collisions(spark: SparkSession, export: str) -> DataFrame:
    """Find distinct profiles of the same user that share a hashdiff.

    The satellite keeps only one profile per collision; consider rehashing it if there are many.
    """
    return vault_upkeep.hashdiff_collisions(read_export(spark, export, SILVER))


def key_variants(spark: SparkSession, export: str) -> DataFrame:
    """Find user keys that differ only in case or leading and trailing spaces.

    The vault treats each variant as a separate user. Variants usually indicate a faulty producer.
    """
    return vault_upkeep.key_variants(
        read_export(spark, export, SILVER), read_export(spark, export, HUB)
    )


def split_satellite(spark: SparkSession, export: str) -> DataFrame:
    """Split the satellite into personal and general satellites and return the rows of both.

    This allows access to personal data to be granted separately.
    """
    lake = WorkingCopy(spark, export, link=[SATELLITE])
    satellites = [PERSONAL_SATELLITE, GENERAL_SATELLITE]
    vault_upkeep.split_satellite(lake, satellites)
    personal, general = (
        lake.read(satellite.table).select(
            lit(satellite.table.name).alias("table_name"), "*"
        )
        for satellite in satellites
    )
    return personal.unionByName(general, allowMissingColumns=True)


def compact_vault(spark: SparkSession, export: str) -> DataFrame:
    """Load the vault, compact its files and return the satellite."""
    lake = WorkingCopy(spark, export, copy=[HUB, SATELLITE], link=[SILVER])
    vault.load_vault(lake, LOAD_TIME, show=0)
    housekeeping.compact_vault(lake)
    return lake.read(SATELLITE)


def rollback_vault(spark: SparkSession, export: str) -> DataFrame:
    """Roll back the latest loads and report which removed rows can be reloaded from silver.

    Removed rows are archived outside the vault because some no longer have a source in silver.
    """
    lake = WorkingCopy(spark, export, copy=[HUB, SATELLITE], link=[SILVER])
    rollback.rollback_vault(lake, ROLLBACK_SINCE)
    return rollback.classify_rolled_back_rows(lake, ROLLBACK_SINCE)


def rehash_satellite(spark: SparkSession, export: str) -> DataFrame:
    """Migrate the satellite to an unambiguous hashdiff and return the result."""
    return vault_upkeep.rehash_satellite(WorkingCopy(spark, export, link=[SATELLITE]))


def repair_vault(spark: SparkSession, export: str) -> DataFrame:
    """Repair the vault and return the hub with a restored flag and version count for each key."""
    lake = WorkingCopy(spark, export, copy=[HUB, SATELLITE], link=[SILVER])
    restored_keys = vault_upkeep.repair_vault(lake).select(
        "user_hk", lit(True).alias("is_restored")
    )
    version_counts = count_by(lake.read(SATELLITE), ["user_hk"], "n_versions")
    flagged_hub = lookup_join(lake.read(HUB), restored_keys, ["user_hk"], "left")
    hub_with_counts = lookup_join(flagged_hub, version_counts, ["user_hk"], "left")
    return hub_with_counts.fillna({"is_restored": False, "n_versions": 0})


def current_profiles(spark: SparkSession, export: str) -> DataFrame:
    """Publish the user dimension, which holds the latest profile for each hub key.

    Analysts join to this instead of picking a version from the satellite themselves.
    """
    return vault_views.publish_user_dimension(
        WorkingCopy(spark, export, link=[HUB, SATELLITE])
    )


def point_in_time_table(spark: SparkSession, export: str) -> DataFrame:
    """Publish the point-in-time (PIT) table of each user's latest version as of each load date.

    It allows the state of the vault on a past date to be queried with a simple equi-join.
    """
    return vault_views.publish_point_in_time(
        WorkingCopy(spark, export, link=[HUB, SATELLITE])
    )


def messages_as_of_vault(spark: SparkSession, export: str) -> DataFrame:
    """Join each silver message to its user's vault profile as of the message's event time.

    Later loads are excluded, so past decisions can be evaluated without look-ahead bias.
    """
    silver = read_export(spark, export, SILVER)
    satellite = read_export(spark, export, SATELLITE)
    return vault_views.messages_as_of_vault(silver, satellite)


def vault_growth(spark: SparkSession, export: str) -> DataFrame:
    """Count the users and versions added to the vault on each load date.

    A spike in versions without new users indicates a change in the source format.
    """
    return vault_views.vault_growth(*_read_vault(spark, export))


def _read_vault(spark: SparkSession, export: str) -> tuple[DataFrame, DataFrame]:
    return read_export(spark, export, HUB), read_export(spark, export, SATELLITE)
