"""Data Vault maintenance: integrity checks, repairs and satellite migrations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, isnull, lit, when

from tarn.functions.hashing import exact_hashdiff, hash_key, hashdiff
from tarn.functions.text import folded
from tarn.model import Satellite, TableSpec
from tarn.operators.counting import count_by, total
from tarn.operators.dedup import min_row_per_key
from tarn.operators.joins import lookup_join, filter_new_rows
from tarn.plans.vault import hub_rows, insert_if_absent
from tarn.sources.lake import Lake
from tarn.sources.rewrite import prepared, recover_table
from tarn.users import (
    ATTRIBUTES,
    HUB,
    PROFILE_SATELLITE,
    RECORD_SOURCE,
    SATELLITE,
    SILVER,
)
from tarn.workspace import checkpoint

REHASHED_SATELLITE = TableSpec.at(
    f"{SATELLITE.folder}_rehashed", {**SATELLITE.columns, "n_merged": "bigint"}
)


def audit_vault(hub: DataFrame, satellite: DataFrame) -> DataFrame:
    """Count the rows violating each integrity check, per key. The result is empty if all pass."""
    hub_stats_df = hub.select(
        "user_hk",
        lit(1).alias("hub_rows"),
        (~hash_key("user_bk").eqNullSafe(col("user_hk")))
        .cast("int")
        .alias("wrong_keys"),
    )
    satellite_stats_df = satellite.groupBy(*PROFILE_SATELLITE.key).agg(
        count("*").alias("satellite_rows"),
        count_if(hashdiff(ATTRIBUTES) != col("hashdiff")).alias("wrong_hashdiffs"),
        lit(1).alias("versions"),
    )
    count_columns = (
        "hub_rows",
        "wrong_keys",
        "satellite_rows",
        "wrong_hashdiffs",
        "versions",
    )
    key_stats_df = (
        hub_stats_df.unionByName(satellite_stats_df, allowMissingColumns=True)
        .groupBy("user_hk")
        .agg(*(total(name).alias(name) for name in count_columns))
    )

    n_hub_rows = col("hub_rows")
    n_sat_rows = col("satellite_rows")
    is_null_key = isnull("user_hk")
    null_key_checks = {"hub_null_key": n_hub_rows, "sat_null_key": n_sat_rows}
    non_null_key_checks = {
        "hub_repeated_key": n_hub_rows - 1,
        "hub_wrong_hash": col("wrong_keys"),
        "hub_without_version": when(n_sat_rows == 0, n_hub_rows),
        "sat_orphan": when(n_hub_rows == 0, n_sat_rows),
        "sat_repeated_version": n_sat_rows - col("versions"),
        "sat_wrong_hashdiff": col("wrong_hashdiffs"),
    }
    findings_df = key_stats_df.select(
        "user_hk",
        *(
            when(is_null_key, n_rows).alias(name)
            for name, n_rows in null_key_checks.items()
        ),
        *(
            when(~is_null_key, n_rows).alias(name)
            for name, n_rows in non_null_key_checks.items()
        ),
    ).unpivot("user_hk", None, "finding", "n_rows")
    return findings_df.where(col("n_rows") > 0).select("finding", "user_hk", "n_rows")


def hashdiff_collisions(silver: DataFrame) -> DataFrame:
    """Find hashdiffs shared by distinct profiles of a user; the satellite keeps only one."""
    profiles_df = count_by(silver, ["uuid", *ATTRIBUTES], "n_rows")
    return (
        profiles_df.groupBy("uuid", hashdiff(ATTRIBUTES).alias("hashdiff"))
        .agg(count("*").alias("n_profiles"), F.sum("n_rows").alias("n_rows"))
        .where(col("n_profiles") > 1)
    )


def key_variants(silver: DataFrame, hub: DataFrame) -> DataFrame:
    """Find business keys that differ from another only in case or surrounding spaces.

    Keys are hashed without normalization, so each variant is a separate user in the vault. Returns
    one row per variant, with its silver row count and whether it already exists in the hub.
    """
    all_keys_df = silver.select("uuid", lit(False).alias("stored")).union(
        hub.select("user_bk", lit(True))
    )
    variants_df = (
        all_keys_df.dropna()
        .groupBy("uuid")
        .agg(
            count_if(~col("stored")).alias("n_rows"), bool_or("stored").alias("in_hub")
        )
        .select(folded("uuid").alias("plain_key"), "*")
    )
    variants_df = checkpoint(variants_df)
    ambiguous_df = count_by(variants_df, ["plain_key"], "n_spellings").where(
        "n_spellings > 1"
    )
    return lookup_join(variants_df, ambiguous_df, ["plain_key"]).withColumn(
        "user_hk", hash_key("uuid")
    )


def rehash_satellite(lake: Lake) -> DataFrame:
    """Publish and return a separate copy of the satellite, rehashed with `exact_hashdiff`.

    Rows with the same key and attributes are merged, keeping the earliest load timestamp.
    """
    versions_df = (
        lake.read(SATELLITE)
        .groupBy("user_hk", *ATTRIBUTES)
        .agg(F.min("load_dts").alias("load_dts"), count("*").alias("n_merged"))
    )
    rehashed_df = versions_df.withColumn("hashdiff", exact_hashdiff(ATTRIBUTES))
    return lake.publish(REHASHED_SATELLITE, rehashed_df)


def split_satellite(lake: Lake, targets: Sequence[Satellite]) -> list[int]:
    """Split the satellite's attributes across `targets` and return each one's inserted row count.

    Splitting allows personal data to be secured separately and avoids duplicating stable attributes
    whenever a volatile one changes. Each version keeps its earliest load timestamp. The targets can
    then be loaded like any other satellite, and the original is not modified.
    """
    source_df = lake.read(SATELLITE)

    def backfill(target: Satellite) -> int:
        versions_df = source_df.withColumn("hashdiff", hashdiff(target.attributes))
        return insert_if_absent(lake, target.table, versions_df, target.key)

    return [backfill(target) for target in targets]


def repair_vault(lake: Lake) -> DataFrame:
    """Deduplicate the hub and satellite, restore missing hub rows and return the restored rows.

    The earliest row of each key and version is kept. Both repaired tables are fully staged before
    either original is replaced.
    """
    hub, satellite = (
        recover_table(lake, spec).read_every_column() for spec in (HUB, SATELLITE)
    )
    restored_df = checkpoint(
        _rebuild_missing_hub_rows(hub, satellite, lake.read(SILVER))
    )
    keys_df = min_row_per_key(hub, ["user_hk"], ["load_dts"])
    versions_df = min_row_per_key(satellite, PROFILE_SATELLITE.key, ["load_dts"])
    with (
        prepared(
            lake, HUB, hub, keys_df.unionByName(restored_df, allowMissingColumns=True)
        ) as staged_hub,
        prepared(lake, SATELLITE, satellite, versions_df) as staged_satellite,
    ):
        staged_hub.switch()
        staged_satellite.switch()
    return restored_df


def _rebuild_missing_hub_rows(
    hub: DataFrame, satellite: DataFrame, silver: DataFrame
) -> DataFrame:
    """Build a hub row for each orphaned satellite key, taking its uuid from silver if available."""
    satellite_keys_df = satellite.groupBy("user_hk").agg(
        F.min("load_dts").alias("load_dts")
    )
    missing_keys_df = filter_new_rows(
        satellite_keys_df, hub, ["user_hk"], null_safe=True
    )
    restored_df = missing_keys_df.join(hub_rows(silver), "user_hk", "left")
    return restored_df.withColumn("record_source", lit(RECORD_SOURCE)).select(
        *HUB.columns
    )
