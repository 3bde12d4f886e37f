"""Roll back vault loads to a point in time, for example after a bad run."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, lit, when

from tarn.filesystem import Location
from tarn.functions.clock import run_time_literal, resolve_run_time
from tarn.model import TableSpec
from tarn.operators.joins import lookup_join
from tarn.plans.vault import build_satellite_rows
from tarn.sources.lake import Lake
from tarn.sources.rewrite import recover_table, rewrite_files
from tarn.users import HUB, PROFILE_SATELLITE, SATELLITE, SILVER

log = logging.getLogger(__name__)


def get_archive_spec(spec: TableSpec, since: datetime) -> TableSpec:
    """Return the spec of the table, outside the vault, archiving rows rolled back from `spec`."""
    suffix = f"{resolve_run_time(since).astimezone(UTC):%Y%m%dT%H%M%S.%f}"
    return TableSpec.at(f"rollbacks/{spec.name}_since_{suffix}", spec.columns)


def list_archive_specs(lake: Lake, spec: TableSpec) -> list[TableSpec]:
    """Return the specs of all existing rollback archives for a table."""
    folders = Location(lake.spark, lake.root).glob(f"rollbacks/{spec.name}_since_*")
    return [TableSpec.at(folder, spec.columns) for folder in folders]


def rollback_vault(lake: Lake, since: datetime) -> None:
    """Move hub and satellite rows loaded at or after `since` to their archive tables.

    Rows are archived before deletion and the satellite is processed first, so an interruption
    causes no data loss or orphaned satellite rows. Rerun to complete an interrupted rollback.
    """
    should_roll_back = coalesce(col("load_dts") >= run_time_literal(since), lit(False))
    for spec in (SATELLITE, HUB):
        existing_df = recover_table(lake, spec).read_every_column()
        rollback_df = existing_df.where(should_roll_back)
        if not rollback_df.isEmpty():
            archive = lake.table(get_archive_spec(spec, since)).with_columns_of(
                rollback_df
            )
            n_rows = archive.append(rollback_df.exceptAll(archive.read_or_empty()))
            rewrite_files(lake, spec, existing_df, existing_df.where(~should_roll_back))
            log.info("archived %d row(s) of %s in %s", n_rows, spec.name, archive.uri)


def classify_rolled_back_rows(lake: Lake, since: datetime) -> DataFrame:
    """Classify each row archived by a rollback according to whether it is recoverable.

    `outcome` is 'still_stored' if an earlier row has the same key or version, 'reloadable' if the
    next load from silver will restore it, and 'not_in_silver' otherwise. Key matching is null-safe.
    """
    silver_versions_df = build_satellite_rows(lake.read(SILVER))

    def classify_archive(spec: TableSpec, keys: list[str]) -> DataFrame:
        vault_keys_df = lake.read(spec).select(*keys, lit(True).alias("stored"))
        all_keys_df = vault_keys_df.union(silver_versions_df.select(*keys, lit(False)))
        lookup_df = all_keys_df.groupBy(*keys).agg(bool_or("stored").alias("stored"))
        outcome = when(col("stored"), "still_stored").when(~col("stored"), "reloadable")
        archived_df = lake.table(get_archive_spec(spec, since)).read_or_empty()
        return lookup_join(archived_df, lookup_df, keys, "left").select(
            lit(spec.name).alias("table_name"),
            *keys,
            "load_dts",
            outcome.otherwise("not_in_silver").alias("outcome"),
        )

    versions_df = classify_archive(SATELLITE, list(PROFILE_SATELLITE.key))
    return versions_df.unionByName(
        classify_archive(HUB, ["user_hk"]), allowMissingColumns=True
    )
