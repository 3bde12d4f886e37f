"""Jobs that build silver from raw and maintain its auxiliary tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tarn.model import LANDED_MESSAGE_KEY
from tarn.plans import catch_up as backlog
from tarn.plans import chain, copies, current_users, quarantine, refine
from tarn.queries.arguments import (
    BACKFILLED_FIELDS,
    HOUR_TO_REFINE,
    LOAD_TIME,
    RERUN_TIME,
)
from tarn.sources.export import WorkingCopy, read_export
from tarn.sources.lake import Lake
from tarn.sources.store import ObjectStore
from tarn.users import HUB, MART, RAW, SATELLITE, SILVER


def refine_hour(spark: SparkSession, export: str) -> DataFrame:
    """Rebuild the `HOUR_TO_REFINE` partition from raw and return silver.

    Corrects a single hourly partition without rewriting any others.
    """
    lake = WorkingCopy(spark, export, copy=[RAW, SILVER])
    refine.refine_hour(lake, *HOUR_TO_REFINE, at=LOAD_TIME)
    return lake.read(SILVER)


def catch_up(spark: SparkSession, export: str) -> DataFrame:
    """Refine every hourly partition that is in raw but not in silver, and return silver.

    Pending partitions are discovered from the directory layout, so scheduled runs need no arguments.
    """
    lake = WorkingCopy(spark, export, copy=[RAW, SILVER])
    backlog.catch_up(lake, LOAD_TIME)
    return lake.read(SILVER)


def refresh_late_hours(spark: SparkSession, export: str) -> DataFrame:
    """Rebuild the hourly partitions with late-arriving messages and return silver.

    Catch-up runs skip partitions already in silver, so they would never load these messages.
    """
    lake = WorkingCopy(spark, export, copy=[RAW, SILVER])
    backlog.refresh_late_hours(lake, LOAD_TIME)
    return lake.read(SILVER)


def backfill_new_fields(spark: SparkSession, export: str) -> DataFrame:
    """Backfill three additional payload fields and return the new columns for every silver row.

    Partitions no longer in raw are not rewritten, so their new columns are null.
    """
    lake = WorkingCopy(spark, export, copy=[RAW, SILVER])
    extended_spec = backlog.backfill_fields(lake, BACKFILLED_FIELDS, LOAD_TIME)
    new_columns = (field.name for field in BACKFILLED_FIELDS)
    return lake.read(extended_spec.silver).select(
        *LANDED_MESSAGE_KEY, "uuid", *new_columns, "ingest_dts"
    )


def refine_with_quarantine(spark: SparkSession, export: str) -> DataFrame:
    """Route raw messages to silver or quarantine, and read back each message's validation result.

    Only valid rows reach silver. Invalid rows are quarantined with their payload for inspection.
    """
    lake = WorkingCopy(spark, export, copy=[RAW])
    quarantine.refine_with_quarantine(lake, LOAD_TIME)
    accepted = (
        lake.table(SILVER).read_or_empty().withColumn("verdict", lit(quarantine.OK))
    )
    rejected = lake.table(quarantine.QUARANTINE).read_or_empty()
    columns = [*LANDED_MESSAGE_KEY, "uuid", "verdict"]
    return accepted.select(columns).union(rejected.select(columns))


def unwrapped_profiles(spark: SparkSession, export: str) -> DataFrame:
    """Extract the profiles that are missing from silver because they are nested in a JSON array."""
    return quarantine.unwrapped_profiles(read_export(spark, export, RAW))


def run_full_chain(spark: SparkSession, export: str) -> DataFrame:
    """Process new raw data through silver, the vault and the mart, and return the mart.

    All three stages run in one application, and a failure stops the downstream stages.
    """
    lake = WorkingCopy(spark, export, copy=[RAW, SILVER, HUB, SATELLITE])
    return chain.run_pipeline(lake, LOAD_TIME)


def run_incremental_chain(spark: SparkSession, export: str) -> DataFrame:
    """Propagate existing silver partitions, then process only pending ones, and return the mart.

    The result matches the full pipeline, but cost scales with the backlog rather than the history.
    """
    lake = WorkingCopy(spark, export, copy=[RAW, SILVER, HUB, SATELLITE])
    chain.pass_on_hours(lake, LOAD_TIME)
    chain.run_incremental_pipeline(lake, RERUN_TIME)
    return lake.table(MART).read_or_empty()


def bootstrap_lake(spark: SparkSession, export: str) -> DataFrame:
    """Build silver, the vault and the mart from raw alone, and return their row counts.

    The regular pipeline is sufficient to initialize a new lake or recover lost derived tables.
    """
    lake = WorkingCopy(spark, export, copy=[RAW])
    chain.run_pipeline(lake, LOAD_TIME)
    return chain.table_sizes(lake)


def lake_uri_roundtrip(
    spark: SparkSession,
    export: str,
    root: str | None = None,
    store: ObjectStore | None = None,
) -> DataFrame:
    """Copy silver to the lake at `root` and read it back.

    Defaults to a new lake in the shared directory.
    """
    source = WorkingCopy(spark, export, link=[SILVER])
    return copies.copy_table(source, Lake(spark, root or source.root, store))


def dedup_across_hours(spark: SparkSession, export: str) -> DataFrame:
    """Publish and return a copy of silver deduplicated across hourly partitions.

    Silver itself retains messages redelivered in a later hour, which inflates counts.
    """
    return copies.dedup_across_hours(WorkingCopy(spark, export, link=[SILVER]))


def refile_by_event_hour(spark: SparkSession, export: str) -> DataFrame:
    """Write a copy of silver partitioned by event hour and return the row count per partition.

    The copy enables partition pruning for queries that filter on event time.
    """
    repartitioned = copies.refile_by_event_hour(
        WorkingCopy(spark, export, link=[SILVER])
    )
    return copies.event_hour_sizes(repartitioned)


def upsert_current_users(spark: SparkSession, export: str) -> DataFrame:
    """Initialize the current users table from silver, upsert raw in daily batches and return it.

    Conflicts are resolved by event time, so a late-arriving message cannot overwrite a newer change.
    """
    lake = WorkingCopy(spark, export, link=[SILVER])
    current_users.reset_current_users(lake)
    merged = current_users.upsert_day_by_day(lake, read_export(spark, export, RAW))
    return merged.drop("landing_hour_number")
