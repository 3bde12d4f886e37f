"""Streaming jobs, each run by replaying a full table in batches with a restart between batches."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tarn.model import TableSpec
from tarn.operators.joins import filter_new_rows
from tarn.sources.export import WorkingCopy, read_export
from tarn.sources.lake import Lake
from tarn.streaming import counts, ingest, users
from tarn.streaming.replay import replay
from tarn.streaming.runner import Pace
from tarn.users import HUB, MART, RAW, SATELLITE, SILVER


def stream_refine(spark: SparkSession, export: str) -> DataFrame:
    """Build silver from the raw file stream.

    Progress is tracked per file rather than per hour, so late-arriving files are not missed.
    """
    return (
        _replay_export(spark, export, RAW, ingest.stream_to_silver)
        .table(SILVER)
        .read_or_empty()
    )


def stream_dedup_messages(spark: SparkSession, export: str) -> DataFrame:
    """Deduplicate the raw stream, keeping the first delivery of each message.

    Consumers receive each message once, even if a duplicate arrives days later.
    """
    lake = _replay_export(spark, export, RAW, ingest.stream_first_deliveries)
    return lake.table(ingest.FIRST_DELIVERIES).read_or_empty()


def stream_load_vault(spark: SparkSession, export: str) -> DataFrame:
    """Load the vault from the raw file stream and return the inserted rows.

    Streaming from raw avoids waiting for an hourly silver partition to be complete.
    """
    lake = _replay_export(
        spark, export, RAW, ingest.stream_to_vault, copy=[HUB, SATELLITE]
    )

    def get_new_rows(spec: TableSpec, *keys: str) -> DataFrame:
        existing_rows = read_export(spark, export, spec)
        new_rows = filter_new_rows(
            lake.read(spec), existing_rows, [*keys, "load_dts"], null_safe=True
        )
        return new_rows.select(lit(spec.name).alias("table_name"), *keys)

    keys = get_new_rows(HUB, "user_hk", "user_bk")
    versions = get_new_rows(SATELLITE, "user_hk", "hashdiff")
    return versions.unionByName(keys, allowMissingColumns=True)


def stream_mart(spark: SparkSession, export: str) -> DataFrame:
    """Update the mart incrementally from the raw file stream."""
    return (
        _replay_export(spark, export, RAW, counts.stream_to_mart)
        .table(MART)
        .read_or_empty()
    )


def stream_event_hour_counts(spark: SparkSession, export: str) -> DataFrame:
    """Count on-time messages by hourly event-time window and country.

    Other messages are quarantined with a reason, so a window's count is final after two hours.
    """
    lake = _replay_export(spark, export, RAW, counts.stream_event_hours)
    return lake.table(counts.EVENT_HOUR_COUNTS.table).read_or_empty()


def stream_user_state(spark: SparkSession, export: str) -> DataFrame:
    """Track each user's message activity and latest contact details from the silver file stream."""
    lake = _replay_export(spark, export, SILVER, users.stream_user_state)
    return lake.versioned(users.USER_STATE).read().drop("last_sent")


def stream_profile_changes(spark: SparkSession, export: str) -> DataFrame:
    """Build a change feed of new users and updated profiles from the silver file stream.

    Consumers can react to changes without reading the many messages with an unchanged profile.
    """
    lake = _replay_export(spark, export, SILVER, users.stream_profile_changes)
    return lake.table(users.PROFILE_CHANGES).read_or_empty()


def _replay_export(
    spark: SparkSession,
    export: str,
    source: TableSpec,
    streaming_job: Callable[[Lake, Pace], None],
    copy: Sequence[TableSpec] = (),
) -> Lake:
    lake = WorkingCopy(spark, export, copy)
    replay(lake, source, read_export(spark, export, source), streaming_job)
    return lake
