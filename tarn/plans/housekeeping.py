"""Lake maintenance: compact small files and expire raw partitions already loaded into silver."""

import logging
from collections.abc import Callable, Mapping
from datetime import datetime
from itertools import accumulate, chain
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from tarn.functions.clock import (
    hour_start,
    run_time_literal,
    landing_hour_number,
    resolve_run_time,
)
from tarn.model import (
    HOUR_COLUMNS,
    HOUR_TYPES,
    LANDED_MESSAGE_KEY,
    Hour,
    TableSpec,
    format_hours,
)
from tarn.operators.counting import total
from tarn.operators.partitions import collect_hours, with_hour_from_path
from tarn.operators.shaping import create_small_df
from tarn.plans.feed_health import reconcile
from tarn.plans.quarantine import read_processed_messages
from tarn.session import map_concurrently
from tarn.sources.hours import list_stored_hours, plan_write_batches
from tarn.sources.lake import Lake
from tarn.sources.listing import list_files
from tarn.sources.rewrite import recover_table, rewrite_files
from tarn.users import HUB, RAW, SATELLITE
from tarn.workspace import checkpoint

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 1024 * 1024


def get_hourly_file_stats(lake: Lake, *prefixes: str) -> DataFrame:
    """Return the count and total size of data files per hourly partition under `prefixes`."""
    files = with_hour_from_path(list_files(lake, *prefixes))
    aggregates = count("*").alias("n_files"), F.sum("size_bytes").alias("n_bytes")
    return files.groupBy(*HOUR_COLUMNS).agg(*aggregates)


def get_hourly_content_stats(raw: DataFrame) -> DataFrame:
    """Return row, message and payload byte counts per raw hour. Compaction must preserve these."""
    message_stats = raw.groupBy(*LANDED_MESSAGE_KEY).agg(
        count("*").alias("n_rows"),
        total(octet_length("payload")).alias("payload_bytes"),
    )
    return message_stats.groupBy(*HOUR_COLUMNS).agg(
        total("n_rows").alias("n_rows"),
        count("*").alias("n_messages"),
        total("payload_bytes").alias("payload_bytes"),
    )


def compact_hours(
    lake: Lake,
    before: datetime | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
    spec: TableSpec = RAW,
) -> list[Hour]:
    """Compact hourly partitions with more files than their size requires and return those hours.

    Files that land during compaction are left untouched. Pass `before` to limit compaction to
    closed hours and avoid rewriting partitions that are still receiving data.
    """
    table = recover_table(lake, spec)
    hours = list_stored_hours(table)
    if before is not None:
        hours = [hour for hour in hours if hour < Hour.of(resolve_run_time(before))]

    def compact_batch(batch: list[Hour]) -> list[Hour]:
        folders = (f"{spec.folder}/{spec.partition_folder(hour)}" for hour in batch)
        n_target_files = F.ceil(col("n_bytes") / target_bytes)
        fragmented = get_hourly_file_stats(lake, *folders).where(
            col("n_files") > n_target_files
        )
        files_per_hour = {
            Hour(*hour): n
            for *hour, n in fragmented.select(*HOUR_COLUMNS, n_target_files).collect()
        }
        if files_per_hour:
            stored = table.read_every_column(files_per_hour)
            rewrite_files(
                lake,
                spec,
                stored,
                _repartition_by_file_count(stored, files_per_hour),
                arranged=True,
            )
        log.info(
            "compacted %d hour(s): %s",
            len(files_per_hour),
            format_hours(sorted(files_per_hour)),
        )
        return sorted(files_per_hour)

    return list(
        chain(
            *map_concurrently(
                lake.spark, compact_batch, plan_write_batches(table, hours)
            )
        )
    )


def _repartition_by_file_count(
    df: DataFrame, files_per_hour: Mapping[Hour, int]
) -> DataFrame:
    """Distribute each hour's rows evenly, with one Spark partition per target output file."""
    start_ids = accumulate(files_per_hour.values(), initial=0)
    plan = [
        (*hour, n, start_id)
        for (hour, n), start_id in zip(files_per_hour.items(), start_ids)
    ]
    partition_ranges = create_small_df(
        df.sparkSession, plan, {**HOUR_TYPES, "_n": "int", "_first": "int"}
    )
    # Hashing the file path and row index spreads even duplicate rows and is deterministic on retry.
    hashed = df.withColumn(
        "_place", xxhash64("_metadata.file_path", "_metadata.row_index")
    )
    joined = hashed.join(
        broadcast(partition_ranges), list(HOUR_COLUMNS)
    )  # at most MAX_WRITE_HOURS rows
    partition_id = (col("_first") + pmod("_place", "_n")).cast("int")
    return joined.repartitionById(sum(files_per_hour.values()), partition_id).select(
        *df.columns
    )


def compact_vault(lake: Lake, target_bytes: int = TARGET_FILE_BYTES) -> list[str]:
    """Compact the files each load appends to the hub and satellite; return the rewritten tables.

    The new files are range-partitioned by hash key, so a lookup for one user can skip nearly all
    of them. The secondary sort columns allow a user with many rows to span multiple files.
    """
    sort_orders = [
        (HUB, ["user_hk", "load_dts"]),
        (SATELLITE, ["user_hk", "hashdiff", "load_dts"]),
    ]
    return [
        spec.name
        for spec, sort_columns in sort_orders
        if _compact_sorted(lake, spec, sort_columns, target_bytes)
    ]


def _compact_sorted(
    lake: Lake, spec: TableSpec, sort_columns: list[str], target_bytes: int
) -> bool:
    table = recover_table(lake, spec)
    n_files, n_bytes = (
        list_files(lake, spec.folder).agg(count("*"), total("size_bytes")).first()
    )
    n_target_files = ceil(n_bytes / target_bytes)
    if n_files <= n_target_files:
        return False
    stored = table.read_every_column()
    sorted_rows = stored.repartitionByRange(
        n_target_files, *sort_columns
    ).sortWithinPartitions(*sort_columns)
    rewrite_files(lake, spec, stored, sorted_rows, arranged=True)
    log.info("compacted %s from %d file(s) to %d", spec.name, n_files, n_target_files)
    return True


def build_retention_plan(
    raw: DataFrame, silver: DataFrame, cutoff: datetime
) -> DataFrame:
    """Assign each raw hour an `outcome`: 'recent', 'blocked' (unprocessed messages) or 'expired'."""
    outcome = (
        when(hour_start(landing_hour_number()) >= run_time_literal(cutoff), "recent")
        .when(col("n_missing") > 0, "blocked")
        .otherwise("expired")
    )
    raw_hours = reconcile(raw, silver).where("n_raw_rows > 0")
    return raw_hours.select(
        *HOUR_COLUMNS,
        col("n_raw_rows").alias("n_rows"),
        col("n_missing").alias("n_unrefined"),
        outcome.alias("outcome"),
    )


def expire_raw_hours(
    lake: Lake, cutoff: datetime, remove: Callable[[str], None]
) -> DataFrame:
    """Call `remove` with the URI of each expired raw partition and return the retention plan.

    The library never deletes files it did not create, so the lake's owner decides whether `remove`
    deletes the folder, archives it, or marks it for an object store lifecycle rule. Quarantined
    messages do not block expiry, since the quarantine retains their payloads.
    """
    raw = recover_table(lake, RAW)
    processed_messages = read_processed_messages(lake, list_stored_hours(raw))
    plan = checkpoint(
        build_retention_plan(raw.read_or_empty(), processed_messages, cutoff)
    )
    expired_hours = collect_hours(plan.where("outcome = 'expired'"))
    for hour in expired_hours:
        remove(raw.partition_uri(hour))
    log.info("%d expired hour(s): %s", len(expired_hours), format_hours(expired_hours))
    return plan
