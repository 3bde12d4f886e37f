"""Raw to silver: parse landed JSON messages and deduplicate them within each landing hour."""

import logging
from collections import ChainMap
from collections.abc import Mapping, Sequence
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, pmod, xxhash64

from tarn.functions.clock import resolve_run_time
from tarn.model import (
    HOUR_COLUMNS,
    KAFKA_TYPES,
    LANDED_MESSAGE_KEY,
    MESSAGE_KEY,
    Feed,
    Hour,
    format_hours,
)
from tarn.operators.dedup import dedup
from tarn.operators.shaping import conform_to_schema, with_audit_columns
from tarn.plans.messages import parse_messages
from tarn.plans.quarantine import has_quarantine, refine_and_validate_batch
from tarn.session import map_concurrently, task_bytes
from tarn.sources.hours import find_suspect_hours, get_hour_sizes, plan_write_batches
from tarn.sources.lake import Lake
from tarn.sources.rewrite import recover_table
from tarn.users import USER_FEED

log = logging.getLogger(__name__)


class HoursFailed(Exception):
    """Raised when the hours in `causes` could not be refined. All other hours were written."""

    def __init__(self, causes: Mapping[Hour, str]):
        details = "".join(
            f"\n{hour}: {cause}" for hour, cause in sorted(causes.items())
        )
        super().__init__(f"{len(causes)} hour(s) could not be refined:{details}")
        self.causes = causes


def refine_messages(
    raw: DataFrame,
    at: datetime | None = None,
    feed: Feed = USER_FEED,
    bucket_counts: Mapping[Hour, int] | None = None,
) -> DataFrame:
    """Parse and deduplicate raw messages into silver rows.

    The deduplication key includes the landing hour, so the result does not depend on how hours are
    batched. Parsing runs first to avoid shuffling payloads. With `bucket_counts`, the same shuffle
    also splits each hour into that many hash buckets, so the write needs no repartitioning.
    """
    columns = [*HOUR_COLUMNS, *KAFKA_TYPES, *(field.name for field in feed.fields)]
    parsed_df = parse_messages(raw, feed).select(columns)
    keys = LANDED_MESSAGE_KEY
    if bucket_counts:
        entries = ", ".join(
            f"xxhash64{tuple(hour)}, {n}" for hour, n in bucket_counts.items()
        )
        bucket = pmod(
            xxhash64(*MESSAGE_KEY), expr(f"map({entries})")[xxhash64(*HOUR_COLUMNS)]
        )
        parsed_df = parsed_df.withColumn("_part", bucket).repartition(
            *HOUR_COLUMNS, "_part"
        )
        keys = (*HOUR_COLUMNS, "_part", *MESSAGE_KEY)
    messages_df = with_audit_columns(
        dedup(parsed_df, keys), "ingest_dts", at, feed.record_source
    )
    return conform_to_schema(messages_df, feed.silver.columns)


def try_refine_hours(
    lake: Lake,
    hours: Sequence[Hour],
    at: datetime | None = None,
    feed: Feed = USER_FEED,
) -> Mapping[Hour, str]:
    """Build or rebuild the silver partitions for `hours` and return the error for each failed hour.

    Small hours are batched into one write, but failures are isolated per hour. An hour with a
    suspect directory or file footer runs separately, and a failed batch is split and retried until
    the failing hours are isolated.
    """
    at, feed, raw_table = resolve_run_time(at), lake.feed(feed), lake.table(feed.raw)
    recover_table(lake, feed.silver)

    def refine_batch(batch: list[Hour]) -> Mapping[Hour, str]:
        suspects = find_suspect_hours(raw_table, batch) if len(batch) > 1 else []
        groups = filter(
            None, [[hour for hour in batch if hour not in suspects], *zip(suspects)]
        )
        return ChainMap(*map_concurrently(lake.spark, refine_or_split, groups))

    def refine_or_split(group: Sequence[Hour]) -> dict[Hour, str]:
        try:
            _refine_together(lake, group, at, feed)
            return {}
        except (PySparkException, Py4JJavaError) as error:
            cause = _summarize_error(error)
        if len(group) == 1:
            log.error("hour %s failed and is left as it was: %s", group[0], cause)
            return {group[0]: cause}
        hours_in_error = [
            hour for hour in group if feed.raw.partition_folder(hour) in cause
        ]
        suspects = hours_in_error[:1] or group[: len(group) // 2]
        return refine_or_split(suspects) | refine_or_split(
            [h for h in group if h not in suspects]
        )

    return ChainMap(
        *map_concurrently(
            lake.spark, refine_batch, plan_write_batches(raw_table, hours)
        )
    )


def _refine_together(
    lake: Lake, hours: Sequence[Hour], at: datetime, feed: Feed
) -> None:
    raw_table = lake.table(feed.raw)
    if has_quarantine(lake, feed):
        refine_and_validate_batch(lake, hours, at, feed)
        return
    # Skip bucketing for a single hour so that it can be spread across all tasks.
    sizes = get_hour_sizes(raw_table, hours) if len(hours) > 1 else []
    bucket_bytes = task_bytes(lake.spark)
    bucket_counts = {hour: size // bucket_bytes + 1 for hour, size in zip(hours, sizes)}
    messages_df = refine_messages(
        raw_table.read_folders(hours), at, feed, bucket_counts
    )
    lake.table(feed.silver).overwrite_partitions(messages_df, arranged=True)
    log.info("refined %d hour(s): %s", len(hours), format_hours(hours))


def _summarize_error(error: Exception) -> str:
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0]


def refine_hours(
    lake: Lake,
    hours: Sequence[Hour],
    at: datetime | None = None,
    feed: Feed = USER_FEED,
) -> None:
    """Run `try_refine_hours`, then raise `HoursFailed` if any hour failed."""
    if causes := try_refine_hours(lake, hours, at, feed):
        raise HoursFailed(causes)


def refine_hour(
    lake: Lake,
    year: int | str,
    month: int | str,
    day: int | str,
    hour: int | str,
    at: datetime | None = None,
    feed: Feed = USER_FEED,
) -> None:
    """Build or rebuild one silver partition. Raise `FileNotFoundError` if it has no raw data."""
    target_hour = Hour.checked(year, month, day, hour)
    raw_table = lake.table(feed.raw)
    if raw_table.read_partitions([target_hour]).isEmpty():
        raise FileNotFoundError(
            f"no raw data in {raw_table.partition_uri(target_hour)}"
        )
    refine_hours(lake, [target_hour], at, feed)
