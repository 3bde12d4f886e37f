"""Refine with validation, routing invalid messages to a quarantine table instead of silver."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    posexplode,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

from tarn.functions.clock import resolve_run_time
from tarn.functions.text import is_non_empty
from tarn.model import (
    HOUR_COLUMNS,
    HOUR_TYPES,
    KAFKA_TYPES,
    LANDED_MESSAGE_KEY,
    Feed,
    Hour,
    TableSpec,
    format_hours,
)
from tarn.operators.dedup import dedup
from tarn.operators.partitions import collect_hours
from tarn.operators.shaping import with_audit_columns, with_column_evaluated_once
from tarn.plans.messages import parse_messages, with_document, with_fields
from tarn.session import map_concurrently
from tarn.sources.hours import list_stored_hours, plan_write_batches
from tarn.sources.lake import Lake
from tarn.sources.rewrite import recover_table
from tarn.sources.table import Table
from tarn.users import PROFILE_TYPES, RAW, SILVER, USER_FEED
from tarn.workspace import scratch_copy

log = logging.getLogger(__name__)

OK = "ok"

# JSON paths at which a payload may contain an array of profiles instead of a single profile.
ENVELOPES = ("$.results", "$")

QUARANTINE = TableSpec.at(
    "quarantine/user_messages",
    {
        **HOUR_TYPES,
        **KAFKA_TYPES,
        "uuid": "string",
        "verdict": "string",
        "payload": "string",
        "ingest_dts": "timestamp",
    },
    partition_by=HOUR_COLUMNS,
)


def with_validation_verdict(raw: DataFrame, feed: Feed = USER_FEED) -> DataFrame:
    """Parse raw rows and add a `verdict` column holding the first failed check, or 'ok'."""
    date_fields = [field for field in feed.fields if field.is_timestamp]
    parsed_df = with_fields(
        with_document(raw, feed).withColumn("_sent", col("document")), feed
    )
    date_errors = (
        isnotnull(f"_sent.{field.path}") & isnull(field.name) for field in date_fields
    )
    verdict = (
        when(isnull("payload") | ~col("payload").rlike(r"[^ \t\r\n]"), "empty")
        .when(isnull("_sent"), "malformed")
        .when(~is_non_empty(col("uuid")), "no_uuid")
        .when(reduce(or_, date_errors), "bad_date")
        .otherwise(OK)
    )
    return parsed_df.withColumn("verdict", verdict).drop("_sent")


def has_quarantine(lake: Lake, feed: Feed = USER_FEED) -> bool:
    """Return whether the feed has a quarantine table. If so, all of its refine jobs validate."""
    return feed.silver.folder == SILVER.folder and lake.table(QUARANTINE).exists()


def read_processed_messages(
    lake: Lake, hours: Sequence[Hour], feed: Feed = USER_FEED
) -> DataFrame:
    """Return the keys of messages that landed in `hours` and are in silver or quarantine."""
    specs = [feed.silver, QUARANTINE] if has_quarantine(lake, feed) else [feed.silver]
    dfs = (
        lake.source(spec).read_partitions(hours).select(*LANDED_MESSAGE_KEY)
        for spec in specs
    )
    return reduce(DataFrame.union, dfs)


@contextmanager
def validated(
    raw: DataFrame, at: datetime | None, feed: Feed
) -> Iterator[list[tuple[TableSpec, DataFrame]]]:
    """Validate and deduplicate `raw`, yielding (spec, DataFrame) pairs for quarantine and silver.

    Rejected messages keep their payload for inspection. Valid payloads are set to null before the
    shuffle.
    """
    is_valid = col("verdict") == OK
    validated_df = with_validation_verdict(raw, feed).drop("kafka_key")
    pruned_df = validated_df.withColumn("payload", when(~is_valid, col("payload")))
    with scratch_copy(dedup(pruned_df, LANDED_MESSAGE_KEY)) as deduped_df:
        messages_df = with_audit_columns(
            deduped_df, "ingest_dts", at, feed.record_source
        )
        yield [
            (QUARANTINE, messages_df.where(~is_valid)),
            (feed.silver, messages_df.where(is_valid)),
        ]


def refine_and_validate_batch(
    lake: Lake, hours: Sequence[Hour], at: datetime, feed: Feed
) -> None:
    """Rebuild the silver and quarantine partitions for `hours` in one pass over the raw files."""
    with validated(lake.table(feed.raw).read_folders(hours), at, feed) as outputs:
        for spec, messages_df in outputs:
            _overwrite_hours(lake.table(spec), messages_df, hours)
    log.info("validated %d hour(s): %s", len(hours), format_hours(hours))


def refine_with_quarantine(
    lake: Lake, at: datetime | None = None, hours: Sequence[Hour] | None = None
) -> None:
    """Rebuild `hours` with validation, creating the quarantine table if it does not exist.

    Defaults to all raw hours. Each message is written to either silver or quarantine, never both.
    """
    at, feed, raw_table = resolve_run_time(at), lake.feed(USER_FEED), lake.table(RAW)
    recover_table(lake, SILVER)
    if not has_quarantine(lake):
        lake.table(QUARANTINE).location.mark("_SUCCESS")
    batches = plan_write_batches(
        raw_table, list_stored_hours(raw_table) if hours is None else hours
    )
    map_concurrently(
        lake.spark,
        lambda batch: refine_and_validate_batch(lake, batch, at, feed),
        batches,
    )


def _overwrite_hours(table: Table, df: DataFrame, hours: Sequence[Hour]) -> None:
    """Overwrite the partitions for `hours` with `df`, clearing existing ones that get no rows."""
    existing_hours = table.existing(hours)
    table.overwrite_partitions(df)
    if existing_hours:
        table.overwrite_with_nothing(set(existing_hours) - set(collect_hours(df)))


def unwrapped_profiles(messages_df: DataFrame) -> DataFrame:
    """Explode the profile arrays in raw or quarantined message envelopes.

    Some producers forward a full API response or a bare array instead of a single profile, and
    silver parsing misses these profiles. Returns one row per item with a non-empty uuid, where
    `item_no` is the item's zero-based position in its message.
    """
    parsed_df = with_column_evaluated_once(
        messages_df, "_sent", try_parse_json("payload")
    )
    arrays = (try_variant_get("_sent", path, "array<variant>") for path in ENVELOPES)
    items_df = parsed_df.select(
        "*", posexplode(coalesce(*arrays)).alias("item_no", "_item")
    )
    profiles_df = parse_messages(items_df.withColumn("payload", to_json("_item")))
    with_uuid_df = profiles_df.where(is_non_empty(col("uuid")))
    keys = [*LANDED_MESSAGE_KEY, "item_no"]
    return dedup(with_uuid_df.select(*keys, *PROFILE_TYPES, "kafka_timestamp"), keys)
