"""Detect missing or stale hourly partitions in silver and build them from raw.

These jobs derive their progress from the stored partitions and keep no separate state, so any of
them can be interrupted and safely rerun.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from tarn.functions.payload import payload_schema
from tarn.model import (
    HOUR_COLUMNS,
    HOUR_TYPES,
    LANDED_MESSAGE_KEY,
    Feed,
    Field,
    Hour,
    format_hours,
)
from tarn.operators.joins import filter_new_rows
from tarn.operators.partitions import collect_hours
from tarn.operators.shaping import create_small_df
from tarn.plans.quarantine import read_processed_messages
from tarn.plans.refine import try_refine_hours, refine_hours
from tarn.sources.hours import list_stored_hours
from tarn.sources.lake import Lake
from tarn.sources.rewrite import recover_table
from tarn.users import USER_FEED

log = logging.getLogger(__name__)

OUTCOME_COLUMNS = {
    **HOUR_TYPES,
    "task_no": "int",
    "outcome": "string",
    "cause": "string",
}


@dataclass(frozen=True)
class Backlog:
    """The hourly partitions that contain data in raw and in silver, oldest first."""

    raw: list[Hour]
    silver: list[Hour]

    @property
    def pending(self) -> list[Hour]:
        return sorted(set(self.raw) - set(self.silver))

    @property
    def refined(self) -> list[Hour]:
        return sorted(set(self.raw) & set(self.silver))


def find_backlog(lake: Lake, feed: Feed = USER_FEED) -> Backlog:
    """Compare the raw and silver partitions, then log and return the backlog."""
    backlog = Backlog(
        list_stored_hours(lake.table(feed.raw)),
        list_stored_hours(lake.table(feed.silver)),
    )
    _log_hours("raw", backlog.raw)
    _log_hours("silver", backlog.silver)
    _log_hours("pending", backlog.pending)
    return backlog


def catch_up(
    lake: Lake,
    at: datetime | None = None,
    max_hours: int | None = None,
    feed: Feed = USER_FEED,
) -> list[Hour]:
    """Process the pending hours, or only the oldest `max_hours`, and return them.

    Every successful hour is written. If any fail, `HoursFailed` is then raised listing them.
    """
    recover_table(lake, feed.silver)
    hours = find_backlog(lake, feed).pending[:max_hours]
    refine_hours(lake, hours, at, feed)
    return hours


def catch_up_per_hour(
    lake: Lake, at: datetime | None = None, feed: Feed = USER_FEED
) -> DataFrame:
    """Process the pending hours, reporting failures instead of raising an error.

    Returns each pending hour with its `task_no`, its `outcome` ('done' or 'failed') and the `cause`
    of any failure. A failed hour writes nothing and stays pending.
    """
    recover_table(lake, feed.silver)
    pending = find_backlog(lake, feed).pending
    failures = try_refine_hours(lake, pending, at, feed)
    outcomes = (
        (*hour, task_no, "failed" if hour in failures else "done", failures.get(hour))
        for task_no, hour in enumerate(pending, start=1)
    )
    return create_small_df(lake.spark, outcomes, OUTCOME_COLUMNS)


def refresh_late_hours(
    lake: Lake, at: datetime | None = None, feed: Feed = USER_FEED
) -> list[Hour]:
    """Rebuild the silver hours that have late-arriving messages in raw, and return them.

    Only Kafka coordinates are compared, and only for hours present in both tables. Quarantined
    messages do not count as late.
    """
    recover_table(lake, feed.silver)
    refined = find_backlog(lake, feed).refined
    raw_keys = (
        lake.table(feed.raw)
        .read_folders(refined)
        .select(*LANDED_MESSAGE_KEY)
        .distinct()
    )
    stale = collect_hours(
        filter_new_rows(
            raw_keys, read_processed_messages(lake, refined, feed), LANDED_MESSAGE_KEY
        )
    )
    _log_hours("stale", stale)
    refine_hours(lake, stale, at, feed)
    return stale


def backfill_fields(
    lake: Lake,
    fields: Sequence[Field],
    at: datetime | None = None,
    feed: Feed = USER_FEED,
) -> Feed:
    """Backfill new payload fields for every hour still in raw, and return the extended feed.

    The fields are registered in the lake first, so later jobs keep them and an interrupted backfill
    can be rerun. Older silver hours are not rewritten and have nulls in the new columns.
    """
    extended_feed = lake.feed(feed).widened(fields)
    payload_schema(
        field.path for field in extended_feed.fields
    )  # Raises on conflicting paths
    lake.add_fields(
        feed.silver, [field for field in fields if field not in feed.fields]
    )
    refine_hours(lake, list_stored_hours(lake.table(feed.raw)), at, extended_feed)
    return extended_feed


def silver_hours(silver: DataFrame) -> DataFrame:
    """Return the row count, distinct user count and latest ingest time per landing hour."""
    return silver.groupBy(*HOUR_COLUMNS).agg(
        count("*").alias("n_rows"),
        count_distinct("uuid").alias("n_users"),
        F.max("ingest_dts").alias("ingest_dts"),
    )


def _log_hours(label: str, hours: Sequence[Hour]) -> None:
    log.info("%d %s hour(s): %s", len(hours), label, format_hours(hours))
