"""Streaming jobs that incrementally maintain raw message counts.

Each job stores its grouping columns in a dedicated table, with one row per message and landing
hour. After each micro-batch it recomputes the counts for the affected hours, so duplicate messages
and replayed batches are not double-counted, and late data is never dropped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, isnull, when

from tarn.functions.clock import hour_number, hour_start, landing_delay_hours
from tarn.model import (
    HOUR_COLUMNS,
    HOUR_TYPES,
    LANDED_MESSAGE_KEY,
    MESSAGE_TYPES,
    Hour,
    Mart,
    TableSpec,
)
from tarn.operators.dedup import dedup
from tarn.operators.partitions import collect_hours
from tarn.plans.marts import merge_hours
from tarn.plans.messages import parse_messages
from tarn.session import run_concurrently
from tarn.sources.lake import Lake
from tarn.streaming.runner import AVAILABLE_NOW, Pace, append_new_messages, run_stream
from tarn.users import RAW, USER_FEED, USER_MART

EVENT_HOUR_COUNTS = Mart(
    "marts/messages_by_event_hour",
    {"window_start": "timestamp", "country": "string"},
    "n_messages",
)
MISTIMED_MESSAGES = TableSpec.at(
    "quarantine/mistimed_messages", {**RAW.columns, "reason": "string"}, HOUR_COLUMNS
)


def stream_to_mart(
    lake: Lake, trigger: Pace = AVAILABLE_NOW, mart: Mart = USER_MART
) -> None:
    """Publish the mart after each micro-batch, covering all raw messages processed so far."""

    def process_batch(batch_df: DataFrame) -> None:
        _update_counts(lake, mart, batch_df, collect_hours(batch_df))

    run_stream(lake, mart.table.name, RAW, process_batch, trigger)


def stream_event_hours(
    lake: Lake, trigger: Pace = AVAILABLE_NOW, max_delay: int = 2
) -> None:
    """Count messages by country and event hour, if they land within `max_delay` hours of it.

    All other messages are quarantined with a reason. Lateness is measured against each message's
    own landing hour: with a watermark, one producer whose clock runs ahead would cause every other
    producer's messages to be treated as late.
    """
    delay = landing_delay_hours()
    reason = (
        when(delay.isNull(), "no_timestamp")
        .when(delay < 0, "landed_before_sent")
        .when(delay > max_delay, "too_late")
    )
    derived_columns = {
        "window_start": hour_start(hour_number("kafka_timestamp")),
        "reason": reason,
    }

    def process_batch(batch_df: DataFrame) -> None:
        batch_df, hours = batch_df.withColumns(derived_columns), collect_hours(batch_df)
        mistimed_df = dedup(batch_df.where(isnotnull("reason")), LANDED_MESSAGE_KEY)
        run_concurrently(
            lake.spark,
            lambda: append_new_messages(
                lake.table(MISTIMED_MESSAGES), mistimed_df, hours
            ),
            lambda: _update_counts(
                lake, EVENT_HOUR_COUNTS, batch_df.where(isnull("reason")), hours
            ),
        )

    run_stream(lake, EVENT_HOUR_COUNTS.table.name, RAW, process_batch, trigger)


def _update_counts(
    lake: Lake, mart: Mart, raw_df: DataFrame, hours: Sequence[Hour]
) -> None:
    columns = {**HOUR_TYPES, **MESSAGE_TYPES, **mart.dimensions}
    messages_table = lake.table(
        TableSpec.at(f"{mart.folder}_messages", columns, HOUR_COLUMNS)
    )
    messages_df = parse_messages(raw_df, USER_FEED.narrowed(mart.dimensions)).select(
        *columns
    )
    append_new_messages(messages_table, dedup(messages_df, LANDED_MESSAGE_KEY), hours)
    merge_hours(lake, mart, messages_table.read_partitions(hours), hours)
