"""Date and time arithmetic in UTC.

Spark's built-in date functions use the session time zone. These use epoch offsets instead, so a
job produces the same results on every cluster.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    floor,
    lit,
    make_date,
    month,
    pmod,
    timestamp_add,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    year,
)

from tarn.model import DAY_COLUMNS, MESSAGE_KEY

HOURS_PER_DAY = 24
SECONDS_PER_HOUR = 3600


def resolve_run_time(run_time: datetime | None = None) -> datetime:
    """Return the load timestamp for a run, defaulting to now. Naive values are treated as UTC."""
    if run_time is None:
        return datetime.now(UTC)
    return run_time if run_time.tzinfo else run_time.replace(tzinfo=UTC)


def run_time_literal(run_time: datetime | None = None) -> Column:
    """Return `resolve_run_time` as a literal, so it is stable across task retries."""
    return lit(resolve_run_time(run_time))


def utc_text(timestamp: Column | str) -> Column:
    """Format as `YYYY-MM-DD HH:MM:SS` in UTC, plus any fractional seconds without trailing zeros."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch).cast("string")


def utc_date(timestamp: Column | str) -> Column:
    epoch_days = floor(unix_seconds(timestamp) / (HOURS_PER_DAY * SECONDS_PER_HOUR))
    return date_from_unix_date(epoch_days.cast("int"))


def utc_midnight(date: Column | str) -> Column:
    return hour_start(unix_date(date).cast("bigint") * HOURS_PER_DAY)


def hour_number(timestamp: Column | str) -> Column:
    """Convert a timestamp to whole hours since the Unix epoch."""
    return floor(unix_seconds(timestamp) / SECONDS_PER_HOUR)


def hour_start(epoch_hour: Column) -> Column:
    """Return the start timestamp of an epoch hour."""
    return timestamp_seconds(epoch_hour * SECONDS_PER_HOUR)


def hour_parts(epoch_hour: Column) -> tuple[Column, Column, Column, Column]:
    """Split an epoch hour into year, month, day and hour."""
    day = utc_date(hour_start(epoch_hour))
    return year(day), month(day), F.day(day), pmod(epoch_hour, lit(HOURS_PER_DAY))


def landing_day() -> Column:
    return make_date(*DAY_COLUMNS)


def landing_hour_number() -> Column:
    return unix_date(landing_day()).cast("bigint") * HOURS_PER_DAY + col("hour")


def landing_delay_hours() -> Column:
    """Return the lag in whole hours between a message's event hour and its landing hour."""
    return landing_hour_number() - hour_number("kafka_timestamp")


def event_time_order() -> list[Column]:
    """Return integer sort keys that order messages by event time, nulls first.

    Producer timestamps are not unique, so the Kafka coordinates and landing hour break ties.
    """
    return [
        unix_micros("kafka_timestamp"),
        *map(col, MESSAGE_KEY),
        landing_hour_number(),
    ]


def landing_order() -> list[Column]:
    """Return the same sort keys as `event_time_order`, but with the landing hour first."""
    return [
        landing_hour_number(),
        unix_micros("kafka_timestamp"),
        *map(col, MESSAGE_KEY),
    ]
