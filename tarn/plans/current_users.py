"""Maintain one current row per user from raw. Late-arriving messages never overwrite newer data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, isnull, lit, when

from tarn.functions.clock import landing_hour_number, event_time_order
from tarn.model import DAY_COLUMNS, KAFKA_TYPES, MESSAGE_KEY, TableSpec
from tarn.operators.dedup import max_row_per_key
from tarn.plans.messages import parse_messages
from tarn.sources.lake import Lake
from tarn.users import PROFILE_TYPES, SILVER
from tarn.workspace import scratch_copy

CURRENT_USERS = TableSpec.at(
    "silver/current_users",
    {
        **PROFILE_TYPES,
        **KAFKA_TYPES,
        "outcome": "string",
        "landing_hour_number": "bigint",
    },
    key=("uuid",),
)


def get_latest_records(silver: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each `uuid` with `columns` from that user's latest message by event time."""
    return max_row_per_key(
        silver.dropna(subset="uuid"), ["uuid"], event_time_order(), keep=columns
    )


def reset_current_users(lake: Lake) -> DataFrame:
    """Rebuild the table from silver with every `outcome` set to 'kept', and return it."""
    table = lake.versioned(CURRENT_USERS)
    table.publish(_deduplicate_users(_candidates(lake.read(SILVER), "kept")))
    return table.read()


def upsert_current_users(lake: Lake, raw: DataFrame) -> DataFrame:
    """Upsert a batch of raw messages and return the updated table.

    `outcome` becomes 'inserted' for users that were not in silver, and 'updated' for users whose
    silver row is superseded. The latest row is kept regardless of its source, so upserts are
    idempotent and order-independent. Only users in the batch are compared, and only new or changed
    rows are written.
    """
    table = lake.versioned(CURRENT_USERS)
    incoming = _deduplicate_users(_candidates(parse_messages(raw), "inserted"))
    with scratch_copy(incoming) as batch, table.rows_for(batch) as existing:
        stored = existing.withColumn("is_stored", lit(True))
        latest = _deduplicate_users(
            stored.unionByName(batch, allowMissingColumns=True), "is_stored"
        )
        table.upsert(latest.where(isnull("is_stored")))
    return table.read()


def upsert_day_by_day(lake: Lake, raw: DataFrame) -> DataFrame:
    """Upsert raw messages one landing day at a time, so a failure loses at most one day's work."""
    for day in sorted(raw.select(*DAY_COLUMNS).distinct().collect()):
        upsert_current_users(
            lake,
            raw.where(" AND ".join(f"{name} = {day[name]}" for name in DAY_COLUMNS)),
        )
    return lake.versioned(CURRENT_USERS).read()


def _candidates(messages: DataFrame, outcome: str) -> DataFrame:
    metadata = {"outcome": lit(outcome), "landing_hour_number": landing_hour_number()}
    return (
        messages.dropna(subset="uuid")
        .withColumns(metadata)
        .select(*CURRENT_USERS.columns)
    )


def _deduplicate_users(candidates: DataFrame, *tiebreakers: str) -> DataFrame:
    """Keep each user's latest row. Among duplicates, prefer silver's, then the earliest landed."""
    is_from_silver = col("outcome") == "kept"
    order_by = [
        "kafka_timestamp",
        *MESSAGE_KEY,
        is_from_silver,
        -col("landing_hour_number"),
        *tiebreakers,
    ]
    latest = max_row_per_key(
        candidates,
        ["uuid"],
        order_by,
        known_to_silver=bool_or(col("outcome") != "inserted"),
    )
    is_updated = col("known_to_silver") & ~is_from_silver
    outcome = when(is_updated, "updated").otherwise(col("outcome"))
    return latest.withColumn("outcome", outcome).select(*candidates.columns)
