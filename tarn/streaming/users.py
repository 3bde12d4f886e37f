"""Streaming jobs that maintain per-user state from the silver table.

Each landed message is counted once, even if its hourly partition is rebuilt into new files.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, isnull, lit, struct, when

from tarn.functions.clock import landing_order, event_time_order
from tarn.model import (
    HOUR_COLUMNS,
    HOUR_TYPES,
    LANDED_MESSAGE_KEY,
    MESSAGE_TYPES,
    TableSpec,
)
from tarn.operators.dedup import max_row_per_key
from tarn.operators.partitions import collect_hours
from tarn.operators.timeline import Timeline, previous_value
from tarn.sources.lake import Lake
from tarn.streaming.runner import (
    AVAILABLE_NOW,
    OnBatch,
    Pace,
    append_new_messages,
    run_stream,
    update_state,
)
from tarn.users import ATTRIBUTES, SILVER
from tarn.workspace import scratch_copy

CONTACT_COLUMNS = ("email", "country", "city")

USER_STATE = TableSpec.at(
    "silver/user_state",
    {
        "uuid": "string",
        "n_rows": "bigint",
        "first_seen": "timestamp",
        "last_seen": "timestamp",
        **dict.fromkeys(CONTACT_COLUMNS, "string"),
        "last_sent": "array<bigint>",
    },
    key=("uuid",),
)

PROFILE_CHANGES = TableSpec.at(
    "history/profile_changes",
    {
        **HOUR_TYPES,
        **MESSAGE_TYPES,
        "uuid": "string",
        "change_kind": "string",
        "changed_columns": "string",
    },
    partition_by=HOUR_COLUMNS,
)

LAST_PROFILES = TableSpec.at(
    "history/last_profiles", {"uuid": "string", **ATTRIBUTES}, key=("uuid",)
)


def stream_user_state(lake: Lake, trigger: Pace = AVAILABLE_NOW) -> None:
    """Maintain each user's row count, first and last seen times and latest contact details.

    The aggregates are order-independent, so no watermark is needed and no row is dropped as late.
    """

    def merge_aggregates(
        messages_df: DataFrame, state_df: DataFrame, upsert: OnBatch
    ) -> None:
        updates_df = messages_df.withColumns(
            {
                "n_rows": lit(1),
                **dict.fromkeys(("first_seen", "last_seen"), col("kafka_timestamp")),
                "last_sent": array(*event_time_order()),
            }
        )
        totals_df = (
            state_df.union(updates_df.select(*USER_STATE.columns))
            .groupBy("uuid")
            .agg(
                F.sum("n_rows").alias("n_rows"),
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
                F.max(struct("last_sent", *CONTACT_COLUMNS)).alias("latest"),
            )
        )
        upsert(totals_df.select("*", "latest.*"))

    _run_user_state_stream(lake, USER_STATE, merge_aggregates, trigger)


def stream_profile_changes(lake: Lake, trigger: Pace = AVAILABLE_NOW) -> None:
    """Append an event to the change feed for each new user or profile change.

    Hourly silver partitions should arrive complete and oldest first; a row added to an older
    partition is treated as that user's latest. The latest profiles are stored in a table rather
    than in per-key streaming state, which would send all rows for a hot key to a single task.
    """
    if trigger.max_files is not None:
        raise ValueError(
            "a limit on the files of a batch would cut landing hours in two"
        )

    def emit_changes(
        messages_df: DataFrame, state_df: DataFrame, upsert: OnBatch
    ) -> None:
        with scratch_copy(state_df) as previous_df, scratch_copy(
            detect_profile_changes(messages_df, previous_df)
        ) as events_df:
            append_new_messages(
                lake.table(PROFILE_CHANGES), events_df, collect_hours(events_df)
            )
            upsert(
                max_row_per_key(
                    events_df, ["uuid"], landing_order(), keep=list(ATTRIBUTES)
                )
            )

    _run_user_state_stream(lake, LAST_PROFILES, emit_changes, trigger)


def _run_user_state_stream(
    lake: Lake, state_spec: TableSpec, update_fn: Callable[..., None], trigger: Pace
) -> None:
    def on_batch(batch_df: DataFrame) -> None:
        messages_df = batch_df.select(
            "uuid", *ATTRIBUTES, *LANDED_MESSAGE_KEY, "kafka_timestamp"
        )
        update_state(lake, state_spec, messages_df.dropna(subset="uuid"), update_fn)

    run_stream(lake, state_spec.name, SILVER, on_batch, trigger)


def detect_profile_changes(
    silver_df: DataFrame, previous_df: DataFrame, slice_rows: int | None = None
) -> DataFrame:
    """Return change events for the silver rows, using `previous_df` as the baseline profiles."""

    def name_if_changed(name: str) -> Column:
        return when(~col(name).eqNullSafe(col(f"earlier.{name}")), name)

    # A baseline profile has a null landing hour, so it sorts before all of that user's rows.
    combined_df = silver_df.unionByName(previous_df, allowMissingColumns=True)
    profile = struct(*ATTRIBUTES)
    is_new = isnull("earlier")
    timeline = Timeline.of(combined_df, "uuid", landing_order(), slice_rows)
    lagged_df = timeline.look(earlier=previous_value(profile)).rows.dropna(
        subset="hour"
    )
    changed_columns = concat_ws(",", *map(name_if_changed, ATTRIBUTES))
    return lagged_df.where(~profile.eqNullSafe(col("earlier"))).select(
        *LANDED_MESSAGE_KEY,
        "kafka_timestamp",
        "uuid",
        *ATTRIBUTES,
        when(is_new, "new").otherwise("changed").alias("change_kind"),
        when(is_new, "").otherwise(changed_columns).alias("changed_columns"),
    )
