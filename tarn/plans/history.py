"""Track profile changes in event-time order.

The satellite stores each distinct version once, so it cannot provide that order. These jobs derive
it from silver, using a `Timeline` to handle skew: one account can send a large share of messages.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)

from tarn.functions.clock import event_time_order
from tarn.model import (
    HOUR_COLUMNS,
    HOUR_TYPES,
    KAFKA_TYPES,
    LANDED_MESSAGE_KEY,
    TableSpec,
)
from tarn.operators.joins import distinct_new_rows, lookup_join, rows_near
from tarn.operators.partitions import collect_hours
from tarn.operators.shaping import create_empty_df, create_small_df
from tarn.operators.timeline import (
    Timeline,
    next_row,
    previous_value,
    count_rows_after,
    count_rows_before,
)
from tarn.plans.messages import parse_messages
from tarn.plans.vault import filter_rows_with_location, with_link_keys
from tarn.sources.lake import Lake
from tarn.users import ATTRIBUTES, LOCATION_LINK, PROFILE_TYPES, SILVER
from tarn.workspace import scratch_copy

_VALIDITY_COLUMNS = {
    "valid_from": "timestamp",
    "valid_to": "timestamp",
    "is_current": "boolean",
}

HISTORY = TableSpec.at(
    "history/profile_versions",
    {"uuid": "string", "version_no": "bigint", **ATTRIBUTES, **_VALIDITY_COLUMNS},
    key=("uuid",),
)

# Messages that have been merged into the history but are not yet in silver.
MERGED_MESSAGES = TableSpec.at(
    "history/merged_messages", {**PROFILE_TYPES, **KAFKA_TYPES, **HOUR_TYPES}
)

LOCATION_EFFECTIVITY = TableSpec.at(
    "dv/sat_user_location_effectivity",
    {
        **dict.fromkeys(("link_hk", "user_hk", "location_hk"), "string"),
        "version_no": "bigint",
        **_VALIDITY_COLUMNS,
    },
)

_CHANGE_COUNT_COLUMNS = ("n_changed", "n_filled", "n_cleared")


def profile_history(
    messages: DataFrame,
    attributes: Sequence[str] = tuple(ATTRIBUTES),
    slice_rows: int | None = None,
) -> DataFrame:
    """Build SCD Type 2 history: one row per run of a user's messages with equal `attributes`."""
    profile = struct(*attributes)
    version_starts = (
        Timeline.of(messages, "uuid", event_time_order(), slice_rows)
        .look(earlier=previous_value(profile), n_later=count_rows_after())
        .where(~profile.eqNullSafe(col("earlier")))
        .look(
            n_versions=count_rows_before(), next=next_row("kafka_timestamp", "n_later")
        )
    )
    return version_starts.rows.select(
        "uuid",
        (col("n_versions") + 1).alias("version_no"),
        *attributes,
        col("kafka_timestamp").alias("valid_from"),
        col("next.kafka_timestamp").alias("valid_to"),
        isnull("next").alias("is_current"),
        (col("n_later") - coalesce("next.n_later", lit(-1))).alias("n_rows"),
    )


def rebuild_history(lake: Lake) -> DataFrame:
    """Rebuild the history of all users from silver, then publish and return it."""
    history = lake.versioned(HISTORY)
    merged_table = lake.versioned(MERGED_MESSAGES)
    history.publish(profile_history(lake.read(SILVER)))
    if merged_table.version() is not None:
        merged_table.publish(create_empty_df(lake.spark, MERGED_MESSAGES.columns))
    return history.read()


def merge_into_history(lake: Lake, raw: DataFrame) -> DataFrame:
    """Merge new and late-arriving raw messages into the stored history and return it.

    A late message can split a version at a point that depends on the surrounding messages, so
    the history of each user in the batch is recomputed from their messages and upserted. Other
    users are not rewritten. Only `uuid` is read from silver partitions with no affected users.
    """
    history = lake.versioned(HISTORY)
    if history.version() is None:
        raise FileNotFoundError("there is no history to merge into; build it first")

    columns = list(MERGED_MESSAGES.columns)
    with scratch_copy(
        parse_messages(raw).where(isnotnull("uuid")).select(columns)
    ) as batch:
        merged_messages = _store_messages_missing_from_silver(lake, batch)
        silver = lake.source(SILVER)
        with scratch_copy(batch.select("uuid").distinct()) as users:
            with rows_near(
                silver.read().select("uuid", *HOUR_COLUMNS), users, ["uuid"]
            ) as user_hours:
                combined = (
                    silver.read_partitions(collect_hours(user_hours))
                    .select(columns)
                    .union(merged_messages)
                )
            with (
                rows_near(combined, users, ["uuid"]) as candidates,
                scratch_copy(
                    lookup_join(candidates, users, ["uuid"], "left_semi")
                ) as messages,
            ):
                history.upsert(profile_history(messages))
    return history.read()


def _store_messages_missing_from_silver(lake: Lake, batch: DataFrame) -> DataFrame:
    """Persist and return messages from this and earlier batches that are not yet in silver."""
    merged_table = lake.versioned(MERGED_MESSAGES)
    candidates = merged_table.read().union(batch)
    silver = lake.source(SILVER).read_partitions(collect_hours(candidates))
    merged_table.publish(distinct_new_rows(candidates, silver, LANDED_MESSAGE_KEY))
    return merged_table.read()


def publish_location_effectivity(lake: Lake) -> DataFrame:
    """Publish and return the effectivity satellite for the user-location link.

    The link only records that a user was at a location at some point. This table has one row per
    validity period, so a user who returns to a location has two rows for the same link.
    """
    location_history = profile_history(
        filter_rows_with_location(lake.read(SILVER)), ["country", "city"]
    )
    return lake.publish(
        LOCATION_EFFECTIVITY, with_link_keys(location_history, LOCATION_LINK)
    )


def attribute_changes(silver: DataFrame, slice_rows: int | None = None) -> DataFrame:
    """Count how often each attribute is changed, filled or cleared between consecutive messages."""
    changed, filled, cleared = _CHANGE_COUNT_COLUMNS

    def classify_change(name: str) -> Column:
        old, new = col(f"earlier.{name}"), col(name)
        return (
            when(old != new, changed)
            .when(old.isNull() & new.isNotNull(), filled)
            .when(old.isNotNull() & new.isNull(), cleared)
            .alias(name)
        )

    timeline = Timeline.of(silver, "uuid", event_time_order(), slice_rows)
    transitions = timeline.look(
        earlier=previous_value(struct(*ATTRIBUTES))
    ).rows.dropna(subset="earlier")
    change_types = transitions.select("uuid", *map(classify_change, ATTRIBUTES))
    changes = change_types.unpivot("uuid", None, "attribute_name", "kind").dropna(
        subset="kind"
    )
    # Add an uncounted placeholder row per attribute so unchanged attributes are also reported.
    placeholder_rows = [(None, name, None) for name in ATTRIBUTES]
    changes = changes.union(
        create_small_df(silver.sparkSession, placeholder_rows, dict(changes.dtypes))
    )
    return changes.groupBy("attribute_name").agg(
        *(count_if(col("kind") == kind).alias(kind) for kind in _CHANGE_COUNT_COLUMNS),
        count_distinct("uuid").alias("n_users"),
    )


def country_moves(silver: DataFrame, slice_rows: int | None = None) -> DataFrame:
    """Count user moves between each pair of countries, ignoring messages without a country."""
    timeline = Timeline.of(silver, "uuid", event_time_order(), slice_rows)
    transitions = timeline.look(from_country=previous_value(col("country"))).rows
    move_counts = (
        transitions.where(col("from_country") != col("country"))
        .groupBy("from_country", col("country").alias("to_country"))
        .agg(count("*").alias("n_moves"), count_distinct("uuid").alias("n_users"))
    )
    country_columns = ("from_country", "to_country")
    gross_moves = F.sum("n_moves").over(
        Window.partitionBy(least(*country_columns), greatest(*country_columns))
    )
    return move_counts.withColumn("net_moves", 2 * col("n_moves") - gross_moves)
