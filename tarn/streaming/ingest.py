"""Streaming ingestion from raw into silver, the data vault and a deduplicated message log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tarn.model import HOUR_COLUMNS, HOUR_TYPES, MESSAGE_KEY, Feed, Hour, TableSpec
from tarn.operators.dedup import dedup
from tarn.operators.joins import filter_new_rows
from tarn.operators.partitions import collect_hours
from tarn.plans.messages import parse_messages
from tarn.plans.quarantine import has_quarantine, validated
from tarn.plans.refine import refine_messages
from tarn.plans.vault import load_batch
from tarn.sources.lake import Lake
from tarn.sources.rewrite import recover_table
from tarn.streaming.runner import AVAILABLE_NOW, Pace, append_new_messages, run_stream
from tarn.users import RAW, USER_FEED

FIRST_DELIVERIES = TableSpec.at("deliveries/first", RAW.columns, HOUR_COLUMNS)

OFFSET_RANGES = TableSpec.at(
    "deliveries/offset_ranges",
    {
        **HOUR_TYPES,
        "kafka_partition": "int",
        "in_last_batch": "boolean",
        "lowest": "bigint",
        "highest": "bigint",
    },
)


def stream_to_silver(
    lake: Lake, trigger: Pace = AVAILABLE_NOW, feed: Feed = USER_FEED
) -> None:
    """Refine raw files into silver as they land, no matter how late they arrive."""
    recover_table(lake, feed.silver)

    def process_batch(batch_df: DataFrame) -> None:
        current_feed = lake.feed(feed)
        hours = collect_hours(batch_df)
        if not has_quarantine(lake, current_feed):
            append_new_messages(
                lake.table(current_feed.silver),
                refine_messages(batch_df, feed=current_feed),
                hours,
            )
            return
        with validated(batch_df, None, current_feed) as outputs:
            for spec, messages_df in outputs:
                append_new_messages(lake.table(spec), messages_df, hours)

    run_stream(lake, feed.silver.name, feed.raw, process_batch, trigger)


def stream_to_vault(lake: Lake, trigger: Pace = AVAILABLE_NOW) -> None:
    """Load the hub and then the satellite from each micro-batch of raw files."""

    def process_batch(batch_df: DataFrame) -> None:
        load_batch(lake, parse_messages(batch_df))

    run_stream(lake, "vault", RAW, process_batch, trigger)


def stream_first_deliveries(lake: Lake, trigger: Pace = AVAILABLE_NOW) -> None:
    """Deduplicate raw messages, keeping the first delivery no matter how late duplicates arrive.

    A small index tracks the offset range of each stored hour, so a micro-batch is compared only
    with the few partitions that could contain its messages rather than with the full history.
    """
    output_table = lake.table(FIRST_DELIVERIES)

    def process_batch(batch_df: DataFrame) -> None:
        existing_df = output_table.read_partitions(_index_offsets(lake, batch_df))
        output_table.append(
            filter_new_rows(
                dedup(batch_df, MESSAGE_KEY, order_by=HOUR_COLUMNS),
                existing_df,
                MESSAGE_KEY,
            )
        )

    run_stream(lake, "first_deliveries", RAW, process_batch, trigger)


def _index_offsets(lake: Lake, batch_df: DataFrame) -> list[Hour]:
    """Add a batch to the offset index and return the hours whose offset ranges overlap it.

    The index is written before the messages, so after a failure it may list extra hours, which is
    harmless, but it never misses one.
    """
    index_table = lake.versioned(OFFSET_RANGES)
    offsets_df = batch_df.select(
        *HOUR_COLUMNS, "kafka_partition", lit(True), "kafka_offset", "kafka_offset"
    )
    index_table.publish(
        index_table.read()
        .withColumn("in_last_batch", lit(False))
        .union(offsets_df)
        .groupBy(*HOUR_COLUMNS, "kafka_partition", "in_last_batch")
        .agg(F.min("lowest").alias("lowest"), F.max("highest").alias("highest"))
    )

    index_df = index_table.read()
    batch_ranges_df = (
        index_df.where("in_last_batch")
        .groupBy("kafka_partition")
        .agg(F.min("lowest").alias("first"), F.max("highest").alias("last"))
    )
    overlaps = (col("lowest") <= col("last")) & (col("first") <= col("highest"))
    return collect_hours(
        index_df.join(batch_ranges_df, "kafka_partition").where(overlaps)
    )
