"""Feed health reports covering completeness, duplicates, latency and schema drift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    lead,
    lit,
    schema_of_variant,
    sequence,
    sha2,
    try_parse_json,
    when,
    xxhash64,
)

from tarn.functions.clock import (
    HOURS_PER_DAY,
    hour_start,
    landing_delay_hours,
    landing_hour_number,
)
from tarn.functions.payload import is_json_object
from tarn.model import HOUR_COLUMNS, LANDED_MESSAGE_KEY, MESSAGE_KEY, Feed
from tarn.operators.counting import count_by, histogram_percentiles, total
from tarn.operators.dedup import dedup
from tarn.operators.documents import explode_json_members
from tarn.operators.gaps import find_missing_ranges
from tarn.operators.shaping import with_column_evaluated_once
from tarn.plans.messages import parse_messages
from tarn.users import USER_FEED


def reconcile(raw: DataFrame, silver: DataFrame) -> DataFrame:
    """Reconcile raw and silver messages for each landing hour.

    A single aggregation over both tables avoids a deduplication and a full outer join.
    """
    combined = raw.select(*LANDED_MESSAGE_KEY, lit(True).alias("is_raw")).union(
        silver.select(*LANDED_MESSAGE_KEY, lit(False))
    )
    message_counts = combined.groupBy(*LANDED_MESSAGE_KEY).agg(
        count_if("is_raw").alias("in_raw"), count_if(~col("is_raw")).alias("in_silver")
    )
    hourly_counts = message_counts.groupBy(*HOUR_COLUMNS).agg(
        total("in_raw").alias("n_raw_rows"),
        count_if(col("in_raw") > 0).alias("n_raw_messages"),
        total("in_silver").alias("n_silver_rows"),
        count_if(col("in_silver") == 0).alias("n_missing"),
        total("in_silver", col("in_raw") == 0).alias("n_extra"),
    )
    state = (
        when(col("n_silver_rows") == 0, "pending")
        .when(col("n_raw_rows") == 0, "silver_only")
        .when(col("n_missing") + col("n_extra") == 0, "complete")
        .otherwise("differs")
    )
    return hourly_counts.withColumn("state", state)


def content_differences(
    raw: DataFrame, silver: DataFrame, feed: Feed = USER_FEED
) -> DataFrame:
    """Count, per hour, the messages in both tables whose silver values differ from raw.

    Mismatches occur when an older parser wrote the hour, and should be caught before raw expires.
    The result has `n_compared`, `n_different` and a mismatch count per column. Only hashes of the
    values are shuffled.
    """
    columns = [*(field.name for field in feed.fields), "kafka_timestamp"]

    def hash_columns(df: DataFrame, prefix: str) -> DataFrame:
        hashes = (xxhash64(name).alias(f"{prefix}_{name}") for name in columns)
        return df.select(*LANDED_MESSAGE_KEY, *hashes)

    raw_hashes = dedup(
        hash_columns(parse_messages(raw, feed), "sent"), LANDED_MESSAGE_KEY
    )
    joined = raw_hashes.join(hash_columns(silver, "stored"), list(LANDED_MESSAGE_KEY))
    mismatch_exprs = {name: f"sent_{name} <> stored_{name}" for name in columns}
    return joined.groupBy(*HOUR_COLUMNS).agg(
        count("*").alias("n_compared"),
        count_if(F.expr(" OR ".join(mismatch_exprs.values()))).alias("n_different"),
        *(
            count_if(F.expr(expr)).alias(f"n_{name}")
            for name, expr in mismatch_exprs.items()
        ),
    )


def redeliveries(raw: DataFrame) -> DataFrame:
    """Count duplicate deliveries per Kafka partition.

    Silver drops duplicates within a landing hour but keeps those that land in a later hour.
    """
    delivery_counts = (
        count_by(raw, LANDED_MESSAGE_KEY, "n")
        .groupBy(*MESSAGE_KEY)
        .agg(F.sum("n").alias("deliveries"), count("*").alias("hours"))
    )
    return delivery_counts.groupBy("kafka_partition").agg(
        total("deliveries").alias("n_deliveries"),
        count("*").alias("n_messages"),
        total(col("deliveries") - col("hours")).alias("n_same_hour_copies"),
        total(col("hours") - 1).alias("n_later_hour_copies"),
        F.max("deliveries").alias("max_deliveries"),
    )


def offset_gaps(
    raw: DataFrame, silver: DataFrame, slice_rows: int | None = None
) -> DataFrame:
    """Return the Kafka offset ranges missing from both tables, between observed offsets."""
    offsets = raw.select(*MESSAGE_KEY).union(silver.select(*MESSAGE_KEY))
    return find_missing_ranges(offsets, "kafka_partition", "kafka_offset", slice_rows)


def landing_delays(raw: DataFrame) -> DataFrame:
    """Summarize the delay in hours between event time and landing, for each landing hour."""
    messages = dedup(
        raw.select(*LANDED_MESSAGE_KEY, "kafka_timestamp"), LANDED_MESSAGE_KEY
    )
    histogram = count_by(
        messages, [*HOUR_COLUMNS, landing_delay_hours().alias("delay")], "n"
    )
    delay = col("delay")
    return histogram_percentiles(
        histogram,
        HOUR_COLUMNS,
        value="delay",
        weight="n",
        percents={"p50_delay": 50, "p99_delay": 99, "max_delay": 100},
        n_messages=total("n"),
        n_unknown=total("n", delay.isNull()),
        n_early=total("n", delay < 0),
        n_late=total("n", delay > 0),
    )


def volume_alerts(
    raw: DataFrame,
    silver: DataFrame,
    surge_ratio: float = 2.0,
    drop_ratio: float = 0.25,
) -> DataFrame:
    """Compare each calendar hour's message count with the mean of the preceding 24 hours."""
    messages = (
        raw.select(*LANDED_MESSAGE_KEY)
        .union(silver.select(*LANDED_MESSAGE_KEY))
        .distinct()
    )
    active_hours = count_by(messages, HOUR_COLUMNS, "n").select(
        landing_hour_number().alias("busy_hour"), "n"
    )

    # There is only one row per hour from here on, so unpartitioned windows are safe.
    next_active_hour = lead("busy_hour").over(Window.orderBy("busy_hour"))
    hour_ranges = active_hours.withColumn(
        "last", coalesce(next_active_hour - 1, "busy_hour")
    )
    hourly_counts = hour_ranges.withColumn(
        "number", explode(sequence("busy_hour", "last"))
    ).select(
        hour_start(col("number")).alias("hour_start"),
        when(col("number") == col("busy_hour"), col("n"))
        .otherwise(0)
        .alias("n_messages"),
    )
    baseline_window = Window.orderBy("hour_start").rowsBetween(-HOURS_PER_DAY, -1)
    volume = col("n_messages")
    baseline = col("baseline")
    alert = (
        when(volume == 0, "empty")
        .when(volume > baseline * surge_ratio, "surge")
        .when(volume < baseline * drop_ratio, "drop")
        .otherwise("none")
    )
    return hourly_counts.withColumn(
        "baseline", avg(volume).over(baseline_window)
    ).withColumn("alert", alert)


def schema_drift(raw: DataFrame, feed: Feed = USER_FEED) -> DataFrame:
    """Report each payload field and JSON type, when it was seen, and whether silver includes it.

    Payloads with the same schema have the same fields, so rows are counted by schema first and
    only one sample payload per schema is flattened.
    """
    parsed = with_column_evaluated_once(raw, "document", try_parse_json("payload"))
    schemas = parsed.groupBy(
        sha2(schema_of_variant("document"), 256).alias("shape")
    ).agg(
        first("payload").alias("example"),
        count("*").alias("n_rows"),
        F.min(landing_hour_number()).alias("first"),
        F.max(landing_hour_number()).alias("last"),
    )
    object_schemas = schemas.where(is_json_object("example"))
    examples = object_schemas.withColumn("example", try_parse_json("example"))
    # Field names may contain dots, so one payload can produce the same path twice.
    payload_fields = explode_json_members(examples, "example").distinct()
    return payload_fields.groupBy("field_path", "json_type").agg(
        total("n_rows").alias("n_rows"),
        hour_start(F.min("first")).alias("first_hour"),
        hour_start(F.max("last")).alias("last_hour"),
        col("field_path")
        .isin([field.path for field in feed.fields])
        .alias("is_declared"),
    )
