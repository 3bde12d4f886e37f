"""Copies of silver: replicated to another lake, deduplicated, or repartitioned by event time."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, make_timestamp

from tarn.functions.clock import (
    hour_number,
    hour_parts,
    hour_start,
    landing_hour_number,
)
from tarn.model import HOUR_COLUMNS, MESSAGE_KEY, TableSpec
from tarn.operators.counting import count_by, total
from tarn.operators.dedup import min_row_per_key
from tarn.sources.lake import Lake
from tarn.sources.rewrite import recover_table
from tarn.users import SILVER

EVENT_HOUR = tuple(f"event_{name}" for name in HOUR_COLUMNS)

SILVER_DEDUPLICATED = TableSpec.at(
    f"{SILVER.folder}_once", {**SILVER.columns, "n_hours": "bigint"}, HOUR_COLUMNS
)
SILVER_BY_EVENT_HOUR = TableSpec.at(
    f"{SILVER.folder}_by_event_hour",
    {**SILVER.columns, **dict.fromkeys(EVENT_HOUR, "int")},
    partition_by=EVENT_HOUR,
)


def copy_table(source: Lake, target: Lake, spec: TableSpec = SILVER) -> DataFrame:
    """Copy a table from `source` to `target`, replacing any existing one, and return the copy."""
    if source.source(spec).location.uri == target.table(spec).location.uri:
        raise ValueError(f"{spec.name} cannot be copied onto itself")
    recover_table(target, spec)
    target.add_fields(spec, source.added_fields(spec))
    df = source.read(spec)
    missing_columns = target.table(spec).spec.columns.keys() - set(df.columns)
    return target.publish(
        spec, df.withColumns(dict.fromkeys(missing_columns, lit(None)))
    )


def dedup_across_hours(lake: Lake) -> DataFrame:
    """Publish and return deduplicated silver, keeping each message in its earliest landing hour."""
    deduplicated = min_row_per_key(
        lake.read(SILVER), MESSAGE_KEY, HOUR_COLUMNS, n_hours=count("*")
    )
    lake.add_fields(SILVER_DEDUPLICATED, lake.added_fields(SILVER))
    return lake.publish(SILVER_DEDUPLICATED, deduplicated)


def refile_by_event_hour(lake: Lake) -> DataFrame:
    """Publish silver partitioned by event hour, falling back to the landing hour if unknown."""
    event_hour_number = coalesce(hour_number("kafka_timestamp"), landing_hour_number())
    with_event_hour = lake.read(SILVER).withColumns(
        dict(zip(EVENT_HOUR, hour_parts(event_hour_number)))
    )
    lake.add_fields(SILVER_BY_EVENT_HOUR, lake.added_fields(SILVER))
    return lake.publish(SILVER_BY_EVENT_HOUR, with_event_hour)


def event_hour_sizes(df: DataFrame) -> DataFrame:
    """Count rows, rows that landed in another hour, and distinct landing hours per event hour."""
    event_hour_start = make_timestamp(*EVENT_HOUR, lit(0), lit(0), lit("UTC"))
    counts = count_by(df, [*EVENT_HOUR, *HOUR_COLUMNS], "n").select(
        event_hour_start.alias("event_hour"),
        hour_start(landing_hour_number()).alias("landed"),
        "n",
    )
    return counts.groupBy("event_hour").agg(
        total("n").alias("n_rows"),
        total("n", col("landed") != col("event_hour")).alias("n_moved"),
        count("*").alias("n_landing_hours"),
    )
