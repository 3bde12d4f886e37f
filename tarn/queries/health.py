"""Message delivery and data quality reports."""

from pyspark.sql import DataFrame, SparkSession

from tarn.plans import feed_health, quality
from tarn.sources.export import read_export
from tarn.users import RAW, SILVER


def reconcile_raw_silver(spark: SparkSession, export: str) -> DataFrame:
    """Reconcile raw and silver by hourly partition.

    Identifies pending partitions and those with missing or extra messages.
    """
    return feed_health.reconcile(
        read_export(spark, export, RAW), read_export(spark, export, SILVER)
    )


def content_differences(spark: SparkSession, export: str) -> DataFrame:
    """Count messages per hour whose silver values differ from their raw payload.

    Affected partitions were written by a different parser and can only be rebuilt while their raw
    data is retained.
    """
    raw = read_export(spark, export, RAW)
    silver = read_export(spark, export, SILVER)
    return feed_health.content_differences(raw, silver)


def redelivery_report(spark: SparkSession, export: str) -> DataFrame:
    """Count duplicate deliveries per Kafka partition.

    Only duplicates that land in a later hour reach silver and inflate its counts.
    """
    return feed_health.redeliveries(read_export(spark, export, RAW))


def offset_gaps(spark: SparkSession, export: str) -> DataFrame:
    """Return the Kafka offset ranges missing from the lake.

    Gaps may indicate lost messages, which can only be replayed within Kafka's retention period.
    """
    return feed_health.offset_gaps(
        read_export(spark, export, RAW), read_export(spark, export, SILVER)
    )


def landing_delays(spark: SparkSession, export: str) -> DataFrame:
    """Summarize message arrival delays per landing hour.

    Shows how long to wait before treating an event-time hour as complete.
    """
    return feed_health.landing_delays(read_export(spark, export, RAW))


def hourly_volume_alerts(spark: SparkSession, export: str) -> DataFrame:
    """Return volume per calendar hour, flagging empty hours and anomalies against the prior 24 hours.

    Detects a stalled or runaway producer before the effect is visible in any mart.
    """
    return feed_health.volume_alerts(
        read_export(spark, export, RAW), read_export(spark, export, SILVER)
    )


def payload_schema_drift(spark: SparkSession, export: str) -> DataFrame:
    """List every JSON field and type found in the raw payloads.

    The refine step silently drops undeclared fields, so schema drift would otherwise go unnoticed.
    """
    return feed_health.schema_drift(read_export(spark, export, RAW))


def silver_column_profile(spark: SparkSession, export: str) -> DataFrame:
    """Profile each string column in silver.

    Placeholders appear as the most frequent values, and broken fields as high null counts.
    """
    return quality.column_profile(read_export(spark, export, SILVER))


def silver_rule_checks(spark: SparkSession, export: str) -> DataFrame:
    """Count silver rows per hour that fail the profile validation rules.

    Hourly counts show when an issue started.
    """
    return quality.rule_failures(read_export(spark, export, SILVER))
