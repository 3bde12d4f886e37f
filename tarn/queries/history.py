"""Profile change history queries."""

from pyspark.sql import DataFrame, SparkSession

from tarn.plans import history
from tarn.sources.export import WorkingCopy, read_export
from tarn.users import RAW, SILVER


def profile_history(spark: SparkSession, export: str) -> DataFrame:
    """Return every profile version with its validity interval (SCD Type 2).

    Unlike the satellite, this captures the order of changes and reversions to earlier values.
    """
    return history.profile_history(read_export(spark, export, SILVER))


def merge_profile_history(spark: SparkSession, export: str) -> DataFrame:
    """Build the history table from silver, merge raw into it and return the result.

    A late-arriving message may split an existing version, which renumbers subsequent versions.
    """
    lake = WorkingCopy(spark, export, link=[SILVER])
    history.rebuild_history(lake)
    return history.merge_into_history(lake, read_export(spark, export, RAW))


def location_effectivity(spark: SparkSession, export: str) -> DataFrame:
    """Publish and return the effectivity table: the validity intervals of each user-location link."""
    return history.publish_location_effectivity(
        WorkingCopy(spark, export, link=[SILVER])
    )


def attribute_changes(spark: SparkSession, export: str) -> DataFrame:
    """Count how often each attribute changes between a user's consecutive messages.

    The most volatile attributes drive satellite growth and may warrant a separate satellite.
    """
    return history.attribute_changes(read_export(spark, export, SILVER))


def country_moves(spark: SparkSession, export: str) -> DataFrame:
    """Count user moves by origin and destination country."""
    return history.country_moves(read_export(spark, export, SILVER))
