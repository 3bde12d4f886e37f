"""Data mart jobs and user reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from tarn.operators.joins import lookup_join
from tarn.operators.partitions import collect_hours
from tarn.plans import audience, marts
from tarn.plans.refine import refine_messages
from tarn.queries.arguments import COUNTRY, LOAD_TIME
from tarn.sources.export import WorkingCopy, read_export
from tarn.users import HUB, RAW, SATELLITE, SILVER, USER_MART
from tarn.workspace import checkpoint


def refresh_mart(spark: SparkSession, export: str) -> DataFrame:
    """Rebuild and return the mart of silver record counts by country and gender."""
    return marts.refresh_mart(WorkingCopy(spark, export, link=[SILVER]))


def mart_distinct_users_cube(spark: SparkSession, export: str) -> DataFrame:
    """Publish and return the mart of distinct user counts with subtotals.

    Distinct counts are not additive across groups, so each subtotal is computed and stored.
    """
    return marts.publish_cube(WorkingCopy(spark, export, link=[SILVER]))


def mart_from_vault(spark: SparkSession, export: str) -> DataFrame:
    """Publish and return a mart that counts each vault user once.

    Unlike the silver-based mart, it is not biased towards users who send many messages.
    """
    return marts.publish_vault_mart(WorkingCopy(spark, export, link=[HUB, SATELLITE]))


def mart_incremental_merge(spark: SparkSession, export: str) -> DataFrame:
    """Update the mart from the hourly partitions rebuilt from raw, and return it with count deltas.

    Only the overwritten partitions are re-aggregated, regardless of the size of the history.
    """
    lake = WorkingCopy(spark, export, copy=[SILVER])
    before = checkpoint(
        marts.update_mart(lake).withColumnRenamed("users_count", "before")
    )
    raw = read_export(spark, export, RAW)
    lake.table(SILVER).overwrite_partitions(refine_messages(raw, LOAD_TIME))
    after = marts.update_mart(lake, collect_hours(raw))
    delta = (col("users_count") - zeroifnull("before")).alias("count_change")
    return lookup_join(after, before, list(USER_MART.dimensions), "left").select(
        *after.columns, delta
    )


def name_frequency(spark: SparkSession, export: str) -> DataFrame:
    """Return first name counts for `COUNTRY`, most frequent first."""
    return audience.name_frequency(read_export(spark, export, SILVER), COUNTRY)


def top_first_names(spark: SparkSession, export: str) -> DataFrame:
    """Return the 100 most frequent first names in `COUNTRY`."""
    return audience.top_first_names(read_export(spark, export, SILVER), COUNTRY)


def top_names_per_country(spark: SparkSession, export: str) -> DataFrame:
    """Return the ten most frequent first names per country."""
    return audience.top_names_per_country(read_export(spark, export, SILVER))


def preview_silver(spark: SparkSession, export: str) -> DataFrame:
    """Return the 20 latest silver rows by landing time."""
    return audience.newest_rows(read_export(spark, export, SILVER))


def age_bands(spark: SparkSession, export: str) -> DataFrame:
    """Count users by country, gender and ten-year age band as of the load date."""
    return audience.age_bands(read_export(spark, export, SILVER), LOAD_TIME.date())


def registration_cohorts(spark: SparkSession, export: str) -> DataFrame:
    """Count users by country and registration month."""
    return audience.registration_cohorts(read_export(spark, export, SILVER))


def returning_users(spark: SparkSession, export: str) -> DataFrame:
    """Compute daily retention for user cohorts grouped by first-seen date."""
    return audience.returning_users(read_export(spark, export, SILVER))
