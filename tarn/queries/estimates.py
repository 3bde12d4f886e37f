"""Approximate queries backed by sketches."""

from pyspark.sql import DataFrame, SparkSession

from tarn.plans import estimates
from tarn.sources.export import WorkingCopy, read_export
from tarn.users import HUB, SILVER


def approx_distinct_users(spark: SparkSession, export: str) -> DataFrame:
    """Estimate distinct users by country and gender from one stored sketch per day and group.

    Sketches are mergeable, so adding a day does not require recomputing earlier days.
    """
    lake = WorkingCopy(spark, export, link=[SILVER])
    estimates.build_daily_sketches(lake, lake.read(SILVER))
    return estimates.distinct_users(lake)


def approx_rolling_users(spark: SparkSession, export: str) -> DataFrame:
    """Estimate rolling 24-hour and cumulative distinct users for each landing hour."""
    return estimates.rolling_users(read_export(spark, export, SILVER))


def approx_frequent_values(spark: SparkSession, export: str) -> DataFrame:
    """Find heavy hitters: hot user keys, placeholder emails and the most frequent names and cities.

    This detects values that would skew a join without shuffling a count for every value.
    """
    return estimates.frequent_values(read_export(spark, export, SILVER))


def approx_age_quantiles(spark: SparkSession, export: str) -> DataFrame:
    """Estimate percentiles of age at registration by country."""
    return estimates.age_quantiles(read_export(spark, export, SILVER))


def approx_new_key_screen(spark: SparkSession, export: str) -> DataFrame:
    """Identify silver users that are definitely not in the hub, using a Bloom filter of its keys.

    The stored filter is much smaller than the hub and avoids rescanning it.
    """
    lake = WorkingCopy(spark, export, link=[HUB, SILVER])
    estimates.build_hub_bloom_filter(lake)
    return estimates.screen_new_users(lake, lake.read(SILVER))
