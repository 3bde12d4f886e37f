"""Storage inventory and maintenance queries for the lake."""

from pyspark.sql import DataFrame, SparkSession

from tarn.model import HOUR_COLUMNS
from tarn.operators.counting import count_by
from tarn.operators.partitions import with_hour_from_path
from tarn.operators.shaping import create_small_df
from tarn.plans import erasure, housekeeping, inventory
from tarn.queries.arguments import ERASED_DOMAIN, RETENTION_CUTOFF
from tarn.sources.export import WorkingCopy, read_export
from tarn.sources.listing import LISTING
from tarn.users import HUB, RAW, SATELLITE, SILVER


def list_files(spark: SparkSession, export: str) -> DataFrame:
    """List the raw files and return row, file and byte counts per directory."""
    return inventory.get_folder_stats(
        WorkingCopy(spark, export, copy=[RAW]), RAW.folder
    )


def parse_partition_paths(spark: SparkSession, export: str) -> DataFrame:
    """Parse the landing hour from each listed object path that contains one."""
    return with_hour_from_path(read_export(spark, export, LISTING).select("path"))


def discover_partitions(spark: SparkSession, export: str) -> DataFrame:
    """Return the hourly raw and silver partitions found in the listing."""
    return inventory.listed_hours(read_export(spark, export, LISTING))


def pending_partitions(spark: SparkSession, export: str) -> DataFrame:
    """Return a task list of the hourly partitions listed in raw but not in silver."""
    return inventory.work_list(read_export(spark, export, LISTING))


def unfinished_partitions(spark: SparkSession, export: str) -> DataFrame:
    """Find hourly partitions that appear processed in the listing but need rebuilding.

    A listing-based backfill would skip them because each has at least one object in silver.
    """
    return inventory.unfinished_hours(read_export(spark, export, LISTING))


def folder_sizes(spark: SparkSession, export: str) -> DataFrame:
    """Compute recursive storage usage and small-file counts for each directory in the listing.

    This shows which directories use the most storage and which would benefit from compaction.
    """
    return inventory.folder_sizes(read_export(spark, export, LISTING))


def expire_raw_hours(spark: SparkSession, export: str) -> DataFrame:
    """Delete expired raw partitions from a working copy and return each partition's outcome.

    A partition is retained while silver lacks any of its messages, since raw is their only copy.
    """
    lake = WorkingCopy(spark, export, copy=[RAW], link=[SILVER])
    plan = housekeeping.expire_raw_hours(lake, RETENTION_CUTOFF, lake.workspace.remove)
    remaining_counts = count_by(lake.read(RAW), HOUR_COLUMNS, "n_rows_after")
    return plan.join(remaining_counts, list(HOUR_COLUMNS), "left").fillna(
        {"n_rows_after": 0}
    )


def erase_users(spark: SparkSession, export: str) -> DataFrame:
    """Erase the users of one email domain and return row counts per table, before and after.

    All of a matching user's rows are deleted, including those with a different or null email.
    """
    lake = WorkingCopy(spark, export, copy=[RAW, SILVER, HUB, SATELLITE])
    count_columns = dict.fromkeys(("n_before", "n_removed", "n_after"), "bigint")
    erasure_counts = erasure.erase_email_domain(lake, ERASED_DOMAIN)
    return create_small_df(
        spark, erasure_counts, {"table_name": "string", **count_columns}
    )
