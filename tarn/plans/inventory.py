"""Reports built from a listing of the lake's objects (path, size_bytes, last_modified).

They accept an object store's inventory table, so even a bucket with billions of objects never has
to be listed by a single process.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    regexp_count,
    sequence,
    when,
)

from tarn.functions.paths import folder_of, is_data_file, partition_path
from tarn.model import HOUR_COLUMNS, Feed, TableSpec
from tarn.operators.counting import count_by, total
from tarn.operators.joins import lookup_join
from tarn.operators.partitions import number_hours, with_hour_from_path, pending
from tarn.sources.lake import Lake
from tarn.sources.listing import list_files_with_rows
from tarn.users import USER_FEED

SMALL_FILE_BYTES = 1024 * 1024


def filter_partition_objects(listing: DataFrame, *tables: TableSpec) -> DataFrame:
    """Return objects in the hourly partitions of `tables`, with their table `prefix` and hour."""
    prefixes = [f"{table.folder}/" for table in tables]
    matched_prefix = coalesce(
        *(when(col("path").startswith(prefix), prefix) for prefix in prefixes)
    )
    return with_hour_from_path(
        listing.withColumn("prefix", matched_prefix).dropna(subset="prefix")
    )


def listed_hours(listing: DataFrame, feed: Feed = USER_FEED) -> DataFrame:
    """Count the objects in each raw and silver hourly partition, including non-data files."""
    return count_by(
        filter_partition_objects(listing, feed.raw, feed.silver),
        ["prefix", *HOUR_COLUMNS],
        "n_objects",
    )


def work_list(listing: DataFrame, feed: Feed = USER_FEED) -> DataFrame:
    """Return hours with objects in raw but none in silver, oldest first, with their raw paths."""
    pending_hours = pending(
        filter_partition_objects(listing, feed.raw),
        filter_partition_objects(listing, feed.silver),
    )
    return number_hours(pending_hours).withColumn("raw_path", partition_path(feed.raw))


def unfinished_hours(listing: DataFrame, feed: Feed = USER_FEED) -> DataFrame:
    """Return incomplete silver hours with the count and size of their unprocessed raw files.

    The `reason` is 'late_files' if raw files are newer than all silver data files for the hour, or
    'leftovers_only' if the silver partition has objects but no data files.
    """
    is_data = is_data_file(col("path"), col("size_bytes"))
    silver_objects = filter_partition_objects(listing, feed.silver)
    raw_files = filter_partition_objects(listing.where(is_data), feed.raw)
    silver_write_times = silver_objects.groupBy(*HOUR_COLUMNS).agg(
        F.max(when(is_data, col("last_modified"))).alias("silver_written")
    )
    raw_file_stats = raw_files.groupBy(*HOUR_COLUMNS, "last_modified").agg(
        count("*").alias("n_files"), F.sum("size_bytes").alias("n_bytes")
    )
    reason = when(isnull("silver_written"), "leftovers_only").when(
        col("last_modified") > col("silver_written"), "late_files"
    )
    return (
        lookup_join(raw_file_stats, silver_write_times, HOUR_COLUMNS)
        .withColumn("reason", reason)
        .dropna(subset="reason")
        .groupBy(*HOUR_COLUMNS, "reason", "silver_written")
        .agg(total("n_files").alias("n_files"), total("n_bytes").alias("n_bytes"))
    )


def folder_sizes(
    listing: DataFrame, small_file_bytes: int = SMALL_FILE_BYTES
) -> DataFrame:
    """Return recursive object, byte and small-file counts for every folder; '' is the root.

    Objects are pre-aggregated by parent folder, and only those totals are rolled up to ancestors.
    """
    size = col("size_bytes")
    leaf_stats = listing.groupBy(folder_of(col("path")).alias("leaf")).agg(
        count("*").alias("n_objects"),
        F.sum(size).alias("n_bytes"),
        count_if((size > 0) & (size < small_file_bytes)).alias("n_small"),
        F.max("last_modified").alias("last_modified"),
    )
    depths = sequence(lit(0), regexp_count("leaf", lit("/")))
    ancestor = expr("IF(depth = 0, '', substring_index(leaf, '/', depth) || '/')")
    return (
        leaf_stats.withColumn("depth", explode(depths))
        .groupBy(ancestor.alias("folder"), "depth")
        .agg(
            *(total(name).alias(name) for name in ("n_objects", "n_bytes", "n_small")),
            F.max("last_modified").alias("last_modified"),
        )
    )


def get_folder_stats(lake: Lake, prefix: str) -> DataFrame:
    """Return current row, file and byte counts for each folder of Parquet files under `prefix`."""
    files = list_files_with_rows(lake, prefix)
    return files.groupBy(folder_of(col("path")).alias("folder")).agg(
        total("n_rows").alias("n_rows"),
        count("*").alias("n_files"),
        total("size_bytes").alias("n_bytes"),
    )
