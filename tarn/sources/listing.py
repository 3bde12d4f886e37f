"""List the files in a lake as a DataFrame.

Spark keeps the status of every input file on the driver. To bound memory use, folders are listed
in groups of limited size, and each group is appended to a stored table before the next is listed.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import chain, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    inline,
    lit,
    regexp_replace,
    replace,
    substr,
    timestamp_millis,
    url_decode,
)
from pyspark.sql.types import StructType

from tarn.filesystem import Location, is_hidden
from tarn.functions.folders import list_folder_entries
from tarn.functions.paths import is_data_file
from tarn.model import TableSpec
from tarn.operators.counting import count_by
from tarn.operators.shaping import (
    create_empty_df,
    create_small_df,
    with_column_evaluated_once,
)
from tarn.session import shuffle_tasks
from tarn.sources.lake import Lake
from tarn.sources.table import STRICT_READS
from tarn.workspace import Workspace, checkpoint

# Shared by the listings generated here and the object store's inventory reports.
LISTING = TableSpec.at(
    "inventory/lake_objects",
    {"path": "string", "size_bytes": "bigint", "last_modified": "timestamp"},
)

# Per-group limits on hourly partition folders and on files outside those folders.
MAX_GROUP_FOLDERS = 168
MAX_GROUP_FILES = 20_000


def list_files(lake: Lake, *prefixes: str) -> DataFrame:
    """Recursively list the data files under `prefixes`, with paths relative to the lake root.

    No files are opened. Empty and hidden files, such as those left by failed writes, are excluded.
    A prefix that does not exist yields no rows.
    """
    return _scan_path_groups(
        lake,
        _iter_path_groups(lake, prefixes),
        lambda uris: _read_file_metadata(lake, uris),
    )


def list_files_with_rows(lake: Lake, prefix: str) -> DataFrame:
    """Like `list_files`, but add each Parquet file's row count as `n_rows`. Reads no columns."""

    def list_with_row_counts(uris: list[str]) -> DataFrame:
        reader = lake.spark.read.schema(StructType())
        df = reader.options(recursiveFileLookup=True, **STRICT_READS).parquet(*uris)
        counts_df = count_by(df, ["_metadata.file_path"], "n_rows")
        counts_df = with_column_evaluated_once(
            counts_df, "path", _relative_path(lake, "file_path")
        )
        return _read_file_metadata(lake, uris).join(
            counts_df.drop("file_path"), "path", "left"
        )

    return _scan_path_groups(
        lake, _iter_path_groups(lake, [prefix]), list_with_row_counts
    )


def list_objects(lake: Lake) -> DataFrame:
    """List every object in the lake, including the empty and hidden files that Spark skips.

    Traverses breadth-first: tasks list all folders at one depth, and the checkpointed result
    supplies the folders for the next. Each task holds one folder's entries in memory at a time.
    """
    spark = lake.spark
    entries = inline(
        list_folder_entries(spark, Location(spark, lake.root), col("folder"))
    )
    folders_df = create_small_df(spark, [("",)], {"folder": "string"})
    file_dfs = []
    while n_folders := folders_df.count():
        entries_df = folders_df.repartition(
            min(n_folders, shuffle_tasks(spark))
        ).select("folder", entries)
        level_df = checkpoint(entries_df).withColumn("path", concat("folder", "name"))
        folders_df = level_df.where("is_folder").select(
            concat("path", lit("/")).alias("folder")
        )
        file_dfs.append(level_df.where("NOT is_folder"))
    return reduce(DataFrame.union, file_dfs).select(
        "path",
        col("size").alias("size_bytes"),
        timestamp_millis("modified_millis").alias("last_modified"),
    )


def get_lake_listing(lake: Lake) -> DataFrame:
    """List every object, using the store's inventory when available since it is much faster."""
    inventory = lake.source(LISTING)
    return inventory.read() if inventory.exists() else list_objects(lake)


def _iter_path_groups(lake: Lake, prefixes: Iterable[str]) -> Iterator[list[str]]:
    """Yield groups of glob-escaped paths to hourly partitions and to data files outside them."""

    def should_descend(name: str) -> bool:
        return not is_hidden(name) and not name.startswith("hour=")

    root = Location(lake.spark, lake.root)
    folders, files = [], []
    for entry in chain.from_iterable(
        (root / prefix).walk(should_descend) for prefix in prefixes
    ):
        if not is_hidden(entry.name) and (entry.is_folder or entry.size):
            escaped_uri = re.sub(r"[][{}*?\\]", r"\\\g<0>", entry.uri)
            (folders if entry.is_folder else files).append(escaped_uri)
        if len(folders) == MAX_GROUP_FOLDERS or len(files) == MAX_GROUP_FILES:
            yield folders + files
            folders, files = [], []
    if folders or files:
        yield folders + files


def _scan_path_groups(
    lake: Lake, groups: Iterator, scan_group: Callable[..., DataFrame]
) -> DataFrame:
    first_group, *lookahead = list(islice(groups, 2)) or [[]]
    if not lookahead:
        return scan_group(first_group)
    workspace = Workspace(lake.spark, "listing")
    workspace.discard_on_exit()
    for group in chain([first_group], lookahead, groups):
        scan_group(group).write.mode("append").parquet(workspace.location.uri)
    return lake.spark.read.parquet(workspace.location.uri)


def _read_file_metadata(lake: Lake, uris: list[str]) -> DataFrame:
    if not uris:
        return create_empty_df(lake.spark, LISTING.columns)
    files_df = lake.spark.read.format("binaryFile").load(uris, recursiveFileLookup=True)
    return files_df.select(
        _relative_path(lake, "_metadata.file_path").alias("path"),
        col("length").alias("size_bytes"),
        col("modificationTime").alias("last_modified"),
    ).where(is_data_file(col("path"), col("size_bytes")))


def _relative_path(lake: Lake, uri_column: str) -> Column:
    """Convert Spark's percent-encoded file URI to a path relative to the lake root."""
    encoded_path = regexp_replace(uri_column, "^[^:/]+:(//[^/]*)?", "")
    # url_decode assumes form encoding and would decode a literal "+" as a space.
    path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    return substr(path, lit(len(Location(lake.spark, lake.root).path) + 2))
