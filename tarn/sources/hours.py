"""Discover a table's hourly partitions and group them into write batches.

Discovery takes one request per partition, regardless of its file count. A year has under 9,000
hours, so lists of hours are small enough to keep on the driver.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql.types import StructType

from tarn.filesystem import Location, map_concurrently
from tarn.functions.paths import HOUR_PARTITION_PATTERN
from tarn.model import Hour
from tarn.sources.table import STAGING_PREFIX, STRICT_READS, Table

# Limits per write batch: one week of hours, and a byte limit that only a single hour may exceed.
MAX_WRITE_HOURS = 168
MAX_WRITE_BYTES = 32 * 1024**3

_HOUR_GLOB = "year=*/month=*/day=*/hour=*"
_MAX_INT = 2**31 - 1


def list_stored_hours(table: Table) -> list[Hour]:
    """Return the hours that contain data, oldest first, or an empty list if the table is missing.

    Ignores leftovers from interrupted writes: hidden files, empty files and partially committed
    partitions.
    """
    return sorted(_first_data_files(table))


def get_hour_fingerprints(table: Table) -> dict[Hour, str]:
    """Return a fingerprint for each stored hour that changes on rewrite or append."""
    file_names = _first_data_files(table)
    sizes = get_hour_sizes(table, list(file_names))
    return {
        hour: f"{name}:{size}" for (hour, name), size in zip(file_names.items(), sizes)
    }


def plan_write_batches(
    table: Table, hours: Sequence[Hour], max_bytes: int = MAX_WRITE_BYTES
) -> list[list[Hour]]:
    """Group hours into batches by their size in `table`, preserving order.

    Small partitions share a job, since per-job overhead would otherwise dominate. A large
    partition gets its own job, so a failure only requires reprocessing that hour.
    """
    batches: list[list[Hour]] = []
    remaining_bytes = 0
    for hour, size in zip(hours, get_hour_sizes(table, hours)):
        if not batches or size > remaining_bytes or len(batches[-1]) == MAX_WRITE_HOURS:
            batches.append([])
            remaining_bytes = max_bytes
        batches[-1].append(hour)
        remaining_bytes -= size
    return batches


def get_hour_sizes(table: Table, hours: Sequence[Hour]) -> list[int]:
    """Return the size in bytes of each hourly partition."""
    root = table.location
    return map_concurrently(
        Location.size, [root / table.spec.partition_folder(hour) for hour in hours]
    )


def find_suspect_hours(table: Table, hours: Sequence[Hour]) -> list[Hour]:
    """Return the hours whose partition is missing or has a file with no readable rows.

    Such a file is either corrupt or empty. Only Parquet footers are read, on the executors.
    """
    existing_hours = table.existing(hours)
    if not existing_hours:
        return list(hours)
    lenient_options = dict.fromkeys([*STRICT_READS, "recursiveFileLookup"], True)
    reader = table.spark.read.schema(StructType()).options(**lenient_options)
    df = reader.parquet(*map(table.partition_uri, existing_hours))
    readable_files = (
        df.where("_metadata.row_index = 0").select("_metadata.file_path").collect()
    )

    def count_by_hour(uris: Iterable[str]) -> Counter:
        return Counter(
            Hour(*map(int, re.findall(HOUR_PARTITION_PATTERN, uri)[-1])) for uri in uris
        )

    unreadable_counts = count_by_hour(df.inputFiles()) - count_by_hour(
        row.file_path for row in readable_files
    )
    return [
        hour
        for hour in hours
        if hour in unreadable_counts or hour not in existing_hours
    ]


def _first_data_files(table: Table) -> dict[Hour, str]:
    """Map each fully committed hour to the name of one of its data files.

    Object stores move folders one file at a time. A partition is partially committed if its file
    comes from a write that still has other files staged for that partition.
    """
    root = table.location
    unfinished_writes = _find_unfinished_writes(root)
    hour_by_folder = {
        folder: hour
        for folder in root.glob(_HOUR_GLOB)
        if (hour := _parse_hour(folder))
    }
    file_names = map_concurrently(
        Location.any_data_file, [root / folder for folder in hour_by_folder]
    )
    table.require_settled()
    return {
        hour_by_folder[folder]: name
        for folder, name in zip(hour_by_folder, file_names)
        if name
        and not any(write_id in name for write_id in unfinished_writes.get(folder, ()))
    }


def _parse_hour(folder: str) -> Hour | None:
    match = re.fullmatch(HOUR_PARTITION_PATTERN, f"{folder}/")
    if match is None:
        return None
    hour = Hour(*map(int, match.groups()))
    return hour if max(hour) <= _MAX_INT else None


def _find_unfinished_writes(root: Location) -> dict[str, list[str]]:
    """Map each partition folder to the IDs of the writes that still have files staged for it."""
    write_ids = defaultdict(list)
    for path in root.glob(f"{STAGING_PREFIX}*/{_HOUR_GLOB}"):
        staging_folder, _, folder = path.partition("/")
        if (root / path).any_data_file():
            write_ids[folder].append(staging_folder.removeprefix(STAGING_PREFIX))
    return write_ids
