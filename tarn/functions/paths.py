"""Parse and build hourly partition paths in object keys."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_string,
    left,
    length,
    lit,
    regexp_substr,
    substring_index,
)

from tarn.model import HOUR_COLUMNS, TableSpec

# Hive-style partition path of a landing hour.
HOUR_PARTITION_PATTERN = "year=([0-9]+)/month=([0-9]+)/day=([0-9]+)/hour=([0-9]+)/"


def extract_hour_partition(path: Column | str) -> Column:
    """Return the first match of `HOUR_PARTITION_PATTERN` in a path, or null if there is none."""
    return regexp_substr(path, lit(HOUR_PARTITION_PATTERN))


def parse_hour_partition(partition: Column | str) -> dict[str, Column]:
    """Parse the result of `extract_hour_partition` into four ints, each null on overflow."""
    return {
        name: substring_index(substring_index(partition, "/", depth), "=", -1).try_cast(
            "int"
        )
        for depth, name in enumerate(HOUR_COLUMNS, start=1)
    }


def partition_path(table: TableSpec) -> Column:
    """Build a row's partition path in `table`, relative to the lake root, with a trailing slash."""
    partition_format = "".join(
        f"{name}=%02d/" if name in table.padded else f"{name}=%d/"
        for name in table.partition_by
    )
    return format_string(
        f"%s/{partition_format}", lit(table.folder), *table.partition_by
    )


def folder_of(path: Column) -> Column:
    """Return the parent directory with its trailing slash, or an empty string at the root."""
    return left(path, length(path) - length(substring_index(path, "/", -1)))


def is_data_file(path: Column, size_bytes: Column) -> Column:
    """Return whether an object is non-empty and has no hidden path segments."""
    absolute_path = concat(lit("/"), path)
    return (
        (size_bytes > 0) & ~absolute_path.contains("/_") & ~absolute_path.contains("/.")
    )
