"""Set operations on hourly landing partitions derived from file listings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bool_or, col, lit, row_number

from tarn.functions.paths import extract_hour_partition, parse_hour_partition
from tarn.model import HOUR_COLUMNS, Hour
from tarn.operators.shaping import with_column_evaluated_once


def with_hour_from_path(files: DataFrame) -> DataFrame:
    """Parse the hour partition from `path` and drop files without one. Dates are not validated."""
    extracted = with_column_evaluated_once(
        files, "_folders", extract_hour_partition("path")
    )
    return (
        extracted.withColumns(parse_hour_partition("_folders"))
        .drop("_folders")
        .dropna(subset=HOUR_COLUMNS)
    )


def pending(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return the distinct hours in `source` but not in `target`, using a single aggregation."""
    combined = source.select(*HOUR_COLUMNS, lit(False).alias("done")).union(
        target.select(*HOUR_COLUMNS, lit(True))
    )
    hours = combined.groupBy(*HOUR_COLUMNS).agg(bool_or("done").alias("done"))
    return hours.where(~col("done")).drop("done")


def number_hours(hours: DataFrame) -> DataFrame:
    """Sort distinct hours numerically and add a 1-based `task_no`.

    The unpartitioned window is safe because a year has fewer than 9,000 hours.
    """
    numbered = hours.withColumn(
        "task_no", row_number().over(Window.orderBy(*HOUR_COLUMNS))
    )
    return numbered.orderBy("task_no")


def collect_hours(df: DataFrame) -> list[Hour]:
    """Collect the distinct hours of `df` to the driver, oldest first."""
    return sorted(Hour(*row) for row in df.select(*HOUR_COLUMNS).distinct().collect())
