"""Projections and filters that do not require a shuffle."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit

from tarn.functions.clock import run_time_literal
from tarn.functions.paths import extract_hour_partition, parse_hour_partition
from tarn.model import Hour


def project(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select and rename columns using a mapping of output name to source column."""
    return df.select(*(col(source).alias(name) for name, source in columns.items()))


def flatten(
    df: DataFrame, struct_column: str, field_paths: Mapping[str, str]
) -> DataFrame:
    """Replace a struct with top-level columns, given a mapping of output name to dotted path."""
    flattened = {
        name: col(f"{struct_column}.{path}") for name, path in field_paths.items()
    }
    return df.withColumns(flattened).drop(struct_column)


def conform_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select exactly the columns in `schema`, in order, and cast them to their SQL types."""
    casts = (
        f"CAST(`{name}` AS {sql_type}) `{name}`" for name, sql_type in schema.items()
    )
    return df.selectExpr(*casts)


def where_equals(df: DataFrame, column: str, value: object) -> DataFrame:
    """Filter to rows where `column` equals `value`. Nulls never match."""
    return df.where(col(column) == lit(value))


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Like `withColumn`, but evaluate `value` once per row regardless of downstream operations.

    Spark pushes a filter through a projection by inlining the expression. It does not push one
    through a generator, so the value is produced by exploding a single-element array.
    """
    return df.withColumn(name, explode(array(value)))


def with_partition_columns(df: DataFrame, hour: Hour | Column) -> DataFrame:
    """Add landing-hour partition columns from a fixed `Hour` or a column of file paths."""
    if isinstance(hour, Hour):
        return df.withColumns(
            {name: lit(value) for name, value in hour._asdict().items()}
        )
    return df.withColumns(parse_hour_partition(extract_hour_partition(hour)))


def with_audit_columns(
    df: DataFrame,
    time_column: str,
    at: datetime | None = None,
    source: str | None = None,
) -> DataFrame:
    """Add the run timestamp and, if `source` is given, a `record_source` column."""
    timestamped = df.withColumn(time_column, run_time_literal(at))
    return (
        timestamped
        if source is None
        else timestamped.withColumn("record_source", lit(source))
    )


def create_empty_df(spark: SparkSession, schema: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    nulls = (f"CAST(NULL AS {sql_type}) `{name}`" for name, sql_type in schema.items())
    return spark.range(1).selectExpr(*nulls).limit(0)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: Mapping[str, str]
) -> DataFrame:
    """Create a DataFrame from driver-side rows via Arrow, so executors need no Python workers."""
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    if not records:
        return create_empty_df(spark, schema)
    return conform_to_schema(
        spark.createDataFrame(pa.Table.from_pylist(records)), schema
    )
