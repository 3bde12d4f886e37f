"""Bringing results to Python, and comparing them with what DuckDB computes."""

from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.support.exports import TABLES


def to_multiset(rows: DataFrame, *columns: str) -> Counter:
    """The rows as tuples, or the values of a single column, with how often each occurs."""
    table = (rows.select(*columns) if columns else rows).toArrow()
    values = [column.to_pylist() for column in table.columns]
    return Counter(values[0] if len(values) == 1 else zip(*values))


def collect_records(rows: DataFrame) -> list[dict]:
    return rows.toArrow().to_pylist()


def run_sql(export: str, statement: str) -> pa.Table:
    with duckdb.connect() as database:
        database.sql("SET TimeZone = 'UTC'")
        for spec in TABLES:
            database.sql(
                f"CREATE VIEW {spec.name} AS FROM '{export}/{spec.name}.parquet'"
            )
        return database.sql(statement).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table, label: str = "") -> None:
    """Equal columns, types and rows, in any order."""
    assert _column_types(actual) == _column_types(
        expected
    ), f"{label}: {_column_types(actual)} != {_column_types(expected)}"
    got = _row_multiset(actual)
    wanted = _row_multiset(expected)
    extra = list(got - wanted)[:3]
    missing = list(wanted - got)[:3]
    assert (
        got == wanted
    ), f"{label}: {sorted(actual.column_names)}\n{extra=}\n{missing=}"


def _column_types(table: pa.Table) -> dict[str, str]:
    return {field.name: str(field.type).partition("[")[0] for field in table.schema}


def _row_multiset(table: pa.Table) -> Counter:
    return Counter(
        zip(*(_column_values(table[name]) for name in sorted(table.column_names)))
    )


def _column_values(column: pa.ChunkedArray) -> list:
    if pa.types.is_timestamp(column.type):
        return column.cast(pa.int64()).to_pylist()
    if pa.types.is_floating(column.type):
        return [
            None if value is None else round(value, 9) for value in column.to_pylist()
        ]
    return column.to_pylist()
