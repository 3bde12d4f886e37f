"""Deduplicate rows by key.

These operators use aggregations rather than windows to get partial aggregation before the shuffle,
so even a heavily skewed key shuffles only one row per task. Entire rows are shuffled, so select
the required columns first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import first, max_by, min_by, struct


def dedup(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str] | None = None
) -> DataFrame:
    """Keep one row per key: the minimum by `order_by`, or an arbitrary row if no order is given."""
    if order_by is None:
        return _aggregate_per_key(
            df, keys, first(_non_key_struct(df, keys)), {}
        ).select(*df.columns)
    return min_row_per_key(df, keys, order_by).select(*df.columns)


def min_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **measures: Column,
) -> DataFrame:
    """Return each key's minimum row (nulls first), with `measures` aggregated over all its rows."""
    min_row = min_by(_non_key_struct(df, keys), struct(*order_by))
    return _aggregate_per_key(df, keys, min_row, measures)


def max_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    keep: Sequence[str] | None = None,
    **measures: Column,
) -> DataFrame:
    """Like `min_row_per_key`, but return the maximum row. `keep` limits the columns shuffled."""
    row_struct = _non_key_struct(df, keys) if keep is None else struct(*keep)
    return _aggregate_per_key(df, keys, max_by(row_struct, struct(*order_by)), measures)


def _non_key_struct(df: DataFrame, keys: Sequence[str]) -> Column:
    return struct(*(name for name in df.columns if name not in keys))


def _aggregate_per_key(
    df: DataFrame, keys: Sequence[str], row_agg: Column, measures: dict[str, Column]
) -> DataFrame:
    agg_exprs = (measure.alias(name) for name, measure in measures.items())
    return (
        df.groupBy(*keys)
        .agg(row_agg.alias("_row"), *agg_exprs)
        .select(*keys, "_row.*", *measures)
    )
