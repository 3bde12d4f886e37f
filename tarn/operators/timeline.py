"""Skew-resistant window functions over the ordered rows of each key.

A window partitioned by key sorts all rows of a key in one task. A `Timeline` splits a hot key into
consecutive slices and runs the window on each slice. Cross-slice state, such as the last value
before a slice, comes from running the same window over a summary with one row per slice. Other
keys are not split, and without hot keys the plan is an ordinary window.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    get,
    isnotnull,
    last,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tarn.session import shuffle_tasks

MIN_SLICE_ROWS = 50_000
MAX_SLICES = 32_768

_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 32
_POSITION = "_place"
_SLICE = "_slice"


@dataclass(frozen=True)
class WindowFeature:
    """A per-row value computed from the other rows with the same key.

    `scan` is a window function. It runs over `value` within a slice, and over each slice's
    aggregate `summary` across slices. `combine` merges the two results.
    """

    value: Column
    summary: Column
    scan: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def previous_value(value: Column) -> WindowFeature:
    """Get the last non-null `value` before each row. Wrap it in a struct to include nulls."""

    def get_last_preceding(column: Column, window: WindowSpec) -> Column:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return last(column, ignorenulls=True).over(preceding)

    last_value = max_by(value, when(value.isNotNull(), col(_POSITION)))
    return WindowFeature(value, last_value, get_last_preceding, coalesce)


def next_row(*columns: str) -> WindowFeature:
    """Get `columns` of the next row as a struct, or null for the last row of a key."""
    row = struct(*columns)
    first_row = min_by(row, _POSITION)
    return WindowFeature(
        row, first_row, lambda column, window: lead(column).over(window), coalesce
    )


def count_rows_before() -> WindowFeature:
    """Count the preceding rows with the same key."""
    return _count_feature(lambda n, window: _running_sum(n, window) - n)


def count_rows_after() -> WindowFeature:
    """Count the following rows with the same key."""

    def sum_following(n: Column, window: WindowSpec) -> Column:
        full_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return F.sum(n).over(full_frame) - _running_sum(n, window)

    return _count_feature(sum_following)


def _count_feature(scan: Callable[[Column, WindowSpec], Column]) -> WindowFeature:
    return WindowFeature(
        lit(1), F.count("*"), scan, lambda count, offset: count + zeroifnull(offset)
    )


def _running_sum(n: Column, window: WindowSpec) -> Column:
    return F.sum(n).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within each key. Chained `look` and `where` calls share one shuffle."""

    sliced: DataFrame
    key: str
    is_cut: Column | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        order_by: Sequence[Column],
        slice_rows: int | None = None,
    ) -> Timeline:
        """Build a timeline of rows with a non-null `key`, ordered by integer columns, nulls first.

        `order_by` must have no ties within a key. Keys with more than about `slice_rows` rows are
        split; the default is a fraction of one task's rows. `df` is counted and sampled to detect
        these keys, so it should be a stored table or cheap to recompute.
        """
        position = array(*order_by).cast("array<bigint>")
        with_position = df.where(isnotnull(key)).withColumn(_POSITION, position)
        sort_key = concat(array(xxhash64(key)), col(_POSITION))
        bounds = _sample_slice_bounds(
            with_position.select(sort_key.alias("point")), df.count(), slice_rows
        )
        if not bounds:
            return cls(with_position.withColumn(_SLICE, lit(0)), key, None)
        hot_key_hashes = ", ".join(sorted({str(bound[0]) for bound in bounds}))
        is_hot_key = expr(f"xxhash64(`{key}`) IN ({hot_key_hashes})")
        return cls(
            _with_slice_id(with_position, when(is_hot_key, sort_key), bounds),
            key,
            is_hot_key,
        )

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_POSITION, _SLICE)

    def where(self, condition: Column) -> Timeline:
        """Filter the rows. Subsequent window features use only the remaining rows."""
        return replace(self, sliced=self.sliced.where(condition))

    def look(self, **features: WindowFeature) -> Timeline:
        """Add one column for each named window feature."""
        slice_window = Window.partitionBy(self.key, _SLICE).orderBy(_POSITION)
        result = self.sliced.withColumns(
            {
                name: feature.scan(feature.value, slice_window)
                for name, feature in features.items()
            }
        )
        if self.is_cut is not None:
            # The rows are already partitioned and sorted by the join keys.
            joined = result.join(
                self._across_slices(features), [self.key, _SLICE], "left"
            )
            combined = {
                name: feature.combine(col(name), col(f"_across.{name}"))
                for name, feature in features.items()
            }
            result = joined.withColumns(combined).drop("_across")
        return replace(self, sliced=result)

    def _across_slices(self, features: dict[str, WindowFeature]) -> DataFrame:
        summaries = (feature.summary.alias(name) for name, feature in features.items())
        slices = (
            self.sliced.where(self.is_cut).groupBy(self.key, _SLICE).agg(*summaries)
        )
        key_window = Window.partitionBy(self.key).orderBy(_SLICE)
        cross_slice = (
            feature.scan(col(name), key_window).alias(name)
            for name, feature in features.items()
        )
        return slices.select(self.key, _SLICE, struct(*cross_slice).alias("_across"))


def _sample_slice_bounds(
    sort_keys: DataFrame, n_rows: int, slice_rows: int | None
) -> list[list[int | None]]:
    """Return up to MAX_SLICES sorted slice bounds, each a key hash followed by the order values.

    As in range partitioning, the bounds come from a sample. They only affect load balancing: any
    choice of bounds gives the same result.
    """
    if slice_rows is None:
        n_slices = shuffle_tasks(sort_keys.sparkSession) * _SLICES_PER_TASK
        slice_rows = max(MIN_SLICE_ROWS, n_rows // n_slices)
    slice_rows = max(slice_rows, n_rows // MAX_SLICES)
    if n_rows <= slice_rows:
        return []
    step = min(_SAMPLES_PER_SLICE, slice_rows)
    row_number = F.row_number().over(
        Window.partitionBy(col("point")[0]).orderBy("point")
    )
    sample = sort_keys.sample(step / slice_rows, seed=0).withColumn(
        "number", row_number
    )
    bounds = sample.where(col("number") % step == 0).orderBy("point").limit(MAX_SLICES)
    return [bound.point for bound in bounds.collect()]


def _with_slice_id(
    df: DataFrame, sort_key: Column, bounds: list[list[int | None]]
) -> DataFrame:
    """Add a slice ID: the number of sorted `bounds` below the row's `sort_key`, or 0 if it is null.

    This is a binary search with one projection per bit of the ID, so it supports Spark codegen.
    """
    df = df.withColumns({"_point": sort_key, _SLICE: lit(0)})
    for bit in reversed(range(len(bounds).bit_length())):
        midpoints_json = json.dumps(bounds[2**bit - 1 :: 2 ** (bit + 1)])
        midpoint = get(from_json(lit(midpoints_json), "array<array<bigint>>"), _SLICE)
        is_above = when(midpoint < col("_point"), 1).otherwise(0)
        df = df.withColumn(_SLICE, 2 * col(_SLICE) + is_above)
    return df.drop("_point")
