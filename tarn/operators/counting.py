"""Counts, rankings and exact percentiles."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, when

from tarn.operators.joins import lookup_join


def count_by(
    df: DataFrame, dimensions: Sequence[Column | str], measure: str
) -> DataFrame:
    """Count rows grouped by `dimensions`, treating null as a regular value."""
    return df.groupBy(*dimensions).agg(count("*").alias(measure))


def total(column: Column | str, condition: Column | None = None) -> Column:
    """Sum `column` over rows matching `condition`, returning 0 instead of null if none match."""
    column = col(column) if isinstance(column, str) else column
    return coalesce(
        F.sum(column if condition is None else when(condition, column)), lit(0)
    )


def sort_by_measure(
    df: DataFrame, measure: str, tiebreakers: Sequence[str], n: int | None = None
) -> DataFrame:
    """Sort by descending `measure`, then `tiebreakers`. With `n`, tasks emit only their top n."""
    sorted_df = df.orderBy(desc(measure), *tiebreakers)
    return sorted_df if n is None else sorted_df.limit(n)


def top_n(
    df: DataFrame, measure: str, tiebreakers: Sequence[str], n: int, rank_col: str
) -> DataFrame:
    """Return the first `n` rows of `sort_by_measure`, with a 1-based row number in `rank_col`."""
    row_number = F.row_number().over(Window.orderBy(desc(measure), *tiebreakers))
    return (
        sort_by_measure(df, measure, tiebreakers, n)
        .withColumn(rank_col, row_number)
        .orderBy(rank_col)
    )


def preview(df: DataFrame, n: int, order_by: Sequence[Column | str] = ()) -> DataFrame:
    """Return the first `n` rows by `order_by`, or `n` arbitrary rows if no order is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def top_ranks_per_group(
    counts: DataFrame, group_col: str, measure: str, max_rank: int
) -> DataFrame:
    """Return rows up to `max_rank` per group, with their `rank` and `share` of the group total.

    Equal counts share a rank, so only the distinct counts in each group need ranking. A group that
    sums to N has fewer than sqrt(2N) distinct counts, regardless of how many rows it has.
    """
    group_window = Window.partitionBy(group_col)
    cumulative_rows = F.sum("_ties").over(group_window.orderBy(desc(measure)))
    ranked_counts = count_by(counts, [group_col, measure], "_ties").select(
        group_col,
        measure,
        (cumulative_rows - col("_ties") + 1).alias("rank"),
        (col(measure) / F.sum(col(measure) * col("_ties")).over(group_window)).alias(
            "share"
        ),
    )
    return lookup_join(
        counts, ranked_counts.where(col("rank") <= max_rank), [group_col, measure]
    )


def histogram_percentiles(
    histogram: DataFrame,
    group_cols: Sequence[str],
    value: str,
    weight: str,
    percents: Mapping[str, int],
    **measures: Column,
) -> DataFrame:
    """Compute exact nearest-rank percentiles per group from one row per value and its `weight`.

    Null values are excluded from the percentiles but included in the `measures` aggregates.
    """
    non_null_weight = when(col(value).isNotNull(), col(weight))
    group_window = Window.partitionBy(*group_cols)
    cumulative = histogram.withColumns(
        {
            "_up_to": F.sum(non_null_weight).over(group_window.orderBy(value)),
            "_known": F.sum(non_null_weight).over(group_window),
        }
    )
    percentile_exprs = {
        name: F.min(when(col("_up_to") * 100 >= col("_known") * percent, col(value)))
        for name, percent in percents.items()
    }
    agg_exprs = (
        column.alias(name) for name, column in {**measures, **percentile_exprs}.items()
    )
    return cumulative.groupBy(*group_cols).agg(*agg_exprs)
