"""Compute global running totals and ranks without shuffling all rows into a single partition."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
    zeroifnull,
)

from tarn.llm.tasks import materialize
from tarn.operators.joins import broadcast_if_small

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


def with_offsets(df: DataFrame, partition_col: str, amount: Column) -> DataFrame:
    """Add `offset`, the sum of `amount` over all partitions with a lower id in `partition_col`."""
    window = Window.orderBy(partition_col).rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy(partition_col).agg(F.sum(amount).alias("total"))
    offsets = totals.select(
        partition_col, zeroifnull(F.sum("total").over(window)).alias("offset")
    )
    return df.join(broadcast_if_small(materialize(offsets)), partition_col)


def with_rank(df: DataFrame, order_by: list[Column]) -> DataFrame:
    """Add `rank`, a 1-based global row number in the given sort order."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered = materialize(
        sorted_df.withColumn("number", monotonically_increasing_id())
    )
    with_partition_id = numbered.withColumn("part", shiftright("number", _ROW_BITS))
    rank = col("offset") + col("number") % (1 << _ROW_BITS) + 1
    return with_offsets(with_partition_id, "part", lit(1)).select(
        *df.columns, rank.alias("rank")
    )
