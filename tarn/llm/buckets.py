"""Skew-tolerant pairwise comparison within hash buckets, and clustering of the matches.

An item is *indexed* in its own buckets (`is_host`) and is a *probe* in those it searches
(`is_guest`). Probes are compared with indexed items. Candidate pairs exist only within a task,
which emits a spanning forest.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    col,
    count,
    count_if,
    explode,
    floor,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tarn.llm.tasks import materialize, shuffles_freed
from tarn.operators.components import connected_components
from tarn.operators.joins import broadcast_if_small, lookup_join
from tarn.session import shuffle_tasks


def assign_tiles(members: DataFrame, tile_size: int) -> DataFrame:
    """Split (id, bucket, is_host, is_guest, ...) into tiles of about `tile_size` rows per side.

    Each (probe, indexed item) pair in a bucket appears in exactly one `tile`, which replaces the
    `bucket` column. Buckets with no candidate pairs are dropped.
    """
    bucket_sizes = members.groupBy("bucket").agg(
        count_if("is_host").alias("n_hosts"),
        count_if("is_guest").alias("n_guests"),
        count("*").alias("n_members"),
    )
    grid_dims = bucket_sizes.where(
        "n_hosts > 0 AND n_guests > 0 AND n_members > 1"
    ).select(
        "bucket",
        ceil(col("n_hosts") / tile_size).alias("n_rows"),
        ceil(col("n_guests") / tile_size).alias("n_columns"),
    )
    members_with_dims = lookup_join(
        members, broadcast_if_small(materialize(grid_dims)), ["bucket"]
    )

    # Replicate each probe across its column of the bucket's grid, and each indexed item across its row.
    n_rows = col("n_rows")
    n_columns = col("n_columns")
    grid_row = pmod(xxhash64("id"), n_rows)
    grid_column = pmod(xxhash64("id"), n_columns)
    column_cells = sequence(grid_column, n_rows * n_columns - 1, n_columns)
    row_cells = sequence(grid_row * n_columns, (grid_row + 1) * n_columns - 1)
    is_indexed = col("is_host")
    is_probe = col("is_guest")
    cell = col("cell")
    cells = (
        when(~is_indexed, column_cells)
        .when(~is_probe, row_cells)
        .otherwise(array_union(column_cells, row_cells))
    )
    return members_with_dims.withColumn("cell", explode(cells)).select(
        xxhash64("bucket", cell).alias("tile"),
        (is_indexed & (floor(cell / n_columns) == grid_row)).alias("is_host"),
        (is_probe & (cell % n_columns == grid_column)).alias("is_guest"),
        *(
            name
            for name in members.columns
            if name not in ("bucket", "is_host", "is_guest")
        ),
    )


def repartition_by_tile(df: DataFrame) -> DataFrame:
    """Repartition and sort by tile. A fixed count stops AQE coalescing small, CPU-heavy partitions."""
    return df.repartition(shuffle_tasks(df.sparkSession), "tile").sortWithinPartitions(
        "tile"
    )


def local_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each of `n_nodes` local nodes with the smallest node index in its connected component."""
    parent = np.arange(n_nodes)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return parent


def min_per_component(nodes: DataFrame, edges: DataFrame, value_col: str) -> DataFrame:
    """Return (id, least) for each node on an edge (a, b): the minimum `value_col` in its component."""
    with shuffles_freed(nodes.sparkSession):
        components = connected_components(edges).withColumnRenamed("node", "id")
    members = materialize(
        components.join(nodes.select("id", col(value_col).alias("own")), "id")
    )
    component_mins = members.groupBy("component").agg(F.min("own").alias("least"))
    return lookup_join(members, component_mins, ["component"]).select("id", "least")
