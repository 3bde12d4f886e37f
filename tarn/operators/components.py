"""Find connected components by iterative graph contraction.

Each iteration labels every node with a nearby node of minimum rank and relabels the edges to
match. The resulting self-loops are dropped, so the graph shrinks by a constant factor and all
later iterations together cost about as much as the first. Nodes are ranked by hash because, with
raw ids, a path in id order would shrink by only one node per iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    struct,
    xxhash64,
)

from tarn.operators.joins import lookup_join
from tarn.workspace import Workspace, checkpoint


def star_edges(df: DataFrame, node_col: str, token_col: str) -> DataFrame:
    """Build edges (a, b) from nodes sharing a token to their minimum node, instead of all pairs."""
    nodes = df.select(token_col, col(node_col).alias("a"))
    centres = nodes.groupBy(token_col).agg(
        F.min("a").alias("b"), F.max("a").alias("greatest")
    )
    shared_tokens = centres.where(col("b") != col("greatest"))
    return (
        lookup_join(nodes, shared_tokens, [token_col])
        .where(col("a") != col("b"))
        .select("a", "b")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node with an edge (a, b) to another node.

    Each component is identified by one of its node ids.
    """
    label_maps, previous_workspace = [], None
    while True:
        workspace = Workspace(edges.sparkSession, "edges")
        workspace.discard_on_exit()
        edges = workspace.save(_normalize_edges(edges))
        if previous_workspace is not None:
            previous_workspace.discard()
        if edges.isEmpty():
            break
        label_map = checkpoint(_best_two_hop_neighbour(edges))
        label_maps.append(label_map)
        edges = _relabel_nodes(_relabel_nodes(edges, "a", label_map), "b", label_map)
        previous_workspace = workspace

    components = edges.toDF("node", "name")
    for label_map in reversed(label_maps):
        components = _relabel_nodes(label_map, "name", components)
    return components.select("node", col("name").alias("component"))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return canonical_edges.where(col("a") != col("b")).distinct()


def _best_two_hop_neighbour(edges: DataFrame) -> DataFrame:
    """Return (node, name) by following the minimum-rank neighbour (self included) for two hops."""
    ranks = (
        struct(xxhash64(endpoint).alias("rank"), col(endpoint).alias("id"))
        for endpoint in "ab"
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*ranks).alias("best")
    )
    best_neighbours = candidates.groupBy("node").agg(F.min("best")["id"].alias("name"))
    return _relabel_nodes(best_neighbours, "name", best_neighbours)


def _relabel_nodes(df: DataFrame, node_col: str, label_map: DataFrame) -> DataFrame:
    lookup = label_map.select(col("node").alias(node_col), col("name").alias("_new"))
    joined = lookup_join(df, lookup, [node_col], "left")
    return joined.withColumn(node_col, coalesce("_new", node_col)).drop("_new")
