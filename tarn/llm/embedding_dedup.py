"""Near-duplicate embedding detection using cross-polytope locality-sensitive hashing (LSH).

Each vector is randomly rotated by three rounds of sign flips and fast Hadamard transforms, then
hashed to the nearest signed axis. Several such hashes form a table key. A vector is indexed in the
primary bucket for its own key (as a *host*) and probes that bucket and the next most likely ones
(as a *guest*). Every link is verified by exact cosine similarity, so there are no false positives.

In a large table, a vector collides with others in every bucket, almost always by chance. Only its
*sketch*, its signs on 256 random axes, is therefore shuffled to every bucket. The full vector is
sent only where a similar sketch is found.

Dense clusters of near-duplicates are not compared pairwise. Points within half the threshold angle
of the centroid form a *clique*: they are all linked by the triangle inequality, so they are only
compared with non-members.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import acos, ceil, pi
from operator import add, mul

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    exists,
    floor,
    forall,
    isnotnull,
    lit,
    lpad,
    mode,
    posexplode,
    sqrt,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tarn.llm.buckets import (
    repartition_by_tile,
    local_connected_components,
    min_per_component,
    assign_tiles,
)
from tarn.llm.tasks import (
    Batches,
    map_batches,
    concat_ranges,
    iter_runs,
    materialize,
    rebatch_by_key,
)
from tarn.operators.joins import broadcast_if_small, lookup_join

MIN_COSINE = 0.93

# Rows per side (hosts and guests) of a tile. A bucket with more hosts is considered hot.
TILE_ROWS = 256

# Short vectors are padded because sign flips give too few distinct rotations in low dimensions.
_MIN_AXES = 32

_ROUNDING_MARGIN = 1e-9

# Number of entries combined at once in each pass of the Hadamard transform.
_RADIX = 8

_SKETCH_BITS = 256

# Number of hosts per batch when comparing host and guest sketches.
_HOST_BATCH_SIZE = 512


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to columns of power-of-two length."""
    dim, count = columns.shape
    stride = 1
    while stride < dim:
        indices = np.arange(min(_RADIX, dim // stride))
        butterfly = (-1.0) ** np.bitwise_count(indices[:, None] & indices) / len(
            indices
        ) ** 0.5
        columns = butterfly.astype(columns.dtype) @ columns.reshape(
            -1, len(indices), stride * count
        )
        stride *= len(indices)
    return columns.reshape(dim, count)


def _apply_rotation(columns: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Apply rounds of sign flips and Hadamard transforms, returning a [vector, axis] array."""
    for signs in rotation:
        columns = hadamard_transform(columns * signs)
    return np.ascontiguousarray(columns.T)


def _smallest_k_indices(costs: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` smallest costs per row. Costs must be non-negative float32.

    These floats sort in the same order as their bit patterns. Packing the index into the low bits
    lets a plain sort replace a much slower `argsort`.
    """
    mask = (1 << (costs.shape[1] - 1).bit_length()) - 1
    packed = costs.view(np.int32) & ~mask | np.arange(costs.shape[1], dtype=np.int32)
    return np.sort(packed, axis=1)[:, :k] & mask


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """An LSH family of `tables` hash tables, each keyed by `hashes` signed axes.

    With the defaults, recall is 99.9% for 64-dimensional vectors at cosine similarity 0.93, and
    higher for closer pairs. More `hashes` give smaller buckets but need more tables or probes.
    """

    tables: int = 10
    hashes: int = 3
    probes: int = 6
    seed: int = 0

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket keys of unit vectors as [vector, table, probe], primary key first."""
        padded_dim = (
            1 << (max(vectors.shape[1], self.probes, _MIN_AXES) - 1).bit_length()
        )
        columns = np.zeros((padded_dim, len(vectors)), np.float32)
        columns[: vectors.shape[1]] = vectors.T
        shape = (self.tables, self.hashes, 3, padded_dim, 1)
        signs = np.random.default_rng(self.seed).choice(np.float32([-1, 1]), shape)
        return np.stack(
            [self._probes(columns, rotations) for rotations in signs], axis=1
        )

    def sketches(self, vectors: np.ndarray) -> np.ndarray:
        """Return sign bits as [vector, byte]. Gaussian projections keep bit errors independent."""
        axes = np.random.default_rng(self.seed).normal(
            size=(vectors.shape[1], _SKETCH_BITS)
        )
        return np.packbits(vectors @ axes < 0, axis=1)

    def _probes(self, columns: np.ndarray, rotations: np.ndarray) -> np.ndarray:
        """Return the lowest-cost keys, where an axis's cost is its squared gap to the best axis."""
        count = columns.shape[1]
        keys = np.zeros((count, 1), np.int64)
        costs = np.zeros((count, 1), np.float32)
        for rotation in rotations:
            rotated = _apply_rotation(columns, rotation)
            magnitudes = np.abs(rotated)
            axes = _smallest_k_indices(
                magnitudes.max(axis=1, keepdims=True) - magnitudes, self.probes
            )
            values = np.take_along_axis(rotated, axes, axis=1)
            codes = 2 * axes + (values < 0)
            axis_costs = (np.abs(values[:, :1]) - np.abs(values)) ** 2
            keys = (keys[:, :, None] * (2 * len(columns) + 1) + codes[:, None]).reshape(
                count, -1
            )
            costs = (costs[:, :, None] + axis_costs[:, None]).reshape(count, -1)
            best = _smallest_k_indices(costs, self.probes)
            keys = np.take_along_axis(keys, best, 1)
            costs = np.take_along_axis(costs, best, 1)
        return keys


def max_sketch_distance(min_cosine: float) -> int:
    """Return a sketch Hamming distance bound that holds for all but one in 10^9 linked pairs.

    A random hyperplane separates two vectors with probability angle / pi. The margin is six
    standard deviations, plus a few bits for the longer tail at small angles.
    """
    prob = acos(min_cosine) / pi
    return ceil(_SKETCH_BITS * prob + 6 * (_SKETCH_BITS * prob * (1 - prob)) ** 0.5) + 5


def find_near_duplicates(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    family: CrossPolytopeLSH = CrossPolytopeLSH(),
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept) for each (vec_id, embedding, label) row.

    Two rows are linked if they have the same label and a cosine similarity of at least
    `min_cosine`. `n_links` counts the other rows linked directly, and `component_id` is the minimum
    vec_id in the connected component. Identical vectors are deduplicated before hashing and
    comparison, but every occurrence is counted.

    Rows with a null label or vec_id are never linked, nor are vectors that are null, empty, all
    zero or contain a null or non-finite value. Vectors of different dimensions are not linked.
    Duplicate rows are linked to each other. Other columns are ignored.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    keyed = _with_point_id(vectors)
    grouped = keyed.dropna(subset="id").groupBy("id", "space", "vector")
    points = grouped.agg(F.count("*").alias("copies"), F.min("vec_id").alias("first"))
    points = materialize(_with_lsh_keys(points, family))

    cliques = _find_cliques(points, min_cosine, family, tile_rows)
    if cliques is not None:
        clique_members = broadcast_if_small(cliques.select("id", "clique"))
        points = materialize(points.drop("clique").join(clique_members, "id", "left"))
    tiled = assign_tiles(
        _assign_bucket_roles(_bucket_memberships(points, family), cliques is not None),
        tile_rows,
    )
    prefiltered = broadcast_if_small(
        materialize(_filter_by_sketch_distance(tiled, max_sketch_distance(min_cosine)))
    )
    candidates = points.drop("first", "sketch").join(prefiltered, "id")
    links = materialize(_verify_links(candidates, min_cosine, family))
    if cliques is not None:
        links = links.union(cliques.select("id", "n_links", "clique"))

    edges = links.select(col("id").alias("a"), col("leader").alias("b"))
    point_results = (
        points.select("id", "copies", "first")
        .join(links.groupBy("id").agg(F.sum("n_links").alias("n_links")), "id", "left")
        .join(min_per_component(points, edges, "first"), "id", "left")
    )
    component = coalesce("least", "first", "vec_id")
    return lookup_join(
        keyed.select("vec_id", "id"), point_results, ["id"], "left"
    ).select(
        "vec_id",
        (zeroifnull("n_links") + zeroifnull(col("copies") - 1)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _with_point_id(vectors: DataFrame) -> DataFrame:
    """Return (vec_id, space, vector, id), where `id` hashes space and vector (null if invalid).

    `space` combines the dimension and label. Vectors are only compared within the same space.
    """
    vector = col("embedding").cast("array<double>")
    df = vectors.select(col("vec_id").cast("long"), "label", vector.alias("vector"))
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    has_id_and_label = isnotnull("vec_id") & isnotnull("label")
    is_valid = has_id_and_label & is_finite & exists("vector", lambda value: value != 0)
    space = concat_ws(":", array_size("vector"), col("label").cast("string"))
    hashes = (
        lpad(F.hex(xxhash64(lit(salt), space, "vector")), 16, "0") for salt in (0, 1)
    )
    point_id = when(is_valid, unhex(concat(*hashes)))
    return df.select("vec_id", space.alias("space"), "vector", point_id.alias("id"))


def _l2_normalize(vectors: pa.ListArray) -> np.ndarray:
    """Scale vectors of equal dimension to unit length, avoiding overflow and underflow."""
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _with_lsh_keys(points: DataFrame, family: CrossPolytopeLSH) -> DataFrame:
    """L2-normalize `vector` and add `keys`, `sketch` and a null `clique` column."""

    def hash_batches(batches: Batches) -> Iterator[list]:
        for batch in batches:
            dims = batch["vector"].value_lengths().to_numpy()
            for dim in np.unique(dims):
                group = batch.filter(dims == dim)
                normed = _l2_normalize(group["vector"])
                keys = family.keys(normed).reshape(len(group), -1)
                sketches = list(map(bytes, family.sketches(normed)))
                yield [
                    *group.drop_columns("vector").columns,
                    list(normed),
                    list(keys),
                    sketches,
                ]

    added_fields = "vector array<double>, keys array<long>, sketch binary"
    schema = f"{points.drop('vector').schema.toDDL()}, {added_fields}"
    return map_batches(points, hash_batches, schema).withColumn(
        "clique", lit(None).cast("binary")
    )


def _bucket_memberships(points: DataFrame, family: CrossPolytopeLSH) -> DataFrame:
    """Explode each point into one (id, clique, sketch, table, bucket, at_home) row per bucket."""
    point_cols = ["id", "clique", "sketch"]
    probes = points.select(
        *point_cols, "space", posexplode("keys").alias("slot", "key")
    )
    table = floor(col("slot") / family.probes)
    return probes.select(
        *point_cols,
        table.alias("table"),
        xxhash64("space", table, "key").alias("bucket"),
        (col("slot") % family.probes == 0).alias("at_home"),
    )


def _find_cliques(
    points: DataFrame, min_cosine: float, family: CrossPolytopeLSH, tile_rows: int
) -> DataFrame | None:
    """Return (id, clique, n_links) for points near a cluster centroid, or None if no bucket is hot.

    A point's cluster (`crowd`) is the minimum host id across its hot buckets. Almost all
    near-duplicates share a bucket with their minimum-id member, so they land in the same cluster.
    """
    members = _bucket_memberships(points, family)
    hosts_by_bucket = members.where("at_home").groupBy("bucket")
    bucket_sizes = hosts_by_bucket.agg(
        F.count("*").alias("n"), F.min("id").alias("crowd")
    )
    hot_buckets = materialize(bucket_sizes.where(col("n") > tile_rows).drop("n"))
    if hot_buckets.isEmpty():
        return None
    candidate_clusters = lookup_join(
        members, broadcast_if_small(hot_buckets), ["bucket"]
    )
    assigned = candidate_clusters.groupBy("id").agg(F.min("crowd").alias("crowd"))
    clustered = materialize(
        assigned.join(points.select("id", "space", "copies", "vector"), "id")
    )

    cluster_key = ["crowd", "space"]
    by_axis = clustered.select(*cluster_key, posexplode("vector")).groupBy(
        *cluster_key, "pos"
    )
    centroids = (
        by_axis.agg(F.sum("col").alias("total"))
        .groupBy(*cluster_key)
        .agg(
            array_sort(collect_list(struct("pos", "total")))["total"].alias("centre"),
            sqrt(F.sum(col("total") ** 2)).alias("length"),
        )
    )
    dot_product = aggregate(zip_with("vector", "centre", mul), lit(0.0), add)
    half_angle_cosine = ((1 + min_cosine) / 2) ** 0.5 + _ROUNDING_MARGIN
    is_central = dot_product > half_angle_cosine * col("length")
    core = materialize(
        lookup_join(clustered, centroids, cluster_key)
        .where(is_central)
        .select("id", "copies", *cluster_key)
    )

    totals = core.groupBy(*cluster_key).agg(
        F.min("id").alias("clique"), F.sum("copies").alias("size")
    )
    n_links = (col("size") - col("copies")).alias("n_links")
    return materialize(
        lookup_join(core, totals, cluster_key).select("id", "clique", n_links)
    )


def _assign_bucket_roles(members: DataFrame, has_cliques: bool) -> DataFrame:
    """Assign join roles, returning (id, sketch, table, bucket, is_host, is_guest).

    To skip pairs within a bucket's largest clique, its members remain hosts of that bucket but
    probe a secondary bucket whose only hosts are non-members.
    """
    is_primary = col("at_home")
    in_clique = coalesce(col("clique") == col("main"), lit(False))

    def with_roles(
        df: DataFrame, bucket: Column, is_host: Column, is_guest: Column
    ) -> DataFrame:
        columns = {"bucket": bucket, "is_host": is_host, "is_guest": is_guest}
        assigned = df.where(is_host | is_guest).withColumns(columns)
        return assigned.select("id", "sketch", "table", *columns)

    if not has_cliques:
        return with_roles(members, col("bucket"), is_primary, lit(True))
    main_cliques = (
        members.dropna(subset="clique")
        .groupBy("bucket")
        .agg(mode("clique").alias("main"))
    )
    joined = lookup_join(
        members, broadcast_if_small(materialize(main_cliques)), ["bucket"], "left"
    )
    secondary = with_roles(
        joined.dropna(subset="main"),
        xxhash64("bucket"),
        is_primary & ~in_clique,
        in_clique,
    )
    return with_roles(joined, col("bucket"), is_primary, ~in_clique).union(secondary)


def _filter_by_sketch_distance(tiled: DataFrame, max_distance: int) -> DataFrame:
    """Keep rows in a host-guest pair whose sketches differ by at most `max_distance` bits."""

    def filter_batches(batches: Batches) -> Iterator[list]:
        for batch in rebatch_by_key(batches, "tile"):
            yield batch.drop_columns("sketch").filter(
                _has_similar_sketch(batch, max_distance)
            ).columns

    columns = ["tile", "is_host", "is_guest", "id", "table", "sketch"]
    schema = "tile long, is_host boolean, is_guest boolean, id binary, table long"
    return map_batches(
        repartition_by_tile(tiled.select(columns)), filter_batches, schema
    )


def _has_similar_sketch(batch: pa.RecordBatch, max_distance: int) -> np.ndarray:
    """Flag rows paired with a similar sketch. `batch` must hold complete tiles, sorted by tile."""
    sketches = np.frombuffer(b"".join(batch["sketch"].to_pylist()), np.uint64)
    words = np.ascontiguousarray(sketches.reshape(len(batch), -1).T)
    tile = batch["tile"].to_numpy()
    hosts = np.flatnonzero(batch["is_host"])
    guests = np.flatnonzero(batch["is_guest"])
    guest_tiles = tile[guests]
    has_similar = np.zeros(len(batch), bool)
    for host_batch in np.split(
        hosts, range(_HOST_BATCH_SIZE, len(hosts), _HOST_BATCH_SIZE)
    ):
        starts = np.searchsorted(guest_tiles, tile[host_batch], "left")
        counts = np.searchsorted(guest_tiles, tile[host_batch], "right") - starts
        host, guest = (
            np.repeat(host_batch, counts),
            guests[concat_ranges(starts, counts)],
        )
        hamming = sum(
            np.bitwise_count(word[host] ^ word[guest]).astype(np.int16)
            for word in words
        )
        is_similar = (hamming <= max_distance) & (host != guest)
        has_similar[host[is_similar]] = has_similar[guest[is_similar]] = True
    return has_similar


def _verify_links(
    candidates: DataFrame, min_cosine: float, family: CrossPolytopeLSH
) -> DataFrame:
    """Check exact cosines and return (id, n_links, leader) per point and tile with new links."""

    def verify_batches(batches: Batches) -> Iterator[tuple]:
        for batch in rebatch_by_key(batches, "tile"):
            n_links, roots = _find_links_in_tiles(batch, min_cosine, family)
            linked = np.flatnonzero(n_links)
            yield batch["id"].take(linked), n_links[linked], batch["id"].take(
                roots[linked]
            )

    sorted_df = repartition_by_tile(candidates).sortWithinPartitions(
        "tile", "space", "table", "id"
    )
    return map_batches(
        sorted_df, verify_batches, "id binary, n_links long, leader binary"
    )


def _find_links_in_tiles(
    batch: pa.RecordBatch, min_cosine: float, family: CrossPolytopeLSH
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's new link count and its component's first row. Requires complete tiles."""
    keys = (
        batch["keys"]
        .flatten()
        .to_numpy()
        .reshape(len(batch), family.tables, family.probes)
    )
    is_host = np.asarray(batch["is_host"])
    is_guest = np.asarray(batch["is_guest"])
    copies = batch["copies"].to_numpy()
    tables = batch["table"].to_numpy()
    clique_ids = (
        batch["clique"].fill_null(batch["id"]).dictionary_encode().indices.to_numpy()
    )
    # Tile ids are hashes, so also group by space and table in case two ids collide.
    spaces = batch["space"].dictionary_encode().indices.to_numpy()
    tile_keys = np.rec.fromarrays([batch["tile"].to_numpy(), spaces, tables])

    n_links = np.zeros(len(batch), np.int64)
    roots = np.arange(len(batch))
    for start, stop in iter_runs(tile_keys):
        normed = (
            batch["vector"][start:stop].flatten().to_numpy().reshape(stop - start, -1)
        )
        hosts = np.flatnonzero(is_host[start:stop])
        guests = np.flatnonzero(is_guest[start:stop])
        is_cross_clique = clique_ids[start + hosts, None] != clique_ids[start + guests]
        host, guest = np.nonzero(
            is_cross_clique & (normed[hosts] @ normed[guests].T >= min_cosine)
        )
        host, guest = _deduplicate_candidate_pairs(
            keys[start:stop], tables[start], hosts[host], guests[guest]
        )
        np.add.at(n_links[start:stop], host, copies[start + guest])
        np.add.at(n_links[start:stop], guest, copies[start + host])
        roots[start:stop] = start + local_connected_components(
            stop - start, host, guest
        )
    return n_links, roots


def _deduplicate_candidate_pairs(
    keys: np.ndarray, table: int, host: np.ndarray, guest: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep only the pairs assigned to this tile, so each is counted once without a shuffle.

    A pair is assigned to the first table in which it collides. If each point probes the other's
    primary bucket there, the direction with the smaller host id is kept. Rows must be sorted by id.
    """

    def probes_bucket(
        query: np.ndarray, target: np.ndarray, table_idx: int
    ) -> np.ndarray:
        target_keys = keys[:, table_idx, 0][target]
        return np.any(
            [probe[query] == target_keys for probe in keys[:, table_idx].T], axis=0
        )

    is_new = (host < guest) | ~probes_bucket(host, guest, table)
    for prev_table in range(table):
        host, guest = host[is_new], guest[is_new]
        if not len(host):
            return host, guest
        is_new = ~(
            probes_bucket(host, guest, prev_table)
            | probes_bucket(guest, host, prev_table)
        )
    return host[is_new], guest[is_new]
