"""SimHash near-duplicate detection by anchor-point covering.

Anchors are the codewords of a perfect Hamming code, whose covering radius is 1. Each fingerprint
is replicated to every anchor within the covering radius plus the distance threshold, and compared
with the fingerprints nearest to that anchor. By the triangle inequality, no near-duplicate pair is
missed.

A single code over all 64 bits would replicate each fingerprint about 10,000 times for a threshold
of 3. Instead, fingerprints are split into just enough parts that a near-duplicate pair differs by
at most one bit in some part, and each part is covered with a threshold of 1. For 3 bits, this gives
two halves with 2^26 anchors each and a replication factor of 32.
"""

from collections.abc import Iterator
from itertools import islice, repeat, tee

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    first,
    isnull,
    lit,
    nullif,
    struct,
)
from xxhash import xxh64_intdigest

from tarn.llm.buckets import (
    repartition_by_tile,
    local_connected_components,
    min_per_component,
    assign_tiles,
)
from tarn.llm.corpus import DOC_KEY, select_keyed_bytes, join_by_key
from tarn.llm.hashing import split_words
from tarn.llm.tasks import Batches, map_batches, iter_runs, materialize, rebatch_by_key
from tarn.operators.joins import broadcast_if_small, lookup_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
TILE_ROWS = 1024

_SHINGLE_BATCH_SIZE = 1 << 15


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of a text: the bitwise majority of its word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    `shingle_words` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    width = len(text.split(None, shingle_words - 1))
    word_iters = enumerate(tee(split_words(text.lower()), width))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset, words in word_iters))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), ">u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles).tobytes())


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return (doc_id, text_hash, fingerprint) per row, storing the 64 bits as a signed long."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_batches(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            fingerprints = [
                fingerprint(text, shingle_words) for text in batch["text"].to_pylist()
            ]
            yield batch["doc_id"], batch["text_hash"], np.array(
                fingerprints, np.uint64
            ).view(np.int64)

    return map_batches(
        select_keyed_bytes(docs),
        fingerprint_batches,
        "doc_id long, text_hash int, fingerprint long",
    )


def assign_anchor_buckets(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return (id, bucket, is_host, is_guest) for every anchor within 2 bits of a fingerprint part.

    Bit positions in a part are numbered from 1, and its syndrome is the XOR of the positions of its
    set bits. Anchors have syndrome 0, so they are reached by flipping any position `i` together
    with `i XOR syndrome`, where position 0 means no flip.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("the distance must be between 0 and 63 bits")
    n_parts = max_distance // 2 + 1
    part_bits = 64 // n_parts
    n_parity_bits = (part_bits + 1).bit_length() - 1
    code_length = (1 << n_parity_bits) - 1

    def compute_syndrome_bit(bit: int) -> Column:
        mask = sum(
            1 << (pos - 1) for pos in range(1, code_length + 1) if pos >> bit & 1
        )
        return bit_count(col("word").bitwiseAND(mask)) % 2 * (1 << bit)

    parts = fingerprints.select("id", explode(lit(list(range(n_parts)))).alias("part"))
    word = expr(
        f"shiftrightunsigned(id, part * {part_bits}) & {(1 << code_length) - 1}L"
    )
    bit_flips = (
        parts.withColumn("word", word)
        .withColumn("syndrome", sum(map(compute_syndrome_bit, range(n_parity_bits))))
        .withColumn("i", explode(lit(list(range(code_length + 1)))))
        .where("i = 0 OR i < (i ^ syndrome)")
    )
    anchor_sql = (
        "word ^ shiftrightunsigned(shiftleft(1L, i) ^ shiftleft(1L, i ^ syndrome), 1)"
    )
    bucket = expr(f"shiftleft(CAST(part AS LONG), {code_length}) | ({anchor_sql})")
    role_cols = (col("i") == 0).alias("is_host"), lit(True).alias("is_guest")
    return bit_flips.select("id", bucket.alias("bucket"), *role_cols)


def build_spanning_edges(
    fingerprints: DataFrame, max_distance: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return edges (a, b) spanning each near-duplicate component of distinct fingerprints (id)."""

    def find_tile_edges(batches: Batches) -> Iterator[tuple]:
        for batch in rebatch_by_key(batches, "tile"):
            ids = batch["id"].to_numpy()
            bits = ids.view(np.uint64)
            is_host = np.asarray(batch["is_host"])
            is_guest = np.asarray(batch["is_guest"])
            roots = np.arange(len(ids))
            for start, stop in iter_runs(batch["tile"].to_numpy()):
                hosts = np.flatnonzero(is_host[start:stop])
                guests = np.flatnonzero(is_guest[start:stop])
                distances = np.bitwise_count(
                    bits[start + hosts, None] ^ bits[start + guests]
                )
                host_idx, guest_idx = np.nonzero(
                    (distances > 0) & (distances <= max_distance)
                )
                roots[start:stop] = start + local_connected_components(
                    stop - start, hosts[host_idx], guests[guest_idx]
                )
            is_non_root = ids != ids[roots]
            yield ids[is_non_root], ids[roots][is_non_root]

    tiled = repartition_by_tile(
        assign_tiles(assign_anchor_buckets(fingerprints, max_distance), tile_rows)
    )
    return map_batches(tiled, find_tile_edges, "a long, b long")


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return (doc_id, text_hash, fingerprint, component_id, kept) for every row of `docs`.

    Documents are connected if their fingerprints are within Hamming distance `max_distance`.
    `component_id` is the minimum doc_id in the connected component, and `kept` marks that document.

    Null and empty texts have fingerprint 0 and are matched like any other. A null doc_id sorts
    last, and rows with the same id and text get the same result. Other columns are ignored.
    """
    doc_fingerprints = materialize(
        compute_fingerprints(docs, shingle_words)
    ).withColumnRenamed("fingerprint", "id")
    sort_key = struct(isnull("doc_id").alias("unnamed"), *DOC_KEY)
    fingerprints = materialize(
        doc_fingerprints.groupBy("id").agg(F.min(sort_key).alias("first"))
    )
    component_mins = min_per_component(
        fingerprints,
        build_spanning_edges(fingerprints, max_distance, tile_rows),
        "first",
    )
    canonical_docs = fingerprints.join(component_mins, "id", "left").select(
        "id", coalesce("least", "first").alias("keeper")
    )
    return lookup_join(doc_fingerprints, canonical_docs, ["id"]).select(
        *DOC_KEY,
        col("id").alias("fingerprint"),
        col("keeper.doc_id").alias("component_id"),
        (col("keeper") == sort_key).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per `near_duplicates` component, preserving all columns.

    If the canonical document appears in several rows, an arbitrary one is kept.
    """
    components = near_duplicates(docs, shingle_words, max_distance)
    duplicate_keys = materialize(
        components.groupBy(*DOC_KEY, "kept").count().where("NOT kept OR count > 1")
    )
    unique_docs = join_by_key(
        docs, broadcast_if_small(duplicate_keys.select(*DOC_KEY)), "left_anti"
    )
    repeated_canonical_keys = duplicate_keys.where("kept").select(*DOC_KEY)
    if repeated_canonical_keys.isEmpty():
        return unique_docs
    repeated_docs = join_by_key(
        docs, broadcast_if_small(repeated_canonical_keys), "left_semi"
    )
    deduplicated = repeated_docs.groupBy("doc_id", nullif("text", lit(""))).agg(
        first(struct("*"))
    )
    return unique_docs.union(deduplicated.toDF("doc_id", "text", "row").select("row.*"))
