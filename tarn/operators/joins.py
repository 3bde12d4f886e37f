"""Joins for nullable or skewed keys."""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tarn.operators.bloom import build_bloom_filter, with_membership
from tarn.session import shuffle_tasks
from tarn.workspace import scratch_copy

# Maximum number of 8-byte key hashes to broadcast.
MAX_BROADCAST_KEYS = 2_000_000

# Broadcast limits for rows with a few fixed-width columns, and for keys per Bloom filter.
MAX_BROADCAST_ROWS = 500_000
MAX_FILTER_KEYS = 16_000_000

TILE_ROWS = 1000


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed `rows` to a `lookup` table with few rows per key.

    The join is null-safe, and skewed keys are split across tasks. AQE only handles skew when both
    sides come directly from a shuffle, and a plain join skips that shuffle if `lookup` was just
    aggregated by the same keys. A null-safe join always shuffles on its own derived key.
    """
    key_aliases = {key: f"_{key}_in_table" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return rows.join(lookup.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def broadcast_if_small(df: DataFrame, bound: DataFrame | None = None) -> DataFrame:
    """Count a narrow, materialized table and add a broadcast hint if it is small enough.

    If `df` only reduces a materialized table, pass that table as `bound` to count it instead.
    """
    n_rows = (df if bound is None else bound).count()
    return broadcast(df) if n_rows <= MAX_BROADCAST_ROWS else df


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Run a salted inner join for keys that may have many rows on both sides.

    Such keys have small input but large output, so AQE would leave each in a single task. Their
    `right` rows are salted into tiles of about `tile_rows` rows, and the matching `left` rows are
    replicated for each tile. `right` is counted first, so it should be materialized.
    """
    n_tiles = F.ceil(count("*") / tile_rows).alias("_n_tiles")
    skewed_keys = right.groupBy(*keys).agg(n_tiles).where("_n_tiles > 1")
    if skewed_keys.isEmpty():
        return left.join(right, list(keys))

    def add_salt(rows: DataFrame, salt: Column) -> DataFrame:
        with_tile_counts = lookup_join(rows, skewed_keys, keys, "left").fillna(
            {"_n_tiles": 1}
        )
        return with_tile_counts.select(*rows.columns, salt.alias("_tile"))

    salted_right = add_salt(right, pmod(xxhash64(*right.columns), "_n_tiles"))
    replicated_left = add_salt(left, explode(sequence(lit(0), col("_n_tiles") - 1)))
    repartitioned_left = replicated_left.repartition(
        shuffle_tasks(left.sparkSession), *keys, "_tile"
    )
    return repartitioned_left.join(salted_right, [*keys, "_tile"]).drop("_tile")


def filter_new_rows(
    candidates: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    null_safe: bool = False,
) -> DataFrame:
    """Return the candidates whose key is not in `stored`. Null keys match only with `null_safe`.

    Stored keys are deduplicated before the shuffle.
    """
    existing_keys = stored.select(*keys).distinct()
    if null_safe:
        return lookup_join(candidates, existing_keys, keys, "left_anti")
    return candidates.join(existing_keys, list(keys), "left_anti").select(
        *candidates.columns
    )


@contextmanager
def rows_near(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> Iterator[DataFrame]:
    """Prefilter `stored` to the keys in a materialized `batch`, with up to 0.1% false positives.

    Rows are filtered at scan time to avoid shuffling a large table for one batch. The batch is
    counted, then broadcast as key hashes if small or as a Bloom filter otherwise. If a single
    filter would be too large, the keys are split across bounded filters, with one scan per filter.
    """
    n_rows = batch.count()
    key_hash = xxhash64(*keys)
    batch_hashes = batch.select(key_hash.alias("_digest"))
    if n_rows <= MAX_BROADCAST_KEYS:
        yield stored.join(
            broadcast(batch_hashes), key_hash == col("_digest"), "left_semi"
        )
        return

    n_filters = ceil(n_rows / MAX_FILTER_KEYS)

    def filter_bucket(bucket: int) -> DataFrame:
        in_bucket = pmod("_digest", lit(n_filters)) == bucket
        bloom_filter = broadcast(
            build_bloom_filter(batch_hashes.where(in_bucket), "_digest")
        )
        probe_rows = stored.withColumn("_digest", key_hash).where(in_bucket)
        probe_results = with_membership(probe_rows, "_digest", bloom_filter, "_maybe")
        return probe_results.where("_maybe").select(*stored.columns)

    with ExitStack() as stack:
        filtered_buckets = (
            stack.enter_context(scratch_copy(filter_bucket(i)))
            for i in range(n_filters)
        )
        yield reduce(DataFrame.union, filtered_buckets)


def distinct_new_rows(
    candidates: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the minimum candidate row for each key not in `stored`, using null-safe matching.

    A single aggregation performs both the deduplication and the anti join: each stored key is added
    as a sentinel row that sorts before any candidate.
    """
    existing_keys = stored.select(*keys, lit(False).alias("_is_new"))
    non_key_cols = [name for name in candidates.columns if name not in keys]
    flagged_candidates = candidates.withColumn("_is_new", lit(True))
    combined = flagged_candidates.unionByName(existing_keys, allowMissingColumns=True)
    min_rows = combined.groupBy(*keys).agg(
        F.min(struct("_is_new", *non_key_cols)).alias("_row")
    )
    return min_rows.select(*keys, "_row.*").where("_is_new").select(*candidates.columns)
