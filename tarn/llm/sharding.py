"""Shard documents by extendible hashing, using only built-in Spark functions.

A shard contains the documents that share a hash prefix, and the *directory* maps prefixes to
shards. A bucket is split on its next bit only if it exceeds the byte limit. A shard can therefore
be located from a doc_id alone, and only overflowing shards change as the corpus grows.

To avoid one Spark job per split, each pass aggregates the sizes of all prefixes down to several
bits beyond the average required depth. Only buckets that are still too large go through another
pass.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    isnotnull,
    length,
    lit,
    octet_length,
    sequence,
    shiftrightunsigned,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from tarn.llm.corpus import text_or_empty, unique_column_name
from tarn.llm.tasks import materialize, shuffles_freed
from tarn.operators.joins import broadcast_if_small, lookup_join

HASH_BITS = 62

# Lookahead bits per pass, beyond the depth at which an average bucket fits the byte limit.
_SPARE_BITS = 3


def document_hash() -> Column:
    """Hash the doc_id, falling back to the text when doc_id is null."""
    id_hash = when(isnotnull("doc_id"), xxhash64(col("doc_id").cast("long")))
    return shiftrightunsigned(
        coalesce(id_hash, xxhash64(text_or_empty())), 64 - HASH_BITS
    )


def _bucket(doc_hash: Column, depth: Column | int) -> Column:
    """Return the bucket id: a leading 1 bit followed by the first `depth` bits of the hash.

    The root is 1, and the children of bucket b are 2b and 2b + 1.
    """
    return call_function(
        "shiftright", doc_hash + (1 << HASH_BITS), HASH_BITS - lit(depth)
    )


def build_directory(docs: DataFrame, max_bytes: int) -> DataFrame:
    """Return (shard, depth, prefix, n_docs, n_bytes, oversized) for each non-empty shard.

    A document's size is the UTF-8 byte length of its text, or 0 if null. Rows with the same doc_id
    stay together, so a shard is `oversized` only if a single doc_id exceeds `max_bytes`. Rows with
    a null id are hashed by text. Empty input produces no shards. Other columns are ignored.
    """
    if max_bytes < 1:
        raise ValueError("a shard must be allowed at least one byte")
    n_bytes = octet_length(text_or_empty()).cast("long")
    pending = materialize(
        docs.select(document_hash().alias("path"), n_bytes.alias("n_bytes"))
    )
    largest_bytes = pending.agg(zeroifnull(F.sum("n_bytes"))).first()[0]

    leaf_dfs, min_depth = [], 0
    while largest_bytes is not None:
        max_depth = min(
            min_depth + (largest_bytes // max_bytes).bit_length() + _SPARE_BITS,
            HASH_BITS,
        )
        buckets = materialize(_bucket_sizes(pending, min_depth, max_depth, max_bytes))
        parents = buckets.where("splits").select("shard")
        children = parents.select(
            explode(expr("array(2 * shard, 2 * shard + 1)")).alias("shard")
        )
        reachable = children.union(buckets.where("shard = 1").select("shard"))
        leaf_dfs.append(
            buckets.where("NOT splits").join(reachable, "shard", "left_semi")
        )

        overflowing = buckets.where(col("splits") & (col("depth") == max_depth))
        largest_bytes = overflowing.agg(F.max("n_bytes")).first()[0]
        if largest_bytes is not None:
            assigned = pending.withColumn("shard", _bucket(col("path"), max_depth))
            overflow_ids = broadcast_if_small(overflowing.select("shard"))
            pending = materialize(
                lookup_join(assigned, overflow_ids, ["shard"], "left_semi")
            )
            min_depth = max_depth

    shards = reduce(DataFrame.union, leaf_dfs)
    prefix = substring(F.bin("shard"), 2, HASH_BITS).alias("prefix")
    oversized = (col("n_bytes") > max_bytes).alias("oversized")
    return materialize(
        shards.select("shard", "depth", prefix, "n_docs", "n_bytes", oversized)
    )


def _bucket_sizes(
    df: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Return the size and `splits` flag of every bucket from `min_depth` to `max_depth`."""
    deepest_buckets = df.groupBy(_bucket(col("path"), max_depth)).agg(
        count("*").alias("n_docs"),
        F.sum("n_bytes").alias("n_bytes"),
        F.min("path").alias("low"),
        F.max("path").alias("high"),
    )
    by_depth = deepest_buckets.withColumn(
        "depth", explode(sequence(lit(min_depth), lit(max_depth)))
    )
    return by_depth.groupBy(
        _bucket(col("low"), col("depth")).alias("shard"), "depth"
    ).agg(
        F.sum("n_docs").alias("n_docs"),
        F.sum("n_bytes").alias("n_bytes"),
        ((F.sum("n_bytes") > max_bytes) & (F.min("low") < F.max("high"))).alias(
            "splits"
        ),
    )


def assign_shards(docs: DataFrame, directory: DataFrame) -> DataFrame:
    """Add or replace the `shard` column, which is null if the row's bucket has no shard.

    As in any extendible hash table, a shard fills all directory slots that start with its prefix.
    Each 8-bit depth tier has its own slots, so a few deep shards do not inflate the directory.
    """
    tier = floor(col("depth") / 8)
    tier_depths = directory.groupBy(tier).agg(F.max("depth")).collect()
    slot_col = unique_column_name(docs, "_slot")
    match_col = unique_column_name(docs, "_found")
    assigned = docs.withColumn("shard", lit(None).cast("long"))
    for tier_id, depth in tier_depths:
        n_slots = call_function("shiftleft", lit(1), depth - col("depth"))
        slot_ids = sequence(
            col("shard") * n_slots, col("shard") * n_slots + (n_slots - 1)
        )
        slots = directory.where(tier == tier_id).select(
            explode(slot_ids).alias(slot_col), col("shard").alias(match_col)
        )
        join_condition = _bucket(document_hash(), depth) == col(slot_col)
        assigned = assigned.join(broadcast_if_small(slots), join_condition, "left")
        assigned = assigned.withColumn("shard", coalesce("shard", match_col)).drop(
            slot_col, match_col
        )
    return assigned


def write_shards(docs: DataFrame, folder: str, max_bytes: int) -> None:
    """Write `folder`/documents, with one file per shard, and then `folder`/directory.

    All rows and columns are written. An existing table raises an error and is not overwritten.
    """
    directory = build_directory(docs, max_bytes)
    n_shards = directory.count()
    # Bytes are uniformly distributed over the hash space, so partitioning by prefix range avoids skew.
    hash_fraction = col("shard") / F.pow(2, length(F.bin("shard")) - 1) - 1
    partition_id = floor(hash_fraction * n_shards).cast("int")
    partitioned = assign_shards(docs, directory).repartitionById(
        max(n_shards, 1), partition_id
    )
    writer = partitioned.sortWithinPartitions("shard", "doc_id").write.option(
        "compression", "zstd"
    )
    with shuffles_freed(docs.sparkSession):
        # Empty input creates no partition folders, so write it unpartitioned to preserve the schema.
        writer.parquet(f"{folder}/documents", partitionBy="shard" if n_shards else None)
    directory.hint("rebalance").write.parquet(f"{folder}/directory")


def read_shards(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the documents, with their `shard` column, and the directory written by `write_shards`."""
    docs = spark.read.parquet(f"{folder}/documents")
    directory = spark.read.parquet(f"{folder}/directory")
    return docs.withColumn("shard", col("shard").cast("long")), directory
