"""Tests for extendible hash sharding against a recursive reference implementation."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, lpad, octet_length, zeroifnull

from tarn.llm import queries, sharding
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_clashing_columns
from tests.support.exports import get_sample_export
from tests.support.spark import get_query_plan


def reference_split_shards(rows, max_bytes, prefix=""):
    """Recursively split (hash bits, size in bytes) rows into shards and return {prefix: rows}."""
    if (
        sum(size for _, size in rows) <= max_bytes
        or len({bits for bits, _ in rows}) == 1
    ):
        return {prefix: rows} if rows else {}
    shards = {}
    for child_prefix in (prefix + "0", prefix + "1"):
        shards |= reference_split_shards(
            [r for r in rows if r[0].startswith(child_prefix)], max_bytes, child_prefix
        )
    return shards


def hash_bits_and_size_columns():
    bits = lpad(F.bin(sharding.document_hash()), sharding.HASH_BITS, "0")
    return bits, zeroifnull(octet_length("text"))


@pytest.mark.parametrize("max_bytes", [450, 5000, 10**9])
def test_only_oversized_buckets_split(spark, max_bytes):
    rng = random.Random(1)
    rows = [(i, "é" * rng.choice([5, 20, 200])) for i in range(20, 320)]
    rows += [
        *enumerate(EDGE_CASE_TEXTS),
        *[(500, "again" * 9)] * 30,
        (None, None),
        (None, "no id"),
    ]
    docs = with_clashing_columns(documents(spark, rows)).withColumn("shard", lit("old"))
    expected = reference_split_shards(
        docs.select(*hash_bits_and_size_columns()).collect(), max_bytes
    )

    directory = sharding.build_directory(docs, max_bytes)
    sizes = {
        prefix: sum(size for _, size in shard_rows)
        for prefix, shard_rows in expected.items()
    }
    assert sorted(directory.drop("shard").collect()) == sorted(
        (len(prefix), prefix, len(expected[prefix]), size, size > max_bytes)
        for prefix, size in sizes.items()
    )
    sharded_df = sharding.assign_shards(docs, directory)
    assert "Python" not in get_query_plan(sharded_df) and "Arrow" not in get_query_plan(
        sharded_df
    )
    assert sorted(
        sharded_df.select(F.bin("shard"), *hash_bits_and_size_columns()).collect()
    ) == sorted(
        (f"1{prefix}", *row)
        for prefix, shard_rows in expected.items()
        for row in shard_rows
    )


def test_adding_documents_splits_only_overflowing_shards(spark):
    docs = documents(spark, [(i, "x" * 100) for i in range(480)])
    old_directory = sharding.build_directory(docs.where("doc_id < 400"), 1500)
    shard_counts = (
        sharding.assign_shards(docs, old_directory).groupBy("shard").count().collect()
    )
    overflowing = {shard for shard, n_docs in shard_counts if n_docs > 15}
    new_directory = sharding.build_directory(docs, 1500)
    assert 0 < len(overflowing) < len(shard_counts)
    assert {
        row.shard
        for row in old_directory.join(new_directory, "shard", "left_anti").collect()
    } == overflowing


def test_writes_one_file_per_shard_with_all_columns(spark, tmp_path):
    docs = with_clashing_columns(documents(spark, [(i, "x" * 100) for i in range(100)]))
    sharding.write_shards(docs, str(tmp_path), 2000)
    stored_df, directory = sharding.read_shards(spark, str(tmp_path))
    assert sorted(stored_df.drop("shard").collect()) == sorted(docs.collect())
    assert (
        len(list(tmp_path.glob("documents/shard=*/*.parquet"))) == directory.count() > 4
    )


def test_empty_input_produces_no_shards(spark, tmp_path):
    sharding.write_shards(documents(spark, []), str(tmp_path), 100)
    assert [df.count() for df in sharding.read_shards(spark, str(tmp_path))] == [0, 0]


def test_query_assigns_all_documents_within_shard_size_limit(spark):
    sharded_df = queries.document_shards(spark, get_sample_export("sf0.1"))
    shards = (
        sharded_df.groupBy("shard", "shard_bytes")
        .agg(F.sum("n_bytes"), count("*"))
        .collect()
    )
    assert len(shards) > 1 and sum(row[3] for row in shards) == 10_000
    assert all(row.shard_bytes == row[2] <= queries.SHARD_BYTES for row in shards)
