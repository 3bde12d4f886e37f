"""Tests for SimHash near-duplicate detection against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tarn.llm import queries, simhash
from tarn.llm.buckets import assign_tiles
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    find_connected_components,
    generate_text,
    read_sample_table,
    with_clashing_columns,
)
from tests.support.exports import get_sample_export

MASK_64_BITS = (1 << 64) - 1


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes)
    )


def reference_duplicate_groups(fingerprints, max_distance=3):
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return find_connected_components(fingerprints, edges)


@pytest.mark.parametrize(
    "text", [*EDGE_CASE_TEXTS, "a b c d", "ho " * 70_000], ids="{!a:.20}".format
)
def test_fingerprint_matches_reference(text):
    assert simhash.fingerprint((text or "").encode()) == reference_simhash(text)


@pytest.mark.parametrize(
    "distance, tile_rows", [(0, 999), (1, 999), (3, 999), (3, 4), (6, 999)]
)
def test_spanning_edges_connect_all_near_duplicates(spark, distance, tile_rows):
    rng = random.Random(distance)

    def flip_random_bits(bits, n_flips):
        return bits ^ sum(1 << position for position in rng.sample(range(64), n_flips))

    centres = [0, MASK_64_BITS, *(rng.getrandbits(64) for _ in range(300))]
    values = {
        *centres,
        *(flip_random_bits(centre, distance + rng.randint(0, 1)) for centre in centres),
    }
    values |= {flip_random_bits(centres[2], rng.randint(1, 5)) for _ in range(150)}
    fingerprints = {value - (value >> 63 << 64): value for value in values}
    fingerprints_df = spark.createDataFrame([(key,) for key in fingerprints], "id long")
    edges = simhash.build_spanning_edges(fingerprints_df, distance, tile_rows).collect()
    assert find_connected_components(fingerprints, edges) == reference_duplicate_groups(
        fingerprints, distance
    )


def test_skewed_bucket_splits_into_small_tiles_covering_each_pair_once(spark):
    role_exprs = "id < 200 AS is_host", "id >= 50 AS is_guest"
    tiled_df = assign_tiles(
        spark.range(350).selectExpr("id", "7L AS bucket", *role_exprs), 20
    )
    assert tiled_df.groupBy("tile").count().agg(F.max("count")).first()[0] < 80
    hosts_df = tiled_df.where("is_host").select("tile", col("id").alias("host"))
    pairs_df = hosts_df.join(tiled_df.where("is_guest"), "tile").select("host", "id")
    assert pairs_df.count() == pairs_df.distinct().count() == 200 * 300


def test_dedup_keeps_one_row_per_group_and_preserves_schema(spark):
    rng = random.Random(4)
    long_text = generate_text(rng, 3000)
    duplicate_text = generate_text(rng, 50)
    null_id_text = generate_text(rng, 50)
    rows = [
        (9, long_text),
        (3, f"{long_text} more"),
        (None, long_text),
        (1, duplicate_text),
        (1, duplicate_text),
        (1, "other"),
    ]
    rows += [(5, None), (4, ""), (6, " \n"), (None, null_id_text), (None, null_id_text)]
    docs = with_clashing_columns(documents(spark, rows))
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    expected = [
        (3, f"{long_text} more"),
        (1, duplicate_text),
        (1, "other"),
        (4, ""),
        (None, null_id_text),
    ]
    assert sorted((row[:2] for row in deduped_df.collect()), key=str) == sorted(
        expected, key=str
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).count() == 0


def test_query_matches_brute_force_on_sample_data(spark):
    rows = read_sample_table(spark, "documents").select("doc_id", "text").collect()
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", group_id)
        for doc_id, group_id in reference_duplicate_groups(fingerprints).items()
    ]
    result = queries.simhash_near_duplicates(spark, get_sample_export("sf0.01"))
    assert sorted(result.collect()) == sorted(expected)
