"""Tests for embedding deduplication, checked against brute-force pairwise cosine similarity."""

from math import acos, comb, pi

import numpy as np
import pytest

from tarn.llm.embedding_dedup import (
    CrossPolytopeLSH,
    hadamard_transform,
    find_near_duplicates,
    max_sketch_distance,
)
from tests.llm.support import find_connected_components, with_clashing_columns
from tests.support.spark import capture_spark_events

SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_with_similarity(rng, vectors, cosine):
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + (1 - cosine**2) ** 0.5 * orthogonal


def test_fast_transform_matches_hadamard_matrix():
    matrix = np.ones((1, 1))
    for _ in range(4):
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    assert np.allclose(hadamard_transform(np.eye(16)), matrix / 4)


@pytest.mark.parametrize(
    "dimensions, least_recall", [(3, 0.998), (64, 0.998), (300, 0.97)]
)
def test_lsh_has_high_recall_at_threshold_and_few_false_positives(
    dimensions, least_recall
):
    rng = np.random.default_rng(1)
    vectors = l2_normalize(rng.normal(size=(2000, dimensions)))
    keys = CrossPolytopeLSH().keys(vectors)

    def measure_collision_rate(cosine):
        other_keys = CrossPolytopeLSH().keys(
            make_vectors_with_similarity(rng, vectors, cosine)
        )
        return (
            ((keys[:, :, :1] == other_keys) | (other_keys[:, :, :1] == keys))
            .any(axis=(1, 2))
            .mean()
        )

    assert measure_collision_rate(0.93) >= least_recall
    assert measure_collision_rate(0) <= 0.02


@pytest.mark.parametrize("cosine", [-1, 0, 0.5, 0.8, 0.93, 0.99, 0.9999, 1])
def test_max_sketch_distance_keeps_binomial_tail_below_one_in_a_billion(cosine):
    flip_prob = acos(cosine) / pi
    tail = range(max_sketch_distance(cosine) + 1, 257)
    assert (
        sum(comb(256, n) * flip_prob**n * (1 - flip_prob) ** (256 - n) for n in tail)
        < 1e-9
    )


@pytest.mark.parametrize("dimensions", [2, 3, 64, 300])
@pytest.mark.parametrize("cosine", [0.93, 0.999, 1 - 1e-12])
def test_sketch_filter_keeps_similar_pairs_and_rejects_most_unrelated_pairs(
    dimensions, cosine
):
    rng = np.random.default_rng(4)
    vectors = np.vstack(
        [l2_normalize(rng.normal(size=(5000, dimensions))), np.eye(dimensions)]
    )
    sketches = CrossPolytopeLSH().sketches(vectors)

    def measure_pass_rate(other_cosine):
        other_sketches = CrossPolytopeLSH().sketches(
            make_vectors_with_similarity(rng, vectors, other_cosine)
        )
        return np.mean(
            np.bitwise_count(sketches ^ other_sketches).sum(axis=1)
            <= max_sketch_distance(cosine)
        )

    assert measure_pass_rate(cosine) == 1
    assert measure_pass_rate(0.4) < 0.01


def test_vectors_are_not_shuffled_for_spurious_bucket_collisions(spark, tmp_path):
    rng = np.random.default_rng(5)
    vectors = l2_normalize(rng.normal(size=(2000, 128)))
    vectors[-10:] = make_vectors_with_similarity(rng, vectors[:10], 0.94)
    embeddings_df = spark.createDataFrame(
        [(*row, 1) for row in enumerate(vectors.tolist())], SCHEMA
    )
    # One hash per key populates every bucket, simulating a very large table.
    lsh = CrossPolytopeLSH(hashes=1)

    def run_job():
        duplicates = (
            find_near_duplicates(embeddings_df, family=lsh).where("NOT kept").collect()
        )
        assert sorted(duplicates) == [(1990 + i, 1, i, False) for i in range(10)]

    task_metrics = (
        event["Task Metrics"]
        for event in capture_spark_events(spark, tmp_path, run_job, "TaskEnd")
    )
    shuffle_bytes = sum(
        metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        for metrics in task_metrics
    )
    assert shuffle_bytes < vectors.nbytes * lsh.tables * lsh.probes / 5


@pytest.mark.parametrize("tile_rows", [1000, 16])
def test_links_and_components_match_brute_force(spark, tile_rows):
    rng = np.random.default_rng(2)
    centres = l2_normalize(rng.normal(size=(60, 64)))
    chain = [centres[:10]]
    for _ in range(6):
        chain.append(make_vectors_with_similarity(rng, chain[-1], 0.96))
    cluster = np.vstack(
        [
            make_vectors_with_similarity(rng, centres[[20] * 30], c)
            for c in (0.999, 0.99, 0.98, 0.955)
        ]
    )
    below_threshold = make_vectors_with_similarity(rng, centres[30:], 0.9299)
    vectors = np.vstack(
        [
            centres,
            *chain,
            cluster,
            cluster[:20],
            3 * centres[:5],
            below_threshold,
            cluster[:9],
        ]
    )
    labels = np.arange(len(vectors)) >= len(vectors) - 9
    ids = rng.permutation(len(vectors)).tolist()

    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    component_ids = find_connected_components(
        ids, ((ids[a], ids[b]) for a, b in np.argwhere(adjacency))
    )
    expected = [
        (vec_id, n - 1, component_ids[vec_id], component_ids[vec_id] == vec_id)
        for vec_id, n in zip(ids, adjacency.sum(1))
    ]
    embeddings_df = spark.createDataFrame(
        zip(ids, vectors.tolist(), map(int, labels)), SCHEMA
    )
    assert sorted(
        find_near_duplicates(embeddings_df, tile_rows=tile_rows).collect()
    ) == sorted(expected)


def test_shuffle_records_scale_linearly_with_duplicate_cluster_size(spark, tmp_path):
    rng = np.random.default_rng(3)
    centre = l2_normalize(rng.normal(size=(1, 64)))

    def count_shuffle_records(size):
        vectors = make_vectors_with_similarity(rng, centre[[0] * size], 0.99).tolist()
        embeddings_df = spark.createDataFrame(
            [(*row, 1) for row in enumerate(vectors)], SCHEMA
        )

        def run_job():
            result_df = find_near_duplicates(embeddings_df, tile_rows=16).select(
                "n_links", "component_id"
            )
            assert result_df.collect() == [(size - 1, 0)] * size

        (tmp_path / str(size)).mkdir()
        task_metrics = (
            e["Task Metrics"]
            for e in capture_spark_events(
                spark, tmp_path / str(size), run_job, "TaskEnd"
            )
        )
        return sum(
            metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
            for metrics in task_metrics
        )

    assert count_shuffle_records(3000) < 5 * count_shuffle_records(600)


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], 1)]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows] + [
        (None, 0, None, True)
    ]
    rows += [(30, [1e-300, 2e-300], 1), (31, [1e300, 2e300], 1), (None, [1.0, 2.0], 1)]
    rows += [(40, [5.0], 2), (40, [5.0], 2)]
    expected = (
        singletons + [(30, 1, 30, True), (31, 1, 30, False)] + [(40, 1, 40, True)] * 2
    )
    result_df = find_near_duplicates(
        with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    )
    assert sorted(map(tuple, result_df.collect()), key=str) == sorted(expected, key=str)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
