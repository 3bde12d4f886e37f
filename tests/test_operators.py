"""Tests that compare DataFrame operators with brute-force reference implementations."""

from collections import Counter, defaultdict
from itertools import combinations, product
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, isnotnull, lit, spark_partition_id

from tarn.model import HOUR_COLUMNS
from tarn.operators import bloom, voting
from tarn.operators.components import connected_components, star_edges
from tarn.operators.counting import histogram_percentiles, top_ranks_per_group
from tarn.operators.dedup import dedup, max_row_per_key
from tarn.operators.joins import (
    distinct_new_rows,
    filter_new_rows,
    rows_near,
    tiled_join,
)
from tarn.operators.near_texts import find_similar_text_pairs
from tarn.operators.shaping import (
    conform_to_schema,
    create_small_df,
    with_partition_columns,
)
from tarn.operators.timeline import (
    Timeline,
    next_row,
    previous_value,
    count_rows_after,
    count_rows_before,
)
from tests.support.compare import to_multiset
from tests.support.rows import NINE

KEY_VALUE_SCHEMA = {"key": "string", "value": "int"}

property_test_settings = settings(
    max_examples=12, deadline=None, derandomize=True, database=None
)
keyed_rows_strategy = st.lists(
    st.tuples(st.sampled_from([None, "", "a", "A", "b"]), st.integers(0, 3))
)


def edit_distance(source, target):
    previous_row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        current_row = [i]
        for j, target_char in enumerate(target):
            substitution_cost = previous_row[j] + (source_char != target_char)
            current_row.append(
                min(substitution_cost, previous_row[j + 1] + 1, current_row[-1] + 1)
            )
        previous_row = current_row
    return previous_row[-1]


def test_dedup_keeps_whole_row_without_mixing_duplicates(spark):
    duplicates = [(None, 1, None), (None, None, 2)]
    df = create_small_df(
        spark, duplicates * 50, {"key": "string", "a": "int", "b": "int"}
    )
    assert list(to_multiset(dedup(df, ["key"])).elements()) in (
        [duplicates[0]],
        [duplicates[1]],
    )
    assert to_multiset(dedup(df, ["key"], order_by=["a"])) == {duplicates[1]: 1}
    assert to_multiset(max_row_per_key(df, ["key"], ["a"], n=count("*"))) == {
        (*duplicates[0], 100): 1
    }


@property_test_settings
@given(
    candidates=keyed_rows_strategy, stored=keyed_rows_strategy, null_safe=st.booleans()
)
def test_filter_new_rows_excludes_stored_keys(spark, candidates, stored, null_safe):
    stored_keys = {key for key, _ in stored if null_safe or key is not None}
    input_dfs = (
        create_small_df(spark, rows, KEY_VALUE_SCHEMA) for rows in (candidates, stored)
    )
    expected = Counter(row for row in candidates if row[0] not in stored_keys)
    assert to_multiset(filter_new_rows(*input_dfs, ["key"], null_safe)) == expected


@property_test_settings
@given(candidates=keyed_rows_strategy, stored=keyed_rows_strategy)
def test_distinct_new_rows_is_unchanged_by_prefiltering_stored_rows(
    spark, candidates, stored
):
    new_keys = {key for key, _ in candidates} - {key for key, _ in stored}
    expected = [
        (key, min(value for row_key, value in candidates if row_key == key))
        for key in new_keys
    ]
    batch_df, stored_df = (
        create_small_df(spark, rows, KEY_VALUE_SCHEMA) for rows in (candidates, stored)
    )
    with rows_near(stored_df, batch_df, ["key"]) as prefiltered_df:
        for existing_df in (stored_df, prefiltered_df):
            assert to_multiset(
                distinct_new_rows(batch_df, existing_df, ["key"])
            ) == Counter(expected)


def test_tiled_join_emits_each_pair_once_and_spreads_hot_key_across_partitions(spark):
    rows = [("hot", value) for value in range(200)] + [
        ("a", 1),
        ("a", 1),
        ("b", 2),
        (None, 3),
    ]
    left_df = create_small_df(spark, rows, KEY_VALUE_SCHEMA)
    joined_df = tiled_join(left_df, left_df.toDF("key", "other"), ["key"], tile_rows=5)
    pairs = [
        (*left, right[1]) for left, right in product(rows, rows) if left[0] == right[0]
    ]
    assert to_multiset(joined_df) == Counter(
        pair for pair in pairs if pair[0] is not None
    )
    assert (
        max(to_multiset(joined_df.select(spark_partition_id())).values())
        < len(pairs) / 3
    )


@pytest.mark.parametrize("slice_rows", [None, 1, 7, 60])
def test_timeline_results_are_independent_of_slice_size(spark, slice_rows):
    rng, values = Random(1), [None, None, None, 1, 2]
    events_by_key = {
        key: [(time, rng.choice(values)) for time in [None, *range(-3, length)]]
        for key, length in [("hot", 300), ("warm", 40), ("", 0), (None, 5)]
    }
    rows = [
        (key, time, value)
        for key, events in events_by_key.items()
        for time, value in events
    ]
    rng.shuffle(rows)
    df = create_small_df(
        spark, rows, {"key": "string", "time": "bigint", "value": "int"}
    )
    timeline = (
        Timeline.of(df, "key", [col("time")], slice_rows)
        .look(last=previous_value(col("value")), before=count_rows_before())
        .where(isnotnull("value"))
        .look(after=count_rows_after(), next=next_row("time"))
    )

    expected = []
    for key in ("hot", "warm", ""):
        non_null_rows = [
            (position, *row)
            for position, row in enumerate(events_by_key[key])
            if row[1] is not None
        ]
        for i, (position, time, _) in enumerate(non_null_rows):
            following = non_null_rows[i + 1 :]
            last_value = non_null_rows[i - 1][2] if i else None
            expected.append(
                (
                    key,
                    time,
                    last_value,
                    position,
                    len(following),
                    following[0][1] if following else None,
                )
            )
    columns = "key", "time", "last", "before", "after", "next.time"
    assert to_multiset(timeline.rows, *columns) == Counter(expected)


def test_timeline_slices_hot_key_evenly_when_timestamps_are_tied(spark):
    df = spark.range(30_000).selectExpr("id", "IF(id % 3 = 0, -1, id DIV 5) AS key")
    timeline = Timeline.of(df, "key", [lit(0), col("id")], slice_rows=500)
    slice_sizes = to_multiset(timeline.sliced, "key", "_slice")
    assert max(slice_sizes.values()) < 1000
    assert {key for key, slice_id in slice_sizes if slice_id > 0} == {-1}


@pytest.mark.parametrize("shape", ["chain", "star", "random", "none"])
def test_connected_components_match_brute_force(spark, shape):
    rng = Random(2)
    edges = {
        "chain": [(node, node + 1) for node in range(400)],
        "star": [(node, 1000) for node in range(300)]
        + [(2000, 2001), (2001, 2000), (7, 7)],
        "random": [(rng.randrange(400), rng.randrange(400)) for _ in range(250)],
        "none": [(1, 1)],
    }[shape]
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node |= dict.fromkeys(merged, merged)

    actual = defaultdict(set)
    edges_df = create_small_df(spark, edges, {"a": "int", "b": "int"})
    for node, component in to_multiset(connected_components(edges_df)):
        actual[component].add(node)
    assert set(map(frozenset, actual.values())) == {
        frozenset(nodes) for nodes in component_by_node.values() if len(nodes) > 1
    }


def test_long_chain_converges_to_single_component(spark):
    edges_df = spark.range(100_000).selectExpr("id AS a", "id + 1 AS b")
    assert list(to_multiset(connected_components(edges_df), "component").values()) == [
        100_001
    ]


def test_star_edges_link_nodes_with_shared_token_to_smallest_node(spark):
    nodes_df = spark.range(1000).withColumn("token", lit("shared"))
    assert to_multiset(star_edges(nodes_df, "id", "token")) == Counter(
        (node, 0) for node in range(1, 1000)
    )


@pytest.mark.parametrize(
    ("max_distance", "max_bucket_pairs"), [(2, 10_000), (2, 30), (1, 30)]
)
def test_find_similar_text_pairs_matches_brute_force(
    spark, max_distance, max_bucket_pairs
):
    rng = Random(3)
    suffixes = {"".join(rng.choices("abé😀", k=rng.randrange(7))) for _ in range(90)}
    texts = {(0, suffix) for suffix in suffixes} | {
        (1, f"Ada {suffix}") for suffix in suffixes
    }
    expected = [
        (block_a, text_a, text_b, distance)
        for (block_a, text_a), (block_b, text_b) in combinations(sorted(texts), 2)
        if block_a == block_b
        and (distance := edit_distance(text_a, text_b)) <= max_distance
    ]
    df = create_small_df(spark, sorted(texts) * 2, {"block": "int", "text": "string"})
    pairs_df = find_similar_text_pairs(
        df, ["block"], "text", max_distance, max_bucket_pairs
    )
    assert to_multiset(pairs_df) == Counter(expected)


def test_find_similar_text_pairs_handles_many_long_texts_with_common_prefix_and_suffix(
    spark,
):
    rng = Random(4)
    infixes = sorted(
        {"".join(rng.choices("abcdé😀", k=rng.randrange(8))) for _ in range(300)}
    )
    distances = ((a, b, edit_distance(a, b)) for a, b in combinations(infixes, 2))
    texts = {infix: f"{'😀x' * 700} {infix} {'y' * 1500}" for infix in infixes}
    expected = [
        (*sorted([texts[a], texts[b]]), distance)
        for a, b, distance in distances
        if distance <= 2
    ]
    df = create_small_df(
        spark, [(text, 0) for text in texts.values()], KEY_VALUE_SCHEMA
    )
    pairs_df = find_similar_text_pairs(df, ["value"], "key", 2, max_bucket_pairs=500)
    assert to_multiset(pairs_df.drop("value")) == Counter(expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(40_000).selectExpr("id", "CAST(id AS STRING) AS key")
    bloom_filter = bloom.build_bloom_filter(keys_df.where("id < 20000"), "key")
    membership_df = bloom.with_membership(
        keys_df, "key", bloom_filter, "maybe"
    ).selectExpr("id < 20000", "maybe")
    counts = to_multiset(membership_df)
    assert counts[True, True] == 20_000
    assert counts[False, True] < 100


def test_tied_counts_have_same_rank(spark):
    counts = [(None, name, n) for name, n in zip("abcde", [4, 2, 2, 1, 1])] + [
        ("x", "a", 1)
    ]
    df = create_small_df(
        spark, counts, {"group": "string", "name": "string", "n": "int"}
    )
    expected = [
        (None, "a", 1, 0.4),
        (None, "b", 2, 0.2),
        (None, "c", 2, 0.2),
        ("x", "a", 1, 1.0),
    ]
    ranked_df = top_ranks_per_group(df, "group", "n", max_rank=3)
    assert to_multiset(ranked_df, "group", "name", "rank", "share") == Counter(expected)


def test_histogram_percentiles_use_nearest_rank_method(spark):
    counts = [("a", None, 9), ("a", 1, 50), ("a", 2, 49), ("a", 3, 1), ("b", None, 1)]
    histogram_df = create_small_df(spark, counts, {**KEY_VALUE_SCHEMA, "n": "int"})
    percentiles = {"p50": 50, "p51": 51, "p99": 99, "p100": 100}
    result_df = histogram_percentiles(histogram_df, ["key"], "value", "n", percentiles)
    assert to_multiset(result_df) == Counter(
        [("a", 1, 2, 2, 3), ("b", None, None, None, None)]
    )


def test_voting_favors_predictive_feature_over_weak_feature(spark):
    schema = {"label": "string", "city": "string", "name": "string"}
    train_rows = [("no", "Oslo", "Kim")] * 4 + [("se", "Lund", "Kim")] * 5
    features = {name: col(name) for name in ("city", "name")}
    model = voting.fit(create_small_df(spark, train_rows, schema), "label", features)
    test_rows = [("a", "Oslo", "Kim"), ("b", "Unseen", "Kim"), ("c", None, None)]
    test_df = create_small_df(spark, test_rows, schema).withColumnRenamed("label", "id")
    assert to_multiset(voting.predict(test_df, "id", features, model)) == Counter(
        [("a", "no"), ("b", "se")]
    )


def test_conform_to_schema_reorders_casts_and_drops_columns(spark):
    df = create_small_df(
        spark, [("7", 1, 2)], {"value": "string", "key": "int", "other": "int"}
    )
    assert to_multiset(conform_to_schema(df, KEY_VALUE_SCHEMA)) == {("1", 7): 1}


def test_with_partition_columns_adds_hour_to_every_row(spark):
    assert to_multiset(with_partition_columns(spark.range(2), NINE), *HOUR_COLUMNS) == {
        NINE: 2
    }
