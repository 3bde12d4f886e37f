"""Tests for greedy string tiling, checked against a naive reference implementation."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tarn.llm import decontamination, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_table,
    with_clashing_columns,
)
from tests.support.exports import get_sample_export

ITEM_SCHEMA = "item_id long, text string"
WORD_IDS_STRATEGY = st.lists(st.integers(1, 3), max_size=30)


def reference_greedy_tiling(item, doc, min_match):
    item, doc, tiles = list(item), list(doc), []

    def get_match_length(i, j):
        length = 0
        while i + length < len(item) and j + length < len(doc):
            if item[i + length] is None or item[i + length] != doc[j + length]:
                break
            length += 1
        return length

    while True:
        matches = [
            (i, j, get_match_length(i, j))
            for i in range(len(item))
            for j in range(len(doc))
        ]
        i, j, length = max(matches, key=lambda match: match[2], default=(0, 0, 0))
        if length < min_match:
            return tiles
        item[i : i + length] = doc[j : j + length] = [None] * length
        tiles.append((i, j, length))


@settings(deadline=None, max_examples=300)
@given(WORD_IDS_STRATEGY, WORD_IDS_STRATEGY, st.integers(1, 4))
def test_greedy_tiles_match_reference(item, doc, min_match):
    tiles = decontamination.greedy_tiles(np.uint64(item), np.uint64(doc), min_match)
    assert tiles == reference_greedy_tiling(item, doc, min_match)


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 200])
def test_flags_reordered_and_partial_leaks_and_keeps_clean_rows(spark, block_bytes):
    rng = random.Random(1)
    item, other_item = (
        " ".join(f"{name}{i}" for i in range(40)) for name in ("first", "second")
    )
    parts = [" ".join(item.split()[i : i + 5]) for i in range(0, 40, 5)]
    leaks = [
        (101, f"{generate_text(rng, 70_000)} {item}", 1.0, [1]),
        (102, f". {generate_text(rng, 5)} ".join(reversed(parts)).upper(), 1.0, [1]),
        (103, ", ".join(parts[::2]), 0.5, [1]),
        (104, f"{other_item}\n{' '.join(parts[2:])}", 1.0, [1, 2]),
        (None, item, 1.0, [1]),
        (None, item, 1.0, [1]),
    ]
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (101, " ".join(parts[:3] * 9)),
        (None, generate_text(rng, 500)),
    ]
    clean_rows.append((105, " ".join(reversed(item.split()))))
    items = [
        (1, item),
        (1, item),
        (2, other_item),
        (3, None),
        (4, ""),
        (None, "Two words"),
    ]
    docs_df = with_clashing_columns(
        documents(spark, [row[:2] for row in leaks] + clean_rows)
    )
    benchmark_df = with_clashing_columns(spark.createDataFrame(items, ITEM_SCHEMA))

    matches_df = decontamination.find_matches(
        docs_df, benchmark_df, block_bytes=block_bytes
    )
    flagged_df = decontamination.flag_contaminated(docs_df, matches_df).where(
        "contaminated"
    )
    actual = map(
        tuple, flagged_df.select("doc_id", "text", "coverage", "item_ids").collect()
    )
    assert sorted(actual, key=str) == sorted(leaks, key=str)
    clean_df = decontamination.drop_contaminated(docs_df, matches_df)
    assert clean_df.dtypes == docs_df.dtypes
    assert sorted((row[:2] for row in clean_df.collect()), key=str) == sorted(
        clean_rows, key=str
    )


def test_seed_filtering_preserves_matches_and_tiles(spark):
    rng = random.Random(2)
    items, docs = ([rng.choices("abc", k=size) for _ in range(30)] for size in (16, 24))
    tilings = [
        (d, i, reference_greedy_tiling(items[i], docs[d], 3))
        for d in range(30)
        for i in range(30)
    ]
    expected = [row for row in tilings if sum(length for *_, length in row[2]) >= 12]
    benchmark_df = spark.createDataFrame(enumerate(map(" ".join, items)), ITEM_SCHEMA)
    docs_df = documents(spark, enumerate(map(" ".join, docs)))
    matches_df = decontamination.find_matches(
        docs_df, benchmark_df, min_match=3, min_coverage=0.75
    )
    assert (
        expected
        and sorted(matches_df.select("doc_id", "item_id", "tiles").collect())
        == expected
    )


def test_shared_prompt_counts_toward_coverage_but_does_not_match_below_threshold(spark):
    prompt = "choose the best answer to the following question"
    item_words = [[f"q{item_id}w{i}" for i in range(16)] for item_id in range(50)]
    items = [
        (item_id, f"{prompt} {' '.join(words)}")
        for item_id, words in enumerate(item_words)
    ]
    benchmark_df = spark.createDataFrame([*items, (99, f"{prompt} why")], ITEM_SCHEMA)
    docs_df = documents(
        spark, [(1, prompt), (2, f"{' '.join(item_words[7][5:9])}. {prompt}")]
    )
    matches_df = decontamination.find_matches(docs_df, benchmark_df).select(
        "doc_id", "item_id", "coverage"
    )
    assert sorted(matches_df.collect()) == [(1, 99, 8 / 9), (2, 7, 0.5), (2, 99, 8 / 9)]


@pytest.mark.parametrize(
    "rows, items", [([], [(1, "a b c d")]), ([(1, "a b c d")], [])]
)
def test_empty_input_returns_no_matches(spark, rows, items):
    benchmark_df = spark.createDataFrame(items, ITEM_SCHEMA)
    assert (
        decontamination.find_matches(documents(spark, rows), benchmark_df).count() == 0
    )


def test_query_flags_all_verbatim_leaks_and_few_other_documents(spark):
    items = [row.text for row in read_sample_table(spark, "benchmark").collect()]
    docs = read_sample_table(spark, "documents").collect()
    verbatim_ids = {
        row.doc_id for row in docs if any(item in row.text for item in items)
    }
    result = queries.benchmark_contamination(
        spark, get_sample_export("sf0.01")
    ).collect()
    flagged_ids = {row.doc_id for row in result if row.contaminated}
    assert len(result) == len(docs)
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids - verbatim_ids) < 0.02 * len(docs)
    )
