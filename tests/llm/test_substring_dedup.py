"""Tests for substring deduplication against a brute-force sliding-window reference."""

import hashlib
import random
from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tarn.llm import queries
from tarn.llm.substring_dedup import find_duplicate_spans, remove_duplicate_spans
from tarn.llm.suffix_sort import sort_suffixes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_table,
    with_clashing_columns,
)
from tests.support.exports import get_sample_export


def brute_force_dedup(rows, length):
    """Remove repeated `length`-byte windows and return {doc_id: (removed spans, kept bytes)}."""
    seen, results = set(), {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        data = (text or "").encode()
        removed = [False] * len(data)
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed[start : start + length] = [True] * length
            seen.add(data[start : start + length])
        runs = (
            list(run)
            for is_removed, run in groupby(range(len(data)), removed.__getitem__)
            if is_removed
        )
        spans = [(run[0], run[-1] + 1) for run in runs]
        results[doc_id] = spans, bytes(
            byte for byte, is_removed in zip(data, removed) if not is_removed
        )
    return results


def run_substring_dedup(docs, *args):
    rows = find_duplicate_spans(docs, *args).collect()
    return {
        row.doc_id: ([tuple(span) for span in row.removed], row.kept) for row in rows
    }


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 40), min_size=1, max_size=5),
    st.integers(1, 20),
    st.integers(0, 99),
)
def test_suffixes_are_sorted_within_groups(sizes, length, seed):
    bounds = np.cumsum([0, *sizes])
    symbols = (
        np.random.default_rng(seed)
        .integers(0, 2, (bounds[-1], length))
        .astype(np.uint16)
    )
    order, lcp = sort_suffixes(symbols, bounds)
    for start, stop in pairwise(bounds):
        expected_order = sorted(
            range(start, stop), key=lambda row: symbols[row].tolist()
        )
        assert order[start:stop].tolist() == expected_order
        expected_lcp = [
            np.cumprod(symbols[a] == symbols[b]).sum()
            for a, b in pairwise(expected_order)
        ]
        assert lcp[start:stop].tolist() == [-1, *expected_lcp]


def test_sort_detects_hash_collision_and_retries():
    # With base 1 the hash is just the sum of the symbols, so these two rows collide.
    symbols = np.uint16([[2, 1], [1, 2]])
    bounds = np.array([0, 2])
    with pytest.raises(ArithmeticError):
        sort_suffixes(symbols, bounds, bases=[1])
    assert sort_suffixes(symbols, bounds, bases=[1, 77]).order.tolist() == [1, 0]


def test_duplicate_documents_passages_and_runs_match_brute_force(spark):
    rng = random.Random(1)
    passage = generate_text(rng, 60)
    line = generate_text(rng, 12)
    long_text = generate_text(rng, 15_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "x" * 99,
        "x" * 100,
        "x" * 101,
        "ab" * 400,
        long_text,
        long_text[30_000:] + long_text,
    ]
    texts += [
        f"{generate_text(rng, 30)} {passage[rng.randrange(99) :]} {generate_text(rng, 9)}"
        for _ in range(30)
    ]
    texts += [
        f"{generate_text(rng, 20)} {line} {generate_text(rng, 20)}" for _ in range(60)
    ]
    texts += rng.sample(texts, 20)
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    assert run_substring_dedup(documents(spark, rows)) == brute_force_dedup(rows, 100)


@pytest.mark.parametrize("length, max_group", [(1, 1000), (12, 1000), (12, 1), (40, 3)])
def test_matches_brute_force_across_window_lengths_and_group_size_limits(
    spark, length, max_group
):
    rng = random.Random(length)
    rows = [
        (i, "".join(rng.choices("ab", [12, 1], k=rng.randrange(200))))
        for i in range(60)
    ]
    assert run_substring_dedup(
        documents(spark, rows), length, max_group
    ) == brute_force_dedup(rows, length)


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    rng = random.Random(2)
    text = generate_text(rng, 40)
    other_text = generate_text(rng, 40)
    rows = [
        (None, text),
        (5, text),
        (5, text),
        (7, other_text + "!"),
        (7, other_text + "?"),
    ]
    kept_sizes = [
        (row.doc_id, len(row.kept))
        for row in find_duplicate_spans(documents(spark, rows)).collect()
    ]
    full_size = len(text.encode())
    expected = [
        (None, 0),
        (5, full_size),
        (5, full_size),
        (7, 1),
        (7, len(other_text.encode()) + 1),
    ]
    assert sorted(kept_sizes, key=str) == sorted(expected, key=str)


def test_span_removal_preserves_valid_utf8_and_other_columns(spark):
    shared_text = generate_text(random.Random(3), 40)
    rows = [(1, f"{shared_text}é"), (2, f"<{shared_text}è>"), (3, None)]
    docs = with_clashing_columns(documents(spark, rows))
    deduped_df = remove_duplicate_spans(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert dict(deduped_df.select("doc_id", "text").collect()) == {
        1: f"{shared_text}é",
        2: "<>",
        3: None,
    }
    assert sorted(deduped_df.drop("text").collect()) == sorted(
        docs.drop("text").collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert run_substring_dedup(documents(spark, [])) == {}


def test_query_matches_brute_force_on_sample_data(spark):
    rows = read_sample_table(spark, "documents").select("doc_id", "text").collect()
    sizes = {doc_id: len(text.encode()) for doc_id, text in rows}
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (spans, kept_bytes) in brute_force_dedup(rows, 100).items()
    ]
    assert (
        sorted(
            queries.repeated_substrings(spark, get_sample_export("sf0.01")).collect()
        )
        == expected
    )
