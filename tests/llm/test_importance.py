"""Tests for importance resampling, using exact n-gram counts and the expected distribution."""

import math
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col, desc

from tarn.llm import queries
from tarn.llm.hashing import WordHasher
from tarn.llm.importance import BACKOFF, NGrams, gumbel_top_k, importance_weights
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import spark as session
from tests.support.exports import get_sample_export

WHOLE = WordHasher(punctuation=True)
IN_PIECES = WordHasher(punctuation=True)
IN_PIECES.PIECE = 4


def tokenize_words(text):
    return re.findall(r"[^\W_]+|(?:[^\w\s]|_)+", (text or "").lower())


def extract_ngrams(text):
    words = tokenize_words(text)
    return [*words, *zip(words, words[1:])]


@settings(deadline=None)
@given(st.text() | st.text("abÉ .!\n"))
def test_word_hashes_are_independent_of_position_and_chunking(text):
    hashes = WHOLE(text).tolist()
    words = tokenize_words(text)
    assert IN_PIECES(text).tolist() == hashes and len(hashes) == len(words)
    assert len(set(zip(hashes, words))) == len(set(words))


def test_weights_match_likelihood_ratio(spark):
    rng = random.Random(1)
    rows = [
        (i, " ".join(rng.choices("a B c d, !! |".split(), k=30))) for i in range(20)
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 20),
        (None, "a b"),
        rows[0],
        (99, "c d " * 100_000),
    ]
    target_counts, raw_counts = (
        Counter(g for _, t in corpus for g in extract_ngrams(t))
        for corpus in (rows[:5], rows)
    )
    ratios = {
        ngram: (1 - BACKOFF)
        * (target_counts[ngram] / target_counts.total())
        / (n / raw_counts.total())
        + BACKOFF
        for ngram, n in raw_counts.items()
    }
    docs_df = with_clashing_columns(documents(spark, rows))
    weights = importance_weights(
        docs_df, documents(spark, rows[:5]), NGrams(bucket_bits=20)
    ).collect()
    assert len(weights) == len(rows)
    for row in weights:
        expected = sum(
            math.log(ratios[ngram]) for ngram in extract_ngrams(dict(rows)[row.doc_id])
        )
        assert row.log_weight == pytest.approx(expected)


def test_samples_exactly_k_rows_in_proportion_to_weight(spark):
    weights_df = spark.range(40_000).selectExpr(
        "id AS doc_id",
        "0 AS text_hash",
        "1 AS n_ngrams",
        "ln(1 + 2 * (id % 2)) AS log_weight",
    )
    with session.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sample_df = gumbel_top_k(weights_df, 1000)
    ranks = [
        row.rank
        for row in sample_df.orderBy(desc("sample_key")).select("rank").collect()
    ]
    assert ranks == list(range(1, 40_001))
    selected_ids = {row.doc_id for row in sample_df.where("selected").collect()}
    assert (
        len(selected_ids) == 1000
        and 700 < sum(doc_id % 2 for doc_id in selected_ids) < 790
    )
    repartitioned_sample = (
        gumbel_top_k(weights_df.repartition(3), 1000).where("selected").collect()
    )
    assert {row.doc_id for row in repartitioned_sample} == selected_ids


def test_empty_target_gives_uniform_weights_and_ranks_empty_texts_last(spark):
    rng = random.Random(2)
    rows = [
        (1, None),
        (2, ""),
        (3, "tie"),
        (3, "tie"),
        *((i, generate_text(rng, 9)) for i in range(4, 9)),
    ]
    weights_df = importance_weights(documents(spark, rows), documents(spark, []))
    sample = gumbel_top_k(weights_df, 7).collect()
    assert {row.log_weight for row in sample} == {0}
    assert sorted(row.doc_id for row in sample if not row.selected) == [1, 2]


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert gumbel_top_k(importance_weights(empty_df, empty_df), 5).count() == 0


def test_query_selects_high_quality_held_out_documents(spark):
    folder = get_sample_export("sf0.1")
    labels_df = queries.read_table(spark, folder, "labels").where(queries.is_held_out())
    result_df = queries.quality_resample(spark, folder).join(labels_df, "doc_id")
    selection_rates = dict(
        result_df.groupBy("quality").agg(avg(col("selected").cast("int"))).collect()
    )
    assert selection_rates[1] > 0.95 and selection_rates[0] < 0.3
