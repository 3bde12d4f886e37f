"""Tests for the toxicity classifier, including gradient checks and held-out accuracy."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tarn.llm import queries, toxicity
from tarn.llm.hashing import WordHasher
from tarn.llm.text_cnn import TextCNNConfig, TextCNN, train
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support.exports import get_sample_export

LABEL_SCHEMA = "doc_id long, toxic int"

# Synthetic placeholder for a toxic word.
TOXIC_WORD = "grumblewort"


def with_lang_column(docs):
    return docs.withColumn("lang", when(col("doc_id") % 7 > 0, "en"))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    config = TextCNNConfig(bucket_bits=6, min_steps=1, epochs=0)
    texts = [rng.integers(0, 64, (30, config.parts)) for _ in range(8)]
    labels = np.arange(8) % 2
    weights = train(texts, labels, config).weights
    weights |= {
        name: array.astype(float) for name, array in weights.items() if name != "known"
    }
    weights["embeddings"][1:] = rng.normal(0, 0.3, weights["embeddings"][1:].shape)
    model = TextCNN(config, weights)
    embedding_indices = [model.rows(text) for text in texts]

    def compute_loss():
        scores = model.probability(
            np.array([model.pool(indices)[0] for indices in embedding_indices])
        )
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    gradients, windows = model.gradients(embedding_indices, labels)
    dense_gradient = np.zeros_like(weights["embeddings"])
    np.add.at(dense_gradient, windows, gradients["embeddings"])
    for name, gradient in (gradients | {"embeddings": dense_gradient}).items():
        index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        baseline_loss = compute_loss()
        weights[name][index] += 1e-7
        assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
            gradient[index], rel=1e-3
        )


def test_wide_filters_learn_toxic_bigram_of_non_toxic_words():
    rng = np.random.default_rng(1)
    labels = np.arange(1200) % 2
    texts = [rng.integers(3, 200, (40, 1)) for _ in labels]
    for text, label in zip(texts, labels):
        position = rng.integers(0, 20)
        text[position], text[position + (1 if label else 9)] = 1, 2
    model = train(
        texts[:1000], labels[:1000], TextCNNConfig(stem_lengths=(), bucket_bits=8)
    )
    scores = [model.score(text) for text in texts[1000:]]
    assert np.mean((np.array(scores) > 0.5) == labels[1000:]) > 0.95


def test_learns_rare_toxic_word_in_large_vocabulary():
    rng = np.random.default_rng(6)
    toxic_token = np.array([[0]])
    clean_tokens = np.arange(1, 250_001)[:, None]
    clean_texts = [
        text for _ in range(9) for text in np.split(rng.permutation(clean_tokens), 10)
    ]
    toxic_texts = [
        np.vstack([rng.choice(clean_tokens, 20), toxic_token]) for _ in range(8)
    ]
    labels = np.repeat([0, 1], [len(clean_texts), len(toxic_texts)])
    model = train(
        clean_texts + toxic_texts,
        labels,
        TextCNNConfig(stem_lengths=(), bucket_bits=18),
    )
    assert len(model.weights["known"]) == len(clean_tokens) + 1
    text = rng.choice(clean_tokens, 20)
    assert model.score(np.vstack([text, toxic_token])) > toxicity.DEFAULT_THRESHOLD
    assert model.score(text) < 0.1


def train_scorer(texts, labels):
    config, hasher = TextCNNConfig(), WordHasher()
    model = train(
        [config.buckets(hasher, text) for text in texts], np.array(labels), config
    )
    return lambda text: model.score(config.buckets(hasher, text))


def test_detects_unseen_inflection_of_toxic_word_by_stem():
    rng = random.Random(3)
    labels = [int(i % 4 == 0) for i in range(200)]
    toxic_words = [
        TOXIC_WORD + rng.choice(["", "s", "ish"]) if label else "" for label in labels
    ]
    score = train_scorer(
        [
            f"{generate_text(rng, 20)} {word} {generate_text(rng, 9)}"
            for word in toxic_words
        ],
        labels,
    )
    assert (
        score(f"{generate_text(rng, 20)} {TOXIC_WORD}iest {generate_text(rng, 9)}")
        > toxicity.DEFAULT_THRESHOLD
    )
    assert score(generate_text(rng, 30)) < 0.1


def test_distinguishes_single_from_repeated_word_occurrences():
    rng = random.Random(4)

    def make_text_with_occurrences(count):
        return f" {TOXIC_WORD} ".join(
            generate_text(rng, 40 // (count + 1)) for _ in range(count + 1)
        )

    counts = [0, 0, 1, 3] * 100
    score = train_scorer(
        map(make_text_with_occurrences, counts), [int(count == 3) for count in counts]
    )
    assert (
        score(make_text_with_occurrences(1)) < 0.3
        and score(make_text_with_occurrences(3)) > toxicity.DEFAULT_THRESHOLD
    )


def test_chunked_top_k_pooling_matches_full_text_pooling():
    rng = np.random.default_rng(5)
    config = TextCNNConfig(bucket_bits=12, min_steps=1, epochs=0)
    text = rng.integers(0, 1 << 12, (20_000, config.parts))
    model = train([text, text], np.arange(2), config)
    weights = model.weights
    embedding_indices = model.rows(text)
    vectors = weights["embeddings"][embedding_indices].sum(axis=1)
    windows = np.lib.stride_tricks.sliding_window_view(
        vectors, max(config.widths), axis=0
    )
    conv_outputs = (
        np.einsum("ndw,fwd->nf", windows, weights["kernels"]) + weights["offsets"]
    )
    expected = np.sort(np.maximum(conv_outputs, 0), axis=0)[::-1][: config.peaks]
    assert np.allclose(model.pool(embedding_indices)[0], expected, atol=1e-6)


def test_detects_toxic_word_at_end_of_long_text_and_keeps_clean_edge_cases(spark):
    rng = random.Random(2)
    rows = [
        (
            i,
            f"{generate_text(rng, 20)} {TOXIC_WORD * (i % 4 == 0)} {generate_text(rng, 9)}",
        )
        for i in range(200)
    ]
    labels = [(i, int(i % 4 == 0)) for i in range(200)]
    labels += [(None, 1), (1, None), (4, 0), (4, 1), (9999, 1)]
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS, 300),
        (None, "kind"),
        (400, "twice"),
        (400, "twice"),
    ]
    toxic_rows = [
        (500, f"{generate_text(rng, 60_000)} {TOXIC_WORD.upper()}!"),
        (None, TOXIC_WORD),
        (400, TOXIC_WORD),
    ]
    docs = with_clashing_columns(
        with_lang_column(documents(spark, rows + clean_rows + toxic_rows))
    )
    filtered_df = toxicity.drop_toxic(docs, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert filtered_df.dtypes == docs.dtypes
    expected = [row for row in rows if row[0] % 4] + clean_rows
    assert sorted((row[:2] for row in filtered_df.collect()), key=str) == sorted(
        expected, key=str
    )


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS])
def test_rejects_no_documents_without_labels(spark, texts):
    docs = with_lang_column(documents(spark, enumerate(texts)))
    predictions = toxicity.classify(
        docs, spark.createDataFrame([], LABEL_SCHEMA)
    ).collect()
    assert len(predictions) == len(texts)
    assert all(0 <= row.score < 0.1 and not row.rejected for row in predictions)


def test_calibrates_threshold_per_language(spark):
    cases = [("en", 0.1, 0.9, 30), ("de", 0.1, 0.42, 30), (None, 0.81, 1.0, 30)]
    cases.append(("fr", 0.0, 0.2, 3))
    rows = [
        (lang, class_scores[y], y)
        for lang, *class_scores, n in cases
        for y in (0, 1)
        for _ in range(n)
    ]
    rows_with_ids = [(i, *row) for i, row in enumerate(rows)]
    labelled_df = spark.createDataFrame(
        rows_with_ids, "doc_id long, lang string, score double, toxic int"
    )
    scores_df = labelled_df.drop("toxic")
    predictions_df = toxicity.apply_thresholds(
        scores_df, toxicity.calibrate(scores_df, labelled_df)
    )
    thresholds = dict(predictions_df.select("lang", "threshold").distinct().collect())
    assert thresholds == {"en": 0.7, "de": 0.4, None: 0.85, "fr": 0.7}


def test_query_has_high_precision_and_recall_on_held_out_documents(spark):
    export_dir = get_sample_export("sf0.1")
    scores_df = queries.toxicity_scores(spark, export_dir).where("held_out")
    rows = scores_df.join(
        queries.read_table(spark, export_dir, "labels"), "doc_id"
    ).collect()
    true_positives = sum(row.predicted * row.toxic for row in rows)
    assert true_positives / sum(row.toxic for row in rows) > 0.9
    assert true_positives / sum(row.predicted for row in rows) > 0.9
