"""Score and filter toxic documents with a convolutional classifier.

The model is trained on a bounded sample of labelled documents, then scores the full text of every
document. Scores depend only on the text; the language only determines the rejection threshold.
"""

from collections.abc import Iterator
from math import log

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    max_by,
    struct,
    xxhash64,
)

from tarn.llm.corpus import DOC_KEY, join_by_key, select_keyed_text
from tarn.llm.hashing import WordHasher
from tarn.llm.tasks import Batches, map_batches, broadcast_resource, materialize
from tarn.llm.text_cnn import TextCNNConfig, TextCNN, train
from tarn.operators.joins import broadcast_if_small, lookup_join

MAX_TRAINING_DOCUMENTS = 20_000
MAX_TRAINING_WORDS = 8_000_000

DEFAULT_THRESHOLD = 0.7

# Minimum labelled documents per class needed to calibrate a language-specific threshold.
MIN_CALIBRATION_LABELS = 20

# Candidate thresholds are multiples of 1 / _STEPS.
_STEPS = 20


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    """Return one non-null (doc_id, toxic) row per document. Conflicting labels resolve to toxic."""
    valid_labels = labels.select(
        col("doc_id").cast("long"), col("toxic").cast("boolean")
    ).dropna()
    return valid_labels.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_words: int = MAX_TRAINING_WORDS,
    config: TextCNNConfig = TextCNNConfig(),
) -> TextCNN:
    """Train a classifier on the full text of the documents in `labels` (doc_id, toxic).

    Samples by hash, taking up to half of `max_documents` per class and at most `max_words` words
    in total. The bias is then adjusted to match the true class priors. Null labels and labels
    without a matching document are ignored. With no labels, all scores are low.
    """
    unique_labels = materialize(
        _deduplicate_labels(labels).withColumn("draw", xxhash64("doc_id"))
    )
    clean, toxic = (
        unique_labels.where(col("toxic") == label)
        .orderBy("draw")
        .limit(max_documents // 2)
        for label in (0, 1)
    )
    sample = select_keyed_text(docs).join(broadcast(clean.union(toxic)), "doc_id")
    get_hasher = broadcast_resource(docs.sparkSession, False, WordHasher)

    def hash_words(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            words = [
                config.buckets(get_hasher(), text).tobytes()
                for text in batch["text"].to_pylist()
            ]
            yield batch["draw"], batch["text_hash"], batch["toxic"], words

    hashed = materialize(
        map_batches(
            sample, hash_words, "draw long, text_hash int, toxic int, words binary"
        )
    )
    features, targets, n_words = [], [], 0
    for row in hashed.orderBy("draw", "text_hash").toLocalIterator():
        if len(features) == max_documents:
            break
        words = np.frombuffer(row.words, np.int32).reshape(-1, config.parts)
        if n_words + len(words) <= max_words:
            features.append(words)
            targets.append(row.toxic)
            n_words += len(words)

    model = train(features, np.array(targets), config)
    if 0 < sum(targets) < len(targets):
        counts = dict(unique_labels.groupBy("toxic").count().collect())
        model.weights["bias"] += log(
            counts[1] / counts[0] * targets.count(0) / targets.count(1)
        )
    return model


def score(docs: DataFrame, model: TextCNN) -> DataFrame:
    """Score each row from 0 (clean) to 1 (toxic), returning (doc_id, text_hash, lang, score).

    Null or empty text gets the same score as text with no known words. Rows are scored
    independently, including duplicates. Other columns are ignored.
    """
    config = model.design
    get_resources = broadcast_resource(
        docs.sparkSession,
        model.weights,
        lambda weights: (WordHasher(), TextCNN(config, weights)),
    )

    def score_batches(batches: Batches) -> Iterator[tuple]:
        hasher, scorer = get_resources()
        for batch in batches:
            texts = batch["text"].to_pylist()
            scores = [scorer.score(config.buckets(hasher, text)) for text in texts]
            yield batch["doc_id"], batch["text_hash"], batch["lang"], scores

    keyed_docs = select_keyed_text(docs, col("lang").cast("string").alias("lang"))
    return materialize(
        map_batches(
            keyed_docs,
            score_batches,
            "doc_id long, text_hash int, lang string, score double",
        )
    )


def calibrate(
    scores: DataFrame, labels: DataFrame, min_labels: int = MIN_CALIBRATION_LABELS
) -> DataFrame:
    """Return (lang, threshold), maximizing F1 over all labelled documents in each language.

    Ties go to the threshold closest to the default, then to the higher one. Null is treated as its
    own language. Languages with fewer than `min_labels` labels in either class are omitted.
    """
    labelled = scores.join(_deduplicate_labels(labels), "doc_id")
    histogram = labelled.groupBy("lang", floor(col("score") * _STEPS).alias("bin")).agg(
        count("*").alias("n"), F.sum("toxic").alias("n_toxic")
    )
    is_rejected = (col("bin") >= col("step")).cast("int")
    candidates = (
        histogram.withColumn("step", explode(lit(list(range(1, _STEPS)))))
        .groupBy("lang", "step")
        .agg(
            F.sum("n").alias("n"),
            F.sum("n_toxic").alias("n_toxic"),
            F.sum(is_rejected * col("n")).alias("n_rejected"),
            F.sum(is_rejected * col("n_toxic")).alias("n_caught"),
        )
        .where(least("n_toxic", col("n") - col("n_toxic")) >= max(min_labels, 1))
    )
    f1 = 2 * col("n_caught") / (col("n_rejected") + col("n_toxic"))
    rank_key = struct(
        f1, -F.abs(col("step") - round(DEFAULT_THRESHOLD * _STEPS)), "step"
    )
    return materialize(
        candidates.groupBy("lang").agg(
            (max_by("step", rank_key) / _STEPS).alias("threshold")
        )
    )


def apply_thresholds(scores: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add the per-language `threshold`, falling back to the default, and a `rejected` flag."""
    joined = lookup_join(scores, broadcast_if_small(thresholds), ["lang"], "left")
    joined = joined.fillna({"threshold": DEFAULT_THRESHOLD})
    return joined.withColumn("rejected", col("score") >= col("threshold"))


def classify(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit, score and calibrate, returning (doc_id, text_hash, lang, score, threshold, rejected)."""
    scores = score(docs, fit(docs, labels))
    return apply_thresholds(scores, calibrate(scores, labels))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Filter out the documents rejected by `classify`, leaving other rows unchanged."""
    rejected_keys = materialize(
        classify(docs, labels).where("rejected").select(*DOC_KEY)
    )
    return join_by_key(docs, broadcast_if_small(rejected_keys), "left_anti")
