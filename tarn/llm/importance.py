"""Select high-quality text by importance resampling.

Two bag-of-n-grams generative models are fitted on hashed word n-grams: one to a high-quality target
corpus and one to the raw corpus. A document's importance weight is its likelihood ratio under the
two. Adding Gumbel noise to the log weights and taking the top k samples k documents without
replacement in proportion to their weights, so the selection follows the target distribution.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from tarn.llm.corpus import DOC_KEY, select_keyed_text, text_or_empty
from tarn.llm.hashing import RollingHash, WordHasher, mix
from tarn.llm.ordering import with_rank
from tarn.llm.tasks import Batches, map_batches, broadcast_resource, materialize

# Interpolation weight of the raw model in the target model. Smooths n-grams unseen in a small target.
BACKOFF = 0.01


@dataclass(frozen=True)
class NGrams:
    """N-grams of 1 to `longest` words or punctuation marks, hashed into 2^`bucket_bits` buckets."""

    longest: int = 2
    bucket_bits: int = 14


class _Featurizer:
    def __init__(self, ngrams: NGrams):
        self._ngrams = ngrams
        self._hasher = WordHasher(punctuation=True)
        self._rolling = RollingHash()

    def __call__(self, text: str) -> np.ndarray:
        """Return the bucket index of each n-gram in the text."""
        word_hashes = self._hasher(text)
        window_hashes = (
            self._rolling.windows(word_hashes, n)
            for n in range(2, self._ngrams.longest + 1)
        )
        hashes = np.concatenate([word_hashes, *map(mix, window_hashes)])
        return (hashes >> (64 - self._ngrams.bucket_bits)).view(np.int64)


def bucket_counts(docs: DataFrame, ngrams: NGrams = NGrams()) -> np.ndarray:
    """Count n-grams per bucket across all texts. Each task pre-aggregates to one row per bucket."""
    n_buckets = 1 << ngrams.bucket_bits
    get_featurizer = broadcast_resource(
        docs.sparkSession, None, lambda _: _Featurizer(ngrams)
    )

    def count_ngrams(batches: Batches) -> Iterator[tuple]:
        counts = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for text in batch["text"].to_pylist():
                np.add.at(counts, get_featurizer()(text), 1)
        yield np.flatnonzero(counts), counts[counts > 0]

    partial_counts = map_batches(
        docs.select(text_or_empty().alias("text")), count_ngrams, "bucket long, n long"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def log_likelihood_ratios(
    target_counts: np.ndarray, raw_counts: np.ndarray
) -> np.ndarray:
    """Return the target-to-raw log-likelihood ratio per bucket, or zeros if the target is empty."""
    if not target_counts.any():
        return np.zeros(len(raw_counts))
    raw_probs = np.maximum(raw_counts, 1) / max(raw_counts.sum(), 1)
    target_probs = (
        1 - BACKOFF
    ) * target_counts / target_counts.sum() + BACKOFF * raw_probs
    return np.log(target_probs / raw_probs)


def importance_weights(
    docs: DataFrame, target: DataFrame, ngrams: NGrams = NGrams()
) -> DataFrame:
    """Score each row against `target` and return (doc_id, text_hash, n_ngrams, log_weight).

    Both models count every n-gram of every row, including duplicates. The log weight is 0 for null
    or empty text, and for all rows if the target has no words. Other columns are ignored.
    """
    ratios = log_likelihood_ratios(
        bucket_counts(target, ngrams), bucket_counts(docs, ngrams)
    )
    get_model = broadcast_resource(
        docs.sparkSession, ratios, lambda ratios: (_Featurizer(ngrams), ratios)
    )

    def score_batches(batches: Batches) -> Iterator[tuple]:
        featurizer, ratios = get_model()
        for batch in filter(len, batches):
            features = map(featurizer, batch["text"].to_pylist())
            n_ngrams, log_weights = zip(
                *((len(buckets), ratios[buckets].sum()) for buckets in features)
            )
            yield batch["doc_id"], batch["text_hash"], n_ngrams, log_weights

    schema = "doc_id long, text_hash int, n_ngrams long, log_weight double"
    return map_batches(select_keyed_text(docs), score_batches, schema)


def gumbel_top_k(weights: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Add `sample_key`, `rank` and `selected` to `importance_weights` output, selecting the top k.

    The noise is a hash of the seed and the document key, so the sample is deterministic across
    reruns and task retries. Texts without words rank last. Ties are broken by ascending doc_id,
    nulls last, and duplicate rows of a document get consecutive ranks.
    """
    random_bits = shiftrightunsigned(xxhash64(lit(seed), *DOC_KEY), 12)
    uniform = (random_bits + 0.5) / (1 << 52)
    perturbed = materialize(
        weights.withColumn("sample_key", col("log_weight") - log(-log(uniform)))
    )
    order_by = [
        col("n_ngrams") == 0,
        desc("sample_key"),
        asc_nulls_last("doc_id"),
        "text_hash",
    ]
    return with_rank(perturbed, order_by).withColumn("selected", col("rank") <= k)
