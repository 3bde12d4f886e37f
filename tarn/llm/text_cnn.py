"""A small convolutional text classifier over hashed words, implemented in NumPy.

The model applies an embedding lookup, convolutional filters of several widths, k-max pooling and a
logistic output layer. With plain max pooling, a single suspicious word in a long text would count
as much as many.

A word's vector is the sum of its own embedding and those of its stems (fixed-length prefixes). This
lets the model generalize to word forms that are absent from the training data.
"""

from dataclasses import dataclass

import numpy as np

from tarn.llm.hashing import WordHasher

# Words per convolution chunk, which bounds memory usage on long texts.
_CHUNK_SIZE = 1 << 13

# Adam decay rates for the first and second moment estimates (beta1, beta2).
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


@dataclass(frozen=True)
class TextCNNConfig:
    """Model architecture and training hyperparameters."""

    stem_lengths: tuple[int, ...] = (4, 6)
    bucket_bits: int = 24
    min_documents: int = 2
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters: int = 8
    peaks: int = 3
    epochs: int = 3
    min_steps: int = 150
    batch_size: int = 32
    learning_rate: float = 0.02
    embedding_rate: float = 0.05
    seed: int = 0

    @property
    def parts(self) -> int:
        return 1 + len(self.stem_lengths)

    def buckets(self, hasher: WordHasher, text: str | None) -> np.ndarray:
        """Return the hash buckets of each word and its stems, with shape [word, part]."""
        hashes = hasher.with_stems(text, self.stem_lengths)
        return (hashes >> (64 - self.bucket_bits)).astype(np.int32)


class TextCNN:
    """Convolutional text classifier. `weights` holds plain arrays so that it can be broadcast.

    Only the buckets in `weights["known"]` have an embedding. Row 0 of the embedding table is all
    zeros and is used for out-of-vocabulary words and trailing padding.
    """

    def __init__(self, config: TextCNNConfig, weights: dict[str, np.ndarray]):
        self.design, self.weights = config, weights
        self._row_of_bucket = np.zeros(1 << config.bucket_bits, np.int32)
        self._row_of_bucket[weights["known"]] = np.arange(1, len(weights["known"]) + 1)

    def rows(self, buckets: np.ndarray) -> np.ndarray:
        """Map buckets to embedding indices, padded so that even an empty text has one window."""
        padding = np.zeros((max(self.design.widths), buckets.shape[1]), np.int32)
        return np.concatenate([self._row_of_bucket[buckets], padding])

    def _embed(self, input_ids: np.ndarray) -> np.ndarray:
        """Sum the word and stem embeddings indexed by the last axis of `input_ids`."""
        table = self.weights["embeddings"]
        return sum(
            table.take(input_ids[..., part], axis=0)
            for part in range(input_ids.shape[-1])
        )

    def pool(self, input_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-k ReLU activations, with shape [k, filter], and their input windows."""
        kernels = self.weights["kernels"]
        n_filters, kernel_size, _ = kernels.shape
        filter_idx = np.arange(n_filters)
        top_values = []
        positions = []
        for start in range(0, len(input_ids) - kernel_size + 1, _CHUNK_SIZE):
            vectors = self._embed(
                input_ids[start : start + _CHUNK_SIZE + kernel_size - 1]
            )
            inputs = np.hstack(
                [
                    vectors[i : len(vectors) - kernel_size + 1 + i]
                    for i in range(kernel_size)
                ]
            )
            conv_output = kernels.reshape(n_filters, -1) @ inputs.T
            for _ in range(self.design.peaks):
                max_idx = conv_output.argmax(axis=1)
                top_values.append(conv_output[filter_idx, max_idx])
                positions.append(start + max_idx)
                conv_output[filter_idx, max_idx] = -np.inf
        top_values = np.array(top_values)
        positions = np.array(positions)
        top_k_idx = (
            np.argsort(-top_values, axis=0, kind="stable")[: self.design.peaks],
            filter_idx,
        )
        features = np.maximum(top_values[top_k_idx] + self.weights["offsets"], 0)
        return (
            features,
            input_ids[positions[top_k_idx][:, :, None] + np.arange(kernel_size)],
        )

    def probability(self, features: np.ndarray) -> np.ndarray:
        logits = (features * self.weights["output"]).sum(axis=(-2, -1)) + self.weights[
            "bias"
        ][0]
        return 0.5 + 0.5 * np.tanh(0.5 * logits.astype(np.float64))

    def score(self, buckets: np.ndarray) -> float:
        features, _ = self.pool(self.rows(buckets))
        return float(self.probability(features))

    def gradients(
        self, texts: list[np.ndarray], labels: np.ndarray
    ) -> tuple[dict, np.ndarray]:
        """Return the mean log loss gradients and the row indices of the sparse embedding gradient."""
        features, windows = map(np.array, zip(*map(self.pool, texts)))
        grad_logits = (self.probability(features) - labels) / len(texts)
        grad_conv = grad_logits[:, None, None] * self.weights["output"] * (features > 0)
        grad_kernels = np.einsum("tpf,tpfwd->fwd", grad_conv, self._embed(windows))
        return {
            "output": np.einsum("t,tpf->pf", grad_logits, features),
            "bias": grad_logits.sum(keepdims=True),
            "offsets": grad_conv.sum(axis=(0, 1)),
            "kernels": grad_kernels * _filter_mask(self.design),
            "embeddings": grad_conv[..., None, None, None]
            * self.weights["kernels"][:, :, None],
        }, windows


def _filter_mask(config: TextCNNConfig) -> np.ndarray:
    """Return a [filter, position, 1] mask of the positions within each filter's width."""
    widths = np.repeat(config.widths, config.filters)
    return (np.arange(max(config.widths)) < widths[:, None])[:, :, None]


def _bucket_wilson_scores(
    texts: list[np.ndarray], labels: np.ndarray, config: TextCNNConfig
) -> tuple:
    """Return the buckets in at least `min_documents` texts and their positive-class scores (0 to 1).

    The score measures how far the Wilson lower bound of a bucket's positive rate exceeds the base
    rate. It stays near 0 for a rare word that appears in a few positive examples by chance.
    """
    counts = np.zeros((2, 1 << config.bucket_bits), np.min_scalar_type(len(texts)))
    doc_freq, positive_doc_freq = counts
    for text, label in zip(texts, labels):
        # Fancy indexing increments a repeated index only once per text.
        doc_freq[text] += 1
        positive_doc_freq[text] += int(label)
    buckets = np.flatnonzero(doc_freq >= config.min_documents)
    n, n_positive = counts[:, buckets].astype(np.float64)
    base_rate = positive_doc_freq.sum() / max(doc_freq.sum(), 1)
    z = 3
    lower_bound = (
        n_positive
        + z * z / 2
        - z * np.sqrt(n_positive * (n - n_positive) / n + z * z / 4)
    ) / (n + z * z)
    return buckets, np.maximum(lower_bound - base_rate, 0) / max(1 - base_rate, 1e-9)


def _init_weights(
    texts: list[np.ndarray], labels: np.ndarray, config: TextCNNConfig
) -> dict:
    """Initialize small random weights, warm-starting one embedding dimension with Wilson scores.

    One filter per width is set to read that dimension. Max pooling propagates gradients to only a
    few words per text, so a fully random model would take many epochs to find rare predictive words.
    """
    rng = np.random.default_rng(config.seed)
    vocab_buckets, wilson_scores = _bucket_wilson_scores(texts, labels, config)
    embeddings = np.zeros((len(vocab_buckets) + 1, config.dimensions), np.float32)
    # Sample in chunks to avoid holding a large table in double precision.
    for chunk in np.array_split(embeddings[1:], len(vocab_buckets) // _CHUNK_SIZE + 1):
        chunk[:] = rng.normal(0, 0.01, chunk.shape)
    embeddings[1:, 0] = wilson_scores / config.parts**0.5
    mask = _filter_mask(config)
    kernels = rng.normal(0, 0.1, (*mask.shape[:2], config.dimensions))
    kernels[:: config.filters, :, 0] = 1
    output = rng.normal(0, 0.1, (config.peaks, len(kernels)))
    output[:, :: config.filters] = 2 / config.peaks
    trainable = {
        "embeddings": embeddings,
        "kernels": kernels * mask,
        "offsets": np.zeros(len(kernels)),
        "output": output,
        "bias": np.array([-3]),
    }
    return {"known": vocab_buckets} | {
        name: np.asarray(param, np.float32) for name, param in trainable.items()
    }


def _subtract_rows(
    table: np.ndarray, row_indices: np.ndarray, updates: np.ndarray
) -> None:
    """Apply `np.subtract.at` using flat indices, which is much faster than indexing by row."""
    flat_indices = row_indices[..., None] * table.shape[1] + np.arange(table.shape[1])
    np.subtract.at(
        table.reshape(-1),
        flat_indices.ravel(),
        np.broadcast_to(updates, flat_indices.shape).ravel(),
    )


def train(
    texts: list[np.ndarray], labels: np.ndarray, config: TextCNNConfig = TextCNNConfig()
) -> TextCNN:
    """Train a model on texts encoded by `TextCNNConfig.buckets`, with 0/1 labels.

    Embeddings use plain SGD, so a word's update is proportional to the gradient from the texts that
    contain it. All other weights use Adam. With no training data, the model scores every text low.
    """
    if not texts:
        texts, labels = [np.empty((0, config.parts), np.int32)], np.zeros(1, np.int64)
    model = TextCNN(config, _init_weights(texts, labels, config))
    weights = model.weights
    rng = np.random.default_rng(config.seed)
    batch_size = min(config.batch_size, len(texts))
    n_steps = max(config.min_steps, config.epochs * len(texts) // batch_size)
    n_epochs = n_steps * batch_size // len(texts) + 1
    order = np.concatenate([rng.permutation(len(texts)) for _ in range(n_epochs)])
    first_moment = dict.fromkeys(weights, 0.0)
    second_moment = dict.fromkeys(weights, 0.0)

    for step in range(1, n_steps + 1):
        batch = order[(step - 1) * batch_size : step * batch_size]
        input_ids = [model.rows(texts[i]) for i in batch]
        gradients, windows = model.gradients(input_ids, labels[batch])
        updates = (config.embedding_rate * gradients.pop("embeddings")).astype(
            np.float32
        )
        _subtract_rows(weights["embeddings"], windows, updates)
        weights["embeddings"][0] = 0
        bias_correction = (1 - _SQUARE_DECAY**step) ** 0.5 / (1 - _MEAN_DECAY**step)
        step_size = config.learning_rate * (1 - step / n_steps) * bias_correction
        for name, gradient in gradients.items():
            first_moment[name] = (
                _MEAN_DECAY * first_moment[name] + (1 - _MEAN_DECAY) * gradient
            )
            second_moment[name] = (
                _SQUARE_DECAY * second_moment[name] + (1 - _SQUARE_DECAY) * gradient**2
            )
            weights[name] -= (
                step_size * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-6)
            )
    return model
