"""A convolutional text classifier: hashed embeddings, filters of several widths, max pooling.

See Kim, "Convolutional neural networks for sentence classification", EMNLP 2014.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardlens.llm.words import combine_hashes, hash_strings, slice_by_bytes, split_words

BUCKET_BITS = 31
STEM_LENGTH = 5

EMBEDDING_DIM = 8
FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)

EPOCHS = 3
MIN_STEPS = 400
BATCH_SIZE = 32
LEARNING_RATE = 0.01
EMBEDDING_LEARNING_RATE = 0.5
WEIGHT_DECAY = 0.001

# Maximum number of words convolved at once, regardless of text length.
_WORDS_PER_BATCH = 1 << 14


def hash_words(texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return word and stem hash buckets for the vocabulary, and each text as vocabulary indices.

    Case and surrounding punctuation are ignored. The stem bucket lets unseen word forms share an
    embedding with forms seen in training.
    """
    words = split_words(texts)
    normalized = pc.ascii_trim(pc.utf8_lower(words.vocabulary), punctuation)
    stems = pc.utf8_slice_codeunits(normalized, 0, STEM_LENGTH)
    hashes = np.stack([hash_strings(normalized), ~hash_strings(stems)], axis=1)
    buckets = (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
    return buckets, np.split(words.codes, words.bounds[1:-1])


@dataclass
class TextNetwork:
    """Model weights. Only ``buckets`` seen in training have embeddings; others use all-zero row 0.

    Each row of ``filters`` is one filter, with a block of weights per word position, zero-padded
    beyond the filter's width.
    """

    buckets: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the positive-class probability of each text, without truncating it."""
        buckets, codes = hash_words(texts)
        vectors = self.embeddings[self.rows_of(buckets)].sum(axis=1)
        windows = np.array(
            [self._strongest_windows(vectors[text])[1] for text in codes]
        )
        return self._predict(windows)[1].astype(np.float64)

    def rows_of(self, buckets: np.ndarray) -> np.ndarray:
        """Return the embedding row index of each bucket, or 0 if it is out of vocabulary."""
        rows = np.searchsorted(self.buckets, buckets, side="right") - 1
        return np.where(self.buckets[rows] == buckets, rows, 0).astype(np.int32)

    def gradients(
        self, texts: Sequence[np.ndarray], labels: np.ndarray
    ) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
        """Return mean log loss gradients: dense weights by name, embeddings as rows and values.

        Texts are given as embedding row indices. Max pooling backpropagates only through each
        filter's highest-activation window.
        """
        pooled = [
            self._strongest_windows(self.embeddings[text].sum(axis=1)) for text in texts
        ]
        windows = np.array([window for _, window in pooled])
        hidden, probabilities = self._predict(windows)

        logit_grads = (probabilities - labels) / len(texts)
        conv_grads = logit_grads[:, None] * self.weights * (hidden > 0)
        filter_widths = np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)[:, None]
        dense_grads = {
            "filters": np.einsum("tf,tfw->fw", conv_grads, windows)
            * (
                np.arange(_MAX_FILTER_WIDTH * EMBEDDING_DIM)
                < filter_widths * EMBEDDING_DIM
            ),
            "filter_bias": conv_grads.sum(axis=0),
            "weights": logit_grads @ hidden,
            "bias": logit_grads.sum(keepdims=True),
        }
        rows = np.array(
            [_pad_rows(text)[idx] for text, (idx, _) in zip(texts, pooled, strict=True)]
        )
        row_grads = (conv_grads[:, :, None] * self.filters).reshape(-1, EMBEDDING_DIM)
        return dense_grads, rows.ravel(), np.repeat(row_grads, rows.shape[-1], axis=0)

    def _strongest_windows(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the word positions and vectors of each filter's highest-activation window."""
        padded = _pad_rows(vectors)
        filter_idx = np.arange(len(self.filters))
        starts = np.zeros(len(filter_idx), np.intp)
        max_scores = np.full(len(filter_idx), -np.inf)
        for offset in range(0, len(vectors) + 1, _WORDS_PER_BATCH):
            end = min(offset + _WORDS_PER_BATCH, len(vectors) + 1)
            windows = np.hstack(
                [padded[offset + k : end + k] for k in range(_MAX_FILTER_WIDTH)]
            )
            scores = self.filters @ windows.T
            max_idx = scores.argmax(axis=1)
            starts = np.where(
                scores[filter_idx, max_idx] > max_scores, offset + max_idx, starts
            )
            max_scores = np.maximum(scores[filter_idx, max_idx], max_scores)
        positions = starts[:, None] + np.arange(_MAX_FILTER_WIDTH)
        return positions, padded[positions].reshape(len(filter_idx), -1)

    def _predict(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum((windows * self.filters).sum(axis=2) + self.filter_bias, 0)
        return (
            hidden,
            (1 + np.tanh(((hidden * self.weights).sum(axis=1) + self.bias) / 2)) / 2,
        )


def train_network(
    texts: pa.ChunkedArray, labels: np.ndarray, seed: int = 0
) -> TextNetwork:
    """Train on texts and boolean labels. With fewer than two classes, predictions are constant."""
    rng = np.random.default_rng(seed)
    examples, labels = _deduplicate_examples(texts, labels)
    network = _initialize_network(examples, labels, rng)
    if labels.all() or not labels.any():
        network.weights[:] = 0
        return network

    examples = [network.rows_of(example) for example in examples]
    num_steps = max(MIN_STEPS, EPOCHS * len(examples) // BATCH_SIZE)
    first_moments: dict[str, np.ndarray] = {}
    second_moments: dict[str, np.ndarray] = {}
    for step in range(1, num_steps + 1):
        batch = rng.integers(len(examples), size=BATCH_SIZE)
        dense_grads, rows, row_grads = network.gradients(
            [examples[i] for i in batch], labels[batch]
        )
        lr_decay = 1 - (step - 1) / num_steps
        # Plain SGD keeps embedding updates proportional to the gradient, so rare words barely move.
        np.subtract.at(
            network.embeddings, rows, EMBEDDING_LEARNING_RATE * lr_decay * row_grads
        )
        network.embeddings[0] = 0
        for name, gradient in dense_grads.items():
            weights = getattr(network, name)
            gradient = gradient + WEIGHT_DECAY * weights * (
                name in ("filters", "weights")
            )
            first_moments[name] = 0.9 * first_moments.get(name, 0) + 0.1 * gradient
            second_moments[name] = (
                0.99 * second_moments.get(name, 0) + 0.01 * gradient**2
            )
            grad_rms = np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-8
            weights -= (
                LEARNING_RATE
                * lr_decay
                * first_moments[name]
                / (1 - 0.9**step)
                / grad_rms
            )
    return network


def _pad_rows(rows: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [rows, np.zeros((_MAX_FILTER_WIDTH, rows.shape[1]), rows.dtype)]
    )


def _deduplicate_examples(
    texts: pa.ChunkedArray, labels: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Encode texts as hash buckets and deduplicate them by label and word-trigram MinHash.

    Duplicates and most near-duplicates share that hash. Without deduplication, every rare word in
    a heavily duplicated text would look like a strong predictor of its label.
    """
    hashed = (
        hash_words(chunk[part])
        for chunk in texts.chunks
        for part in slice_by_bytes(chunk)
    )
    examples = (buckets[text] for buckets, codes in hashed for text in codes)
    distinct: dict[tuple[int, bool], np.ndarray] = {}
    for example, label in zip(examples, labels.tolist(), strict=True):
        words = _pad_rows(example)[: max(len(example), 3), 0].astype(np.uint64)
        trigrams = combine_hashes(combine_hashes(words[:-2], words[1:-1]), words[2:])
        distinct.setdefault((trigrams.min(), label), example)
    return list(distinct.values()), np.array([label for _, label in distinct], bool)


def _initialize_network(
    examples: Sequence[np.ndarray], labels: np.ndarray, rng: np.random.Generator
) -> TextNetwork:
    """Initialize small random weights, seeding each embedding with its positive-class association.

    Max pooling only updates words that already activate a filter most strongly. This
    initialization puts the predictive words among them, even with few labels.
    """
    doc_buckets = [np.unique(example) for example in examples]
    buckets, doc_freq = np.unique(
        np.concatenate([np.int32([-1, -1]), *doc_buckets]), return_counts=True
    )
    buckets = buckets[doc_freq > 1]
    doc_freq = doc_freq[doc_freq > 1]
    prior = (labels.sum() + 0.5) / (len(labels) + 2)

    widths = np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
    filters = rng.normal(0, 0.2, (len(widths), _MAX_FILTER_WIDTH, EMBEDDING_DIM))
    filters[:, 0, 0] += 1
    filters *= (np.arange(_MAX_FILTER_WIDTH) < widths[:, None])[:, :, None]
    network = TextNetwork(
        buckets=buckets,
        embeddings=rng.standard_normal((len(buckets), EMBEDDING_DIM), np.float32) / 100,
        filters=filters.reshape(len(widths), -1).astype(np.float32),
        filter_bias=np.zeros(len(widths)),
        weights=np.full(len(widths), 0.1),
        bias=np.array([np.log(prior / (1 - prior))]),
    )
    positives = np.zeros(len(buckets))
    for i in np.flatnonzero(labels):
        positives[network.rows_of(doc_buckets[i])] += 1
    network.embeddings[:, 0] = np.maximum(
        _lower_confidence_bound(positives, doc_freq) - prior, 0
    )
    network.embeddings[0] = 0
    return network


def _lower_confidence_bound(
    successes: np.ndarray, trials: np.ndarray, z: float = 3.0
) -> np.ndarray:
    """Return the lower bound of the Wilson score interval at ``z`` standard deviations."""
    margin = z * np.sqrt(
        successes * np.maximum(trials - successes, 0) / trials + z * z / 4
    )
    return (successes + z * z / 2 - margin) / (trials + z * z)
