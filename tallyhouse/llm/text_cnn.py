"""A convolutional text classifier over hashed word embeddings, in NumPy (after Kim, 2014).

Each word gets two full-word hashes and two prefix hashes, so a single collision cannot make two words identical
and inflected forms share weights. Embeddings have two channels: a static one holding each hash's log-count ratio
between the classes, and a trainable one. Filters of several widths are convolved over the whole text, and their
max-pooled activations feed a logistic output layer.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.batches import iter_text_slices
from tallyhouse.llm.learning import Adam, sigmoid
from tallyhouse.llm.words import TokenizedTexts, combine, hash_strings

PREFIX_LENGTHS = (4, 6)
HASHES_PER_WORD = 2 + len(PREFIX_LENGTHS)
# Maximum number of convolution windows held in memory at once. Longer texts are pooled chunk by chunk.
WORDS_PER_CHUNK = 1 << 15


@dataclass(frozen=True)
class TrainingConfig:
    """Architecture and training hyperparameters. Small datasets get extra epochs to reach ``min_steps``."""

    widths: Sequence[int] = (1, 2, 3)
    filters_per_width: int = 6
    learned_size: int = 4
    ratio_rows: int = 1 << 21
    learned_rows: int = 1 << 16
    smoothing: float = 4.0
    epochs: int = 2
    min_steps: int = 150
    batch: int = 24
    rate: float = 0.02
    embedding_rate: float = 0.004
    seed: int = 0


@dataclass(frozen=True)
class TextCnn:
    """Weights of a text CNN.

    ``filters[f, position, component]`` is zero beyond the filter's width. The last element of ``output`` is the
    intercept.
    """

    ratios: np.ndarray
    learned: np.ndarray
    filters: np.ndarray
    biases: np.ndarray
    output: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of class 1 for each text. A text with no words activates no filters."""
        words, hash_indices = _tokenize_and_hash(texts, len(self.ratios))
        embeddings = self.embed(hash_indices, self.ratios)
        pooled = [
            self.pool(embeddings, words.codes[start:end])[0]
            for start, end in pairwise(words.offsets)
        ]
        return sigmoid(
            np.array(pooled, np.float64) @ self.output[:-1] + self.output[-1]
        )

    def embed(self, hash_indices: np.ndarray, ratios: np.ndarray) -> np.ndarray:
        """Look up word embeddings. Each word's hashes lie along the first axis of ``hash_indices``."""
        learned = self.learned.take(hash_indices % len(self.learned), axis=0).sum(
            axis=0
        )
        return np.concatenate(
            [np.moveaxis(ratios.take(hash_indices), 0, -1), learned], axis=-1
        )

    def pool(
        self, embeddings: np.ndarray, codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's max-pooled ReLU activation for one text, and the start index of that window."""
        n_filters, width, embedding_dim = self.filters.shape
        pooled = np.zeros(n_filters, np.float32)
        starts = np.zeros(n_filters, np.int64)
        for offset in range(0, len(codes), WORDS_PER_CHUNK):
            windows = np.zeros(
                (min(WORDS_PER_CHUNK, len(codes) - offset), width, embedding_dim),
                np.float32,
            )
            chunk = embeddings.take(
                codes[offset : offset + WORDS_PER_CHUNK + width], axis=0
            )
            for shift in range(min(width, len(chunk))):
                windows[: len(chunk) - shift, shift] = chunk[
                    shift : shift + len(windows)
                ]
            activations = (
                self.filters.reshape(n_filters, -1)
                @ windows.reshape(len(windows), -1).T
            )
            positions = activations.argmax(axis=1)
            chunk_max = activations[np.arange(n_filters), positions] + self.biases
            pooled, starts = np.maximum(pooled, chunk_max), np.where(
                chunk_max > pooled, offset + positions, starts
            )
        return pooled, starts


def train(
    texts: pa.Array | pa.ChunkedArray,
    labels: np.ndarray,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> TextCnn:
    """Train a network by backpropagation. Scores assume that class 1 has the prior probability ``prior``.

    Training is skipped unless both classes are present, in which case every text scores ``prior``.
    """
    rng = np.random.default_rng(config.seed)
    network, mask = _init_network(config, rng)
    if 0 < labels.sum() < len(labels):
        examples = _build_examples(texts, config.ratio_rows)
        sample_prior = float(labels.mean())
        counts = np.zeros((2, config.ratio_rows), np.float32)
        for (hash_indices, codes), label in zip(examples, labels):
            counts[label, hash_indices[:, codes]] += 1
        network.ratios[:] = _smoothed_log_ratios(
            *counts, sample_prior, config.smoothing
        )
        # Train on leave-one-out (LOO) ratios; otherwise a text's own rare words would leak its label.
        loo_counts = (
            np.maximum(counts - one_hot[:, None], 0)
            for one_hot in np.eye(2, dtype=np.float32)
        )
        loo_ratios = [
            _smoothed_log_ratios(*class_counts, sample_prior, config.smoothing)
            for class_counts in loo_counts
        ]
        _train_network(network, mask, examples, labels, loo_ratios, config, rng)
        network.output[-1] -= _logit(sample_prior)
    network.output[-1] += _logit(prior)
    return network


def _tokenize_and_hash(
    texts: pa.Array, n_buckets: int
) -> tuple[TokenizedTexts, np.ndarray]:
    """Return the lowercase alphanumeric words, and a matrix of hash indices with one column per distinct word."""
    raw_words = TokenizedTexts.between_spaces(texts)
    words = raw_words.split(
        pc.split_pattern_regex(pc.utf8_lower(raw_words.distinct), r"[^\pL\pM\pN]+")
    )
    word_hashes = hash_strings(words.distinct)
    prefixes = [
        pc.utf8_slice_codeunits(words.distinct, 0, length).dictionary_encode()
        for length in PREFIX_LENGTHS
    ]
    hashes = [
        word_hashes,
        word_hashes,
        *[
            hash_strings(prefix.dictionary)[prefix.indices.to_numpy()]
            for prefix in prefixes
        ],
    ]
    return words, np.array(
        [combine(values, seed) % n_buckets for seed, values in enumerate(hashes)],
        np.int32,
    )


def _build_examples(
    texts: pa.Array, n_buckets: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    hashed = (_tokenize_and_hash(batch, n_buckets) for batch in iter_text_slices(texts))
    return [
        (indices, words.codes[start:end])
        for words, indices in hashed
        for start, end in pairwise(words.offsets)
    ]


def _logit(p: float) -> float:
    return math.log(p / (1 - p))


def _smoothed_log_ratios(
    negative: np.ndarray, positive: np.ndarray, prior: float, smoothing: float
) -> np.ndarray:
    """Return each hash's log-odds of class 1 relative to the prior, clipped at zero and shrunk for rare hashes."""
    odds = (positive + smoothing * prior) / (negative + smoothing * (1 - prior))
    return np.maximum(np.log(odds) - _logit(prior), 0).astype(np.float16)


def _init_network(
    config: TrainingConfig, rng: np.random.Generator
) -> tuple[TextCnn, np.ndarray]:
    """Return a network whose filters initially activate on high ratios, and the mask that enforces their widths."""
    widths = np.repeat(config.widths, config.filters_per_width)
    mask = (np.arange(widths.max()) < widths[:, None])[:, :, None]
    filters = rng.normal(
        0, 0.15, (*mask.shape[:2], HASHES_PER_WORD + config.learned_size)
    )
    filters[:, :, :HASHES_PER_WORD] += 1 / (HASHES_PER_WORD * widths[:, None, None])
    learned = rng.normal(0, 0.01, (config.learned_rows, config.learned_size))
    weights = [
        learned,
        filters * mask,
        np.zeros(len(widths)),
        np.zeros(len(widths) + 1),
    ]
    return (
        TextCnn(
            np.zeros(config.ratio_rows, np.float16),
            *[w.astype(np.float32) for w in weights],
        ),
        mask,
    )


def _train_network(
    network: TextCnn,
    mask: np.ndarray,
    examples: Sequence[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    loo_ratios: Sequence[np.ndarray],
    config: TrainingConfig,
    rng: np.random.Generator,
) -> None:
    """Minimise the log loss in mini-batches. Gradients flow only through the window selected by max pooling."""
    optimisers = [
        Adam(weights, config.rate)
        for weights in (network.filters, network.biases, network.output)
    ]
    n_epochs = max(
        config.epochs, math.ceil(config.min_steps * config.batch / len(labels))
    )
    order = np.concatenate([rng.permutation(len(labels)) for _ in range(n_epochs)])
    network.output[-1] = _logit(labels.mean())
    for batch_start in range(0, len(order), config.batch):
        lr_scale = min(1.0, 2 * (1 - batch_start / len(order)))
        gradients = [np.zeros_like(optimiser.weights) for optimiser in optimisers]
        for example_idx in order[batch_start : batch_start + config.batch]:
            (vocab_hashes, codes), label = examples[example_idx], labels[example_idx]
            hash_indices = vocab_hashes.take(codes, axis=1)
            embeddings = network.embed(hash_indices, loo_ratios[label])
            pooled, starts = network.pool(embeddings, np.arange(len(codes)))
            error = sigmoid(pooled @ network.output[:-1] + network.output[-1]) - label
            conv_grad = error * network.output[:-1] * (pooled > 0)
            positions = starts[:, None] + np.arange(mask.shape[1])
            filter_idx, shift = np.nonzero(mask[:, :, 0] & (positions < len(codes)))
            gradients[0][filter_idx, shift] += (
                conv_grad[filter_idx, None] * embeddings[positions[filter_idx, shift]]
            )
            gradients[1] += conv_grad
            gradients[2] += error * np.append(pooled, 1)
            update = (
                lr_scale
                * config.embedding_rate
                * conv_grad[filter_idx, None]
                * network.filters[filter_idx, shift, HASHES_PER_WORD:]
            )
            np.subtract.at(
                network.learned,
                hash_indices[:, positions[filter_idx, shift]] % len(network.learned),
                update,
            )
        for optimiser, gradient in zip(optimisers, gradients):
            optimiser.step(gradient / config.batch, lr_scale)
