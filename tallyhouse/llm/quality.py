"""A weakly supervised quality classifier that needs no labelled data.

Overlapping labelling functions vote on every document. Expectation-maximisation estimates their accuracies from
their agreement, and the resulting soft labels train a linear scorer over hashed features, which also weights words
that no labelling function covers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    to_list_array,
    iter_text_slices,
    sanitize_text,
    with_arrow_columns,
)
from tallyhouse.llm.labellers import LABELLING_FUNCTIONS, LabelModel, TextMetrics
from tallyhouse.llm.learning import Adam, sigmoid
from tallyhouse.llm.selection import sample_texts
from tallyhouse.llm.words import combine, hash_strings

NUM_HASHED_FEATURES = 1 << 17
# Each ratio metric activates one binary feature for every edge it exceeds.
FEATURE_BIN_EDGES = np.array(
    [
        0.02,
        0.05,
        0.08,
        0.12,
        0.16,
        0.2,
        0.25,
        0.3,
        0.35,
        0.4,
        0.5,
        0.6,
        0.7,
        0.8,
        0.9,
        0.95,
        0.98,
    ]
)
TRAINING_STEPS = 80
LEARNING_RATE = 0.1
# Damps updates to rare features, so that the scorer does not overfit to individual documents.
ADAM_EPSILON = 1e-3


@dataclass(frozen=True)
class QualityModel:
    """The labelling functions' estimated accuracies, and the scorer's weights with the intercept last."""

    labels: LabelModel
    weights: np.ndarray


@dataclass(frozen=True)
class SparseFeatures:
    """A sparse feature matrix in COO format, with one row for each of ``count`` texts."""

    count: int
    rows: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, metrics: TextMetrics) -> SparseFeatures:
        """Build features from hashed words (square root of term frequency), hashed ratio bins and an intercept."""
        words = metrics.words
        all_rows = np.arange(len(metrics.shares))
        text_idx, metric_idx, bin_idx = np.nonzero(
            metrics.shares[:, :, None] > FEATURE_BIN_EDGES
        )
        word_slots = (hash_strings(words.distinct) % NUM_HASHED_FEATURES).astype(
            np.int32
        )
        bin_slots = (combine(metric_idx + 1, bin_idx) % NUM_HASHED_FEATURES).astype(
            np.int32
        )
        frequencies = metrics.uses / words.counts[metrics.used_by]
        return cls(
            len(all_rows),
            np.concatenate([metrics.used_by, text_idx, all_rows], dtype=np.int32),
            np.concatenate(
                [
                    word_slots[metrics.used_word],
                    bin_slots,
                    np.full(len(all_rows), NUM_HASHED_FEATURES),
                ]
            ),
            np.concatenate(
                [np.sqrt(frequencies), np.ones(len(text_idx) + len(all_rows))],
                dtype=np.float32,
            ),
        )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the probability that each text is high quality."""
        return sigmoid(
            np.bincount(self.rows, weights.take(self.slots) * self.values, self.count)
        )

    def gradient(self, weights: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the gradient of the summed log loss against the target probabilities."""
        errors = self.scores(weights) - targets
        return np.bincount(
            self.slots, errors.take(self.rows) * self.values, len(weights)
        )


def fit_quality(
    docs: DataFrame,
    text: str = "text",
    sample_documents: int = 10_000,
    sample_bytes: int = 16 << 20,
) -> QualityModel:
    """Fit the label model on all documents, then train the scorer on a bounded sample of them.

    With no training text, the scorer predicts the prior probability of high quality for every text.
    """

    def compute_votes(texts: pa.Array) -> list:
        votes = TextMetrics.of(texts).votes
        return [
            to_list_array(np.arange(len(texts) + 1) * votes.shape[1], votes.ravel())
        ]

    texts_df = docs.select(sanitize_text(text).alias("text"))
    # Safe to collect: at most one row per combination of votes.
    vote_patterns = sorted(
        with_arrow_columns(texts_df, compute_votes, "votes array<tinyint>", "text")
        .groupBy("votes")
        .count()
        .collect()
    )
    counts = np.array([count for _, count in vote_patterns], np.float64)
    label_model = LabelModel.estimate(
        np.reshape(
            [votes for votes, _ in vote_patterns], (-1, len(LABELLING_FUNCTIONS))
        ),
        counts,
    )
    sample = sample_texts(texts_df, sample_documents, sample_bytes, int(counts.sum()))[
        "text"
    ]
    return QualityModel(label_model, _train_scorer(sample, label_model))


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text", threshold: float = 0.5
) -> DataFrame:
    """Add the scorer's ``score``, the label model's ``posterior``, and a ``kept`` flag for ``score >= threshold``.

    Both probabilities range from 0 (low quality) to 1, and are 0 for a text that is null or has no words. The row
    count is preserved, and existing columns with these names are replaced.
    """

    def score_batch(texts: pa.Array) -> list:
        metrics = TextMetrics.of(texts)
        has_words = metrics.words.counts > 0
        predictions = SparseFeatures.of(metrics).scores(
            model.weights
        ), model.labels.posterior(metrics.votes)
        return [probabilities * has_words for probabilities in predictions]

    scored_df = with_arrow_columns(
        docs, score_batch, "score double, posterior double", text
    )
    return scored_df.withColumn("kept", F.col("score") >= threshold)


def _train_scorer(texts: pa.ChunkedArray, label_model: LabelModel) -> np.ndarray:
    batch_metrics = map(TextMetrics.of, iter_text_slices(texts))
    batches = [
        (SparseFeatures.of(metrics), label_model.posterior(metrics.votes))
        for metrics in batch_metrics
    ]
    weights = np.zeros(NUM_HASHED_FEATURES + 1)
    weights[-1] = np.log(label_model.shares[0] / label_model.shares[1:].sum())
    optimiser = Adam(weights, LEARNING_RATE, ADAM_EPSILON)
    for _ in range(TRAINING_STEPS if batches else 0):
        optimiser.step(
            sum(features.gradient(weights, targets) for features, targets in batches)
            / len(texts)
        )
    return weights
