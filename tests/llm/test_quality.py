"""Tests for the label model against known accuracies, and for the quality scorer against unseen labels."""

from __future__ import annotations

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.labellers import (
    ABSTAIN,
    GOOD,
    JUNK,
    JUNK_CATEGORIES,
    LABELLING_FUNCTIONS,
    LabelModel,
)
from tallyhouse.llm.quality import fit_quality, score_quality
from tests.llm.support import EDGE_CASE_TEXTS, documents, junk, prose, read


def test_label_model_recovers_accuracies_from_votes_alone():
    rng = np.random.default_rng(0)
    junk_vote_rates = [
        [0.85 if name in names else 0.1 for name in LABELLING_FUNCTIONS]
        for names in JUNK_CATEGORIES.values()
    ]
    junk_vote_rates = np.array(
        [np.linspace(0.01, 0.25, len(LABELLING_FUNCTIONS)), *junk_vote_rates]
    )
    categories = rng.choice(
        len(junk_vote_rates), 40_000, p=[0.6, 0.15, 0.05, 0.15, 0.05]
    )
    votes = np.where(
        rng.random(junk_vote_rates[categories].shape) < junk_vote_rates[categories],
        JUNK,
        GOOD,
    )
    true_accuracies = ((votes == GOOD) == (categories == 0)[:, None]).mean(axis=0)
    votes[rng.random(votes.shape) < 0.1] = ABSTAIN
    model = LabelModel.estimate(*np.unique(votes, axis=0, return_counts=True))
    assert list(model.accuracies.values()) == pytest.approx(true_accuracies, abs=0.03)


def test_rejects_junk_and_keeps_clean_texts_of_any_length(spark):
    corpus = [
        *map(prose, range(300)),
        *map(junk, range(80)),
        *EDGE_CASE_TEXTS,
        *[prose(0)] * 100,
    ]
    model = fit_quality(
        documents(spark, enumerate(corpus), ["votes", "draw"]), sample_documents=300
    )
    clean_texts = [
        prose(1_000 + word_count, word_count) for word_count in (1, 4, 20, 200, 3_000)
    ]
    junk_texts = [*map(junk, range(1_000, 1_008)), None, "", " \n", "spam " * 200_000]
    scored_rows = sorted(
        score_quality(
            documents(spark, enumerate(clean_texts + junk_texts), ["score", "kept"]),
            model,
        ).collect()
    )
    assert [row.kept for row in scored_rows] == [True] * len(clean_texts) + [
        False
    ] * len(junk_texts)
    assert all(0 <= row.score <= 1 and 0 <= row.posterior <= 1 for row in scored_rows)


def test_sample_predictions_agree_with_quality_labels(spark, sample):
    kept_by_id = {
        row.doc_id: row.kept
        for row in queries.quality_scores(spark, sample.folder).collect()
    }
    bad_kept, good_kept = (
        [
            kept_by_id[row["doc_id"]]
            for row in read(sample, "labels")
            if row["quality"] == label
        ]
        for label in (0, 1)
    )
    assert np.mean(good_kept) >= 0.98 and np.mean(bad_kept) <= 0.1
