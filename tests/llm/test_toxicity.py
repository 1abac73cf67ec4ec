"""Tests for the toxicity classifier, evaluated on held-out data. All insults are synthetic."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import queries, text_cnn
from tallyhouse.llm.toxicity import (
    _select_best_thresholds,
    fit_toxicity,
    score_toxicity,
)
from tallyhouse.runtime.session import settings
from tallyhouse.runtime.tables import create_literal_df
from tests.llm.support import EDGE_CASE_TEXTS, prose, read, replace_random_words

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"


def test_multi_word_filters_learn_word_order():
    phrases = ["grub wulk", "wulk grub"]
    texts = pa.array(
        [replace_random_words(prose(n, 10), [phrases[n % 2]], n) for n in range(900)]
    )
    labels = np.arange(900) % 2
    config = text_cnn.TrainingConfig(embedding_rate=0.05, min_steps=400)
    network = text_cnn.train(texts[:800], labels[:800], 0.5, config)
    assert np.mean((network.scores(texts[800:]) >= 0.5) == labels[800:]) >= 0.9


def test_scores_unseen_and_edge_case_texts_by_content_only(spark):
    def make_text(seed: int) -> str:
        return replace_random_words(
            prose(seed, 30), ["grubwit", "snorkface"][: 2 * (seed % 3 == 0)], seed
        )

    rows = [
        (n, make_text(n), "rare" if n < 9 else ["en", "de"][n % 2]) for n in range(900)
    ]
    labels = [
        *[(n, int(n % 3 == 0)) for n in range(900)],
        (0, 0),
        (1, None),
        (None, 1),
        (5_000, 1),
    ]
    docs_df = create_literal_df(
        spark, [*rows, rows[0], (None, None, None)], DOCUMENT_SCHEMA
    )
    model = fit_toxicity(
        docs_df, create_literal_df(spark, labels, "doc_id long, toxic int")
    )
    assert set(model.thresholds) == {"en", "de"}

    long_text = prose(1, 2 * text_cnn.WORDS_PER_CHUNK + 9)
    clean_texts = [*EDGE_CASE_TEXTS, long_text, make_text(1_000)]
    toxic_texts = [long_text + " GRUBWIT!", make_text(1_002), make_text(1_002)]
    eval_docs = [
        (n, text, [None, "en", "rare"][n % 3])
        for n, text in enumerate(clean_texts + toxic_texts)
    ]
    eval_docs = create_literal_df(spark, eval_docs, DOCUMENT_SCHEMA).selectExpr(
        "*", "'x' AS score", "'x' AS flagged"
    )
    scored_rows = sorted(score_toxicity(eval_docs, model).collect())
    assert [row.flagged for row in scored_rows] == [False] * len(clean_texts) + [
        True
    ] * len(toxic_texts)
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert all(
        row.threshold == model.thresholds.get(row.lang, model.fallback)
        for row in scored_rows
    )
    assert (
        scored_rows[0].score == scored_rows[1].score
        and scored_rows[-1].score == scored_rows[-2].score
    )


@pytest.mark.parametrize(
    "budget, broadcast",
    [({"class_documents": 20}, "10m"), ({"class_bytes": 2_000}, "-1")],
)
def test_calibration_uses_all_labels_not_used_for_training(spark, budget, broadcast):
    rows = [
        (
            n,
            replace_random_words(prose(n, 12), ["grubwit"][: n % 2], n),
            "rare" if n < 30 else "en",
        )
        for n in range(900)
    ]
    docs_df = create_literal_df(spark, rows, DOCUMENT_SCHEMA)
    labels_df = create_literal_df(
        spark, [(n, n % 2) for n in range(900)], "doc_id long, toxic int"
    )
    model = fit_toxicity(docs_df, labels_df, **budget)
    assert set(model.thresholds) == {"en", "rare"}
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast}):
        scored_df = score_toxicity(docs_df, model)
        assert scored_df.columns == [*docs_df.columns, "score", "threshold", "flagged"]
        actual = sorted(scored_df.select("doc_id", "threshold").collect())
    assert actual == [(n, model.thresholds[language]) for n, _, language in rows]


def test_rare_language_keeps_its_own_threshold(spark):
    counts = [
        ("en", False, 10, 10**7),
        ("en", True, 90, 10**7),
        ("rare", False, 59, 10),
        ("rare", True, 80, 10),
    ]
    counts_df = create_literal_df(
        spark, counts, "language string, toxic boolean, step long, count long"
    )
    assert sorted(_select_best_thresholds(counts_df).collect()) == [
        ("en", 0.3),
        ("rare", 0.6),
    ]


def test_sample_held_out_documents_meet_minimum_auc(spark, sample):
    labels = {row["doc_id"]: row["toxic"] for row in read(sample, "labels")}
    scored_rows = queries.toxicity_scores(spark, sample.folder).collect()
    assert len(scored_rows) == len(read(sample, "documents"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scored_rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scored_rows)
    clean_scores, toxic_scores = (
        [
            row.score
            for row in scored_rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        for label in (0, 1)
    )
    assert np.greater.outer(toxic_scores, clean_scores).mean() >= 0.85
