"""Score documents for toxicity with a convolutional classifier and flag them using per-language thresholds."""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import sanitize_text, with_arrow_columns
from tallyhouse.llm.selection import filter_by_keys, sample_rows, sample_texts
from tallyhouse.llm.text_cnn import TextCnn, TrainingConfig, train
from tallyhouse.operators.joins import join_lookup
from tallyhouse.runtime.tables import create_literal_df
from tallyhouse.runtime.workspace import Snapshot, snapshot, stage

DEFAULT_THRESHOLD = 0.3
SCORE_BINS = 100
# One fold of the labelled documents is held out from training, so even small label sets leave calibration data.
CALIBRATION_FOLDS = 6
# Minimum number of documents in each class for a language to get its own threshold.
MIN_LABELS_PER_CLASS = 10


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network, thresholds for languages with enough labels, and a fallback threshold for the rest."""

    network: TextCnn
    threshold_table: Snapshot
    fallback: float

    @cached_property
    def thresholds(self) -> dict[str, float]:
        """Per-language thresholds, collected to the driver for inspection. Scoring joins the table directly."""
        return dict(self.threshold_table.frame.collect())


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    language: str = "lang",
    label: str = "toxic",
    class_documents: int = 6_000,
    class_bytes: int = 20 << 20,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train on binary ``labels``, sampling at most ``class_documents`` texts and ``class_bytes`` bytes per class.

    Thresholds are calibrated on all labelled documents not used for training. Null labels and labels with no
    matching document are ignored, and an id with conflicting labels counts as toxic. Nothing is flagged unless
    both classes are present.
    """
    labels_df = labels.select(
        F.col(key).alias("id"), F.col(label).cast("int").alias("label")
    ).dropna()
    labels_df = stage(
        labels_df.groupBy("id").agg((F.max("label") > 0).alias("toxic")), "labels"
    )
    texts_df = docs.select(
        F.col(key).alias("id"),
        sanitize_text(text).alias("text"),
        sanitize_text(language).alias("language"),
    )
    is_holdout = F.pmod(F.hash("id"), F.lit(CALIBRATION_FOLDS)) == 0
    class_counts = {
        False: 0,
        True: 0,
        **dict(labels_df.groupBy("toxic").count().collect()),
    }

    def sample_class(is_toxic: bool) -> tuple[pa.Table, DataFrame]:
        ids = labels_df.filter(~is_holdout & (F.col("toxic") == is_toxic)).select("id")
        sampled_df = stage(
            texts_df.join(
                F.broadcast(sample_rows(ids, class_documents, class_counts[is_toxic])),
                "id",
                "semi",
            ),
            "drawn",
        )
        texts = sample_texts(
            sampled_df.select("text"),
            class_documents,
            class_bytes,
            total=class_documents,
        )
        return texts, _get_sampled_ids(texts, sampled_df)

    (clean, clean_ids), (toxic, toxic_ids) = sample_class(False), sample_class(True)
    prior = (
        class_counts[True] / sum(class_counts.values())
        if len(clean) and len(toxic)
        else 1 / SCORE_BINS
    )
    network = train(
        pa.concat_tables([clean, toxic])["text"],
        np.repeat([0, 1], [len(clean), len(toxic)]),
        prior,
        config,
    )

    calibration_labels = stage(
        labels_df.join(F.broadcast(clean_ids.union(toxic_ids)), "id", "anti"),
        "calibration-labels",
    )
    scored_df = _with_score(
        filter_by_keys(texts_df, {"id": texts_df["id"]}, calibration_labels),
        network,
        "text",
    )
    bin_counts = stage(
        _count_by_score_bin(scored_df.drop("text").join(labels_df, "id")),
        "score-counts",
    )
    global_best = _select_best_thresholds(
        bin_counts.withColumn("language", F.lit(""))
    ).first()
    fallback = global_best["threshold"] if global_best else DEFAULT_THRESHOLD
    return ToxicityModel(
        network, snapshot(_select_best_thresholds(bin_counts)), fallback
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text", language: str = "lang"
) -> DataFrame:
    """Add a ``score`` from 0 to 1, the language's ``threshold``, and ``flagged`` (``score >= threshold``).

    The score depends only on the full text, and a null text is treated as empty. Null or unknown languages use the
    fallback threshold. The row count is preserved, and existing columns with these names are replaced.
    """
    join_key = f"_{uuid.uuid4().hex}"
    threshold_col = f"_{uuid.uuid4().hex}"
    lookup = model.threshold_table.narrow(
        lambda thresholds: thresholds.toDF(join_key, threshold_col)
    )
    joined_df = join_lookup(
        docs.withColumn(join_key, sanitize_text(language)), lookup, [join_key], "left"
    )
    scored_df = _with_score(joined_df, model.network, text).withColumn(
        "threshold", F.coalesce(threshold_col, F.lit(model.fallback))
    )
    return scored_df.drop(join_key, threshold_col).withColumn(
        "flagged", F.col("score") >= F.col("threshold")
    )


def _get_sampled_ids(texts: pa.Table, df: DataFrame) -> DataFrame:
    """Return the distinct ids of rows whose text appears in ``texts``, matched by SHA-256 digest."""
    digests = [
        (hashlib.sha256(text.as_buffer()).hexdigest(),) for text in texts["text"]
    ]
    digests_df = F.broadcast(
        create_literal_df(df.sparkSession, digests, "digest string")
    )
    return (
        df.join(digests_df, F.sha2("text", 256) == F.col("digest"), "semi")
        .select("id")
        .distinct()
    )


def _with_score(docs: DataFrame, network: TextCnn, text: str) -> DataFrame:
    return with_arrow_columns(
        docs, lambda texts: [network.scores(texts)], "score double", text
    )


def _count_by_score_bin(scored_df: DataFrame) -> DataFrame:
    return scored_df.groupBy(
        "language", "toxic", F.floor(F.col("score") * SCORE_BINS).alias("step")
    ).count()


def _select_best_thresholds(bin_counts: DataFrame) -> DataFrame:
    """Select the threshold that maximises F1 per language with enough labels; ties go to the nearest to the default."""

    def count_docs(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    is_toxic = F.col("toxic")
    is_flagged = F.col("step") >= F.col("cut")
    candidates = bin_counts.withColumn(
        "cut", F.explode(F.sequence(F.lit(2), F.lit(SCORE_BINS - 1)))
    )
    candidates = candidates.groupBy(
        "language", (F.col("cut") / SCORE_BINS).alias("threshold")
    ).agg(
        F.try_divide(
            2 * count_docs(is_toxic & is_flagged),
            count_docs(is_toxic) + count_docs(is_flagged),
        ).alias("f1"),
        F.least(count_docs(is_toxic), count_docs(~is_toxic)).alias("rarer"),
    )
    eligible_df = candidates.filter(F.col("rarer") >= MIN_LABELS_PER_CLASS)
    sort_key = F.struct(
        "f1", -F.abs(F.col("threshold") - DEFAULT_THRESHOLD), "threshold"
    )
    return eligible_df.groupBy("language").agg(
        F.max_by("threshold", sort_key).alias("threshold")
    )
