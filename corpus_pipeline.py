"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the corpus tables. All but
the last return the ``documents`` schema. Null, empty and duplicate rows are handled as documented by each operator,
and extra columns are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import packing, queries
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.personal_data import redact
from tallyhouse.llm.quality import fit_quality, score_quality
from tallyhouse.llm.toxicity import score_toxicity
from tallyhouse.runtime.workspace import stage

OUTPUT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the documents and keep those that pass. Null and empty texts are dropped."""
    return (
        score_quality(docs.select(OUTPUT_COLUMNS), fit_quality(docs))
        .filter("kept")
        .select(OUTPUT_COLUMNS)
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents below their language's toxicity threshold, using a classifier trained on the corpus labels."""
    scored_df = score_toxicity(
        docs.select(OUTPUT_COLUMNS), queries.train_toxicity_model(spark, sf_dir)
    )
    return scored_df.filter(~F.col("flagged")).select(OUTPUT_COLUMNS)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs.select(OUTPUT_COLUMNS))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with entity-type placeholders and recompute ``n_chars`` for the redacted texts."""
    n_chars = F.when(F.size("spans") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return (
        redact(docs.select(OUTPUT_COLUMNS))
        .withColumn("n_chars", n_chars)
        .select(OUTPUT_COLUMNS)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a training sequence."""
    packed_df = packing.pack_pieces(
        queries.build_training_pieces(docs),
        queries.SEQUENCE_LENGTH,
        packing.estimate_packing_partitions(docs),
    )
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality", drop_junk),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each result is written to shared storage and read by the next stage."""
    docs = queries.read_documents(spark, sf_dir)
    for stage_name, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir), stage_name)
    return docs
