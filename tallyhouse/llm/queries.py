"""Queries that apply each operator to a full table, using the corpus preparation settings.

``data_dir`` contains ``documents``, ``labels``, ``pages`` and ``embeddings`` as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import bpe, packing, personal_data, token_counts
from tallyhouse.llm.exact_search import quantize, top_inner_products
from tallyhouse.llm.near_duplicates import group_near_duplicates
from tallyhouse.llm.neighbours import nearest_neighbours
from tallyhouse.llm.quality import fit_quality, score_quality
from tallyhouse.llm.toxicity import (
    DEFAULT_THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from tallyhouse.llm.url_rules import SiteRule, classify_urls, mine_rules
from tallyhouse.llm.vocabulary import read_ranks, resolve_tokenizer_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 1024
EOS_TOKEN_ID = 2
SITE_RULES = (
    SiteRule("allow", "org", "/"),
    SiteRule("block", "example.org", "/es/"),
    SiteRule("block", "example.org", "/en/1"),
    SiteRule("allow", "com", "/fr/"),
    SiteRule("block", "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning if there are fewer partitions than cores, as text processing is expensive."""
    docs = read_table(spark, data_dir, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    return (
        docs
        if docs.rdd.getNumPartitions() >= num_cores
        else docs.repartition(num_cores)
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, and SHA-256 digests of its token ids and their decoded bytes."""
    ranks = read_ranks(resolve_tokenizer_path(RANK_FILE, tokenizer_dir))
    return bpe.encode(read_documents(spark, data_dir), ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2(bpe.decode("ids", ranks), 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the site rules, falling back to rules mined from the URLs of bad pages.

    Pages are joined to document labels by id. A page is bad if it is labelled toxic or low quality.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    is_bad = F.greatest(F.col("quality") == 0, F.col("toxic") == 1)
    labels_by_page = read_table(spark, data_dir, "labels").groupBy(
        F.col("doc_id").alias("page_id")
    )
    mined_rules = mine_rules(
        pages.join(labels_by_page.agg(F.bool_or(is_bad).alias("bad")), "page_id")
    )
    return classify_urls(pages, SITE_RULES, mined_rules).select(
        "page_id", "host", "path", "rule", "verdict", "mined_rule"
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, k: int = 10, query_stride: int = 100
) -> DataFrame:
    """Find ``k`` nearest neighbours with a k-means tree for each embedding whose id is divisible by ``query_stride``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % query_stride == 0), k
    )


def embedding_top_products(
    spark: SparkSession, data_dir: str, k: int = 20, query_stride: int = 20
) -> DataFrame:
    """Quantize embeddings to 1/64 and find the top ``k`` inner products for each id divisible by ``query_stride``."""
    embeddings = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", quantize("embedding", 64)
    )
    return top_inner_products(
        embeddings, embeddings.filter(F.col("vec_id") % query_stride == 0), k
    )


def token_counts_after_redaction(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count before and after PII redaction, and the number of re-encoded characters."""
    ranks = read_ranks(resolve_tokenizer_path(RANK_FILE, tokenizer_dir))
    counts_df = token_counts.count_tokens(
        read_documents(spark, data_dir).select("doc_id", "text"), ranks
    )
    edits_df = personal_data.find_personal_data(counts_df).withColumns(
        {"edits": personal_data.redaction_edits("spans"), "before": F.col("n_tokens")}
    )
    return token_counts.edit_and_recount(edits_df, ranks).select(
        "doc_id",
        F.col("before").alias("n_tokens"),
        F.size("edits").cast("long").alias("n_edits"),
        F.col("n_tokens").alias("n_tokens_edited"),
        "reencoded_chars",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near-duplicate documents, and flag the one to keep from each group."""
    return group_near_duplicates(read_documents(spark, data_dir))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum in place of its token ids."""
    docs = read_documents(spark, data_dir)
    pieces = build_training_pieces(docs, tokenizer_dir).drop("ids")
    return packing.pack_pieces(
        pieces, SEQUENCE_LENGTH, packing.estimate_packing_partitions(docs)
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-kind counts and a digest of each document's plain PII matches, and all spans including obfuscated ones."""

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(plain_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    plain_spans = F.filter("spans", lambda span: ~span["disguised"])
    return personal_data.find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, personal_data.PII_DETECTORS),
        F.sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        (F.size("spans") - F.size(plain_spans)).cast("long").alias("n_disguised"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predictions at the fixed and per-language thresholds, and holdout flag."""
    return score_toxicity(
        read_documents(spark, data_dir), train_toxicity_model(spark, data_dir)
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "flagged",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's weakly supervised quality score and whether it passes the threshold."""
    docs = read_documents(spark, data_dir)
    return score_quality(docs, fit_quality(docs)).select(
        "doc_id", "score", "posterior", "kept"
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labelled documents, holding out a quarter for evaluation."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces that fit a training sequence, each with its ``ids`` and their checksum."""
    tokenizer = packing.read_tokenizer(
        resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    )
    return packing.tokenize_and_split(
        docs, tokenizer, SEQUENCE_LENGTH, EOS_TOKEN_ID
    ).withColumn("ids_crc32", F.crc32("ids"))


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
