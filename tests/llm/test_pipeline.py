"""End-to-end pipeline tests on a corpus with injected test cases. All insults and identifiers are synthetic."""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tallyhouse.llm.queries import TOKENIZER_FILE
from tallyhouse.llm.vocabulary import resolve_tokenizer_path
from tallyhouse.runtime.tables import create_literal_df
from tests.llm.support import junk, prose, replace_random_words
from tests.support import refusing_plans_with


def store(spark, output_dir, rows, labels) -> str:
    docs_df = create_literal_df(spark, rows, "doc_id long, text string")
    extra_columns = [
        "CAST(NULL AS string) AS lang",
        "'web' AS source",
        "bigint(length(text)) AS n_chars",
        "0 AS kept",
    ]
    docs_df.selectExpr("*", *extra_columns).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    create_literal_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return str(output_dir)


def test_packs_only_clean_redacted_deduplicated_documents(spark, tmp_path):
    clean = {doc_id: prose(doc_id) for doc_id in range(200)} | {
        200: f"{prose(200)} kim [at] mail [dot] test"
    }
    toxic = {
        doc_id: replace_random_words(prose(doc_id), ["grubwit", "snorkface"], doc_id)
        for doc_id in range(300, 380)
    }
    duplicates = {500: clean[5], 501: replace_random_words(clean[6], ["changed"], 0)}
    low_quality = {doc_id: junk(doc_id) for doc_id in range(400, 440)} | {
        440: None,
        441: "",
    }
    rows = [
        *(clean | toxic | duplicates | low_quality).items(),
        (7, clean[7]),
        (None, clean[8]),
        *[(None, prose(600))] * 2,
    ]
    labels = [
        *[(doc_id, 0) for doc_id in range(150)],
        *[(doc_id, 1) for doc_id in range(300, 360)],
    ]
    with refusing_plans_with(
        ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]
    ):
        pieces = corpus_pipeline.run(
            spark, store(spark, tmp_path, rows, labels)
        ).collect()

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILE))
    decoded_texts = {
        row.doc_id: tokenizer.decode(np.frombuffer(row.ids, "<u4")[:-1].tolist())
        for row in pieces
    }
    assert decoded_texts == clean | {
        200: f"{prose(200)} [EMAIL]",
        None: prose(600),
    } and len(pieces) == len(decoded_texts)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, store(spark, tmp_path, [], [])).collect() == []
