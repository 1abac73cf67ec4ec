"""Distributed connected components for graphs that do not fit on a single machine."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.scratch import StagingWriter
from tallyhouse.runtime.workspace import stage

BATCHES_PER_CONTRACTION = 100


def connected_components(
    edges_df: DataFrame, materialize: StagingWriter = stage
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node id in its component.

    ``edges_df`` has two long columns. Each iteration relabels both endpoints of every edge with their smallest
    neighbors, roughly halving all path lengths, and is materialized. High-degree nodes are only grouped in
    aggregations and joins, where Spark mitigates skew through partial aggregation and partition splitting.
    """
    pairs_df = edges_df.toDF("first", "second")
    while True:
        contracted_df = materialize(
            pairs_df.distinct().mapInArrow(_contract_edges, "node long, root long"),
            "edges",
        )
        parents_df = materialize(
            contracted_df.groupBy("node").agg(F.min("root")), "parents"
        )
        joined_df = contracted_df.join(parents_df.toDF("node", "of_node"), "node").join(
            parents_df.toDF("root", "of_root"), "root", "left"
        )
        relabeled_df = materialize(
            joined_df.withColumn("of_root", F.coalesce("of_root", "root")),
            "moved-edges",
        )
        if relabeled_df.filter("of_node != root OR of_root != root").isEmpty():
            return contracted_df
        larger_endpoint = F.explode(F.array("node", F.greatest("of_node", "of_root")))
        pairs_df = relabeled_df.select(
            larger_endpoint.alias("first"),
            F.least("of_node", "of_root").alias("second"),
        )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each bounded chunk of edges into star graphs with the same connectivity."""
    while chunk := list(islice(batches, BATCHES_PER_CONTRACTION)):
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = np.arange(len(nodes))
        pairs = node_indices.reshape(2, -1)
        while (pairs := pairs[:, pairs[0] != pairs[1]]).size:
            np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
            while (roots != roots[roots]).any():
                roots = roots[roots]
            pairs = roots[pairs]
        is_non_root = nodes[roots] != nodes
        yield pa.record_batch(
            {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}
        )
