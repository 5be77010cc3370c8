"""Connected components of a graph whose edges and nodes may both be too many for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountpulse.sources.storage import storage_root

FEW_EDGES = 1 << 18  # 4 MB, which one task labels at once


def label_nodes(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of the edges between ``a`` and ``b``, and the smallest node that each is connected with."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return nodes, nodes[root]


def _label_few(edges: DataFrame) -> DataFrame:
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [[np.asarray(column) for column in batch.columns] for batch in batches if len(batch)]
        if rows:
            found = label_nodes(*(np.concatenate(column) for column in zip(*rows, strict=True)))
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in found], ["node", "label"])

    return edges.coalesce(1).mapInArrow(label, "node long, label long").repartition("node").checkpoint()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of ``edges`` (columns ``a`` and ``b``): nodes are connected if they have the same ``label``.

    In each round every node joins its smallest neighbour and the graph shrinks to
    the nodes that others have joined, until so few edges are left that one task can
    label their nodes. Node ids should be hashes: along sorted ids few nodes would merge
    at a time. The tables of each round are checkpointed, on the way down and on the way
    back up, so no plan grows with the number of rounds.
    """
    storage_root(edges.sparkSession)
    edges = edges.select("a", "b").where("a <> b").distinct().checkpoint()
    rounds = []
    while edges.count() > FEW_EDGES:
        both = edges.union(edges.select("b", "a"))
        joined = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
        joined = joined.select("node", F.least("node", "least").alias("label")).checkpoint()
        rounds.append(joined)
        left = joined.select(F.col("node").alias("a"), F.col("label").alias("new_a"))
        right = joined.select(F.col("node").alias("b"), F.col("label").alias("new_b"))
        edges = edges.join(left, "a").join(right, "b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
        edges = edges.where("a <> b").distinct().checkpoint()
    labels = _label_few(edges)
    while rounds:
        later = labels.select(F.col("node").alias("label"), F.col("label").alias("last"))
        labels = rounds.pop().join(later, "label", "left").select("node", F.coalesce("last", "label").alias("label")).checkpoint()
    return labels
