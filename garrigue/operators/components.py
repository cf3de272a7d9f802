"""Connected components by iterative graph contraction."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from garrigue.operators.skew import skew_aware_join
from garrigue.session import materialize, scratch_space

# Maximum number of Arrow batches of edges that a task buffers in memory.
_MAX_BATCHES_PER_MERGE = 128
# Target edges per task. Smaller partitions merge few nodes and only add iterations.
_LINKS_PER_TASK = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with the smallest node id in its ``component``.

    In each iteration, every task runs union-find on its range partition of the edges, so even a
    long chain collapses at once when adjacent nodes have close ids. Local components from different
    tasks that share a node form the much smaller graph for the next iteration.
    """
    with scratch_space(edges.sparkSession) as keep:
        return keep(_contract_edges(edges))


def _contract_edges(edges: DataFrame) -> DataFrame:
    edges = materialize(
        edges.selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct()
    )
    labels = None
    while (n_edges := edges.count()) or labels is None:
        partitioned = edges.repartitionByRange("a", "b").coalesce(
            n_edges // _LINKS_PER_TASK + 1
        )
        local_labels = materialize(
            partitioned.mapInArrow(_merge_locally, "node bigint, piece bigint")
        )
        min_labels = local_labels.groupBy("node").agg(F.expr("min(piece) AS component"))
        conflicts = skew_aware_join(local_labels, min_labels, ["node"], "inner").where(
            "piece != component"
        )
        edges = materialize(
            conflicts.selectExpr("piece AS a", "component AS b").distinct()
        )
        labels = (
            min_labels if labels is None else materialize(_relabel(labels, min_labels))
        )
    return labels


def _relabel(labels: DataFrame, new_labels: DataFrame) -> DataFrame:
    label_mapping = new_labels.selectExpr(
        "node AS component", "component AS merged_into"
    )
    joined = skew_aware_join(labels, label_mapping, ["component"])
    return joined.selectExpr("node", "coalesce(merged_into, component) AS component")


def _merge_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while buffer := list(islice(batches, _MAX_BATCHES_PER_MERGE)):
        edges = pa.Table.from_batches(buffer)
        endpoints = np.concatenate(
            [edges["a"].to_numpy(), edges["b"].to_numpy()]
        ).astype(np.int64)
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = union_edges(np.arange(len(nodes)), *node_indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "piece": nodes[roots]})


def union_edges(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union ``a`` with ``b`` and return each node's new root, the smallest in its component."""
    a, b = roots[a], roots[b]
    while (a != b).any():
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        a, b = roots[a], roots[b]
    return roots
