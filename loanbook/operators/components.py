"""Connected components by iterative local contraction.

Each task finds the components of its local edges and assigns each a root. When tasks assign
different roots to the same node, edges between those roots form a smaller graph for the next
iteration. Roots are chosen by a hash of the node, so even a long chain of consecutive ids shrinks
by a constant factor per iteration. Edges are partitioned by both endpoints, so the edges of a
high-degree node are spread across all tasks and no component has to fit in a single task.
"""

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.operators.joins import lookup_join
from loanbook.workspace import checkpoint

# Arrow batches hold 10,000 rows by default, so a task keeps about two million edges in memory.
BATCHES_PER_CHUNK = 200
EDGES_PER_TASK = 200_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` of the undirected edges ``(a, b)`` with its ``component``.

    Nodes are non-null 64-bit integers. The label is one of the component's own nodes.
    """
    levels, edges = [], edges.distinct()
    while True:
        # A node has at most one row per chunk of edges, which bounds its window partition size.
        parent = F.min("root").over(Window.partitionBy("node"))
        roots = _find_local_roots(edges, seed=len(levels))
        level = checkpoint(roots.withColumn("parent", parent).distinct())
        levels.append(
            level.filter(F.col("root") == F.col("parent")).select("node", "parent")
        )
        conflicts = level.filter(F.col("root") != F.col("parent"))
        if not (conflict_count := conflicts.count()):
            break
        # Coalesce so that each task has enough edges for local contraction to make progress.
        edges = conflicts.select(
            F.col("root").alias("a"), F.col("parent").alias("b")
        ).distinct()
        edges = edges.coalesce(math.ceil(conflict_count / EDGES_PER_TASK))

    labels = levels.pop().toDF("node", "component")
    for level in reversed(levels):
        relabelled = lookup_join(
            level,
            labels.toDF("parent", "component"),
            "parent",
            "left",
            spread_by="node",
        )
        component = F.coalesce("component", "parent").alias("component")
        labels = checkpoint(relabelled.select("node", component))
    return labels


def _find_local_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Return ``(node, root)`` for the connected components within each chunk of ``edges``."""

    def union_find(chunk: pa.Table) -> pa.RecordBatch:
        a, b, rank_a, rank_b = (column.to_numpy() for column in chunk.columns)
        nodes, indices, inverse = np.unique(
            np.append(a, b), return_index=True, return_inverse=True
        )
        rank_order = np.argsort(np.append(rank_a, rank_b)[indices], kind="stable")
        nodes = nodes[rank_order]
        left, right = np.argsort(rank_order)[inverse].reshape(2, -1)
        # Link each root to its lowest-ranked adjacent root, apply path compression, and repeat.
        root = np.arange(len(nodes))
        while (unmerged := root[left] != root[right]).any():
            left = root[left[unmerged]]
            right = root[right[unmerged]]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(root, root[root]):
                root = root[root]
        return pa.record_batch([nodes, nodes[root]], names=["node", "root"])

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
            yield union_find(pa.Table.from_batches(chunk))

    ranks = [
        F.xxhash64(endpoint, F.lit(seed)).alias(f"rank_{endpoint}") for endpoint in "ab"
    ]
    # Sort so that chunks are deterministic if Spark recomputes a partition after executor loss.
    ranked = edges.sortWithinPartitions("a", "b").select("a", "b", *ranks)
    return ranked.mapInArrow(process_partition, "node long, root long")
