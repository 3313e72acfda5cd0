"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every task finds the components of its local edges, and every node then merges into
the lowest-ranked root that any task found for it. Ranks are rehashed in each iteration, so the graph
shrinks by a constant factor on average, regardless of its diameter. The edges of a high-degree node
may span any number of partitions. Once the graph fits in one chunk, a single task finishes it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import min_by

from forecourt.operators.frames import skew_aware_join
from forecourt.runtime import materialize

EDGES_PER_CHUNK = 1_000_000

Batches = Iterator[pa.RecordBatch]


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each `node` of the undirected edges `(a, b)` with its `component`, the id of one member node."""
    contractions = []
    for iteration in count():
        edges = materialize(edges, "edges")
        num_chunks = max(math.ceil(edges.count() / edges_per_chunk), 1)
        ranked = edges.coalesce(num_chunks).selectExpr(
            "a", "b", f"xxhash64(a, {iteration})", f"xxhash64(b, {iteration})"
        )
        local_roots = ranked.mapInArrow(
            _make_partition_solver(edges_per_chunk), "node long, root long, rank long"
        )
        roots = materialize(local_roots, "components")
        if num_chunks == 1:
            break
        mapping = roots.groupBy("node").agg(min_by("root", "rank").alias("component"))
        contractions.append(mapping)
        edges = (
            skew_aware_join(
                roots.join(mapping.toDF("node", "a"), "node"),
                mapping.toDF("root", "b"),
                ["root"],
            )
            .filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )

    labels = roots.selectExpr("node", "root AS component")
    for contraction in reversed(contractions):
        relabelled = skew_aware_join(
            contraction, labels.toDF("component", "later"), ["component"], "left"
        )
        labels = relabelled.selectExpr(
            "node", "coalesce(later, component) AS component"
        )
    return labels


def _make_partition_solver(edges_per_chunk: int) -> Callable[[Batches], Batches]:
    """Build the `mapInArrow` function as a closure, so executors do not need this library installed."""

    def find_roots(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        a, b, rank_a, rank_b = (
            column.to_numpy() for column in pa.Table.from_batches(batches)
        )
        nodes, first_indices, endpoints = np.unique(
            np.r_[a, b], return_index=True, return_inverse=True
        )
        ranks = np.r_[rank_a, rank_b][first_indices]
        by_rank = np.argsort(ranks)
        nodes = nodes[by_rank]
        ranks = ranks[by_rank]
        endpoints = np.argsort(by_rank)[endpoints]

        root = np.arange(len(nodes))
        left, right = np.split(endpoints, 2)
        while len(left):
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while (root != root[root]).any():
                root = root[root]
            roots_differ = root[left] != root[right]
            left = root[left[roots_differ]]
            right = root[right[roots_differ]]
        return pa.record_batch(
            {"node": nodes, "root": nodes[root], "rank": ranks[root]}
        )

    def solve_partition(batches: Batches) -> Batches:
        chunk, num_edges = [], 0
        for batch in batches:
            chunk.append(batch)
            num_edges += batch.num_rows
            if num_edges >= edges_per_chunk:
                yield find_roots(chunk)
                chunk, num_edges = [], 0
        if num_edges:
            yield find_roots(chunk)

    return solve_partition
