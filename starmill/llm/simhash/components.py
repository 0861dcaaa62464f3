"""Distributed connected components, using the alternating large-star/small-star algorithm of Kiveris et al.

Edges point from a ``node`` to a smaller ``parent``. The small-star step runs union-find over a task's whole batch
of edges, which contracts more than processing each node's neighbourhood separately. No step collects an entire
component, or all children of a root, into a single task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull

from starmill.llm.support.files import materialize_compacted
from starmill.llm.support.tasks import map_partitions, rebatch_by_group
from starmill.operators.joins import skew_aware_join

EDGES_SCHEMA = "node long, parent long"


class UnionFind:
    """Vectorized union-find over an array of values. Equal values map to the same node."""

    def __init__(self, values: np.ndarray):
        self._values, self._nodes = np.unique(values, return_inverse=True)
        self._roots = np.arange(len(self._values))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union the nodes at each pair of positions in the input array."""
        left = self._roots[self._nodes[left]]
        right = self._roots[self._nodes[right]]
        while (roots_differ := left != right).any():
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents
            left = self._roots[left]
            right = self._roots[right]

    def edges(self) -> pa.RecordBatch:
        """Return an edge from each non-root node to the smallest node in its component."""
        parents = self._values[self._roots]
        has_parent = parents != self._values
        return pa.record_batch(
            {"node": self._values[has_parent], "parent": parents[has_parent]}
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a materialized table of every non-root ``node``, with its component's smallest node as ``parent``."""
    while True:
        # Deduplicate first: many tasks emit the same edge, especially in dense components.
        sorted_edges = edges.distinct().repartition("node").sortWithinPartitions("node")
        edges = materialize_compacted(
            map_partitions(sorted_edges, _contract_edges, EDGES_SCHEMA)
        )
        has_multiple_parents = F.max("parent") > F.min("parent")
        parents = materialize_compacted(
            edges.groupBy("node").agg(
                F.min("parent").alias("parent"), has_multiple_parents.alias("forks")
            )
        )
        grandparents = parents.select(
            col("node").alias("parent"), col("parent").alias("grandparent")
        )
        joined_df = skew_aware_join(edges, grandparents, ["parent"], "left")
        if (
            parents.filter("forks").isEmpty()
            and joined_df.filter(isnotnull("grandparent")).isEmpty()
        ):
            return parents.drop("forks")
        edges = joined_df.select(
            "node", coalesce("grandparent", "parent").alias("parent")
        )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, "node"):
        union_find = UnionFind(np.concatenate([batch["node"], batch["parent"]]))
        union_find.link(np.arange(len(batch)), np.arange(len(batch), 2 * len(batch)))
        yield union_find.edges()
