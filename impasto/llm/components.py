"""Connected components for graphs too large to fit on one machine.

Each iteration contracts bounded batches of edges into stars within each task, then redirects every edge from
its parent to that parent's smallest parent. These are the small-star and large-star steps of Kiveris et al.
(2014). The number of iterations is roughly logarithmic in the size of the largest component.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from impasto.llm.corpus import rebatch_by_group
from impasto.runtime.folders import Folder
from impasto.runtime.tasks import Batches, map_partitions
from impasto.runtime.workspace import materialize

EDGE_SCHEMA = "node long, parent long"

# Number of edges a task contracts at a time.
EDGES_PER_RUN = 1 << 19


class UnionFind:
    """Disjoint sets over the distinct `values`. `places` maps each input value to its index in sorted `nodes`."""

    def __init__(self, values: np.ndarray) -> None:
        self.nodes, self.places = np.unique(values, return_inverse=True)
        self.roots = np.arange(len(self.nodes))

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing `values[left]` and `values[right]`, pairwise."""
        left = self.places[left]
        right = self.places[right]
        while (unmerged := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[unmerged]]
            right = self.roots[right[unmerged]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def stars(self) -> pa.RecordBatch:
        """Return an edge from every non-root node to its root, the smallest node in its set."""
        non_root = self.roots != np.arange(len(self.nodes))
        return pa.record_batch(
            {"node": self.nodes[non_root], "parent": self.nodes[self.roots[non_root]]}
        )


def connected_components(
    edges: DataFrame, checkpoint_folder: Folder, run_edges: int = EDGES_PER_RUN
) -> DataFrame:
    """Map each node to the smallest node in its component, given edges from a `node` to a smaller `parent`.

    The smallest node itself has no row. Every iteration, including the result, is stored in `checkpoint_folder`.
    """

    def contract_edges(batches: Batches) -> Batches:
        for batch in rebatch_by_group(batches, "node", run_edges):
            union_find = UnionFind(
                np.concatenate([batch["node"].to_numpy(), batch["parent"].to_numpy()])
            )
            union_find.unite(*np.arange(2 * batch.num_rows).reshape(2, -1))
            yield union_find.stars()

    while True:
        sorted_edges = (
            edges.select("node", "parent")
            .repartition("node")
            .sortWithinPartitions("node")
        )
        stars = materialize(
            map_partitions(sorted_edges, contract_edges, EDGE_SCHEMA), checkpoint_folder
        )
        parents = stars.groupBy("node").agg(
            F.min("parent").alias("above"), count("*").alias("parents")
        )
        # Both join sides are materialized, so adaptive query execution can split a skewed parent's rows.
        parents = materialize(
            parents.withColumnRenamed("node", "parent"), checkpoint_folder
        )
        with_grandparents = stars.join(parents, "parent", "left")
        chained_edges = with_grandparents.filter("above IS NOT NULL")
        multi_parent_nodes = parents.filter("parents > 1")
        if (
            chained_edges.select("parent")
            .union(multi_parent_nodes.select("parent"))
            .isEmpty()
        ):
            return stars
        edges = with_grandparents.select(
            "node", coalesce("above", "parent").alias("parent")
        )
