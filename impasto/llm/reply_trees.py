"""Root-to-leaf paths of reply trees, computed by pointer jumping with self-joins on ids only.

Each join doubles the distance to a message's ancestor and accumulates the scores along the path. A tree of
depth `d` therefore takes about log2(d) joins to rank its leaves, and as many to expand the selected paths.
No step collects a whole tree, and join inputs are materialized so that AQE can split skewed parent keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql.functions import col, count, desc, row_number

from impasto.runtime.folders import Folder
from impasto.runtime.workspace import materialize, temp_folder


def _ancestor_tables(edges: DataFrame, folder: Folder) -> list[DataFrame]:
    """Build tables where table `k` maps each `node` to its 2^k-th ancestor, `above`, or null if it has none.

    `depth` and `score` are cumulative. Iteration stops once no additional node can reach its root. Nodes
    with a non-null `above` in the last table lead to a cycle or a missing parent.
    """
    tables, n_resolved = [], 0
    while True:
        counts = Observation()
        table = materialize(
            edges.observe(
                counts, count("*").alias("nodes"), count("above").alias("open")
            ),
            folder,
        )
        tables.append(table)
        n_nodes = counts.get.get("nodes", 0)
        n_unresolved = counts.get.get("open", 0)
        if not n_unresolved or n_nodes - n_unresolved == n_resolved:
            return tables
        n_resolved = n_nodes - n_unresolved
        ancestors = table.toDF("above", "next", "more_depth", "more_score")
        extended_edges = (
            table.filter("above IS NOT NULL")
            .join(ancestors, "above")
            .selectExpr(
                "node",
                "next AS above",
                "depth + more_depth AS depth",
                "score + more_score AS score",
            )
        )
        edges = extended_edges.unionByName(table.filter("above IS NULL"))


def best_paths(edges: DataFrame, max_branches: int | None) -> DataFrame:
    """Return the nodes on the top `max_branches` paths of each conversation, or on all paths if it is None.

    `edges` has one row per `node`, a struct of `conv_id` and `message_id`, with its `score` and its parent in
    `above`. Paths are ranked by descending mean score, then descending length, then leaf id. The result has
    the `node`, the path's 1-based `branch`, `path_score` and `depth`, and the node's 0-based `position`.
    """
    with temp_folder(edges.sparkSession) as folder:
        tables = _ancestor_tables(
            edges.selectExpr("node", "above", "1L AS depth", "score"), folder
        )
        parents = (
            tables[0].filter("above IS NOT NULL").selectExpr("above AS node").distinct()
        )
        leaves = tables[-1].filter("above IS NULL").join(parents, "node", "left_anti")
        rank_window = Window.partitionBy("node.conv_id").orderBy(
            desc("path_score"), desc("depth"), "node"
        )
        # With a limit, Spark keeps only each task's top-ranked leaves before the shuffle.
        paths = (
            leaves.withColumn("path_score", col("score") / col("depth"))
            .withColumn("branch", row_number().over(rank_window))
            .filter("true" if max_branches is None else col("branch") <= max_branches)
            .selectExpr(
                "node", "branch", "path_score", "depth", "depth - 1 AS position"
            )
        )
        paths = materialize(paths, folder)
        for level, table in enumerate(tables[:-1]):
            ancestors = paths.join(
                table.filter("above IS NOT NULL").select("node", "above"), "node"
            ).selectExpr(
                "above AS node",
                "branch",
                "path_score",
                "depth",
                f"position - {1 << level} AS position",
            )
            paths = paths.unionByName(materialize(ancestors, folder))
        return materialize(paths)
