"""Partitioning by compute cost, for workloads where row size in bytes is a poor estimate of that cost."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# Maximum row count for broadcasting a narrow table of keys and numeric columns.
BROADCAST_ROW_THRESHOLD = 500_000

# Grouping keys are hashed into this many buckets to bound the statistics collected to the driver.
NUM_WORK_BUCKETS = 1021


def get_parallelism(df: DataFrame) -> int:
    """Return the number of tasks the cluster runs concurrently."""
    return df.sparkSession.sparkContext.defaultParallelism


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Hint a broadcast join if the narrow table `df` has few rows, otherwise a sort-merge join with no broadcast."""
    return df.hint("broadcast" if row_count <= BROADCAST_ROW_THRESHOLD else "merge")


def add_salt(df: DataFrame, id_expr: str) -> DataFrame:
    """Add a `_salt` column that splits any group into as many buckets as there are shuffle partitions."""
    return df.withColumn(
        "_salt", expr(f"int(pmod(xxhash64({id_expr}), {get_shuffle_partitions(df)}))")
    )


def repartition_if_small(
    df: DataFrame, source_df: DataFrame | None = None
) -> DataFrame:
    """Repartition a scan with too few splits so expensive work uses every core. Larger scans are not shuffled.

    If `df` is more than a filtered scan, pass its underlying scan as `source_df`.
    """
    num_splits = (df if source_df is None else source_df).rdd.getNumPartitions()
    return (
        df.repartition(get_parallelism(df))
        if num_splits * 2 <= get_parallelism(df)
        else df
    )


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` for expensive work, with an explicit partition count to prevent coalescing.

    Adaptive query execution (AQE) coalesces small partitions regardless of their processing time. It
    may still do so if `df` has just been shuffled by the same keys.
    """
    return df.repartition(max(get_parallelism(df), get_shuffle_partitions(df)), *keys)


def repartition_by_group_id(
    df: DataFrame, group_col: str, num_groups: int
) -> DataFrame:
    """Assign groups to partitions round-robin by the zero-based int `group_col`, more evenly than hashing."""
    return df.repartitionById(
        max(1, min(num_groups, max(get_parallelism(df), get_shuffle_partitions(df)))),
        group_col,
    )


def coalesce_splits(df: DataFrame, splits_per_task: int) -> DataFrame:
    """Coalesce a scan to at most `splits_per_task` splits per task, in full task waves and without a shuffle."""
    parallelism = get_parallelism(df)
    return df.coalesce(
        parallelism
        * max(1, math.ceil(df.rdd.getNumPartitions() / splits_per_task / parallelism))
    )


def repartition_by_cost(
    df: DataFrame, id_expr: str, group_expr: str, work: str, task_work: float
) -> DataFrame:
    """Repartition `df` so each task gets rows from one `group_expr` hash bucket, costing at most about `task_work`.

    `work` is a SQL expression for the cost of a row. Each bucket gets tasks in proportion to its cost,
    so common groups are spread over many tasks and rare ones are not fragmented into tiny batches.
    """
    bucketed = df.withColumn(
        "_class", expr(f"pmod(xxhash64({group_expr}), {NUM_WORK_BUCKETS})")
    )
    bucket_stats = (
        bucketed.groupBy("_class")
        .agg(expr("count(*) AS rows"), expr(f"sum(double({work})) AS work"))
        .collect()
    )
    if not bucket_stats:
        return df
    task_counts = {
        bucket: min(bucket.rows, max(1, math.ceil(bucket.work / task_work)))
        for bucket in sorted(bucket_stats)
    }
    # Assign cores that would be idle in the last task wave to the buckets with the longest tasks.
    for _ in range(-sum(task_counts.values()) % get_parallelism(df)):
        task_counts[
            max(
                task_counts,
                key=lambda bucket: (
                    task_counts[bucket] < bucket.rows,
                    bucket.work / task_counts[bucket],
                ),
            )
        ] += 1
    when_clauses = (
        f"WHEN {bucket['_class']} THEN {offset} + pmod(xxhash64({id_expr}), {num_tasks})"
        for (bucket, num_tasks), offset in zip(
            task_counts.items(), accumulate(task_counts.values(), initial=0)
        )
    )
    partition_id = expr(f"int(CASE _class {' '.join(when_clauses)} END)")
    return bucketed.repartitionById(sum(task_counts.values()), partition_id).drop(
        "_class"
    )
