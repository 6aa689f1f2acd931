"""Joins for skewed data, where one key, such as a duplicate group, may account for a large fraction of rows.

Adaptive query execution detects skew by compressed size, and duplicates compress so well that it can miss them.
These joins use per-key row counts instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
)

from impasto.llm.corpus import row_key
from impasto.runtime import partitions

# Keys with more rows than this are salted into buckets of about this size.
SHARE_ROWS = 4096

# Only this many of the largest keys are salted, which bounds the broadcast size. Any other key is joined
# unsalted and accounts for at most 1 / MAX_SKEWED_KEYS of the rows.
MAX_SKEWED_KEYS = 100_000


def skew_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Run a salted inner, left or semi join on `key`, spreading each hot key in `skewed_df` across tasks.

    `lookup_df` must have a bounded number of rows per key, as they are replicated for each salt value. Pass
    `sizes`, one row per key with its row count in `skewed_df`, to skip the counting pass.
    """
    count_col, salt_col = (
        f"{prefix}_{uuid.uuid4().hex}" for prefix in ("shares", "share")
    )
    sizes = (skewed_df.groupBy(key).count() if sizes is None else sizes).toDF(
        key, count_col
    )
    hot_keys = (
        sizes.filter(col(count_col) > SHARE_ROWS)
        .orderBy(desc(count_col), key)
        .limit(MAX_SKEWED_KEYS)
    )
    salt_counts = broadcast(
        hot_keys.withColumn(count_col, ceil(col(count_col) / SHARE_ROWS))
    )
    num_salts = coalesce(count_col, lit(1))
    # Salt by partition id: it separates even identical rows and is stable across task retries.
    salted_df = skewed_df.join(salt_counts, key, "left").withColumn(
        salt_col, spark_partition_id() % num_salts
    )
    replicated_df = lookup_df.join(salt_counts, key, "left").withColumn(
        salt_col, explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted_df.drop(count_col)
        .join(replicated_df.drop(count_col), [key, salt_col], how)
        .drop(salt_col)
    )


def join_by_row_key(
    docs: DataFrame, lookup_df: DataFrame, value_count: int
) -> DataFrame:
    """Left join `docs` to `lookup_df`, whose first column holds distinct `row_key` values, adding its other columns.

    Unmatched rows get nulls. `value_count` is the number of small values in `lookup_df`. If it is within the
    broadcast threshold, the texts are not shuffled; otherwise they are shuffled once.
    """
    key_col = f"key_{uuid.uuid4().hex}"
    keyed_docs = docs.withColumn(key_col, row_key())
    lookup_df = lookup_df.toDF(key_col, *lookup_df.columns[1:])
    if value_count <= partitions.BROADCAST_ROW_THRESHOLD:
        return keyed_docs.join(broadcast(lookup_df), key_col, "left").drop(key_col)
    return skew_join(keyed_docs, lookup_df, key_col, "left").drop(key_col)
