"""Rank and index rows without shuffling an entire group into a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import expr, row_number

from impasto.runtime.partitions import broadcast_if_small, get_shuffle_partitions
from impasto.runtime.workspace import checkpoint_with_metrics


def _partition_clause(key_cols: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(key_cols)}" if key_cols else ""


def rank_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per key, ordered by `order_cols` descending with nulls last."""
    order_sql = ", ".join(f"{column} DESC" for column in order_cols)
    return df.withColumn(
        output_col,
        expr(f"row_number() OVER ({_partition_clause(key_cols)} ORDER BY {order_sql})"),
    )


def top_row_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the top-ranked row per key. Spark applies the limit before the shuffle, so hot keys are cheap."""
    return (
        rank_per_key(df, key_cols, order_cols, "_rank")
        .filter("_rank = 1")
        .drop("_rank")
    )


def first_rows(df: DataFrame, limit: int) -> DataFrame:
    """Return the first `limit` rows sorted by all columns, nulls last, with a 1-based `row_no`."""
    order_cols = [
        expr(f"`{name.replace('`', '``')}`").asc_nulls_last() for name in df.columns
    ]
    top_rows = df.orderBy(order_cols).limit(limit)
    return top_rows.select(
        row_number().over(Window.orderBy(order_cols)).alias("row_no"), "*"
    )


def _range_offset_sql(group_cols: Sequence[str]) -> str:
    """Return SQL for the total row count of the group's preceding ranges. Expects one input row per range."""
    return f"sum(_rows) OVER ({_partition_clause(group_cols)} ORDER BY _range) - _rows"


def add_sorted_index(
    df: DataFrame, order_col: str, output_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a 0-based index within each group, ordered by `order_col` ascending.

    Rows are range-partitioned and numbered within each partition, so only per-range counts go through
    a window. `df` is scanned twice, once to sample the range boundaries.
    """
    partitioned, metrics = checkpoint_with_metrics(
        df.repartitionByRange(*group_cols, order_col)
        .sortWithinPartitions(*group_cols, order_col)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _serial",
        ),
        ranges=f"approx_count_distinct(xxhash64({', '.join([*group_cols, '_range'])}), 0.2)",
    )
    offsets = (
        partitioned.groupBy(*group_cols, "_range")
        .agg(expr("count(*) AS _rows"), expr("min(_serial) AS _first"))
        .selectExpr(
            *group_cols, "_range", f"{_range_offset_sql(group_cols)} - _first AS _shift"
        )
    )
    numbered = partitioned.join(
        broadcast_if_small(offsets, metrics["ranges"]), [*group_cols, "_range"]
    )
    return numbered.select(*df.columns, expr(f"_serial + _shift AS {output_col}"))


def add_shuffled_index(
    df: DataFrame,
    random_key: Column,
    tiebreaker: str,
    output_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a 0-based index within each group, in the random order defined by `random_key`.

    The key's leading bits bucket rows into evenly sized ranges, so no sampling is needed. `tiebreaker`
    orders rows with equal keys. `df` is scanned twice, once to count the rows in each range.
    """
    range_bits = get_shuffle_partitions(df).bit_length()
    bucketed = df.withColumn("_key", random_key).selectExpr(
        "*", f"shiftright(_key, {64 - range_bits}) AS _range"
    )
    offsets = (
        bucketed.groupBy(*group_cols, "_range")
        .agg(expr("count(*) AS _rows"))
        .selectExpr(*group_cols, "_range", f"{_range_offset_sql(group_cols)} AS _start")
    )
    row_number_sql = f"row_number() OVER ({_partition_clause([*group_cols, '_range'])} ORDER BY _key, {tiebreaker})"
    # The window leaves rows partitioned and sorted by range, so a sort-merge join avoids reshuffling them.
    numbered = bucketed.withColumn("_within", expr(row_number_sql)).join(
        offsets.hint("merge"), [*group_cols, "_range"]
    )
    return numbered.select(*df.columns, expr(f"_start + _within - 1 AS {output_col}"))
