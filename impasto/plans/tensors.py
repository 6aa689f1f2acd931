"""Jobs that build, validate, upsert and read tensor tables."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

from impasto.functions.tensors import channels_first, sum_of_squares
from impasto.plans.pictures import read_flat_images, read_image_files
from impasto.runtime.folders import Location
from impasto.runtime.workspace import resolve_output_folder
from impasto.sources.tables import read_table
from impasto.sources.tensor_tables import (
    IngestedTensorTable,
    ScannedTensorTable,
    build_ingest_report,
    filter_valid_tensors,
    write_tensors,
)

# Scans at or after this timestamp belong to the tensor table's incremental load.
INCREMENTAL_LOAD_CUTOFF = datetime(2025, 3, 1, tzinfo=UTC)

TENSOR_STATUS_SQL = """
SELECT *, CASE WHEN height IS NULL OR width IS NULL OR channels IS NULL OR pixels IS NULL THEN 'missing'
               WHEN channels != 3 OR least(height, width) <= 0 THEN 'shape'
               WHEN len(pixels) != height::HUGEINT * width * 3 THEN 'shape'
               WHEN len(list_filter(pixels, lambda v: abs(v) <= 1)) < len(pixels) THEN 'range'
               ELSE 'stored' END AS status
FROM train_tensors
"""


def read_valid_tensors(spark: SparkSession, data_dir: Location) -> DataFrame:
    return filter_valid_tensors(read_table(spark, data_dir, "train_tensors"))


def ingest_image_folder(
    spark: SparkSession, data_dir: Location, output: Location | None = None
) -> DataFrame:
    """Ingest the image folder into a Parquet table of 256x256 tensors and return a per-file report."""
    table = IngestedTensorTable(spark, resolve_output_folder(spark, output, "tensors"))
    table.write(read_image_files(spark, data_dir))
    return build_ingest_report(table.files())


def tensor_write(
    spark: SparkSession, data_dir: Location, output: Location | None = None
) -> DataFrame:
    """Write valid tensors, quarantine invalid ones by reason, and build a per-tensor report from the written data."""
    written = write_tensors(
        read_table(spark, data_dir, "train_tensors"),
        resolve_output_folder(spark, output, "tensors"),
    )
    return written.selectExpr(
        "tensor_id", "status", "IF(status = 'stored', pixels, NULL) AS pixels"
    ).select(
        "tensor_id",
        "status",
        expr("bigint(array_size(pixels)) AS value_count"),
        sum_of_squares("pixels").alias("sum_squares"),
    )


TENSOR_WRITE_SQL = f"""
SELECT tensor_id, status, CASE WHEN status = 'stored' THEN len(pixels) END AS value_count,
       CASE WHEN status = 'stored' THEN list_sum(list_transform(pixels, lambda v: v::DOUBLE * v)) END AS sum_squares
FROM ({TENSOR_STATUS_SQL})
"""


def tensor_scan(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Read the valid tensors in the channels-first (CHW) layout that a network expects."""
    return read_valid_tensors(spark, data_dir).select(
        "tensor_id", "height", "width", channels_first("pixels").alias("chw")
    )


TENSOR_SCAN_SQL = f"""
SELECT tensor_id, height, width, pixels[1:-1:3] || pixels[2:-1:3] || pixels[3:-1:3] AS chw
FROM ({TENSOR_STATUS_SQL}) WHERE status = 'stored'
"""


def tensor_upsert(
    spark: SparkSession,
    data_dir: Location,
    output: Location | None = None,
    cutoff: datetime = INCREMENTAL_LOAD_CUTOFF,
) -> DataFrame:
    """Load scans from before `cutoff` into a tensor table, upsert the later ones, and report the action per origin."""
    scans = read_flat_images(spark, data_dir).drop("file_name")
    is_incremental = coalesce(col("scanned_at") >= cutoff, lit(False))
    table = ScannedTensorTable(
        spark, resolve_output_folder(spark, output, "scanned-tensors")
    )
    usable_scans = table.list_usable(scans)
    table.merge(scans.filter(~is_incremental), usable_scans.filter(~is_incremental))
    table.merge(scans.filter(is_incremental), usable_scans.filter(is_incremental))

    action_expr = "CASE WHEN min(later) THEN 'inserted' WHEN max(later) THEN 'updated' ELSE 'kept' END AS action"
    actions = (
        usable_scans.withColumn("later", is_incremental)
        .groupBy("origin")
        .agg(expr(action_expr))
    )
    merged = table.read().join(actions, "origin")
    return merged.selectExpr(
        "origin", "image_id", "action", "(mean_r + mean_g + mean_b) / 3 AS mean_value"
    )
