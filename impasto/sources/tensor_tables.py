"""Parquet tensor tables: image folder ingestion, rescan upserts and validated writes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit

from impasto.functions.tensors import is_valid_image, tensor_status
from impasto.kernels import packing
from impasto.operators.pictures import (
    CHANNEL_MEANS_OUTPUT,
    COMPACT,
    CORNER_MEAN_OUTPUT,
    TENSOR_SIDE,
    preprocess,
)
from impasto.runtime.folders import Location
from impasto.runtime.partitions import repartition_if_small
from impasto.runtime.session import NO_CODEGEN_CONF, use_default_conf
from impasto.runtime.tasks import (
    DerivedBatches,
    derive,
    from_matrix,
    distribute_package,
    to_matrix,
    split_into_uniform_chunks,
    get_element_lengths,
)
from impasto.runtime.workspace import checkpoint, temp_folder
from impasto.sources.files import IMAGE_COLUMNS, decode_image_batches
from impasto.sources.keyed import KeyedTable
from impasto.sources.versions import VersionStore, replace_table

# Each tensor is a blob in a `kernels.packing` format, up to a megabyte at full size. Small row
# groups keep read batches small regardless of reader settings; dictionary encoding and column
# statistics would only add overhead for these blobs.
PACKED_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.row.count.limit": "16",
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary#pixels": "false",
    "parquet.column.statistics.enabled#pixels": "false",
}

# Noisy values rarely repeat, so skip dictionary encoding.
HIGH_ENTROPY_WRITE_OPTIONS = {"parquet.enable.dictionary": "false"}

# Snappy only compresses repeats. Zstandard also entropy-codes the frequent bytes of exponents and clamped values.
TRAJECTORY_WRITE_OPTIONS = {
    **HIGH_ENTROPY_WRITE_OPTIONS,
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

# `height` and `width` refer to the source image. The means are precomputed from the stored tensor,
# so reports do not need to read it.
INGESTED_SCHEMA = """file_name string, height int, width int, side int, pixels binary,
    mean_r double, mean_g double, mean_b double, mean_corner double, status string"""


def build_ingest_rows(images_df: DataFrame, side: int = TENSOR_SIDE) -> DataFrame:
    """Convert decoded images to `INGESTED_SCHEMA`: 'stored' with a compact tensor, or 'rejected' with only a name."""
    flagged_df = images_df.select(IMAGE_COLUMNS).withColumn(
        "is_valid", is_valid_image()
    )
    tensors_df = preprocess(
        flagged_df,
        side,
        [COMPACT, CHANNEL_MEANS_OUTPUT, CORNER_MEAN_OUTPUT],
        on_invalid="keep",
    )
    return tensors_df.selectExpr(
        "file_name",
        "IF(is_valid, height, NULL) AS height",
        "IF(is_valid, width, NULL) AS width",
        f"IF(is_valid, {side}, NULL) AS side",
        "pixels",
        "mean_r",
        "mean_g",
        "mean_b",
        "mean_corner",
        "IF(is_valid, 'stored', 'rejected') AS status",
    )


def expand_tensors(compact_df: DataFrame) -> DataFrame:
    """Convert compact `pixels` to packed float32 values. The column is pruned from queries that do not use it."""

    def expand(pixel_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in pixel_batches:
            for cell in batch:
                yield pa.array(
                    [
                        (
                            packing.pack(packing.unpack(cell.as_buffer()))
                            if cell.is_valid
                            else None
                        )
                    ],
                    pa.binary(),
                )

    distribute_package(compact_df.sparkSession)
    return compact_df.withColumn("pixels", arrow_udf(expand, "binary")("pixels"))


def build_ingest_report(ingested_df: DataFrame) -> DataFrame:
    """Return each file's ingestion status and summary statistics, without reading any tensors."""
    return ingested_df.select(
        "file_name",
        "status",
        "height",
        "width",
        "mean_r",
        "mean_g",
        "mean_b",
        "mean_corner",
    )


class IngestedTensorTable:
    """Tensors ingested from an image folder. Undecodable files are quarantined in a separate partition."""

    def __init__(
        self, spark: SparkSession, location: Location, side: int = TENSOR_SIDE
    ):
        self.versions = VersionStore(spark, location)
        self.side = side

    def write(self, files_df: DataFrame) -> None:
        """Decode files and write them as tensors without a shuffle, replacing any previous output."""
        with temp_folder(files_df.sparkSession) as folder, use_default_conf(
            files_df.sparkSession, NO_CODEGEN_CONF
        ):
            batches = (
                build_ingest_rows(images_df, self.side)
                for images_df in decode_image_batches(files_df, folder)
            )
            self.versions.publish(batches, ["status"], PACKED_WRITE_OPTIONS)

    def write_once(self, load_files: Callable[[], DataFrame]) -> bool:
        """Write unless a committed version exists, in which case `load_files` is not called."""
        needs_write = self.versions.latest() is None
        if needs_write:
            self.write(load_files())
        return needs_write

    def files(self) -> DataFrame:
        """Return one row per file, whether stored or rejected."""
        return expand_tensors(self.versions.read(INGESTED_SCHEMA))

    def compact_tensors(self) -> DataFrame:
        """Return `tensors` in their compact storage format, which operators also accept and is far cheaper to shuffle."""
        return (
            self.versions.read(INGESTED_SCHEMA)
            .filter("status = 'stored'")
            .select("file_name", "side", "pixels")
        )

    def tensors(self) -> DataFrame:
        """Return `file_name`, `side` and packed channel-last `pixels` for every stored image."""
        return expand_tensors(self.compact_tensors())


def _filter_valid_scans(scans_df: DataFrame) -> DataFrame:
    return scans_df.filter("origin IS NOT NULL").filter(is_valid_image())


class ScannedTensorTable(KeyedTable):
    """A table holding the tensor of the latest valid scan for each origin."""

    def __init__(
        self, spark: SparkSession, location: Location, side: int = TENSOR_SIDE
    ):
        super().__init__(
            spark,
            location,
            ["origin"],
            ["scanned_at", "image_id"],
            PACKED_WRITE_OPTIONS,
        )
        self.side = side

    def read(self) -> DataFrame:
        """Return the current rows, with packed channel-last `pixels`."""
        return expand_tensors(super().read())

    def list_usable(self, scans_df: DataFrame) -> DataFrame:
        """Return the origin, time and ID of scans valid for `merge`, checkpointed because validation reads all pixels."""
        return checkpoint(
            _filter_valid_scans(scans_df).select(*self.keys, *self.recency)
        )

    def merge(self, scans_df: DataFrame, keys_df: DataFrame | None = None) -> None:
        """Upsert flattened scans, converting only those that become current. Invalid rescans are ignored.

        Pass the `list_usable` result for exactly these scans as `keys_df` to read them once instead of twice.
        """
        changes_df = repartition_if_small(
            self.changes(_filter_valid_scans(scans_df), keys_df), scans_df
        )
        tensors_df = preprocess(changes_df, self.side, [COMPACT, CHANNEL_MEANS_OUTPUT])
        self.upsert(
            tensors_df.drop("nchannels", "mode").withColumn("side", lit(self.side))
        )


def unpack_tensors(tensors_df: DataFrame) -> DataFrame:
    """Turn packed `pixels` into `array<float>`, for use with Spark's array functions."""

    def unpack_batch(batch: pa.RecordBatch) -> DerivedBatches:
        for _, chunk in split_into_uniform_chunks(
            batch, get_element_lengths(batch["pixels"])
        ):
            yield chunk, [from_matrix(to_matrix(chunk["pixels"]))]

    return derive(tensors_df, unpack_batch, "pixels array<float>", drops=["pixels"])


def filter_valid_tensors(tensors_df: DataFrame) -> DataFrame:
    """Keep the rows that are complete RGB tensors with values in [-1, 1]."""
    return tensors_df.filter(tensor_status() == "stored")


def write_tensors(tensors_df: DataFrame, location: Location) -> DataFrame:
    """Write tensors partitioned by validation `status`, and return all rows as read back.

    The `status=stored` partition holds the valid tensors. The others hold rejected rows, by reason.
    """
    return replace_table(
        tensors_df.withColumn("status", tensor_status()),
        location,
        partition_by=["status"],
    )
