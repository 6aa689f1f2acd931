"""Distributed file I/O: list and read folders, decode images, and write files from a DataFrame.

Both `read_folder` and `list_archive_files` return a DataFrame with `file_name`, `size_bytes` and `content`.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr
from pyspark.sql.types import StructType

from impasto.functions.names import is_visible_nonempty_file, uri_file_name
from impasto.kernels.formats import Encoding, examine
from impasto.kernels.pixels import encode_png
from impasto.runtime.folders import Folder, Location
from impasto.runtime.partitions import coalesce_splits, repartition_by_keys
from impasto.runtime.session import use_default_conf
from impasto.runtime.tasks import Batches, map_partitions
from impasto.runtime.workspace import (
    checkpoint,
    union_via_disk,
    create_session_temp_folder,
)
from impasto.sources.shelves import (
    DRIVER_LISTING_CONF,
    stage_files,
    scanned_file_relative_path,
)
from impasto.sources.tables import FILE_STREAM_OPTIONS

logger = logging.getLogger(__name__)

# Spark packs about 32 small files into a split. Coalescing eight splits amortizes task startup and
# avoids writing small tensor files.
SPLITS_PER_TASK = 8

IMAGE_COLUMNS = ["file_name", "height", "width", "nchannels", "mode", "data"]

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_ENCODING_SCHEMA = (
    "format string, colour string, bits int, progressive boolean, subsampled boolean"
)


def read_folder(spark: SparkSession, location: Location) -> DataFrame:
    """Read the files in a folder, or a single file, skipping empty files, hidden files and subfolders.

    One task streams the listing, which is checkpointed to shared storage. Only queries that use `content` open files.
    """
    folder = Folder.at(spark, location)
    single_file = (
        None if (size := folder.file_size()) is None else [(folder.name, size)]
    )
    folder = folder.parent if single_file else folder

    def list_files(batches: Batches) -> Batches:
        for _ in batches:
            for entries in batched(single_file or folder.files(), 10_000):
                yield pa.record_batch(list(zip(*entries)), ["file_name", "size_bytes"])

    def read(name_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for names in name_batches:
            for name in names.to_pylist():
                with folder.open_input(name) as file:
                    yield pa.array([file.read()], pa.binary())

    listing_df = map_partitions(
        spark.range(1, numPartitions=1),
        list_files,
        "file_name string, size_bytes bigint",
    )
    files_df = checkpoint(
        repartition_by_keys(listing_df.filter(is_visible_nonempty_file()), "file_name")
    )
    return files_df.withColumn("content", arrow_udf(read, "binary")("file_name"))


def stream_folder(
    spark: SparkSession, location: Location, max_files_per_trigger: int = 1_000_000
) -> DataFrame:
    """Stream files as they arrive in a folder, filtered as in `read_folder`. Files are never skipped due to age.

    Spark's file source tracks every file name, so very large collections should arrive packed in an archive table.
    """
    folder = Folder.at(spark, location)
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    scan_df = reader.options(
        maxFilesPerTrigger=max_files_per_trigger, **FILE_STREAM_OPTIONS
    ).load(folder.pattern)
    depth = len([part for part in folder.uri.split("/") if part])
    top_level_df = scan_df.filter(
        f"regexp_count(_metadata.file_path, '[^/]+') = {depth + 1}"
    )
    name = uri_file_name("_metadata.file_name").alias("file_name")
    return top_level_df.select(
        name, col("length").alias("size_bytes"), "content"
    ).filter(is_visible_nonempty_file())


def list_archive_files(archive_df: DataFrame) -> DataFrame:
    """Return the visible, non-empty files in an archive table of `file_name` and `content`, adding `size_bytes`."""
    return archive_df.withColumn(
        "size_bytes", expr("bigint(octet_length(content))")
    ).filter(is_visible_nonempty_file())


def decode_image_batches(
    files_df: DataFrame, temp_dir: Folder, log_invalid: bool = False
) -> Iterator[DataFrame]:
    """Decode files as in `decode_images`, one bounded batch at a time. Batches are readable while `temp_dir` exists."""
    staged = stage_files(files_df, temp_dir, examine, _ENCODING_SCHEMA)
    if log_invalid:
        invalid_count, example = (
            staged.manifest.filter("slot IS NULL")
            .selectExpr("count(*)", "min(file_name)")
            .first()
        )
        if invalid_count:
            logger.warning(
                "%d files are cut off or neither JPEG nor PNG, such as %r",
                invalid_count,
                example,
            )
    # The decoder expands grayscale images with a bit depth below 8 to three identical channels.
    is_expanded_gray = "colour = 'gray' AND nChannels = 3"
    for paths, manifest_df in staged.groups():
        with use_default_conf(files_df.sparkSession, DRIVER_LISTING_CONF):
            scan_df = (
                files_df.sparkSession.read.format("image")
                .load(paths)
                .select(scanned_file_relative_path(), "image.*")
            )
        decoded_df = (
            coalesce_splits(scan_df, SPLITS_PER_TASK)
            .join(manifest_df, "slot")
            .selectExpr(
                *("file_name", "height", "width"),
                *(
                    f"IF({is_expanded_gray}, 1, nChannels) AS nchannels",
                    f"IF({is_expanded_gray}, 0, mode) AS mode",
                ),
                f"IF({is_expanded_gray}, unhex(regexp_replace(hex(data), '(..)....', '$1')), data) AS data",
                *Encoding._fields,
            )
        )
        yield decoded_df.union(
            manifest_df.filter("slot IS NULL").selectExpr(
                "file_name", *["-1"] * 4, "X''", *Encoding._fields
            )
        )


def decode_images(
    files_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df.select(IMAGE_COLUMNS),
    log_invalid: bool = False,
) -> DataFrame:
    """Decode each file as JPEG or PNG based on its content rather than its name, without shuffling pixel data.

    Columns are `file_name`, `height`, `width`, `nchannels`, `mode` and `data` (gray, BGR or BGRA bytes, top row
    first). Unsupported, truncated or corrupt files get -1 in the numeric columns and empty data, and are
    counted in a warning if `log_invalid` is set. `transform` is a row-wise transformation applied as images
    are decoded; its input also includes the fields of each file's `Encoding`.
    """
    return union_via_disk(
        map(
            transform,
            decode_image_batches(
                files_df,
                create_session_temp_folder(files_df.sparkSession, "pictures"),
                log_invalid,
            ),
        )
    )


def write_files(
    df: DataFrame,
    folder: Location,
    serialize: Callable[[pa.RecordBatch], Iterable],
    output_columns: Sequence[str],
) -> DataFrame:
    """Write one file per row, named by `file_name` with content from `serialize`, and return `output_columns`.

    Tasks write to a hidden staging folder and then rename, so each write is atomic, and task retries
    and reruns are idempotent. Files are written eagerly; the result is checkpointed, so reading it
    does not trigger the writes again.
    """
    target = Folder.at(df.sparkSession, folder)
    with target.temporary("_staging") as staging:

        def write(batches: Batches) -> Batches:
            temp_path = f"{staging.name}/{uuid.uuid4().hex}"
            for batch in batches:
                for name, content in zip(
                    batch["file_name"].to_pylist(), serialize(batch)
                ):
                    if not name or "/" in name or name in (".", ".."):
                        raise ValueError(f"{name!r} is not a file name")
                    with target.open_output(temp_path) as file:
                        file.write(content)
                    target.rename(temp_path, name)
                yield batch.select(output_columns)

        return checkpoint(
            map_partitions(
                df, write, StructType([df.schema[name] for name in output_columns])
            )
        )


def write_pngs(
    images_df: DataFrame,
    folder: Location,
    output_columns: Sequence[str] | None = None,
    width: str = "side",
) -> DataFrame:
    """Write 8-bit RGB `pixels` as PNG files using `write_files`. `width` names the image width column."""

    def encode(batch: pa.RecordBatch) -> Iterable[bytes]:
        return map(
            encode_png,
            (cell.as_buffer() for cell in batch["pixels"]),
            batch[width].to_pylist(),
        )

    return write_files(images_df, folder, encode, output_columns or images_df.columns)
