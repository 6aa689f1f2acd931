"""Schemas and readers for the tables in a data folder, each a Parquet file or folder named `<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from impasto.runtime.folders import Folder, Location

# Options that make a file stream read every file exactly once. By default it ignores files a week older
# than the newest one seen, and duplicates a micro-batch's files for every path containing a bracket or an
# asterisk; recursive lookup lists each path once.
FILE_STREAM_OPTIONS = {"maxFileAge": "36500d", "recursiveFileLookup": "true"}

SCHEMAS = {
    # Archive tables, each holding a folder of small files.
    "artist_csv_files": "file_name string, content string",
    "image_files": "file_name string, modified_at timestamp, content binary",
    # Images in Spark's image data source format, and channel-last image tensors.
    "decoded_images": """image_id bigint, scanned_at timestamp, image struct<
        origin: string, height: int, width: int, nchannels: int, mode: int, data: binary>""",
    "train_tensors": "tensor_id bigint, height int, width int, channels int, pixels array<float>",
    # Training outputs: examples, logs and a checkpoint.
    "noised_examples": """example_id bigint, run_id bigint, epoch int, shard int, batch int, t bigint,
        side int, x_t array<float>, noise array<float>, noise_pred array<float>""",
    "batch_losses": """run_id bigint, epoch int, shard int, batch int, batch_size int, loss double,
        logged_at timestamp""",
    "model_state": "entry string, kind string, shape array<int>, vals array<float>",
    # Sampling inputs and outputs.
    "sample_requests": "sample_id bigint, side int, requested_at timestamp",
    "sample_frames": "sample_id bigint, step int, side int, frame array<float>, saved_at timestamp",
    "activations": "sample_id bigint, features array<float>",
    "atlas_points": "sample_id bigint, atlas_name string, x float, y float",
}


def read_table(spark: SparkSession, data_dir: Location, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    table = Folder.at(spark, data_dir) / f"{name}.parquet"
    return spark.read.schema(SCHEMAS[name]).parquet(table.pattern)


def stream_table(
    spark: SparkSession,
    data_dir: Location,
    name: str,
    max_bytes_per_trigger: int = 1 << 36,
) -> DataFrame:
    """Stream a table as files are added to it. Files are never skipped due to age."""
    # A glob pattern lets the path match either a single file or a folder.
    pattern = f"{Folder.at(spark, data_dir).pattern}/{{{name}.parquet}}"
    reader = spark.readStream.schema(SCHEMAS[name])
    return reader.options(
        maxBytesPerTrigger=max_bytes_per_trigger, **FILE_STREAM_OPTIONS
    ).parquet(pattern)
