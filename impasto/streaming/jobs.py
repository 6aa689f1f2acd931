"""Streaming jobs over the tables in a data directory.

Each job processes all available input and returns its result table. Rerunning a job with the same
`output` is incremental: only data that arrived since the previous run is processed.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from impasto.plans.catalog import LISTED_FILES_SQL
from impasto.plans.frames import LAST_STEP, LATEST_PIXELS_SQL
from impasto.plans.losses import EPOCH_SUMMARY_SQL
from impasto.plans.scoring import load_saved_network
from impasto.runtime.folders import Location
from impasto.runtime.workspace import resolve_output_folder
from impasto.sources.files import list_archive_files
from impasto.sources.tables import stream_table
from impasto.sources.tensor_tables import build_ingest_report
from impasto.streaming import followers


def stream_ingest_images(
    spark: SparkSession, data_dir: Location, output: Location | None = None
) -> DataFrame:
    """Ingest the image directory as a file stream and return a per-file ingestion report."""
    files_df = list_archive_files(stream_table(spark, data_dir, "image_files"))
    return build_ingest_report(
        followers.build_image_ingest_pipeline(
            files_df, resolve_output_folder(spark, output, "ingest-stream")
        ).catch_up()
    )


def stream_label_counts(
    spark: SparkSession, data_dir: Location, output: Location | None = None
) -> DataFrame:
    """Maintain running file counts per artist label and day."""
    files_df = list_archive_files(stream_table(spark, data_dir, "image_files"))
    return followers.build_label_count_pipeline(
        files_df, resolve_output_folder(spark, output, "label-counts")
    ).catch_up()


DAILY_LABEL_COUNTS_SQL = f"""
SELECT label, make_timestamp(epoch_us(modified_at))::DATE AS modified_on, count(*) AS files,
       sum(size_bytes)::BIGINT AS total_bytes
FROM ({LISTED_FILES_SQL}) WHERE label IS NOT NULL GROUP BY ALL
"""


def stream_epoch_loss(
    spark: SparkSession, data_dir: Location, output: Location | None = None
) -> DataFrame:
    """Aggregate the stream of worker logs into a loss per run and epoch."""
    logs_df = stream_table(spark, data_dir, "batch_losses")
    return followers.build_epoch_loss_pipeline(
        logs_df, resolve_output_folder(spark, output, "epoch-losses")
    ).catch_up()


LIVE_EPOCH_LOSS_SQL = f"SELECT run_id, epoch, batches, skipped, loss, last_logged_at FROM ({EPOCH_SUMMARY_SQL})"


def stream_latest_frames(
    spark: SparkSession, data_dir: Location, output: Location | None = None
) -> DataFrame:
    """Return the frame with the highest step for each sample, flagging finished samples."""
    frames_df = stream_table(spark, data_dir, "sample_frames")
    latest_df = followers.build_latest_frame_pipeline(
        frames_df, resolve_output_folder(spark, output, "latest-frames")
    ).catch_up()
    return latest_df.selectExpr(
        "sample_id",
        "step",
        "side",
        "saved_at",
        f"step >= {LAST_STEP} AS finished",
        "pixels",
    )


LATEST_FRAMES_SQL = f"""
SELECT sample_id, step, side, saved_at, step >= 999 AS finished, pixels FROM ({LATEST_PIXELS_SQL})
"""


def stream_generate_images(
    spark: SparkSession,
    data_dir: Location,
    output: Location | None = None,
    seed: int = 0,
) -> DataFrame:
    """Process sampling requests as a stream, producing the same images as `generate_images`."""
    requests_df = stream_table(spark, data_dir, "sample_requests")
    network = load_saved_network(spark, data_dir, np.float32)
    return followers.build_sampling_pipeline(
        requests_df, network, resolve_output_folder(spark, output, "served"), seed
    ).catch_up()
