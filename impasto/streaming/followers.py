"""Streaming pipelines that keep a table up to date. None uses a watermark, so late rows are never dropped.

State therefore grows with the number of distinct keys. It is stored off-heap in RocksDB, unless the
session sets a different `spark.sql.streaming.stateStore.providerClass`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from impasto.functions.encodings import utc_date
from impasto.kernels.denoiser import Denoiser
from impasto.operators import frames, labels, losses, sampling
from impasto.operators.pictures import TENSOR_SIDE
from impasto.runtime.folders import Folder, Location
from impasto.runtime.session import (
    LISTING_PARALLELISM_CONF,
    ROCKSDB_STATE_STORE_CONF,
    use_default_conf,
)
from impasto.runtime.tasks import distribute_package
from impasto.sources.keyed import KeyedTable
from impasto.sources.tensor_tables import (
    INGESTED_SCHEMA,
    IngestedTensorTable,
    expand_tensors,
)
from impasto.sources.versions import VersionStore

_MICRO_BATCH = "micro_batch"


@dataclass(frozen=True)
class StreamingPipeline:
    """A stream and its sink table.

    The checkpoint is stored in `output` next to the table, so a new pipeline on the same folder resumes
    without losing or duplicating rows.
    """

    spark: SparkSession
    writer: DataStreamWriter
    output: Folder
    read: Callable[[], DataFrame]

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger `interval` such as '1 minute'; without one, process available input and stop."""
        writer = self.writer.option(
            "checkpointLocation", (self.output / "progress").uri
        )
        with use_default_conf(self.spark, ROCKSDB_STATE_STORE_CONF):
            return (
                writer.trigger(processingTime=interval)
                if interval
                else writer.trigger(availableNow=True)
            ).start()

    def catch_up(self) -> DataFrame:
        """Process all available input and return the sink table."""
        with use_default_conf(self.spark, LISTING_PARALLELISM_CONF):
            self.start().awaitTermination()
        return self.read()


def _build_upsert_pipeline(
    stream_df: DataFrame,
    output: Location,
    keys: Sequence[str],
    recency: str = _MICRO_BATCH,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingPipeline:
    """Build a pipeline that applies `prepare` to each micro-batch and upserts it. Replays after a failure are idempotent."""
    spark = stream_df.sparkSession
    distribute_package(spark)
    output = Folder.at(spark, output)
    table = KeyedTable(spark, output / "table", keys, [recency])

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            prepare(batch_df).selectExpr("*", f"{batch_id}L AS {_MICRO_BATCH}")
        )

    writer = stream_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return StreamingPipeline(
        spark, writer, output, lambda: table.read().drop(_MICRO_BATCH)
    )


def build_image_ingest_pipeline(
    files_df: DataFrame, output: Location, side: int = TENSOR_SIDE
) -> StreamingPipeline:
    """Build a pipeline that appends each incoming file's tensor to a table and quarantines undecodable files.

    Each micro-batch is written to its own folder unless already committed, so every file is ingested exactly once.
    """
    spark = files_df.sparkSession
    distribute_package(spark)
    output = Folder.at(spark, output)
    table = output / "table"

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        IngestedTensorTable(spark, table / f"batch-{batch_id}", side).write_once(
            lambda: batch_df
        )

    def read() -> DataFrame:
        versions = filter(
            None, (VersionStore(spark, table / name).latest() for name in table.names())
        )
        paths = [version.pattern for version in versions]
        df = (
            spark.read.schema(INGESTED_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )
        return expand_tensors(df).withColumn(
            "status", expr("IF(side IS NULL, 'rejected', 'stored')")
        )

    return StreamingPipeline(
        spark,
        files_df.select("file_name", "content").writeStream.foreachBatch(ingest_batch),
        output,
        read,
    )


def build_label_count_pipeline(
    files_df: DataFrame, output: Location
) -> StreamingPipeline:
    """Build a pipeline that counts incoming files and their bytes per artist and UTC date of `modified_at`."""
    labelled_df = (
        labels.with_label(files_df)
        .filter("label IS NOT NULL")
        .withColumn("modified_on", utc_date("modified_at"))
    )
    keys = ["label", "modified_on"]
    counts_df = labelled_df.groupBy(keys).agg(
        expr("count(*) AS files"), expr("sum(size_bytes) AS total_bytes")
    )
    return _build_upsert_pipeline(counts_df, output, keys)


def build_epoch_loss_pipeline(
    logs_df: DataFrame, output: Location
) -> StreamingPipeline:
    """Build a pipeline that maintains each run's epoch losses, handling late and duplicate log records."""
    epochs_df = losses.summarize_epochs(
        logs_df, "batches", "skipped", "loss", "last_logged_at"
    )
    return _build_upsert_pipeline(epochs_df, output, losses.EPOCH_KEY)


def build_latest_frame_pipeline(
    frames_df: DataFrame, output: Location
) -> StreamingPipeline:
    """Build a pipeline that keeps each sample's latest image. The table deduplicates by step, so the stream is stateless."""

    def quantize_latest_frames(batch_df: DataFrame) -> DataFrame:
        return frames.quantize(frames.latest(batch_df))

    return _build_upsert_pipeline(
        frames.usable(frames_df),
        output,
        ["sample_id"],
        recency="step",
        prepare=quantize_latest_frames,
    )


def build_sampling_pipeline(
    requests_df: DataFrame, network: Denoiser, output: Location, seed: int = 0
) -> StreamingPipeline:
    """Build a pipeline that deduplicates requests, generates each sample once and writes its PNG to `pictures/`."""
    images_dir = Folder.at(requests_df.sparkSession, output) / "pictures"

    def generate_samples(batch_df: DataFrame) -> DataFrame:
        accepted_df = sampling.accept_requests(
            batch_df, sampling.has_usable_side(network)
        )
        return sampling.generate(accepted_df, network, images_dir, seed)

    deduplicated_df = requests_df.select("sample_id", "side").dropDuplicates(
        ["sample_id"]
    )
    return _build_upsert_pipeline(
        deduplicated_df, output, ["sample_id"], prepare=generate_samples
    )
