"""Spark session settings tuned for tables of large tensors. Every job also runs without them."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# A file stream source lists each micro-batch's files again, by default with one task per file.
LISTING_PARALLELISM_CONF = {
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64"
}

# Each task buffers several copies of an Arrow batch, and tensor rows fill the default 64 MB limit.
ARROW_BATCH_SIZE_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}

# When writing to a few output partitions, keep a file open for each to avoid sorting the tensors first.
CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "5"}

# Spark's image data source reruns codegen for its row converter on every file, just to convert a single row.
# That overhead dominates for small files, so jobs that decode them use interpreted mode instead.
NO_CODEGEN_CONF = {"spark.sql.codegen.factoryMode": "NO_CODEGEN"}

# Keep streaming state on disk and checkpoint only the changes from each micro-batch.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Shuffle files are not read again once a table is written, so delete them without waiting for garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

SESSION_CONF = {
    **LISTING_PARALLELISM_CONF,
    **ARROW_BATCH_SIZE_CONF,
    **CONCURRENT_WRITERS_CONF,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Training runs one short Python job per update; these two settings reduce the per-job overhead.
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
}


def open_session(
    app_name: str = "impasto", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or join a session. Master, memory and `spark.checkpoint.dir` come from the cluster."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_CONF, **(overrides or {})})
        .getOrCreate()
    )


@contextmanager
def use_default_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply `settings` for the duration of a `with` block, skipping keys already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
