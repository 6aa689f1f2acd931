"""Shared storage for checkpoints and other job data that must survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from impasto.runtime.folders import Folder, Location, hadoop_path
from impasto.runtime.session import SHUFFLE_CLEANUP_CONF, use_default_conf

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def _remove_on_exit(spark: SparkSession, folder: Folder) -> None:
    filesystem, path = hadoop_path(spark, folder.uri)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)


def get_shared_folder(spark: SparkSession) -> Folder:
    """This application's part of the folder that `spark.checkpoint.dir` names.

    A session on a single machine may leave the setting out and gets a folder that ends with the
    application. A cluster may not, because its executors could not read each other's disks.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if not (current_dir or "").startswith(
            Folder.at(spark, configured_dir).uri.rstrip("/") + "/"
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        temp_dir = Folder(f"file:{tempfile.mkdtemp(prefix='impasto-')}")
        _remove_on_exit(spark, temp_dir)
        sc.setCheckpointDir(temp_dir.uri)
    return Folder(sc.getCheckpointDir())


def resolve_output_folder(
    spark: SparkSession, output: Location | None, job_name: str
) -> Folder:
    """Resolve `output`, defaulting to a unique subfolder of the shared folder prefixed with `job_name`."""
    return (
        get_shared_folder(spark).unused(job_name)
        if output is None
        else Folder.at(spark, output)
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared folder and truncate its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, **metric_exprs: str
) -> tuple[DataFrame, dict[str, int]]:
    """Checkpoint `df` and compute aggregate metrics in the same pass. Null or missing metrics default to 0."""
    observation = Observation()
    checkpointed = checkpoint(
        df.observe(
            observation,
            *(expr(f"{sql} AS {name}") for name, sql in metric_exprs.items()),
        )
    )
    metrics = observation.get
    return checkpointed, {name: metrics.get(name) or 0 for name in metric_exprs}


def create_session_temp_folder(spark: SparkSession, prefix: str) -> Folder:
    """Create a shared temp folder for data backing a lazily evaluated result. It is deleted on application exit."""
    folder = get_shared_folder(spark).unused(prefix)
    _remove_on_exit(spark, folder)
    return folder


@contextmanager
def temp_folder(spark: SparkSession) -> Iterator[Folder]:
    """Create a shared temp folder and delete it recursively when the `with` block exits."""
    folder = get_shared_folder(spark).unused("scratch")
    filesystem, path = hadoop_path(spark, folder.uri)
    filesystem.mkdirs(path)
    try:
        yield folder
    finally:
        filesystem.delete(path, True)


def materialize(df: DataFrame, parent_folder: Folder | None = None) -> DataFrame:
    """Like `checkpoint`, but write Parquet to allow column pruning and accurate size estimates for joins.

    The table lasts as long as `parent_folder`, a `temp_folder`, or until application exit if none is given.
    Upstream shuffle files are cleaned up immediately.
    """
    spark = df.sparkSession
    folder = (parent_folder or create_session_temp_folder(spark, "result")).unused(
        "table"
    )
    with use_default_conf(spark, SHUFFLE_CLEANUP_CONF):
        df.write.parquet(folder.uri)
    return spark.read.schema(df.schema).parquet(folder.pattern)


def union_via_disk(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same schema without holding all their query plans in memory.

    All but the last are written to a temporary table that is deleted on application exit.
    """
    dfs, folder = iter(dfs), None
    last_df = next(dfs)
    for df in dfs:
        folder = folder or create_session_temp_folder(last_df.sparkSession, "parts")
        last_df.write.mode("append").parquet(folder.uri)
        last_df = df
    return (
        last_df
        if folder is None
        else last_df.sparkSession.read.schema(last_df.schema)
        .parquet(folder.pattern)
        .union(last_df)
    )
