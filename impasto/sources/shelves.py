"""Stage any number of small files for Spark's file readers.

Those readers list their entire input in one process, and skip or misread files with certain names. Tasks
therefore write the files under numeric names in small subfolders (shards) and record the original names in
a manifest. A reader then loads one bounded batch of shards at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from impasto.runtime.folders import Folder
from impasto.runtime.partitions import (
    broadcast_if_small,
    repartition_if_small,
    repartition_by_keys,
)
from impasto.runtime.tasks import Batches, map_partitions, iter_records
from impasto.runtime.workspace import materialize

MAX_FILES_PER_SHARD = 2048
SHARDS_PER_BATCH = 128

# List each batch on the driver. A parallel listing job would serialize every file's status only to send it back.
DRIVER_LISTING_CONF = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": str(SHARDS_PER_BATCH),
    "spark.sql.sources.ignoreDataLocality": "true",
}

# Maps a file's bytes to its manifest metadata and the bytes to stage, or None to skip staging it.
PrepareFn = Callable[[bytes], tuple[Sequence, bytes | None]]


def scanned_file_relative_path() -> Column:
    """Return the relative path of a scanned row's source file as `slot`, the join key to the manifest."""
    return expr("substring_index(_metadata.file_path, '/', -2) AS slot")


@dataclass(frozen=True)
class StagedFiles:
    """Files staged in `folder`. `manifest` maps each `file_name` to its shard (`shelf`) and, if staged, relative path (`slot`)."""

    folder: Folder
    manifest: DataFrame

    def groups(self) -> Iterator[tuple[list[str], DataFrame]]:
        """Yield the paths of each bounded batch of shards, along with its manifest rows for a broadcast join.

        Always yields at least one batch, which may be empty.
        """
        shard_names = (
            row.shelf
            for row in self.manifest.select("shelf").distinct().toLocalIterator()
        )
        shard_batches = batched(shard_names, SHARDS_PER_BATCH)
        shards = next(shard_batches, None) or [
            self.folder.unused("empty").create().name
        ]
        while shards:
            manifest_df = broadcast_if_small(
                self.manifest.where(col("shelf").isin(*shards)),
                len(shards) * MAX_FILES_PER_SHARD,
            )
            yield [(self.folder / shard).pattern for shard in shards], manifest_df
            shards = next(shard_batches, None)

    def listing(self) -> DataFrame:
        """List the shards on the executors and return each `file_name` and `size_bytes`, without opening any file."""
        folder = self.folder
        schema = pa.schema({"slot": pa.string(), "size_bytes": pa.int64()})

        def list_shard_files(batches: Batches) -> Batches:
            for row in iter_records(batches):
                if entries := [
                    (f"{row['shelf']}/{name}", size)
                    for name, size in (folder / row["shelf"]).files()
                ]:
                    yield pa.record_batch(list(zip(*entries)), schema=schema)

        shards_df = repartition_by_keys(
            self.manifest.select("shelf").distinct(), "shelf"
        )
        listing_df = map_partitions(
            shards_df, list_shard_files, "slot string, size_bytes bigint"
        )
        return listing_df.join(self.manifest, "slot").select("file_name", "size_bytes")


def stage_files(
    files_df: DataFrame,
    temp_dir: Folder,
    prepare: PrepareFn = lambda content: ((), content),
    metadata_schema: str = "",
) -> StagedFiles:
    """Stage each file's `content` under `temp_dir`. `metadata_schema` is the DDL for the metadata `prepare` returns.

    Each task attempt writes to its own shards, so output from failed attempts is never read.
    """
    folder = temp_dir.unused("shelves")
    schema = StructType.fromDDL(
        ", ".join(
            filter(
                None, ["file_name string, shelf string, slot string", metadata_schema]
            )
        )
    )
    arrow_schema = to_arrow_schema(schema)

    def write_shards(batches: Batches) -> Iterator[tuple]:
        for index, file in enumerate(iter_records(batches)):
            if index % MAX_FILES_PER_SHARD == 0:
                shard = (folder / uuid.uuid4().hex).create()
            metadata, content = prepare(file["content"])
            if content is not None:
                with shard.open_output(str(index)) as output:
                    output.write(content)
            yield file["file_name"], shard.name, (
                None if content is None else f"{shard.name}/{index}"
            ), *metadata

    def stage_partition(batches: Batches) -> Batches:
        return (
            pa.record_batch(list(zip(*rows)), schema=arrow_schema)
            for rows in batched(write_shards(batches), MAX_FILES_PER_SHARD)
        )

    contents_df = repartition_if_small(
        files_df.selectExpr("file_name", "binary(content) AS content")
    )
    return StagedFiles(
        folder,
        materialize(map_partitions(contents_df, stage_partition, schema), temp_dir),
    )
