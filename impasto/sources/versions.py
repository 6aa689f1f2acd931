"""Outputs that are replaced atomically, by writing each version to a new numbered subfolder.

A version is committed once its `_SUCCESS` marker exists. Readers use the latest committed version, so
an interrupted write leaves the previous output current. This module never deletes anything.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from impasto.runtime.folders import Folder, Location
from impasto.runtime.session import CONCURRENT_WRITERS_CONF, use_default_conf

SUCCESS_MARKER = "_SUCCESS"

_VERSION_PATTERN = re.compile(r"v([0-9]{8})(-[a-z]+)?")


def commit_version(version: Folder) -> None:
    """Write the success marker that makes a version visible to readers."""
    version.open_output(SUCCESS_MARKER).close()


class VersionStore:
    """Versioned storage for one output. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, location: Location):
        self.spark = spark
        self.folder = Folder.at(spark, location)

    def _started(self) -> list[re.Match]:
        return [
            match
            for name in self.folder.names()
            if (match := _VERSION_PATTERN.fullmatch(name))
        ]

    def newest_first(self) -> Iterator[Folder]:
        """Iterate over the committed versions, newest first."""
        versions = (self.folder / match[0] for match in reversed(self._started()))
        return (version for version in versions if version.has(SUCCESS_MARKER))

    def latest(self) -> Folder | None:
        return next(self.newest_first(), None)

    def upcoming(self, tag: str | None = None) -> Folder:
        """Return the folder for the next version, numbered after all existing ones, committed or not."""
        number = max((int(match[1]) for match in self._started()), default=0) + 1
        return self.folder / (f"v{number:08d}-{tag}" if tag else f"v{number:08d}")

    def publish(
        self,
        rows: DataFrame | Iterable[DataFrame],
        partition_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
        tag: str | None = None,
    ) -> Folder:
        """Write a DataFrame, or several in sequence, to Parquet and commit the result as the next version."""
        version = self.upcoming(tag)
        options = {
            **(options or {}),
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        }
        for df in [rows] if isinstance(rows, DataFrame) else rows:
            with use_default_conf(
                df.sparkSession, CONCURRENT_WRITERS_CONF if partition_by else {}
            ):
                df.write.options(**options).parquet(
                    version.uri, "append", list(partition_by) or None
                )
        commit_version(version)
        return version

    def require_latest(self) -> Folder:
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"{self.folder.uri} holds no complete version")
        return version

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the latest committed version. Passing a `schema` also allows reading an empty version."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.require_latest().pattern)


def replace_table(df: DataFrame, location: Location, **publish_kwargs) -> DataFrame:
    """Atomically replace the table at `location` with `df`, and return it as read back."""
    store = VersionStore(df.sparkSession, location)
    store.publish(df, **publish_kwargs)
    return store.read(df.schema)
