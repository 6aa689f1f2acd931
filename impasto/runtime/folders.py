"""Access to folders on cluster storage from both the driver and the executors."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from io import FileIO
from urllib.parse import quote

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyarrow import fs
from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for `location`."""
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


@dataclass(frozen=True)
class Folder:
    """A fully qualified folder URI that resolves to the same location in Spark and Python on any node."""

    uri: str

    @classmethod
    def at(cls, spark: SparkSession, location: Location) -> Folder:
        """Resolve a path as Spark does, against the session's default file system."""
        if isinstance(location, Folder):
            return location
        filesystem, path = hadoop_path(spark, os.fspath(location))
        return cls(filesystem.makeQualified(path).toString())

    def __truediv__(self, name: str) -> Folder:
        return Folder(f"{self.uri}/{name}")

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    @property
    def parent(self) -> Folder:
        return Folder(self.uri.rpartition("/")[0])

    @property
    def pattern(self) -> str:
        """The URI with glob characters escaped, so Spark readers do not treat them as wildcards."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.uri)

    @cached_property
    def _opened(self) -> tuple[fs.FileSystem, str]:
        if self.uri.startswith("file:"):
            return fs.LocalFileSystem(), "/" + self.uri.removeprefix("file:").lstrip(
                "/"
            )
        return fs.FileSystem.from_uri(
            quote(re.sub(r"^s3[an]:", "s3:", self.uri), safe=":/@")
        )

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        filesystem, path = self._opened
        entries = filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))
        return sorted(entry.base_name for entry in entries)

    def files(self) -> Iterator[tuple[str, int]]:
        """Iterate over the name and size of each file, non-recursively and in arbitrary order."""
        filesystem, path = self._opened
        if isinstance(filesystem, fs.LocalFileSystem):
            # Unlike Arrow, os.scandir does not load the full listing into memory.
            return (
                (entry.name, entry.stat().st_size)
                for entry in os.scandir(path)
                if entry.is_file()
            )
        return (
            (entry.base_name, entry.size)
            for entry in filesystem.get_file_info(fs.FileSelector(path))
            if entry.is_file
        )

    def file_size(self) -> int | None:
        """Return the size in bytes if this URI points to a file, otherwise None."""
        filesystem, path = self._opened
        file_info = filesystem.get_file_info(path)
        return file_info.size if file_info.is_file else None

    def has(self, name: str) -> bool:
        filesystem, path = self._opened
        return filesystem.get_file_info(f"{path}/{name}").type != fs.FileType.NotFound

    def create(self) -> Folder:
        filesystem, path = self._opened
        filesystem.create_dir(path)
        return self

    def open_input(self, name: str) -> pa.NativeFile:
        filesystem, path = self._opened
        return filesystem.open_input_file(f"{path}/{name}")

    def open_output(self, name: str) -> pa.NativeFile:
        filesystem, path = self._opened
        return filesystem.open_output_stream(f"{path}/{name}", compression=None)

    def is_on_own_disk(self) -> bool:
        """Return whether the folder shares a device with the temp or root directory, ruling out a remote mount."""
        filesystem, path = self._opened
        if os.name != "posix" or not isinstance(filesystem, fs.LocalFileSystem):
            return False
        return os.stat(path).st_dev in {
            os.stat(local_dir).st_dev for local_dir in (tempfile.gettempdir(), "/")
        }

    def open_in_place(self, name: str) -> FileIO:
        """Open an existing file for unbuffered reads and writes. The folder must satisfy `is_on_own_disk`."""
        return FileIO(f"{self._opened[1]}/{name}", "r+")

    def rename(self, name: str, new_name: str) -> None:
        filesystem, path = self._opened
        filesystem.move(f"{path}/{name}", f"{path}/{new_name}")

    def remove_file(self, name: str) -> None:
        """Delete a file. Only use this on files written by the current task."""
        filesystem, path = self._opened
        filesystem.delete_file(f"{path}/{name}")

    def remove(self) -> None:
        """Delete the folder recursively. Only use this on folders created by the current job."""
        filesystem, path = self._opened
        filesystem.delete_dir(path)

    def unused(self, prefix: str) -> Folder:
        """Return a uniquely named subfolder without creating it."""
        return self / f"{prefix}-{uuid.uuid4().hex}"

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[Folder]:
        """Create a temporary subfolder and delete it when the `with` block exits."""
        folder = self.unused(prefix).create()
        try:
            yield folder
        finally:
            folder.remove()


Location = str | os.PathLike | Folder
