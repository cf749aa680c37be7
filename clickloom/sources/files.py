"""File utilities built on the Hadoop FileSystem API, so they support any path Spark can read."""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from typing import Any, NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

FILE_SCHEMA = "name string, size bigint, modified_ms bigint"


class FileInfo(NamedTuple):
    """Metadata for a directory entry."""

    name: str
    size: int
    modified_ms: int


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory in ``parent`` that is deleted on application exit."""
    path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def list_entries(spark: SparkSession, path: str) -> list[FileInfo]:
    """List directory entries sorted by name. A file yields one entry and a missing path none."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        FileInfo(
            status.getPath().getName(), status.getLen(), status.getModificationTime()
        )
        for status in file_system.listStatus(hadoop_path)
    )


def iter_data_files(spark: SparkSession, path: str) -> Iterator[FileInfo]:
    """Recursively yield the files Spark would read from ``path``, with full paths as names."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return
    for status in file_system.listStatus(hadoop_path):
        full_path = status.getPath().toString()
        if full_path.rpartition("/")[2].startswith(("_", ".")):
            continue
        if status.isDirectory():
            yield from iter_data_files(spark, full_path)
        else:
            yield FileInfo(full_path, status.getLen(), status.getModificationTime())


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move ``source`` to ``target``, which must not exist yet."""
    file_system, source_path = resolve_hadoop_path(spark, source)
    _, target_path = resolve_hadoop_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    if not file_system.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, overwriting any existing file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON file, overwriting any existing file."""
    write_text(spark, path, json.dumps(content, indent=1))


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file."""
    return json.loads(read_text(spark, path))


class VersionedJsonStore:
    """Store numbered versions of a small JSON document. Each version is published atomically."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self.version = self._last_version()
        self.latest = (
            read_json(spark, self._path(self.version)) if self.version else None
        )

    def publish(self, content: Any) -> None:
        """Write the next version. Fails if a concurrent writer has already published it."""
        temp_path = f"{self._folder}/{uuid.uuid4().hex}.draft"
        write_json(self._spark, temp_path, content)
        rename(self._spark, temp_path, self._path(self.version + 1))
        self.version += 1
        self.latest = content

    def _last_version(self) -> int:
        """Return the latest version number, or 0 if there is none.

        Versions are contiguous, so a binary search avoids listing the directory.
        """

        def is_missing(version: int) -> bool:
            return not exists(self._spark, self._path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:012d}.json"
