"""Utilities for paths and small control files on any file system Spark is configured to use."""

import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Marker files, checksums and staging folders that Spark writes alongside its data files.
_METADATA_FILE_PATTERN = r"_SUCCESS|_temporary|__magic.*|\..*\.crc|\.spark-staging-.*"

_local_default: str | None = None


def join_path(folder: str, *names: str) -> str:
    """Join path segments with forward slashes. Unlike ``os.path``, this works for URIs on every platform."""
    return "/".join([str(folder).rstrip("/"), *names])


def set_local_default(folder: str) -> None:
    """Set the fallback shared folder for local-mode sessions that have none configured. Intended for launchers."""
    global _local_default
    _local_default = folder


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared folder, which is accessible to all executors and survives executor loss."""
    spark_context = spark.sparkContext
    default = _local_default if spark_context.master.startswith("local") else None
    if (
        folder := spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark_context.getCheckpointDir()
        or default
    ):
        return folder
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that the whole cluster shares"
    )


def get_unique_work_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    return join_path(
        get_shared_folder(spark), "spokeslice", f"{purpose}-{uuid.uuid4().hex}"
    )


class Folder:
    """A wrapper around the Hadoop FileSystem API for a single folder, using the session's credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(str(path))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._new_path(self._path, name)

    def _all_names(self) -> list[str]:
        if not self._files.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    @property
    def uri(self) -> str:
        return self._files.makeQualified(self._path).toUri().toString()

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def names(self) -> list[str]:
        """List entry names, excluding those Spark treats as hidden (starting with a dot or an underscore)."""
        return [name for name in self._all_names() if not name.startswith((".", "_"))]

    def require_only(self, pattern: str) -> None:
        """Guard against unsafe overwrites: raise unless every entry matches ``pattern`` or is Spark metadata."""
        if unexpected_names := [
            name
            for name in self._all_names()
            if not re.fullmatch(f"{pattern}|{_METADATA_FILE_PATTERN}", name)
        ]:
            raise FileExistsError(
                f"{self.uri} is not an earlier output: it holds {unexpected_names[0]!r}"
            )

    def last_numbered(self, format_name: Callable[[int], str]) -> int:
        """Return the highest file number, or 0 if there are no numbered files.

        Files must be numbered consecutively from 1. Exponential search avoids listing a large folder.
        """

        def is_missing(number: int) -> bool:
            return not self._files.exists(self._child(format_name(number)))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._child(f".{name}.{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._files.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"another writer has already published {join_path(self.uri, name)}"
            )


def create_temp_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary folder under the shared folder. It is deleted when the application exits."""
    path = get_unique_work_path(spark, purpose)
    folder = Folder(spark, path)
    folder.create()
    folder._files.deleteOnExit(folder._path)
    return path


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary folder under the shared folder. It is deleted when the context exits."""
    path = get_unique_work_path(spark, purpose)
    folder = Folder(spark, path)
    folder.create()
    try:
        yield path
    finally:
        folder._files.delete(folder._path, True)
