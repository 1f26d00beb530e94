"""List, read and write individual files on the executors using PyArrow file systems.

Spark's built-in sources list files on the driver and skip zero-byte files, which would hide a failed upload.
"""

import sys
import uuid
from collections.abc import Iterable, Iterator
from fnmatch import fnmatchcase
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession

from spokeslice.runtime.folders import Folder

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the file system and path for a Spark-style URI, which may contain unescaped non-ASCII characters."""
    return FileSystem.from_uri(
        quote(uri.replace("s3a://", "s3://", 1), safe=punctuation)
    )


def _list_visible_entries(fs: FileSystem, folder: str) -> list[FileInfo]:
    return [
        info
        for info in fs.get_file_info(FileSelector(folder))
        if not info.base_name.startswith((".", "_"))
    ]


def _walk(fs: FileSystem, path: str, is_file: bool) -> Iterator[str]:
    if is_file:
        yield path
    else:
        for entry in _list_visible_entries(fs, path):
            yield from _walk(fs, entry.path, entry.is_file)


def distribute_paths(spark: SparkSession, uri: str) -> DataFrame:
    """List a folder's top-level entries, or a single file, and repartition them evenly for ``iter_matching_paths``."""

    def list_top_level(_: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = resolve_file_system(uri)
        root = fs.get_file_info(path)
        entries = (
            [root] if root.type == FileType.File else _list_visible_entries(fs, path)
        )
        rows = [{"path": entry.path, "is_file": entry.is_file} for entry in entries]
        yield pa.RecordBatch.from_pylist(
            rows, pa.schema({"path": pa.string(), "is_file": pa.bool_()})
        )

    paths_df = spark.range(1, numPartitions=1).mapInArrow(
        list_top_level, "path string, is_file boolean"
    )
    return paths_df.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))


def iter_matching_paths(
    fs: FileSystem, path_batches: Iterable[pa.RecordBatch], glob: str = "*"
) -> Iterator[str]:
    """Recursively list a task's files whose lowercased path matches ``glob``, skipping hidden files as Spark does."""
    paths = (
        path
        for batch in path_batches
        for entry in batch.to_pylist()
        for path in _walk(fs, **entry)
    )
    return (path for path in paths if fnmatchcase(path.lower(), glob))


def write_files(df: DataFrame, folder: str, name_column: Column) -> None:
    """Write each row's ``content`` to its own file. Failed or retried tasks leave no visible partial files."""
    target = Folder(df.sparkSession, folder)
    target.create()
    uri = target.uri

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = resolve_file_system(uri)
        for batch in batches:
            for file_name, content in zip(batch["name"].to_pylist(), batch["content"]):
                temp_path = f"{path}/.{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path, compression=None) as stream:
                    stream.write(content.as_buffer())
                fs.move(temp_path, f"{path}/{file_name}")
            yield batch.select(["name"])

    df.select(name_column.alias("name"), "content").mapInArrow(
        write, "name string"
    ).write.format("noop").mode("append").save()
