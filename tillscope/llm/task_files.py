"""Streaming file I/O from within Spark tasks, on any file system Arrow supports: a shared mount, HDFS, S3 or GCS."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from tillscope.sources import files

BUFFER_BYTES = 1024 * 1024


def require_empty_folder(spark: SparkSession, path: str) -> str:
    """Raise if the directory is not empty. Return its fully qualified path so that tasks resolve it as Spark does."""
    if files.children(spark, path):
        raise FileExistsError(f"{path} is not empty")
    return files.qualify_path(spark, path)


def part_file_name(file_index: int, suffix: str) -> str:
    """Return the current task's part file name for `file_index`. Names sort in row order."""
    return f"part-{TaskContext.get().partitionId():08d}-{file_index:05d}{suffix}"


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    if urlsplit(path).scheme in ("", "file"):
        return fs.LocalFileSystem(), posixpath.normpath(path.removeprefix("file:"))
    return fs.FileSystem.from_uri(quote(path, safe=":/@"))


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, fs_path = _locate(path)
    return filesystem.open_input_file(fs_path)


@contextmanager
def new_file(path: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a temporary file, which is renamed to `path` on success.

    Each task attempt writes its own hidden temporary file. A lost executor therefore leaves no partial file visible to
    readers, and a retry overwrites the earlier attempt's output instead of duplicating it.
    """
    filesystem, fs_path = _locate(path)
    parent_dir, name = posixpath.split(fs_path)
    temp_path = f"{parent_dir}/.{name}.{uuid.uuid4().hex}.draft"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, fs_path)
