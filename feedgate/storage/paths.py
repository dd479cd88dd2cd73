"""Lightweight metadata operations on any file system configured for the Spark session."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def join_path(base: str, *names: str) -> str:
    """Append path segments to a base path or URI."""
    return "/".join([base.rstrip("/"), *names])


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it is missing."""
    filesystem, path = _resolve_hadoop_path(spark, folder)
    if not filesystem.exists(path):
        return []
    return sorted(status.getPath().getName() for status in filesystem.listStatus(path))


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including scheme, resolved as a DataFrame writer would."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.makeQualified(path).toString()


def to_uri(spark: SparkSession, location: str) -> str:
    """Return the percent-encoded form of `qualify_path`, for libraries that take a URI."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.makeQualified(path).toUri().toASCIIString()


def size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the total size of the files at or below a location."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.getContentSummary(path).getLength()


def input_files(df: DataFrame, max_files: int) -> list[str] | None:
    """Return a DataFrame's input files, or None if there are more than `max_files`."""
    # `DataFrame.inputFiles` would first fetch every path from the JVM, one call per path.
    uris = df._jdf.inputFiles()
    return [unquote(uri) for uri in uris] if len(uris) <= max_files else None


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    stream = filesystem.open(path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def create_text(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small text file, failing if it already exists."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    _, temp_path = _resolve_hadoop_path(
        spark, join_path(path.getParent().toString(), f".draft-{uuid.uuid4().hex}")
    )
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
    if filesystem.exists(path) or not filesystem.rename(temp_path, path):
        raise FileExistsError(f"another writer created {location}")


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a folder and its parents if they don't exist."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    filesystem.mkdirs(path)


def move(spark: SparkSession, location: str, target: str) -> None:
    """Move a file or folder to an unused path on the same file system."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    if not filesystem.rename(path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {location} to {target}")


def create_session_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named folder in `parent` that is deleted when the application exits."""
    folder = join_path(parent, f"{label}-{uuid.uuid4().hex}")
    filesystem, path = _resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder in `parent` and delete it when the context exits."""
    folder = join_path(parent, f"temporary-{uuid.uuid4().hex}")
    filesystem, path = _resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(path)
    try:
        yield folder
    finally:
        filesystem.delete(path, True)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
