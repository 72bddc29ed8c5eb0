"""Helpers for small control files, such as reports and markers, on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def _resolve_path_without_checksum(spark: SparkSession, path: str):
    """Resolve a path, bypassing Hadoop's local checksum files so that manually edited files remain readable."""
    fs, hadoop_path = _resolve_path(spark, path)
    if is_instance_of(
        spark.sparkContext._gateway, fs, "org.apache.hadoop.fs.ChecksumFileSystem"
    ):
        fs = fs.getRawFileSystem()
    return fs, hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def has_entry_with_suffix(spark: SparkSession, path: str, suffix: str) -> bool:
    """Return whether a folder contains an entry ending in ``suffix``. Listing stops at the first match."""
    fs, hadoop_path = _resolve_path(spark, path)
    entries = fs.listStatusIterator(hadoop_path) if fs.exists(hadoop_path) else None
    while entries and entries.hasNext():
        if entries.next().getPath().getName().endswith(suffix):
            return True
    return False


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a UTF-8 file."""
    fs, hadoop_path = _resolve_path_without_checksum(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a UTF-8 file, overwriting any existing file."""
    fs, hadoop_path = _resolve_path_without_checksum(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def create_text_file_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a new UTF-8 file atomically by writing a temporary file and renaming it."""
    fs, hadoop_path = _resolve_path(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    write_text(spark, temp_path.toString(), text)
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI that resolves the same way on every node."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if it does not exist and return its fully qualified URI."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")
    return qualify_path(spark, path)


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder under ``parent``. Only the new folder is deleted on application exit."""
    path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    make_folder(spark, path)
    fs, hadoop_path = _resolve_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Yield a uniquely named temporary folder and delete it when the context exits."""
    path = make_temporary_folder(spark, parent, prefix)
    try:
        yield path
    finally:
        fs, hadoop_path = _resolve_path(spark, path)
        fs.delete(hadoop_path, True)
