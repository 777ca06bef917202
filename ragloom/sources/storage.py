"""Small file-system operations through Hadoop's FileSystem API.

They work for any URI the session can read (local, HDFS, object stores), so index
metadata, run locks and version folders live beside the data they describe.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, uri: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(uri)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, path


def exists(spark: SparkSession, uri: str) -> bool:
    fs, path = _fs_path(spark, uri)
    return bool(fs.exists(path))


def is_directory(spark: SparkSession, uri: str) -> bool:
    fs, path = _fs_path(spark, uri)
    return bool(fs.exists(path)) and bool(fs.getFileStatus(path).isDirectory())


def modified_at(spark: SparkSession, uri: str):
    """Modification time of a file as an aware UTC datetime, or None when absent."""
    fs, path = _fs_path(spark, uri)
    if not fs.exists(path):
        return None
    millis = fs.getFileStatus(path).getModificationTime()
    return dt.datetime.fromtimestamp(millis / 1000.0, tz=dt.timezone.utc)


def list_names(spark: SparkSession, uri: str) -> list[str]:
    """Names of the entries directly inside a folder; empty when it does not exist."""
    fs, path = _fs_path(spark, uri)
    if not fs.exists(path):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(path))


def write_text(spark: SparkSession, uri: str, text: str, overwrite: bool = False) -> bool:
    """Create a small text file; with ``overwrite=False`` creation is atomic and fails if present.

    Returns False when the file already existed and was left alone.
    """
    fs, path = _fs_path(spark, uri)
    if not overwrite and fs.getUri().getScheme() == "file":
        # Hadoop's local file system first looks for the file and then creates it, so two runs could both succeed.
        fs.mkdirs(path.getParent())
        if not spark.sparkContext._jvm.java.io.File(path.toUri().getPath()).createNewFile():
            return False
        overwrite = True
    try:
        out = fs.create(path, bool(overwrite))
    except Exception:
        if not overwrite and fs.exists(path):
            return False
        raise
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return True


def read_text(spark: SparkSession, uri: str) -> str | None:
    """The content of a small text file, or None when it is absent."""
    fs, path = _fs_path(spark, uri)
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        return str(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def write_bytes(spark: SparkSession, uri: str, data: bytes) -> None:
    """Write a small binary file, replacing it if present."""
    fs, path = _fs_path(spark, uri)
    out = fs.create(path, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def remove_own_file(spark: SparkSession, uri: str) -> None:
    """Delete one file this run created itself, such as a run lock."""
    fs, path = _fs_path(spark, uri)
    fs.delete(path, False)
