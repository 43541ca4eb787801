"""Lightweight file operations on any filesystem accessible to the Spark session."""

import json
import uuid
from typing import Any

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def join(root: str, *parts: str) -> str:
    """Append path segments to a path or URI."""
    return "/".join([str(root).rstrip("/"), *parts])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark would resolve it."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def decode_uri(uri: Column) -> Column:
    """Decode a percent-encoded file URI reported by Spark."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def relative_path(spark: SparkSession, location: Column, folder: str) -> Column:
    """Return ``location`` relative to its ancestor ``folder``."""
    prefix = qualify_path(spark, folder).partition(":")[2].strip("/")
    return F.substr(
        F.regexp_replace(location, "^[^/]*:/+", ""),
        F.lit(len(prefix) + 2 if prefix else 1),
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a folder. The path must exist."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.getFileStatus(hadoop_path).isDirectory()


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names of a small folder's direct children, or return an empty list if it does not exist."""
    filesystem, hadoop_path = _resolve(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in filesystem.listStatus(hadoop_path)]


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a small file or folder."""
    delete_source = False
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *_resolve(spark, source),
        *_resolve(spark, target),
        delete_source,
        spark._jsc.hadoopConfiguration(),
    )


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON document."""
    filesystem, hadoop_path = _resolve(spark, path)
    stream = filesystem.create(hadoop_path)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON document written by :func:`write_json`."""
    return json.loads(read_bytes(spark, path))


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read an entire file, such as a model, as bytes."""
    filesystem, hadoop_path = _resolve(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a randomly named folder that is deleted when the application exits."""
    folder = join(parent, f"tallyloom-{uuid.uuid4().hex}")
    filesystem, hadoop_path = _resolve(spark, folder)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
    return folder


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Only use this on folders that the current run created and named."""
    filesystem, hadoop_path = _resolve(spark, folder)
    is_recursive = True
    filesystem.delete(hadoop_path, is_recursive)


def _resolve(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
