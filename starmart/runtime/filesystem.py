"""Hadoop file system helpers for local, HDFS and object store paths."""

import re
from collections.abc import Iterable
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def _resolve_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that a path is matched literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", location)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return a path with its scheme and authority, so that equivalent paths compare equal."""
    filesystem, path = _resolve_path(spark, location)
    return filesystem.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    filesystem, path = _resolve_path(spark, location)
    return filesystem.exists(path)


def is_folder(spark: SparkSession, location: str) -> bool:
    filesystem, path = _resolve_path(spark, location)
    return filesystem.getFileStatus(path).isDirectory()


def get_total_size(spark: SparkSession, file_uris: Iterable[str]) -> int:
    """Return the total file size in bytes for URIs as returned by ``DataFrame.inputFiles``."""
    resolved = (_resolve_path(spark, unquote(uri)) for uri in file_uris)
    return sum(filesystem.getFileStatus(path).getLen() for filesystem, path in resolved)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted, fully qualified paths that match a glob pattern."""
    filesystem, path = _resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in filesystem.globStatus(path) or ()
    )


def list_committed_folders(spark: SparkSession, parent: str) -> list[str]:
    """Return the names of the folders under ``parent`` that contain a ``_SUCCESS`` marker."""
    markers = matching_paths(spark, f"{escape_glob(parent)}/*/{SUCCESS_MARKER}")
    return [marker.rsplit("/", 2)[1] for marker in markers]


def make_folder(spark: SparkSession, location: str) -> None:
    filesystem, path = _resolve_path(spark, location)
    filesystem.mkdirs(path)


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Create or overwrite a small text file."""
    filesystem, path = _resolve_path(spark, location)
    with closing(filesystem.create(path)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file, or return an empty string if it does not exist."""
    filesystem, path = _resolve_path(spark, location)
    if not filesystem.exists(path):
        return ""
    with closing(filesystem.open(path)) as stream:
        return stream.readAllBytes().decode()


def write_success_marker(spark: SparkSession, folder: str) -> None:
    write_text(spark, f"{folder}/{SUCCESS_MARKER}", "")


def has_success_marker(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def make_temporary_folder(spark: SparkSession, location: str) -> None:
    """Create a new folder that is deleted when the application exits."""
    filesystem, path = _resolve_path(spark, location)
    if filesystem.exists(path):
        raise FileExistsError(location)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)


def remove_working_folder(spark: SparkSession, location: str) -> None:
    """Recursively delete a folder. Use only on folders the caller named and wrote in this run."""
    filesystem, path = _resolve_path(spark, location)
    filesystem.delete(path, True)
