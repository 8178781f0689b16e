"""Copy a stored table file by file on the executors.

Decoding and re-encoding a wide Parquet table costs tens of times more than copying its bytes, and a
load makes several unchanged copies: to the master, from the pending table and to the warehouse.
Hard links are used where supported, so a copy takes no extra disk space. The tables stay
independent because data files are immutable: they are only ever added or removed.
"""

import os
import sys

from pyarrow import ArrowException, fs
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Row, SparkSession

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_arrow_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified Hadoop path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def is_reachable(uri: str) -> bool:
    """Return whether Arrow has the connector and credentials to access an existing path."""
    try:
        filesystem, path = resolve_arrow_path(uri)
        return filesystem.get_file_info(path).type != fs.FileType.NotFound
    except (ArrowException, OSError):
        return False


def _try_hard_link(path: str, link_path: str) -> bool:
    """Create a hard link. Return False on failure, e.g. across volumes or if not permitted."""
    try:
        os.link(os.path.realpath(path), link_path)
    except OSError:
        return False
    return True


def copy_files(spark: SparkSession, origin: str, target: str) -> None:
    """Copy data files and partitions between two folders. Both paths must be fully qualified.

    Copies go to a temporary file that is renamed when complete, so retried and speculative tasks
    are safe.
    """
    is_mounted = origin.startswith("file:") and target.startswith("file:")

    def copy_file(file: Row) -> None:
        source_fs, path = resolve_arrow_path(file.path)
        target_fs, target_path = resolve_arrow_path(
            target + file.path.removeprefix(origin)
        )
        folder, filename = target_path.rsplit("/", 1)
        target_fs.create_dir(folder)
        if is_mounted and _try_hard_link(path, target_path):
            return
        temp_path = f"{folder}/.{filename}.{TaskContext.get().taskAttemptId()}"
        with source_fs.open_input_stream(path, None) as input_stream:
            with target_fs.open_output_stream(temp_path, None) as output_stream:
                while chunk := input_stream.read_buffer(8 << 20):
                    output_stream.write(chunk)
        target_fs.move(temp_path, target_path)

    spark.read.format("binaryFile").load(origin).select("path").foreach(copy_file)
