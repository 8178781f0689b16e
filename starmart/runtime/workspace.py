"""Intermediate tables, stored in the shared checkpoint directory to survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from starmart.runtime.filesystem import (
    make_temporary_folder,
    qualify_path,
    remove_working_folder,
)

CHECKPOINT_SETTING = "spark.checkpoint.dir"

PARQUET_OPTIONS = {
    "compression": "zstd",
    # The v2 writer uses delta encoding for sequential keys.
    "parquet.writer.version": "v2",
    # A dimension repeats its parents' text, which is dictionary-encoded only while it fits a page.
    "parquet.dictionary.page.size": str(4 << 20),
    "parquet.page.row.count.limit": "200000",
}

_workspaces: dict[str, str] = {}
_locations: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scratch: ContextVar[list[DataFrame]] = ContextVar("scratch")
_lock = threading.Lock()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    local_dir = f"file:{tempfile.gettempdir()}/starmart-{uuid.uuid4().hex}"
    make_temporary_folder(spark, local_dir)
    sc.setCheckpointDir(local_dir)
    return sc.getCheckpointDir()


def new_temp_location(spark: SparkSession, label: str) -> str:
    """Return a unique path in this application's workspace under the checkpoint directory.

    Data written there is kept until the application exits.
    """
    with _lock:
        checkpoint_dir = _get_checkpoint_dir(spark)
        if checkpoint_dir not in _workspaces:
            workspace = f"{checkpoint_dir}/starmart-{uuid.uuid4().hex}"
            make_temporary_folder(spark, workspace)
            _workspaces[checkpoint_dir] = workspace
    return f"{_workspaces[checkpoint_dir]}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to temporary Parquet files and return a DataFrame that reads them.

    Besides truncating the lineage, this gives Spark the table's actual size. A later join then
    broadcasts it only if it is small, and otherwise shuffles it in a way that lets AQE split
    skewed partitions, which it cannot do for a join directly on top of an aggregate.
    """
    spark = df.sparkSession
    location = new_temp_location(spark, label)
    df.write.options(**PARQUET_OPTIONS).parquet(location)
    return _register_location(spark.read.schema(df.schema).parquet(location), location)


def materialize_in_buckets(
    df: DataFrame, label: str, num_buckets: int, column: str
) -> DataFrame:
    """Materialize ``df`` bucketed by ``column``, so joins and aggregations on it avoid a shuffle.

    Bucketing requires a catalog table. Its entry is dropped immediately, leaving the data files.
    """
    spark = df.sparkSession
    table_name = f"starmart_{uuid.uuid4().hex}"
    location = new_temp_location(spark, label)
    writer = df.write.format("parquet").bucketBy(num_buckets, column)
    writer.options(path=qualify_path(spark, location), **PARQUET_OPTIONS).saveAsTable(
        table_name
    )
    try:
        return _register_location(spark.table(table_name), location)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def _register_location(df: DataFrame, location: str) -> DataFrame:
    _locations[df] = location
    _scratch.get([]).append(df)
    return df


def drop_materialized(*tables: DataFrame) -> None:
    """Delete the files of tables returned by ``materialize``. They must not be read afterwards."""
    for table in tables:
        remove_working_folder(table.sparkSession, _locations.pop(table))


@contextmanager
def discarding() -> Iterator[None]:
    """On exit, drop the tables that this thread materialized within the context."""
    tables: list[DataFrame] = []
    token = _scratch.set(tables)
    try:
        yield
    finally:
        _scratch.reset(token)
        drop_materialized(*(table for table in tables if table in _locations))
