"""Named Parquet tables under one root: the staging area, the warehouse or a job's output."""

import re
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from starmart.runtime import filesystem, transfer
from starmart.runtime.workspace import PARQUET_OPTIONS, new_temp_location

# Table names can come from a source database, so validate them to prevent path traversal.
_TABLE_NAME = re.compile(r"[^\W_][\w \-]*")
_VERSION_FILE = "_VERSION"


class MissingTableError(LookupError):
    """Raised when a required table was never written or its write was not committed."""


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(columns).limit(0)


def _create_overwrite_writer(df: DataFrame, finished: bool = True) -> DataFrameWriter:
    """Create a writer that overwrites its entire target, regardless of the session config.

    The success marker is written only if ``finished`` is true.
    """
    return (
        df.write.mode("overwrite")
        .options(**PARQUET_OPTIONS)
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", finished)
    )


def _overwrite_with_copy(
    target_path: str, source_path: str, df: DataFrame, constants: Mapping[str, str]
) -> StructType:
    """Overwrite ``target_path`` with ``source_path`` plus constant columns; return the schema.

    ``df`` must be the data at ``source_path``. If tasks can reach both paths, Spark's writer only
    resets the target and the files are copied directly. Otherwise ``df`` is written through Spark.
    """
    spark = df.sparkSession
    df = df.withColumns({column: F.lit(value) for column, value in constants.items()})
    source, target = (
        filesystem.qualify_path(spark, path) for path in (source_path, target_path)
    )
    if source == target:
        raise ValueError(f"Cannot copy {source} over itself")
    parent = target.rsplit("/", 1)[0]
    filesystem.make_folder(spark, parent)
    if not (transfer.is_reachable(source) and transfer.is_reachable(parent)):
        _create_overwrite_writer(df).parquet(target)
        return df.schema

    if filesystem.exists(spark, target):
        _create_overwrite_writer(df.limit(0), finished=False).partitionBy(
            list(constants)
        ).parquet(target)
    partition = "/".join(
        [target, *(f"{column}={value}" for column, value in constants.items())]
    )
    transfer.copy_files(spark, source, partition)
    filesystem.write_success_marker(spark, target)
    return df.schema


class TableStore:
    """Stores each table in its own folder. A table exists once a write to it has committed.

    If ``root`` is omitted, tables go to a temporary folder that lasts as long as the application.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else new_temp_location(spark, "tables")
        )
        self._schemas: dict[str, StructType] = {}

    def path(self, name: str) -> str:
        if not _TABLE_NAME.fullmatch(name):
            raise ValueError(f"Not a table name: {name!r}")
        return f"{self.root}/{name}"

    def names(self) -> list[str]:
        return filesystem.list_committed_folders(self.spark, self.root)

    def exists(self, name: str) -> bool:
        return filesystem.has_success_marker(self.spark, self.path(name))

    def version(self, name: str) -> str:
        """Return the table's source version tag, or "" if it has none. Any write clears the tag."""
        return filesystem.read_text(self.spark, f"{self.path(name)}/{_VERSION_FILE}")

    def set_version(self, name: str, version: str) -> None:
        filesystem.write_text(self.spark, f"{self.path(name)}/{_VERSION_FILE}", version)

    def reader(
        self, name: str, like: Callable[[], StructType] | None = None
    ) -> DataFrameReader:
        """Return a reader with the table's cached schema, falling back to ``like()`` if given."""
        schema = self._schemas.get(name) or (like and like())
        return self.spark.read.schema(schema) if schema else self.spark.read

    def remember_schema(self, name: str, schema: StructType) -> None:
        self._schemas[name] = schema

    def read(self, name: str) -> DataFrame:
        if not self.exists(name):
            raise MissingTableError(f"No table {name} in {self.root}")
        return self.reader(name).parquet(self.path(name))

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and read it back.

        ``df`` must not be derived from the table being overwritten.
        """
        _create_overwrite_writer(df).parquet(self.path(name))
        self.remember_schema(name, df.schema)
        return self.read(name)

    def copy(
        self, name: str, source_store: "TableStore", source_name: str, **constants: str
    ) -> DataFrame:
        """Overwrite the table with a copy of another, adding any constant string columns."""
        source = source_store.path(source_name)
        df = source_store.read(source_name)
        self.remember_schema(
            name, _overwrite_with_copy(self.path(name), source, df, constants)
        )
        if version := source_store.version(source_name):
            self.set_version(name, version)
        return self.read(name)

    def rewrite(self, name: str, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Apply ``transform`` in place to the table, or to each of its batches, if it exists.

        The result is first staged in a working folder. If the overwrite is interrupted, the next
        rewrite recovers from the staged copy.
        """
        spark = self.spark
        table_root = self.path(name)
        staging_root = f"{self.root}/_rewriting/{name}"
        batches = {
            n
            for root in (table_root, staging_root)
            for n in filesystem.list_committed_folders(spark, root)
        }
        for suffix in ["", *(f"/{batch}" for batch in sorted(batches))]:
            target = table_root + suffix
            staging = staging_root + suffix
            if filesystem.has_success_marker(
                spark, staging
            ) and not filesystem.has_success_marker(spark, target):
                _overwrite_with_copy(target, staging, spark.read.parquet(staging), {})
            if filesystem.has_success_marker(spark, target):
                _create_overwrite_writer(transform(spark.read.parquet(target))).parquet(
                    staging
                )
                _overwrite_with_copy(target, staging, spark.read.parquet(staging), {})
                filesystem.remove_working_folder(spark, staging)

    def create_once(self, name: str, df: DataFrame) -> DataFrame:
        """Return the table, creating it from ``df`` if it does not exist.

        Parquet files written by another tool count as the table, even without a success marker.
        """
        parquet_glob = f"{filesystem.escape_glob(self.path(name))}/*.parquet"
        if self.exists(name) or filesystem.matching_paths(self.spark, parquet_glob):
            return self.reader(name).parquet(self.path(name))
        return self.replace(name, df)


class BatchTable:
    """A table partitioned by batch ID, with one folder per batch.

    Appends are idempotent: writing a batch again overwrites only its partition, so a retry cannot
    duplicate rows. Uncommitted batches are never read.
    """

    def __init__(self, store: TableStore, name: str, column: str = "Batch") -> None:
        self.store = store
        self.name = name
        self.column = column
        self._path = store.path(name)

    def _folder(self, batch_id: int) -> str:
        return f"{self._path}/{self.column}={batch_id}"

    def exists(self) -> bool:
        return filesystem.exists(self.store.spark, self._path)

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        prefix = f"{self.column}="
        folders = filesystem.list_committed_folders(self.store.spark, self._path)
        batch_ids = [
            int(name.removeprefix(prefix))
            for name in folders
            if name.startswith(prefix)
        ]
        return sorted(
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        )

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write one batch, creating the table if needed, and read the batch back."""
        _create_overwrite_writer(df).parquet(self._folder(batch_id))
        self._remember_schema(df.schema)
        return self.store.spark.read.schema(df.schema).parquet(self._folder(batch_id))

    def append_copy(self, batch_id: int, name: str) -> None:
        """Append a copy of another table in the same store as one batch."""
        source = self.store.path(name)
        df = self.store.read(name)
        self._remember_schema(
            _overwrite_with_copy(self._folder(batch_id), source, df, {})
        )

    def replace(self, batch_id: int, df: DataFrame) -> None:
        """Overwrite the table with ``df`` as its only batch."""
        spark = self.store.spark
        folder = self._folder(batch_id)
        batch_df = df.withColumn(self.column, F.lit(batch_id))
        _create_overwrite_writer(batch_df, finished=False).partitionBy(
            self.column
        ).parquet(self._path)
        if filesystem.exists(spark, folder):
            filesystem.write_success_marker(spark, folder)
            self._remember_schema(df.schema)
        else:
            # A partitioned write of an empty DataFrame creates no partition folder.
            self.append(batch_id, df.limit(0))

    def _remember_schema(self, schema: StructType) -> None:
        table_schema = StructType([*schema, StructField(self.column, IntegerType())])
        self.store.remember_schema(self.name, table_schema)

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), with the batch ID as the last column.

        Uses the latest batch's schema, so columns added over time are null in older batches.
        """
        folders = [
            self._folder(n)
            for n in (self.batches() if batch_ids is None else batch_ids)
        ]
        if not folders:
            raise MissingTableError(f"No batch of {self.name} in {self.store.root}")

        def read_latest_schema() -> StructType:
            return (
                self.store.spark.read.option("basePath", self._path)
                .parquet(folders[-1])
                .schema
            )

        reader = self.store.reader(self.name, like=read_latest_schema)
        return reader.option("basePath", self._path).parquet(*folders)

    def latest(self) -> DataFrame:
        """Read the latest batch, for tables where each batch is a full snapshot."""
        return self.read(self.batches()[-1:]).drop(self.column)

    def latest_before(self, batch_id: int, schema: StructType) -> DataFrame:
        """Return the latest batch before ``batch_id``, or an empty DataFrame with ``schema``."""
        if earlier_ids := self.batches(before=batch_id):
            return self.read(earlier_ids[-1:]).drop(self.column)
        return empty_table(self.store.spark, schema)
