"""Upserts and deletes on plain Parquet."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.functions.names import DELETED
from starmart.sources.store import BatchTable, TableStore, empty_table


class KeyedTable:
    """A merge-on-read table with one row per non-null key. Each batch writes only its changes.

    Reads merge the changes into the latest snapshot. A new snapshot is written after
    ``snapshot_every`` batches and then whenever the batch count doubles, so snapshots cost no more
    than the changes do. Superseded folders are never modified, so a failed batch leaves the
    previous state readable and a replayed batch sees the same prior state.
    """

    def __init__(
        self, store: TableStore, name: str, key: Sequence[str], snapshot_every: int = 10
    ) -> None:
        self.key = list(key)
        self.snapshot_every = snapshot_every
        self._spark = store.spark
        self._changes = BatchTable(store, name)
        self._snapshots = BatchTable(store, f"{name}_snapshot")

    def batches(self) -> list[int]:
        return self._changes.batches()

    def commit(self, batch_id: int, changes_df: DataFrame) -> None:
        """Apply at most one change per key: a delete where ``Deleted`` is true, else an upsert."""
        if DELETED not in changes_df.columns:
            changes_df = changes_df.withColumn(DELETED, F.lit(False))
        self._changes.append(batch_id, changes_df)
        batch_ids = self._changes.batches(before=batch_id + 1)
        base_id = [batch_ids[0], *self._snapshots.batches(before=batch_id)][-1]
        if sum(b > base_id for b in batch_ids) >= max(
            self.snapshot_every, len(batch_ids) / 2
        ):
            self._snapshots.append(
                batch_id, self._overlay(*self._layers(batch_id, batch_id + 1))
            )

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self._overlay(*self._layers(None, None))

    def read_before(self, batch_id: int, schema: StructType) -> DataFrame:
        """Return the table state before ``batch_id``; empty if there are no earlier batches."""
        if not self._changes.batches(before=batch_id):
            return empty_table(self._spark, schema)
        return self._overlay(*self._layers(batch_id, batch_id))

    def _layers(
        self, snapshots_before: int | None, changes_before: int | None
    ) -> tuple[DataFrame, list[int]]:
        """Return the latest snapshot, or else the first batch, and the IDs of later batches."""
        batch_ids = self._changes.batches(changes_before)
        snapshot_ids = self._snapshots.batches(snapshots_before)[-1:]
        if snapshot_ids:
            base_df = self._snapshots.read(snapshot_ids).drop(self._snapshots.column)
            return base_df, [
                batch_id for batch_id in batch_ids if batch_id > snapshot_ids[0]
            ]
        return self._live(self._changes.read(batch_ids[:1])), batch_ids[1:]

    def _overlay(self, base_df: DataFrame, batch_ids: list[int]) -> DataFrame:
        if not batch_ids:
            return base_df
        changes_df = self._changes.read(batch_ids)
        unchanged_df = base_df.join(changes_df, self.key, "left_anti").select(
            base_df.columns
        )
        if len(batch_ids) > 1:
            latest_first = Window.partitionBy(*self.key).orderBy(
                F.desc(self._changes.column)
            )
            changes_df = changes_df.withColumn(
                "_age", F.row_number().over(latest_first)
            )
            changes_df = changes_df.filter("_age = 1").drop("_age")
        return unchanged_df.unionByName(self._live(changes_df))

    def _live(self, changes_df: DataFrame) -> DataFrame:
        return changes_df.filter(f"NOT {DELETED}").drop(DELETED, self._changes.column)
