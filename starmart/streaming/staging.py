"""Streaming counterparts of the batch staging loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.names import DELETED, ID
from starmart.operators.cleaning import fill_missing_values
from starmart.operators.duplicates import content_columns
from starmart.runtime.parallel import run_concurrently
from starmart.sources.keyed import KeyedTable
from starmart.sources.store import BatchTable, TableStore
from starmart.streaming.base import StreamJob


class VersionMaster(StreamJob):
    """Fills missing values, deduplicates across batches and appends new rows to ``M_<table>``."""

    name = "version_master"

    def __init__(self, store: TableStore, table: str) -> None:
        super().__init__(store)
        self._master = BatchTable(store, f"M_{table}")

    def track(self, stream: DataFrame) -> DataFrame:
        return fill_missing_values(stream).dropDuplicates()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._master.append(batch_id, batch_df)

    def master(self) -> DataFrame:
        return self._master.read().drop(self._master.column)


class DuplicateQuarantine(StreamJob):
    """Routes unique rows to ``C_<table>`` and duplicates to ``E_<table>``, like an initial load.

    A row is accepted immediately if it is unique so far, and moved to the rejects when a duplicate
    arrives. The state for each group of rows with equal content is its row count and the XOR of its
    Ids. Removing the current batch's rows from both shows whether exactly one row arrived earlier,
    and recovers its Id.
    """

    name = "duplicate_quarantine"
    output_mode = "update"

    def __init__(self, store: TableStore, table: str) -> None:
        super().__init__(store)
        self._table = table
        self._clean = KeyedTable(store, f"C_{table}", [ID])
        self._rejects = BatchTable(store, f"E_{table}")

    def track(self, stream: DataFrame) -> DataFrame:
        """Union the incoming rows, tagged ``Copies = -1``, with their groups' updated state."""
        groups_df = stream.groupBy(content_columns(stream)).agg(
            F.bit_xor(ID).alias(ID), F.count("*").alias("Copies")
        )
        return stream.selectExpr("*", "-1L AS Copies").unionByName(groups_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = self.store.replace(f"X_{self._table}", batch_df)
        incoming_df, accepted_df = (
            batch_df.filter(f"Copies = {n}").drop("Copies") for n in (-1, 1)
        )
        # A group that still has only one row has no previously accepted row to retract.
        retracted_df = (
            batch_df.filter("Copies != 1")
            .groupBy(content_columns(incoming_df))
            .agg(F.bit_xor(ID).alias(ID), F.sum("Copies").alias("Earlier"))
            .filter("Earlier = 1")
            .select(incoming_df.columns)
        )
        retracted_df = self.store.replace(f"X_{self._table}_recalled", retracted_df)
        changes_df = accepted_df.withColumn(DELETED, F.lit(False)).union(
            retracted_df.withColumn(DELETED, F.lit(True))
        )
        rejected_df = incoming_df.join(accepted_df, ID, "left_anti").unionByName(
            retracted_df
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: self._clean.commit(batch_id, fill_missing_values(changes_df)),
            lambda: self._rejects.append(batch_id, rejected_df),
        )

    def clean(self) -> DataFrame:
        return self._clean.read()

    def rejects(self) -> DataFrame:
        return self._rejects.read().drop(self._rejects.column)
