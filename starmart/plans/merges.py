"""Stored tables that are updated incrementally from each source dump instead of being rebuilt.

Each load writes to its own directory, so a failed load leaves the table unchanged. Loads are
idempotent: a load that is submitted twice is applied once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import date_to_key, parse_date
from starmart.functions.names import (
    ID,
    LOAD_NO,
    natural_key_column,
    surrogate_key_column,
    quoted,
)
from starmart.operators.changes import compute_upserts_and_deletes
from starmart.operators.ordering import with_surrogate_key
from starmart.operators.orders import rename_id_to_order_id
from starmart.sources.keyed import KeyedTable
from starmart.sources.store import BatchTable, TableStore


def _is_new(load_no: int, applied_loads: list[int]) -> bool:
    """Return whether a load has yet to be applied. Raise ``ValueError`` if it is out of order."""
    if applied_loads and load_no < applied_loads[-1] and load_no not in applied_loads:
        raise ValueError(f"Load {load_no} cannot follow load {applied_loads[-1]}")
    return load_no not in applied_loads


class SurrogateKeyMap:
    """Append-only mapping from a table's Ids to dense surrogate keys, assigned in arrival order."""

    def __init__(self, store: TableStore, table: str) -> None:
        self._id = natural_key_column(table)
        self._key = surrogate_key_column(table)
        self._keys = BatchTable(store, f"K_{table}", "FirstLoadNo")

    def extend(self, dump: DataFrame, load_no: int) -> None:
        """Assign the next surrogate keys to the dump's new Ids, in Id order."""
        applied_loads = self._keys.batches()
        if not _is_new(load_no, applied_loads):
            return
        new_ids = dump.select(F.col(ID).alias(self._id)).distinct()
        next_key = 0
        if applied_loads:
            existing = self._keys.read(applied_loads)
            new_ids = new_ids.join(existing, self._id, "left_anti")
            next_key = existing.count()
        self._keys.append(
            load_no, with_surrogate_key(new_ids, [self._id], self._key, next_key)
        )

    def read(self) -> DataFrame:
        return self._keys.read().select(self._id, "FirstLoadNo", self._key)


class CurrentRows:
    """The latest row for each Id, with its first and last load numbers and a soft-delete flag.

    A full dump updates ``LastLoadNo`` on nearly every row, so each load writes a full snapshot.
    """

    def __init__(self, store: TableStore, name: str) -> None:
        self._versions = BatchTable(store, name, LOAD_NO)

    def merge(self, dump: DataFrame, load_no: int) -> None:
        """Upsert the dump's rows by Id and soft-delete the Ids that are missing from it."""
        if not _is_new(load_no, self._versions.batches()):
            return
        incoming = dump.distinct().selectExpr(
            "*",
            f"{load_no} AS FirstLoadNo",
            f"{load_no} AS LastLoadNo",
            "false AS IsDeleted",
        )
        existing = self._versions.latest_before(load_no, incoming.schema)
        columns = [quoted(name) for name in dump.columns]
        merged = (
            incoming.alias("new")
            .join(existing.alias("old"), F.expr(f"new.{ID} = old.{ID}"), "full")
            .selectExpr(
                *(
                    f"if(new.{ID} IS NULL, old.{name}, new.{name}) AS {name}"
                    for name in columns
                ),
                "coalesce(old.FirstLoadNo, new.FirstLoadNo) AS FirstLoadNo",
                "coalesce(new.LastLoadNo, old.LastLoadNo) AS LastLoadNo",
                f"new.{ID} IS NULL AS IsDeleted",
            )
        )
        self._versions.append(load_no, merged)

    def read(self) -> DataFrame:
        return self._versions.latest()


class ShippedOrders:
    """One row per shipped order that has lines. A load writes only the orders that it changes."""

    def __init__(self, store: TableStore, name: str = "F_ShippedOrder") -> None:
        self._fact = KeyedTable(store, name, ["OrderId"])

    def apply(self, orders: DataFrame, order_totals: DataFrame, load_no: int) -> None:
        """Upsert new and changed orders; delete those that are missing or no longer shipped."""
        if not _is_new(load_no, self._fact.batches()):
            return
        shipped_date_key = date_to_key(parse_date("ShippedDate")).alias(
            "ShippedDateKey"
        )
        incoming = (
            rename_id_to_order_id(orders)
            .select("OrderId", "CustomerId", "ShipVia", shipped_date_key, "Freight")
            .filter("ShippedDateKey IS NOT NULL")
            .distinct()
            .join(order_totals, "OrderId")
        )
        existing = self._fact.read_before(load_no, incoming.schema)
        self._fact.commit(
            load_no, compute_upserts_and_deletes(incoming, existing, self._fact.key)
        )

    def read(self) -> DataFrame:
        return self._fact.read()
