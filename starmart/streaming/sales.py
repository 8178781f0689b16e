"""Streaming sales aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import parse_month_start
from starmart.functions.measures import net_amount, sum_columns
from starmart.operators.cleaning import fill_missing_values
from starmart.operators.joins import broadcast_if_small, union_tables
from starmart.operators.orders import (
    ORDER_TOTAL_COLUMNS,
    rename_id_to_order_id,
    order_totals,
)
from starmart.runtime.parallel import run_concurrently
from starmart.sources.keyed import KeyedTable
from starmart.sources.store import BatchTable, TableStore
from starmart.streaming.base import StreamJob


class MonthlySales(StreamJob):
    """Aggregates incoming order lines into running totals by order month and region.

    Lines with no matching order or no valid order date are quarantined with a ``Reason``.
    """

    name = "monthly_sales"

    def __init__(self, store: TableStore, orders_df: DataFrame) -> None:
        super().__init__(store)
        self._orders = fill_missing_values(
            rename_id_to_order_id(orders_df), "ShipRegion"
        ).select(
            "OrderId",
            parse_month_start("OrderDate").alias("OrderMonth"),
            "ShipRegion",
            F.lit(True).alias("HasOrder"),
        )
        self._totals = BatchTable(store, "MonthlySales")
        self._set_aside = BatchTable(store, "UnplacedLines")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        group_keys = ("OrderMonth", "ShipRegion")
        matched_df = self.store.replace(
            "X_MonthlySales", order_totals(batch_df).join(self._orders, "OrderId")
        )
        increments_df = matched_df.filter("OrderMonth IS NOT NULL").select(
            *group_keys, *ORDER_TOTAL_COLUMNS
        )
        previous_df = self._totals.latest_before(batch_id, increments_df.schema)
        totals_df = (
            increments_df.unionByName(previous_df)
            .groupBy(*group_keys)
            .agg(*sum_columns(*ORDER_TOTAL_COLUMNS))
        )
        months_df = matched_df.select("OrderId", "OrderMonth", "HasOrder")
        rejected_df = (
            batch_df.join(
                broadcast_if_small(months_df, months_df.count()), "OrderId", "left"
            )
            .filter("OrderMonth IS NULL")
            .selectExpr(
                *batch_df.columns,
                "if(HasOrder, 'bad_order_date', 'no_order') AS Reason",
            )
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: self._totals.append(batch_id, totals_df),
            lambda: self._set_aside.append(batch_id, rejected_df),
        )

    def totals(self) -> DataFrame:
        return self._totals.latest()

    def set_aside(self) -> DataFrame:
        return self._set_aside.read().drop(self._set_aside.column)


def compute_running_order_totals(
    orders_df: DataFrame, lines_df: DataFrame
) -> DataFrame:
    """Return one row per order seen so far in either input, with the totals of its lines.

    The inputs are unioned and aggregated rather than joined. A stream-stream join without a
    watermark would buffer every line forever; this keeps one row of state per order.
    """
    headers_df = orders_df.selectExpr(
        "Id AS OrderId", "true AS HasOrder", "CustomerId", "OrderDate"
    )
    amounts_df = lines_df.filter("OrderId IS NOT NULL").select(
        "OrderId", F.lit(1).alias("Lines"), "Quantity", net_amount().alias("NetAmt")
    )
    return (
        union_tables([headers_df, amounts_df])
        .groupBy("OrderId")
        .agg(
            F.expr("count(HasOrder) > 0 AS HasOrder"),
            F.max("CustomerId").alias("CustomerId"),
            F.max("OrderDate").alias("OrderDate"),
            *sum_columns(*ORDER_TOTAL_COLUMNS),
        )
    )


class OrderTotals(StreamJob):
    """Upserts each batch's changed rows from a ``compute_running_order_totals`` stream."""

    name = "order_totals"
    output_mode = "update"

    def __init__(self, store: TableStore) -> None:
        super().__init__(store)
        self._totals = KeyedTable(store, "OrderTotals", ["OrderId"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._totals.commit(batch_id, batch_df)

    def totals(self) -> DataFrame:
        return self._totals.read()
