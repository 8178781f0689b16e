"""Enrich orders with parsed dates and line item totals.

Lines are aggregated before the join to orders, so even a very large order joins as a single row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import parse_date
from starmart.functions.measures import net_amount, coalesce_zero, sum_columns
from starmart.operators.joins import MAX_BROADCAST_KEYS

ORDER_TOTAL_COLUMNS = ("Lines", "Quantity", "NetAmt")


def order_totals(lines_df: DataFrame) -> DataFrame:
    """Aggregate ``Lines``, ``Quantity`` and ``NetAmt`` per non-null ``OrderId``."""
    return (
        lines_df.filter("OrderId IS NOT NULL")
        .withColumn("NetAmt", net_amount())
        .groupBy("OrderId")
        .agg(F.expr("count(*) AS Lines"), *sum_columns("Quantity", "NetAmt"))
    )


def rename_id_to_order_id(orders_df: DataFrame) -> DataFrame:
    """Rename ``Id`` to ``OrderId`` to match the join key of the order lines."""
    return orders_df.withColumnRenamed("Id", "OrderId")


def with_order_totals(orders_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Add totals to each order (0 if it has no lines) and rename ``Id`` to ``OrderId``."""
    joined_df = rename_id_to_order_id(orders_df).join(
        order_totals(lines_df), "OrderId", "left"
    )
    return joined_df.withColumns(
        {name: coalesce_zero(name) for name in ORDER_TOTAL_COLUMNS}
    )


def with_order_day(orders_df: DataFrame) -> DataFrame:
    """Parse ``OrderDate`` into ``Day``, keeping only orders whose date is in the calendar."""
    return orders_df.withColumn("Day", parse_date("OrderDate")).filter(
        "Day IS NOT NULL"
    )


def latest_order_day(df: DataFrame) -> Column:
    """Return the latest ``Day``. Reports use it as the as-of date to make reruns reproducible."""
    return df.agg(F.max("Day")).scalar()


def prefilter_lines_by_orders(lines_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Drop lines that do not belong to ``orders_df`` at scan time, using a broadcast semi join.

    Safe to apply before deduplication, since duplicate lines belong to the same order. If there
    are too many orders to broadcast, the lines are returned unfiltered.
    """
    if orders_df.count() > MAX_BROADCAST_KEYS:
        return lines_df
    return lines_df.join(
        F.broadcast(orders_df.select("OrderId")), "OrderId", "left_semi"
    )
