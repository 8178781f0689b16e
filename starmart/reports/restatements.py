"""Restatements of previously reported figures caused by later dumps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import parse_month_start
from starmart.functions.names import LOAD_NO
from starmart.operators.orders import with_order_totals
from starmart.sources.dumps import following_load, load_numbers


def compute_monthly_restatements(archive: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare orders and sales per load and order month with those of the previous load.

    Each archived order is emitted twice: as the current state for its own load and as the previous
    state for the next. An order whose month changes is thus removed from one and added to another.
    """
    loads = load_numbers(archive)
    months = archive.select(
        "Id", LOAD_NO, parse_month_start("OrderDate").alias("OrderMonth")
    )
    stack_expr = (
        f"stack(2, {LOAD_NO}, true, NextLoadNo, false) AS ({LOAD_NO}, IsOwnLoad)"
    )
    return (
        with_order_totals(months.filter("OrderMonth IS NOT NULL").distinct(), lines)
        .withColumn("NextLoadNo", following_load(loads))
        .selectExpr("OrderId", "OrderMonth", "NetAmt", stack_expr)
        .filter(F.col(LOAD_NO) > min(loads, default=None))
        .groupBy("OrderId", LOAD_NO, "OrderMonth", "NetAmt")
        .agg(
            F.expr("max(IsOwnLoad) AS IsThere"),
            F.expr("max(NOT IsOwnLoad) AS WasThere"),
        )
        .groupBy(LOAD_NO, "OrderMonth")
        .agg(
            F.expr("count_if(IsThere) AS Orders"),
            F.expr("count_if(NOT WasThere) AS OrdersAdded"),
            F.expr("count_if(NOT IsThere) AS OrdersRemoved"),
            F.expr("sum(if(IsThere, NetAmt, 0)) AS NetAmt"),
            F.expr("sum(if(WasThere, NetAmt, 0)) AS PreviousNetAmt"),
        )
    )
