"""Allocate order freight to order lines, to the cent, using the largest-remainder method."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.joins import broadcast_if_small
from starmart.operators.ordering import with_row_number
from starmart.runtime.workspace import materialize

MAX_LINES_PER_TASK = 10_000


def allocate_freight(
    orders: DataFrame, lines: DataFrame, max_lines: int = MAX_LINES_PER_TASK
) -> DataFrame:
    """Allocate each order's freight to its lines in proportion to their positive quantities.

    Shares are rounded down and leftover cents go to the largest remainders, with ties broken by the
    smaller Id, so the allocations sum to exactly the order's freight. If no line has a positive
    quantity, all lines are weighted equally. Lines without a matching order are dropped.

    Orders with up to ``max_lines`` lines are ranked with a window function. Larger orders are
    ranked across multiple tasks to avoid skew, with the same result.
    """
    weighted = materialize(
        lines.selectExpr("Id", "OrderId", "greatest(Quantity, 0) AS Weight").join(
            orders.selectExpr("Id AS OrderId", "bigint(Freight * 100) AS Cents"),
            "OrderId",
        ),
        "weighted-lines",
    )
    large_orders = materialize(
        weighted.groupBy("OrderId")
        .agg(F.count("*").alias("Lines"), F.sum("Weight").alias("OrderWeight"))
        .filter(F.col("Lines") > max_lines),
        "large-orders",
    )
    if count := large_orders.count():
        large_orders = broadcast_if_small(large_orders, count)
        regular = _rank_in_window(weighted.join(large_orders, "OrderId", "left_anti"))
        ranked = regular.unionByName(
            _rank_across_tasks(weighted.join(large_orders, "OrderId"), count)
        )
    else:
        ranked = _rank_in_window(weighted)
    return ranked.selectExpr(
        "Id",
        "OrderId",
        "CAST((Floor + int(Turn <= Cents - Floors)) * 0.01 AS decimal(12,2)) AS AllocatedFreight",
    )


def _with_floor_and_remainder(lines: DataFrame) -> DataFrame:
    """Compute each line's exact share in cents as an integer ``Floor`` and a ``Remainder``.

    Decimal division is slow, so it is used only where cents times weight overflows 64 bits.
    """
    long_sql = "try_multiply(Cents, Part)"
    decimal_sql = "(CAST(Cents AS decimal(20,0)) * Part)"
    return (
        lines.selectExpr(
            "*",
            "if(OrderWeight = 0, 1, Weight) AS Part",
            "if(OrderWeight = 0, Lines, OrderWeight) AS Whole",
        )
        .selectExpr(
            "*",
            f"coalesce({long_sql} div Whole, {decimal_sql} div Whole) AS TowardsZero",
            f"coalesce({long_sql} % Whole, bigint({decimal_sql} % Whole)) AS Rest",
        )
        .selectExpr(
            "Id",
            "OrderId",
            "Cents",
            "TowardsZero - int(Rest < 0) AS Floor",
            "pmod(Rest, Whole) AS Remainder",
        )
    )


def _rank_in_window(lines: DataFrame) -> DataFrame:
    by_order = Window.partitionBy("OrderId")
    totals = {
        "Lines": F.count("*").over(by_order),
        "OrderWeight": F.sum("Weight").over(by_order),
    }
    rank_window = by_order.orderBy(F.desc("Remainder"), "Id")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return _with_floor_and_remainder(lines.withColumns(totals)).withColumns(
        {
            "Floors": F.sum("Floor").over(full_window),
            "Turn": F.row_number().over(rank_window),
        }
    )


def _rank_across_tasks(lines: DataFrame, num_orders: int) -> DataFrame:
    ranked = with_row_number(
        _with_floor_and_remainder(lines),
        ["OrderId", F.desc("Remainder"), "Id"],
        "Place",
    )
    offsets = ranked.groupBy("OrderId").agg(
        F.min("Place").alias("Head"), F.sum("Floor").alias("Floors")
    )
    return (
        ranked.join(
            broadcast_if_small(materialize(offsets, "queue-heads"), num_orders),
            "OrderId",
        )
        .withColumn("Turn", F.expr("Place - Head + 1"))
        .drop("Place", "Head")
    )
