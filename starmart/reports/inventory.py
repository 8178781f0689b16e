"""Inventory reports: shortages, days of cover, stock allocation and supplier summaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import parse_date
from starmart.functions.labels import difference_label
from starmart.functions.measures import net_amount, sum_columns, unit_difference
from starmart.functions.names import LOAD_NO
from starmart.operators.cleaning import fill_missing_values
from starmart.operators.duplicates import without_duplicates
from starmart.operators.ordering import with_row_number, with_running_total
from starmart.operators.orders import (
    rename_id_to_order_id,
    latest_order_day,
    prefilter_lines_by_orders,
)
from starmart.reports.star import StarSchema
from starmart.runtime.workspace import materialize


def find_backordered_products(star: StarSchema) -> DataFrame:
    """Return the products with more units on order than in stock, ranked by ascending shortfall."""
    shortfall = unit_difference("UnitsOnOrder", "UnitsInStock").alias(
        "UnitsBackordered"
    )
    backordered = (
        star.dimension(
            "Product", "ProductId", "ProductName", "UnitsInStock", "UnitsOnOrder"
        )
        .select("ProductId", "ProductName", shortfall)
        .filter("UnitsBackordered > 0")
    )
    return with_row_number(backordered, ["UnitsBackordered", "ProductId"], "Position")


def find_products_below_reorder_level(star: StarSchema) -> DataFrame:
    """Return the products with stock below their reorder level, ranked by ascending shortfall."""
    shortfall = unit_difference("ReorderLevel", "UnitsInStock")
    low_stock = (
        star.dimension(
            "Product", "ProductId", "ProductName", "UnitsInStock", "ReorderLevel"
        )
        .filter("UnitsInStock < ReorderLevel")
        .withColumns({"UnitSlack": shortfall, "Delta": shortfall})
        .withColumn("DeltaText", difference_label("Delta"))
    )
    return with_row_number(low_stock, ["Delta", "ProductId"], "Position")


def compute_stock_cover(
    products: DataFrame, orders: DataFrame, lines: DataFrame, window_days: int = 90
) -> DataFrame:
    """Compute each product's days of stock cover at recent demand, and its shortfall.

    Recent demand covers the ``window_days`` up to the latest order. The shortfall is the unshipped
    quantity in excess of the units in stock and on order. Takes raw tables and drops duplicates
    itself, so that lines can be filtered to recent and open orders first.
    """
    dated_orders = materialize(
        rename_id_to_order_id(without_duplicates(orders)).select(
            "OrderId",
            parse_date("OrderDate").alias("Day"),
            F.isnull("ShippedDate").alias("IsOpen"),
        ),
        "dated-orders",
    )
    is_recent = F.datediff(latest_order_day(dated_orders), "Day") < window_days
    relevant_orders = dated_orders.withColumn("IsRecent", is_recent).filter(
        "IsRecent OR IsOpen"
    )
    demand = (
        without_duplicates(
            prefilter_lines_by_orders(lines.filter("Quantity > 0"), relevant_orders)
        )
        .join(relevant_orders, "OrderId")
        .groupBy("ProductId")
        .agg(
            F.expr("sum(if(IsRecent, Quantity, 0)) AS UnitsSold"),
            F.expr("sum(if(IsOpen, Quantity, 0)) AS UnitsUnshipped"),
        )
    )
    return (
        without_duplicates(products)
        .withColumnRenamed("Id", "ProductId")
        .join(demand, "ProductId", "left")
        .fillna(0, ["UnitsSold", "UnitsUnshipped"])
        .selectExpr(
            "ProductId",
            "UnitsSold",
            "UnitsUnshipped",
            f"try_divide({window_days}L * UnitsInStock, UnitsSold) AS CoverDays",
            "greatest(UnitsUnshipped - zeroifnull(UnitsInStock) - zeroifnull(UnitsOnOrder), 0) "
            "AS Shortfall",
        )
    )


def allocate_stock(
    products: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Allocate each product's stock, then its units on order, to the lines of unshipped orders.

    Lines are prioritized by due date (nulls last), then by order and Id. An order is ``short`` if
    any line has a shortfall, ``waiting`` if any needs units on order, and otherwise ``ready``.
    Takes raw tables and drops duplicates itself.

    One global running total spans all products, which avoids the skew of processing all of a best
    seller's lines in a single task.
    """
    unshipped = rename_id_to_order_id(
        without_duplicates(orders.filter("ShippedDate IS NULL"))
    )
    due_dates = materialize(
        unshipped.select("OrderId", parse_date("RequiredDate").alias("Due")), "open"
    )
    demand = without_duplicates(
        prefilter_lines_by_orders(lines.filter("Quantity > 0"), due_dates)
    ).join(due_dates, "OrderId")
    line_columns = ["Id", "OrderId", "ProductId", "Quantity"]
    sort_keys = ["ProductId", F.asc_nulls_last("Due"), "OrderId", "Id"]
    queue = with_running_total(
        demand.select(*line_columns, "Due"), sort_keys, "Quantity"
    )
    queue = materialize(
        queue.selectExpr(*line_columns, "RunningTotal - Quantity AS Before"), "queue"
    )

    supply = (
        queue.groupBy("ProductId")
        .agg(F.min("Before").alias("Start"))
        .join(
            without_duplicates(products).withColumnRenamed("Id", "ProductId"),
            "ProductId",
        )
        .selectExpr(
            "ProductId",
            "Start + greatest(UnitsInStock, 0) AS StockEnd",
            "StockEnd + greatest(UnitsOnOrder, 0) AS SupplyEnd",
        )
    )
    allocations = queue.join(
        materialize(supply, "supply"), "ProductId", "left"
    ).selectExpr(
        *line_columns,
        "int(least(Quantity, greatest(StockEnd - Before, 0))) AS FromStock",
        "int(least(Quantity, greatest(SupplyEnd - Before, 0))) - FromStock AS FromOnOrder",
        "Quantity - FromStock - FromOnOrder AS Shortfall",
    )
    blocked_orders = (
        allocations.filter("FromStock < Quantity")
        .groupBy("OrderId")
        .agg(F.expr("if(max(Shortfall) > 0, 'short', 'waiting') AS OrderStatus"))
    )
    return (
        allocations.join(materialize(blocked_orders, "held-up"), "OrderId", "left")
        .fillna({"OrderStatus": "ready"})
        .select(*allocations.columns, "OrderStatus")
    )


def summarize_suppliers(
    suppliers: DataFrame, products: DataFrame, lines: DataFrame
) -> DataFrame:
    """Summarize each supplier's stock shortages and sales.

    Stock and sales are aggregated separately before joining, so that fan-out to order lines does
    not inflate the stock totals.
    """
    backorder = F.greatest(unit_difference("UnitsOnOrder", "UnitsInStock"), F.lit(0))
    stock = products.groupBy("SupplierId").agg(
        F.count("*").alias("Products"),
        F.expr("count_if(UnitsInStock < ReorderLevel) AS UnderReorder"),
        F.sum(backorder).alias("UnitsBackordered"),
    )
    sales = (
        lines.join(products.selectExpr("Id AS ProductId", "SupplierId"), "ProductId")
        .withColumn("NetAmt", net_amount())
        .groupBy("SupplierId")
        .agg(
            F.count_distinct("OrderId").alias("Orders"),
            *sum_columns("Quantity", "NetAmt"),
        )
    )
    return (
        suppliers.selectExpr("Id AS SupplierId", "CompanyName")
        .join(stock, "SupplierId", "left")
        .join(sales, "SupplierId", "left")
        .fillna(0)
    )


def compute_stock_history(archive: DataFrame) -> DataFrame:
    """Compute product count, stock, stock value at list price and shortages per dump and supplier.

    These measures are semi-additive: they can be summed across suppliers but not across dumps.
    Nulls do not contribute to the sums, and a null supplier is reported as -1.
    """
    backorder = F.greatest(unit_difference("UnitsOnOrder", "UnitsInStock"), F.lit(0))
    return (
        fill_missing_values(
            archive.drop("LoadedAt", "ProductName").distinct(), "SupplierId"
        )
        .withColumns(
            {
                "Products": F.lit(1),
                "StockValue": F.expr("UnitsInStock * UnitPrice"),
                "UnderReorder": F.expr("int(UnitsInStock < ReorderLevel)"),
                "UnitsBackordered": backorder,
            }
        )
        .groupBy(LOAD_NO, "SupplierId")
        .agg(
            *sum_columns(
                "Products",
                "UnitsInStock",
                "StockValue",
                "UnderReorder",
                "UnitsBackordered",
            )
        )
    )
