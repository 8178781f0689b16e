"""Sales reports by time, destination and product, based on the line-item fact."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import calendar_columns, key_to_date
from starmart.functions.labels import country_label, month_label, sales_label
from starmart.functions.measures import sum_columns
from starmart.operators.countries import with_country, with_country_code
from starmart.operators.facts import ORDER_LINE_ITEM
from starmart.reports.star import StarSchema

MONTH_COLUMNS = ("OrderYear", "OrderMonthNum")
DESTINATION_COLUMNS = ("ShipRegion", "ShipCountry")


def aggregate_by_month(star: StarSchema) -> DataFrame:
    """Aggregate sales and units per order month; ``Position`` gives the chronological order."""
    order_date = key_to_date("OrderDateKey")
    # The calendar has only 2,412 months, so an unpartitioned window is safe.
    position = F.row_number().over(Window.orderBy(*MONTH_COLUMNS)).cast("long")
    return (
        star.measures(ORDER_LINE_ITEM)
        .groupBy(
            F.year(order_date).alias("OrderYear"),
            F.month(order_date).alias("OrderMonthNum"),
        )
        .agg(*sum_columns("TotalAmt", "Quantity"))
        .withColumns(
            {
                "CompoundedDate": month_label(*MONTH_COLUMNS),
                "Position": position,
                "Label": sales_label("TotalAmt"),
            }
        )
    )


def aggregate_by_day(star: StarSchema) -> DataFrame:
    """Aggregate units and sales per order date, including all calendar columns."""
    daily_sales = (
        star.measures(ORDER_LINE_ITEM)
        .groupBy("OrderDateKey")
        .agg(*sum_columns("Quantity", "TotalAmt"))
    )
    date_key, *attributes = calendar_columns("_day", role="Order")
    dated_sales = daily_sales.withColumn("_day", key_to_date("OrderDateKey"))
    return dated_sales.select(date_key, "Quantity", "TotalAmt", *attributes)


def charted_sales(star: StarSchema) -> DataFrame:
    """Aggregate sales per month and destination as the regional chart and the map count them.

    The charts look up a fact row's destination by joining to lines on order, product and quantity.
    If an order repeats a product, the summed quantity usually matches no line and the sale is
    dropped. ``compute_complete_sales`` returns the same table without that loss.
    """
    by_quantity = (
        star.bare_lines(ORDER_LINE_ITEM)
        .groupBy("OrderId", "ProductKey", "Quantity")
        .agg(F.count("*").alias("Lines"), *sum_columns("TotalAmt"))
    )
    # Each partition has one row per distinct quantity, however often an order repeats a product.
    item_window = Window.partitionBy("OrderId", "ProductKey")
    totals = (
        by_quantity.select(
            "*",
            (
                F.sum(F.expr("Quantity * Lines")).over(item_window) == F.col("Quantity")
            ).alias("Agrees"),
            F.sum("TotalAmt").over(item_window).alias("ItemAmt"),
        )
        .filter("Agrees")
        .groupBy("OrderId")
        .agg(
            F.expr("sum(ItemAmt * Lines) AS TotalAmt"),
            F.expr("sum(Quantity * Lines) AS Quantity"),
        )
    )
    orders = star.with_orders(
        totals, ORDER_LINE_ITEM, *MONTH_COLUMNS, *DESTINATION_COLUMNS
    )
    return orders.groupBy(*MONTH_COLUMNS, *DESTINATION_COLUMNS).agg(
        *sum_columns("TotalAmt", "Quantity")
    )


def compute_complete_sales(star: StarSchema) -> DataFrame:
    """Aggregate sales per month and destination, counting every line once."""
    orders = star.orders(ORDER_LINE_ITEM, *MONTH_COLUMNS, *DESTINATION_COLUMNS)
    return orders.groupBy(*MONTH_COLUMNS, *DESTINATION_COLUMNS).agg(
        *sum_columns("TotalAmt", "Quantity")
    )


def aggregate_by_region_and_month(sales: DataFrame) -> DataFrame:
    """Aggregate ``charted_sales`` or ``compute_complete_sales`` for the regional bubble chart."""
    return (
        sales.groupBy(*MONTH_COLUMNS, "ShipRegion")
        .agg(*sum_columns("TotalAmt", "Quantity"))
        .withColumns(
            {
                "CompoundedDate": month_label(*MONTH_COLUMNS),
                "MarkerSize": F.col("TotalAmt") * 0.001,
                "Label": sales_label("TotalAmt"),
            }
        )
    )


def aggregate_by_country(sales: DataFrame, countries: DataFrame) -> DataFrame:
    """Aggregate ``charted_sales`` or ``compute_complete_sales`` by country for the map.

    Each spelling of a country keeps its own row, even if an alias maps two to the same name.
    """
    totals = sales.groupBy("ShipCountry").agg(*sum_columns("TotalAmt", "Quantity"))
    label = country_label("Country", "TotalAmt").alias("Label")
    enriched = with_country_code(with_country(totals), countries)
    return enriched.select(
        "ShipCountry", "Country", "Code", "TotalAmt", "Quantity", label
    )


def aggregate_by_destination(star: StarSchema) -> DataFrame:
    """Aggregate sales per month, region and country, merging country aliases.

    The result reconciles with the monthly totals.
    """
    sales = with_country(compute_complete_sales(star))
    return sales.groupBy(*MONTH_COLUMNS, "ShipRegion", "Country").agg(
        *sum_columns("TotalAmt", "Quantity")
    )


def cube(star: StarSchema) -> DataFrame:
    """Aggregate orders, customers, units and sales for every subset of year, region and shipper.

    An order has one year, region, shipper and customer. Lines are therefore pre-aggregated by
    order and then by customer before the cube expands each row into eight grouping sets.
    """
    dimensions = ("OrderYear", "ShipRegion", "ShipVia")
    measures = sum_columns("Quantity", "TotalAmt")
    return (
        star.orders(ORDER_LINE_ITEM, *dimensions)
        .groupBy(*dimensions, "CustomerKey")
        .agg(F.count("*").alias("Orders"), *measures)
        .cube(*dimensions)
        .agg(
            *sum_columns("Orders"),
            F.count_distinct("CustomerKey").alias("Customers"),
            *measures
        )
    )


def find_top_products(star: StarSchema, limit: int = 10) -> DataFrame:
    """Return the best-selling products per year and region, breaking ties by the lowest Id.

    Spark applies the rank limit within each task before the window's shuffle, so a large region is
    never fully sorted in a single task. Product names are joined only to the top rows.
    """
    group_keys = ("OrderYear", "ShipRegion")
    rank_window = Window.partitionBy(*group_keys).orderBy(
        F.desc("TotalAmt"), "ProductId"
    )
    return (
        star.lines(ORDER_LINE_ITEM, *group_keys, "ProductId")
        .groupBy(*group_keys, "ProductId")
        .agg(*sum_columns("TotalAmt", "Quantity"))
        .withColumn("Position", F.row_number().over(rank_window))
        .filter(F.col("Position") <= limit)
        .join(star.dimension("Product", "ProductId", "ProductName"), "ProductId")
        .select(
            *group_keys, "Position", "ProductId", "ProductName", "TotalAmt", "Quantity"
        )
    )
