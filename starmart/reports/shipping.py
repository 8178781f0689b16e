"""Shipping reports: delivery status, shipper performance, freight and backlog."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import key_to_date, parse_date
from starmart.functions.labels import share_label
from starmart.functions.measures import percentage, sum_columns
from starmart.operators.cleaning import UNKNOWN_TEXT, fill_missing_values
from starmart.operators.facts import SHIPMENT_TRANSACTION
from starmart.reports.star import StarSchema
from starmart.runtime.workspace import materialize


def delivery_status() -> Column:
    """Classify an order as ``undelivered``, ``late`` or ``on_time``; null if the order is missing.

    Expects missing values to have been filled. Dates are compared as strings, including malformed
    and placeholder values.
    """
    return F.expr(f"""CASE WHEN ShippedDate = '{UNKNOWN_TEXT}' THEN 'undelivered'
                 WHEN ShippedDate > RequiredDate THEN 'late'
                 WHEN ShippedDate <= RequiredDate THEN 'on_time' END""")


def build_scorecard(star: StarSchema) -> DataFrame:
    """Count completed, late, on-time and undelivered order lines, with their share of all lines.

    A line counts as completed unless it is known to be undelivered, even if its order is missing.
    """
    predicates = {
        "completed": "Status IS DISTINCT FROM 'undelivered'",
        **{
            status: f"Status = '{status}'"
            for status in ("late", "on_time", "undelivered")
        },
    }
    counts = (
        star.line_counts("ShippedDate", "RequiredDate")
        .withColumn("Status", delivery_status())
        .selectExpr(
            "Lines",
            *(f"if({expr}, Lines, 0) AS {name}" for name, expr in predicates.items()),
        )
        .agg(*sum_columns("Lines", *predicates))
    )
    value = F.col("Value")
    total_lines = F.col("Lines")
    return counts.unpivot("Lines", None, "Status", "Value").select(
        "Status",
        "Value",
        percentage(value, total_lines).alias("Percentage"),
        F.when(F.col("Status") != "undelivered", share_label(value, total_lines)).alias(
            "Label"
        ),
    )


def aggregate_by_shipper(star: StarSchema) -> DataFrame:
    """Aggregate shipped units and sales per shipper key."""
    shipments = star.measures(SHIPMENT_TRANSACTION)
    return shipments.groupBy("ShipperKey").agg(*sum_columns("Quantity", "TotalAmt"))


def aggregate_units_by_company(star: StarSchema) -> DataFrame:
    """Aggregate shipped units per shipping company across its depots, with its share of the total."""
    companies = materialize(
        aggregate_by_shipper(star)
        .join(star.dimension("Shipper", "ShipperKey", "CompanyName"), "ShipperKey")
        .groupBy("CompanyName")
        .agg(*sum_columns("Quantity")),
        "shipping-companies",
    )
    total = companies.agg(F.sum("Quantity")).scalar()
    return companies.withColumn("Percentage", percentage(F.col("Quantity"), total))


def aggregate_freight_by_shipper_and_month(star: StarSchema) -> DataFrame:
    """Aggregate freight per shipper and shipping month.

    ``Freight`` counts it once per order, whereas ``FactFreight`` counts it once per line.
    """
    month = F.trunc(key_to_date("ShippedDateKey"), "month").alias("ShippedMonth")
    return (
        star.orders(SHIPMENT_TRANSACTION, "ShipVia", "Freight")
        .withColumn("FactFreight", F.expr("Freight * Lines"))
        .groupBy("ShipVia", month)
        .agg(
            F.count("*").alias("Orders"),
            *sum_columns("Freight", "FactFreight", "TotalAmt"),
        )
    )


def _get_dated_orders(orders: DataFrame) -> DataFrame:
    """Return the shipper and parsed order, due and ship dates of orders with a valid order date."""
    return (
        fill_missing_values(orders, "ShipVia")
        .select(
            "ShipVia",
            "ShippedDate",
            parse_date("OrderDate").alias("PlacedOn"),
            parse_date("RequiredDate").alias("DueOn"),
            parse_date("ShippedDate").alias("ShippedOn"),
        )
        .filter("PlacedOn IS NOT NULL")
    )


def compute_shipper_performance(orders: DataFrame) -> DataFrame:
    """Compute total, shipped and late order counts and days to ship per shipper and year.

    The percentiles are exact. They come from a histogram of days to ship, whose size is bounded by
    the date range, so a shipper's individual orders are never sorted.
    """
    group_keys = ("ShipVia", "OrderYear")
    histogram = (
        _get_dated_orders(orders)
        .selectExpr(
            "ShipVia",
            "year(PlacedOn) AS OrderYear",
            "if(ShippedOn >= PlacedOn, datediff(ShippedOn, PlacedOn), NULL) AS Days",
            "ShippedOn >= PlacedOn AND ShippedOn > DueOn AS IsLate",
        )
        .groupBy(*group_keys, "Days")
        .agg(
            F.count("*").alias("Orders"),
            F.count("Days").alias("Shipped"),
            F.count_if("IsLate").alias("Late"),
        )
    )
    group_window = Window.partitionBy(*group_keys)
    return (
        histogram.withColumn(
            "UpToHere", F.sum("Shipped").over(group_window.orderBy("Days"))
        )
        .withColumn("AllShipped", F.sum("Shipped").over(group_window))
        .groupBy(*group_keys)
        .agg(
            *sum_columns("Orders", "Shipped", "Late"),
            F.expr("try_divide(sum(Days * Shipped), sum(Shipped)) AS AvgDays"),
            F.expr(
                "min(Days) FILTER (WHERE 100 * UpToHere >= 50 * AllShipped) AS MedianDays"
            ),
            F.expr(
                "min(Days) FILTER (WHERE 100 * UpToHere >= 90 * AllShipped) AS P90Days"
            ),
        )
    )


def compute_daily_backlog(orders: DataFrame) -> DataFrame:
    """Count placed, shipped, open and overdue orders per shipper and day.

    Instead of being exploded into one row per open day, each order emits up to four events. The
    open and overdue counts are running sums of these events, over a date spine bounded by the
    calendar. Orders whose ship date is invalid or before their order date are excluded.
    """
    events = """stack(4,
        PlacedOn,                                  1, 0, 0,
        ShippedOn,                                 0, 1, 0,
        OverdueFrom,                               0, 0, 1,
        if(OverdueFrom IS NULL, NULL, ShippedOn),  0, 0, -1
    ) AS (Day, Placed, Shipped, FellDue)"""
    daily_deltas = materialize(
        _get_dated_orders(orders)
        .filter("ShippedDate IS NULL OR ShippedOn >= PlacedOn")
        .withColumn("FirstLateDay", F.expr("if(DueOn < PlacedOn, PlacedOn, DueOn + 1)"))
        .withColumn(
            "OverdueFrom", F.expr("if(ShippedOn <= FirstLateDay, NULL, FirstLateDay)")
        )
        .selectExpr("ShipVia", events)
        .filter("Day IS NOT NULL")
        .groupBy("ShipVia", "Day")
        .agg(*sum_columns("Placed", "Shipped", "FellDue")),
        "order-movements",
    )
    date_range = (
        daily_deltas.filter("Placed > 0")
        .selectExpr("sequence(min(Day), max(Day))")
        .scalar()
    )
    date_spine = (
        daily_deltas.select("ShipVia")
        .distinct()
        .withColumn("Days", date_range)
        .selectExpr("ShipVia", "explode(Days) AS Day")
    )
    running_window = Window.partitionBy("ShipVia").orderBy("Day")
    return (
        date_spine.join(daily_deltas, ["ShipVia", "Day"], "left")
        .fillna(0)
        .withColumn(
            "OpenOrders", F.sum(F.expr("Placed - Shipped")).over(running_window)
        )
        .withColumn("Overdue", F.sum("FellDue").over(running_window))
        .drop("FellDue")
    )
