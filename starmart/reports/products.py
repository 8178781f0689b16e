"""Product reports: sales growth, ABC classification, best sellers and list price variance."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import month_index, parse_date
from starmart.functions.measures import net_amount, coalesce_zero
from starmart.functions.names import LOAD_NO
from starmart.operators.ordering import with_running_total
from starmart.operators.orders import rename_id_to_order_id, with_order_day
from starmart.operators.sketches import heavy_hitters
from starmart.runtime.workspace import materialize


def compute_monthly_growth(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute each product's monthly sales with prior-month, prior-year and year-to-date amounts.

    The windows run over monthly aggregates, so each partition has at most one row per month.
    """
    months = with_order_day(orders).selectExpr(
        "Id AS OrderId", "trunc(Day, 'month') AS OrderMonth"
    )
    product_window = Window.partitionBy("ProductId").orderBy("MonthNo")
    ytd_window = Window.partitionBy("ProductId", F.year("OrderMonth")).orderBy(
        "MonthNo"
    )

    def lag_sales(num_months: int) -> Column:
        return coalesce_zero(
            F.max("NetAmt").over(product_window.rangeBetween(-num_months, -num_months))
        )

    return (
        lines.filter("ProductId IS NOT NULL")
        .join(months, "OrderId")
        .groupBy("ProductId", "OrderMonth")
        .agg(F.sum(net_amount()).alias("NetAmt"))
        .withColumn("MonthNo", month_index("OrderMonth"))
        .select(
            "ProductId",
            "OrderMonth",
            "NetAmt",
            lag_sales(1).alias("PreviousMonthAmt"),
            lag_sales(12).alias("PreviousYearAmt"),
            F.sum("NetAmt").over(ytd_window).alias("YearToDateAmt"),
        )
        .selectExpr(
            "*",
            "if(PreviousYearAmt > 0, double(NetAmt) / PreviousYearAmt, NULL) AS YearRatio",
        )
    )


def assign_abc_classes(
    lines: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive sales and classify each by the share of sales ranked above it."""
    sales = (
        lines.filter("ProductId IS NOT NULL")
        .groupBy("ProductId")
        .agg(F.sum(net_amount()).alias("NetAmt"))
        .filter("NetAmt > 0")
    )
    return with_running_total(
        sales, [F.desc("NetAmt"), "ProductId"], "NetAmt"
    ).selectExpr(
        "ProductId",
        "NetAmt",
        "Position",
        "double(RunningTotal) / double(GrandTotal) AS CumulativeShare",
        f"""CASE WHEN 100 * (RunningTotal - NetAmt) < {a_percent} * GrandTotal THEN 'A'
                 WHEN 100 * (RunningTotal - NetAmt) < {b_percent} * GrandTotal THEN 'B'
                 ELSE 'C' END AS AbcClass""",
    )


def find_best_sellers(lines: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return products on at least ``min_share`` of lines, counted to within 0.03% of all lines."""
    best_sellers = heavy_hitters(
        lines.filter("ProductId IS NOT NULL"), "ProductId", min_share, 10_000
    )
    return best_sellers.toDF("ProductId", "Lines", "TotalLines")


def build_list_price_periods(archive: DataFrame) -> DataFrame:
    """Build the list price validity period for each product and dump.

    A period covers the days on which that dump was the latest one containing the product.
    """
    later_dumps_window = (
        Window.partitionBy("PricedId")
        .orderBy(F.desc(LOAD_NO))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        archive.selectExpr(
            "Id AS PricedId",
            LOAD_NO,
            "UnitPrice AS ListPrice",
            "date(LoadedAt) AS KnownFrom",
        )
        .distinct()
        .withColumn("KnownUntil", F.min("KnownFrom").over(later_dumps_window))
    )


def compute_price_variance(
    lines: DataFrame, orders: DataFrame, archive: DataFrame
) -> DataFrame:
    """Compare each line's unit price with the list price as of its order date.

    A product's validity periods do not overlap, so the as-of join returns one row per line without
    having to rank candidate matches.
    """
    periods = materialize(build_list_price_periods(archive), "price-periods")
    order_dates = rename_id_to_order_id(orders).select(
        "OrderId", parse_date("OrderDate").alias("Day")
    )
    in_period = F.expr(
        "ProductId = PricedId AND Day >= KnownFrom AND (KnownUntil IS NULL OR Day < KnownUntil)"
    )
    return (
        lines.join(order_dates, "OrderId", "left")
        .join(periods, in_period, "left")
        .selectExpr("Id", LOAD_NO, "ListPrice", "UnitPrice - ListPrice AS PriceGap")
    )
