"""Customer reports: sales by type, cohort retention, RFM scores, order aging and active counts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import month_index, parse_date
from starmart.functions.measures import sum_columns
from starmart.operators.cleaning import UNKNOWN_TEXT, fill_missing_values
from starmart.operators.duplicates import without_duplicates
from starmart.operators.ordering import with_running_total
from starmart.operators.orders import (
    rename_id_to_order_id,
    latest_order_day,
    prefilter_lines_by_orders,
    order_totals,
    with_order_day,
    with_order_totals,
)
from starmart.runtime.workspace import materialize

SCORE_LEVELS = 5


def _get_customer_orders(orders: DataFrame) -> DataFrame:
    return with_order_day(orders.filter("CustomerId IS NOT NULL"))


def aggregate_sales_by_customer_type(
    orders: DataFrame, lines: DataFrame, segments: DataFrame, types: DataFrame
) -> DataFrame:
    """Aggregate sales per customer type, both in full and split evenly across a customer's types.

    Sales are pre-aggregated per customer before the join fans them out to the types.
    """
    customer_sales = (
        rename_id_to_order_id(orders)
        .join(order_totals(lines), "OrderId")
        .groupBy("CustomerId")
        .agg(F.count("*").alias("Orders"), *sum_columns("NetAmt"))
    )
    type_bridge = (
        segments.join(
            types.selectExpr("Id AS CustomerTypeId"), "CustomerTypeId", "left_semi"
        )
        .filter("CustomerId IS NOT NULL")
        .select("CustomerId", "CustomerTypeId")
        .distinct()
        # Each customer's window partition has at most one row per customer type.
        .withColumn("Types", F.count("*").over(Window.partitionBy("CustomerId")))
    )
    return (
        customer_sales.join(type_bridge, "CustomerId", "left")
        .fillna({"CustomerTypeId": UNKNOWN_TEXT, "Types": 1})
        .withColumn("AllocatedAmt", F.expr("double(NetAmt) / Types"))
        .groupBy("CustomerTypeId")
        .agg(*sum_columns("Orders", "NetAmt", "AllocatedAmt"))
    )


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute customer retention by first-order month and number of months since then.

    Both windows run over monthly aggregates, so the number of months bounds their partition size.
    """
    months_since = (month_index("Month") - month_index("CohortMonth")).alias(
        "MonthsSince"
    )
    return (
        _get_customer_orders(orders)
        .groupBy("CustomerId", F.trunc("Day", "month").alias("Month"))
        .agg(F.count("*").alias("Orders"))
        .withColumn(
            "CohortMonth", F.min("Month").over(Window.partitionBy("CustomerId"))
        )
        .groupBy("CohortMonth", months_since)
        .agg(F.count("*").alias("ActiveCustomers"), *sum_columns("Orders"))
        # Every member is active in the cohort's first month, so the maximum is the cohort size.
        .withColumn(
            "CohortSize",
            F.max("ActiveCustomers").over(Window.partitionBy("CohortMonth")),
        )
        .withColumn("Retention", F.expr("ActiveCustomers / CohortSize"))
    )


def compute_rfm_metrics(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute each customer's days since last order, order count and net sales."""
    customers = materialize(
        with_order_totals(_get_customer_orders(orders), lines)
        .groupBy("CustomerId")
        .agg(
            F.max("Day").alias("Day"),
            F.count("*").alias("Orders"),
            *sum_columns("NetAmt"),
        ),
        "customer-activity",
    )
    recency = F.datediff(latest_order_day(customers), "Day").alias("RecencyDays")
    return customers.select("CustomerId", recency, "Orders", "NetAmt")


def with_rfm_scores(customers: DataFrame) -> DataFrame:
    """Add quintile scores from 1 to 5 to the output of ``compute_rfm_metrics``.

    A score starts at 1 and increases for each full 20% of customers with a worse value. To avoid
    ranking every customer, cumulative counts over the distinct values give the four exact cut
    points of each metric, and each cut point exceeded adds one to the score.
    """
    metrics = {"Recency": "-RecencyDays", "Frequency": "Orders", "Monetary": "NetAmt"}
    histogram = (
        customers.selectExpr(
            f"posexplode(array({', '.join(metrics.values())})) AS (Measure, Merit)"
        )
        .groupBy("Measure", "Merit")
        .agg(F.count("*").alias("Customers"))
    )
    cut_points = (
        with_running_total(histogram, ["Measure", "Merit"], "Customers")
        .withColumn("Everyone", F.expr(f"GrandTotal div {len(metrics)}"))
        .withColumn("AtMost", F.expr("RunningTotal - Measure * Everyone"))
        .withColumn("Step", F.explode(F.lit(list(range(1, SCORE_LEVELS)))))
        .filter(f"{SCORE_LEVELS} * AtMost >= Step * Everyone")
        .filter(f"{SCORE_LEVELS} * (AtMost - Customers) < Step * Everyone")
        .select("Measure", "Merit")
        .collect()
    )

    def build_score(index: int, expr: str) -> Column:
        indicators = [
            f"int({expr} > {cut.Merit:f})" for cut in cut_points if cut.Measure == index
        ]
        return F.expr(" + ".join(["1", *indicators]))

    return customers.withColumns(
        {
            f"{name}Score": build_score(i, expr)
            for i, (name, expr) in enumerate(metrics.items())
        }
    )


def compute_open_order_aging(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute the count and value of unshipped orders per customer and days-overdue bucket.

    Takes raw tables and drops duplicates itself, so that lines can be filtered to open orders first.
    """
    dated_orders = materialize(
        fill_missing_values(without_duplicates(orders), "CustomerId").select(
            "Id",
            "CustomerId",
            "RequiredDate",
            parse_date("OrderDate").alias("Day"),
            F.isnull("ShippedDate").alias("IsOpen"),
        ),
        "dated-orders",
    )
    days_overdue = F.datediff(
        latest_order_day(dated_orders), parse_date("RequiredDate")
    )
    bucket = F.expr(
        """CASE WHEN Overdue IS NULL THEN 'unknown' WHEN Overdue <= 0 THEN 'not_due'
                WHEN Overdue <= 30 THEN '1_to_30' WHEN Overdue <= 90 THEN '31_to_90'
                ELSE 'over_90' END AS Bucket"""
    )
    open_orders = rename_id_to_order_id(dated_orders.filter("IsOpen"))
    open_lines = without_duplicates(prefilter_lines_by_orders(lines, open_orders))
    return (
        with_order_totals(open_orders.withColumn("Overdue", days_overdue), open_lines)
        .groupBy("CustomerId", bucket)
        .agg(F.count("*").alias("Orders"), *sum_columns("NetAmt"))
    )


def build_monthly_customer_sketches(
    orders: DataFrame, precision: int = 14
) -> DataFrame:
    """Build a HyperLogLog sketch of the active customers per region and month.

    At the default precision a sketch stays under 17 kB and has a standard error of 0.8%.
    """
    return (
        fill_missing_values(_get_customer_orders(orders), "ShipRegion")
        .groupBy("ShipRegion", F.trunc("Day", "month").alias("Month"))
        .agg(F.hll_sketch_agg("CustomerId", precision).alias("Sketch"))
    )


def estimate_active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per region for each month, each year and ``all`` time."""
    periods = (
        "explode(array(left(string(Month), 7), string(year(Month)), 'all')) AS Period"
    )
    return (
        sketches.selectExpr("ShipRegion", periods, "Sketch")
        .groupBy("ShipRegion", "Period")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("Sketch")).alias("Customers"))
    )


def estimate_order_value_quantiles(
    orders: DataFrame,
    lines: DataFrame,
    percentiles: tuple[int, ...] = (25, 50, 75, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate order value percentiles per year, with relative rank error up to 1 / ``accuracy``."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx(F.col("NetAmt").cast("double"), fractions, accuracy)
    return (
        rename_id_to_order_id(with_order_day(orders))
        .join(order_totals(lines), "OrderId")
        .groupBy(F.year("Day").alias("OrderYear"))
        .agg(F.count("*").alias("Orders"), quantiles.alias("OrderValue"))
        .withColumn("Percentile", F.lit(list(percentiles)))
        .select(
            "OrderYear", "Orders", F.inline(F.arrays_zip("Percentile", "OrderValue"))
        )
        .select("OrderYear", "Percentile", "Orders", "OrderValue")
    )
