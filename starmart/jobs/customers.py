"""Customer and employee reports computed directly from the source tables."""

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.measures import cast_decimals_to_double
from starmart.operators.duplicates import without_duplicates
from starmart.operators.matching import find_identity_clusters, find_similar_names
from starmart.reports import customers, employees
from starmart.sources.catalog import SourceFolder, read_tables
from starmart.sources.store import TableStore


def sales_by_customer_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum sales by customer type from unique rows; ``AllocatedAmt`` avoids double counting."""
    tables = read_tables(
        spark,
        data_dir,
        "Order",
        "OrderDetail",
        "CustomerSegment",
        "CustomerDemographic",
    )
    return cast_decimals_to_double(
        customers.aggregate_sales_by_customer_type(*map(without_duplicates, tables))
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention for cohorts defined by first order month."""
    return customers.compute_cohort_retention(
        without_duplicates(SourceFolder(spark, data_dir)["Order"])
    )


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers from 1 to 5 on recency, frequency and monetary value; ties share a score."""
    orders, lines = map(
        without_duplicates, read_tables(spark, data_dir, "Order", "OrderDetail")
    )
    return cast_decimals_to_double(
        customers.with_rfm_scores(customers.compute_rfm_metrics(orders, lines))
    )


def open_order_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each customer's open orders by days overdue, as of the latest order date."""
    orders, lines = read_tables(spark, data_dir, "Order", "OrderDetail")
    return cast_decimals_to_double(customers.compute_open_order_aging(orders, lines))


def approx_active_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct active customers by region and period from stored monthly sketches only."""
    sketches = customers.build_monthly_customer_sketches(
        SourceFolder(spark, data_dir)["Order"]
    )
    stored_sketches = TableStore(spark, output).replace("CustomerSketches", sketches)
    return customers.estimate_active_customers(stored_sketches)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly quartiles and upper percentiles of raw order value without sorting."""
    return customers.estimate_order_value_quantiles(
        *read_tables(spark, data_dir, "Order", "OrderDetail")
    )


def near_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer pairs whose names differ only in case, spacing, dots, commas or one typo."""
    return find_similar_names(SourceFolder(spark, data_dir)["Customer"])


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers linked transitively by name or phone; the lowest Id labels each cluster."""
    return find_identity_clusters(SourceFolder(spark, data_dir)["Customer"])


def employee_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up team size, orders and sales per employee, with hierarchy depth and top manager."""
    tables = read_tables(spark, data_dir, "Employee", "Order", "OrderDetail")
    return cast_decimals_to_double(employees.compute_team_totals(*tables))
