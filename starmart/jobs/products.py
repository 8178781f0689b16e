"""Inventory and product reports computed directly from the source tables."""

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.measures import cast_decimals_to_double
from starmart.operators.baskets import Baskets
from starmart.operators.duplicates import without_duplicates
from starmart.reports import inventory, products
from starmart.reports.star import SourceStarSchema
from starmart.runtime.sizing import materialize_in_bounded_tasks
from starmart.sources.catalog import SourceFolder, read_tables


def backordered_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean products with more units on order than in stock, ranked by shortfall."""
    return inventory.find_backordered_products(
        SourceStarSchema(SourceFolder(spark, data_dir))
    )


def products_under_reorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean products due for reordering, ranked by shortfall against the reorder level."""
    return inventory.find_products_below_reorder_level(
        SourceStarSchema(SourceFolder(spark, data_dir))
    )


def stock_cover_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days of cover and shortfall per unique product from the last 90 days of demand."""
    return inventory.compute_stock_cover(
        *read_tables(spark, data_dir, "Product", "Order", "OrderDetail")
    )


def allocate_stock_to_open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate stock to lines by earliest due date to determine which open orders can ship now."""
    tables = read_tables(spark, data_dir, "Product", "Order", "OrderDetail")
    return inventory.allocate_stock(*tables)


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize products, stock issues and sales per unique supplier; missing metrics are 0."""
    tables = read_tables(spark, data_dir, "Supplier", "Product", "OrderDetail")
    return cast_decimals_to_double(
        inventory.summarize_suppliers(*map(without_duplicates, tables))
    )


def product_sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly product sales from unique rows, with prior month, prior year and YTD."""
    orders, lines = map(
        without_duplicates, read_tables(spark, data_dir, "Order", "OrderDetail")
    )
    return cast_decimals_to_double(products.compute_monthly_growth(orders, lines))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products by cumulative sales from unique lines: A is the top 80%, B the next 15%."""
    lines = without_duplicates(SourceFolder(spark, data_dir)["OrderDetail"])
    return cast_decimals_to_double(products.assign_abc_classes(lines))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate best sellers: includes all products on at least 0.2% of lines, none below 0.1%."""
    return products.find_best_sellers(SourceFolder(spark, data_dir)["OrderDetail"])


def list_price_at_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each raw line's variance from the latest snapshot list price as of its order date."""
    return products.compute_price_variance(
        *read_tables(spark, data_dir, "OrderDetail", "Order", "ProductSnapshots")
    )


def products_bought_together(
    spark: SparkSession, data_dir: str, min_orders: int = 5
) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_orders`` orders, with their lift."""
    return materialize_in_bounded_tasks(
        lambda lines: Baskets(lines, min_orders).pairs_with_lift(),
        SourceFolder(spark, data_dir)["OrderDetail"],
    )


def frequent_product_sets(
    spark: SparkSession, data_dir: str, min_orders: int = 20
) -> DataFrame:
    """Find bundle candidates: itemsets of 3 or more products in at least ``min_orders`` orders."""
    return materialize_in_bounded_tasks(
        lambda lines: Baskets(lines, min_orders).bundles(),
        SourceFolder(spark, data_dir)["OrderDetail"],
    )
