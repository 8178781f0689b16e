"""Delivery and freight reports computed directly from the source tables."""

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.measures import cast_decimals_to_double
from starmart.operators.allocation import allocate_freight
from starmart.operators.countries import with_country, with_country_code
from starmart.operators.duplicates import without_duplicates
from starmart.reports import shipping
from starmart.reports.star import SourceStarSchema
from starmart.sources.catalog import SourceFolder, read_tables


def delivery_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and percentages of completed, late, on-time and undelivered clean lines."""
    return shipping.build_scorecard(SourceStarSchema(SourceFolder(spark, data_dir)))


def units_by_shipper_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum shipment fact units by shipping company, with each company's percentage of the total."""
    return shipping.aggregate_units_by_company(
        SourceStarSchema(SourceFolder(spark, data_dir))
    )


def shipper_key_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum shipment fact units and sales by ``ShipperKey`` so depots are reported separately."""
    star = SourceStarSchema(SourceFolder(spark, data_dir), ranked=["Shipper"])
    return cast_decimals_to_double(shipping.aggregate_by_shipper(star))


def freight_by_shipper_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual freight with the shipment fact's inflated total by shipper and ship month."""
    star = SourceStarSchema(SourceFolder(spark, data_dir))
    return cast_decimals_to_double(
        shipping.aggregate_freight_by_shipper_and_month(star)
    )


def freight_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each order's freight to its unique lines so allocations sum exactly to the total."""
    orders, lines = map(
        without_duplicates, read_tables(spark, data_dir, "Order", "OrderDetail")
    )
    return allocate_freight(orders, lines)


def shipper_delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare shippers by year on late orders and days to ship, using unique orders."""
    return shipping.compute_shipper_performance(
        without_duplicates(SourceFolder(spark, data_dir)["Order"])
    )


def daily_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unique orders placed, shipped, open and overdue per shipper and day.

    Days with no activity are included.
    """
    return shipping.compute_daily_backlog(
        without_duplicates(SourceFolder(spark, data_dir)["Order"])
    )


def lookup_country_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the code for each raw order's free-text country; ``Matches`` > 1 means ambiguous."""
    orders, countries = read_tables(spark, data_dir, "Order", "CountryCodes")
    enriched_orders = with_country_code(with_country(orders), countries)
    return enriched_orders.select("Id", "ShipCountry", "Country", "Code", "Matches")
