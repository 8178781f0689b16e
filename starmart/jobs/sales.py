"""Sales reports computed directly from the source tables.

They use the same order lines as ``F_OrderLineItem``: clean lines with a clean order, product,
customer and employee, and a valid order date and due date.
"""

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.measures import cast_decimals_to_double
from starmart.reports import sales
from starmart.reports.star import SourceStarSchema
from starmart.sources.catalog import SourceFolder


def _build_star_schema(spark: SparkSession, data_dir: str) -> SourceStarSchema:
    return SourceStarSchema(SourceFolder(spark, data_dir))


def sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum sales and units by order month, with labels and a time index for the trend chart."""
    return cast_decimals_to_double(
        sales.aggregate_by_month(_build_star_schema(spark, data_dir))
    )


def sales_by_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum sales by region and month for the chart, excluding most products ordered twice."""
    chart_sales = sales.charted_sales(_build_star_schema(spark, data_dir))
    return cast_decimals_to_double(sales.aggregate_by_region_and_month(chart_sales))


def sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum sales by shipping country and code for the map, using the regional chart's rules."""
    source = SourceFolder(spark, data_dir)
    chart_sales = sales.charted_sales(SourceStarSchema(source))
    return cast_decimals_to_double(
        sales.aggregate_by_country(chart_sales, source["CountryCodes"])
    )


def sales_by_destination_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum sales by month, region and country; totals match ``sales_by_month``, unlike the charts."""
    return cast_decimals_to_double(
        sales.aggregate_by_destination(_build_star_schema(spark, data_dir))
    )


def order_date_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units and sales by order date, with calendar attributes for further slicing."""
    return cast_decimals_to_double(
        sales.aggregate_by_day(_build_star_schema(spark, data_dir))
    )


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sales cube over year, region and shipper; null marks a rolled-up dimension."""
    return cast_decimals_to_double(sales.cube(_build_star_schema(spark, data_dir)))


def top_products_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by sales for each shipping region and year."""
    return cast_decimals_to_double(
        sales.find_top_products(_build_star_schema(spark, data_dir))
    )
