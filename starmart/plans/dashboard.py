"""Build the datasets for the dashboard's sales, shipment and inventory tabs."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.facts import ORDER_LINE_ITEM, SHIPMENT_TRANSACTION
from starmart.reports import inventory, sales, shipping
from starmart.reports.star import PublishedStarSchema
from starmart.runtime.parallel import ActionPool
from starmart.runtime.workspace import materialize
from starmart.sources.countries import load_iso_countries
from starmart.sources.store import MissingTableError, TableStore

REQUIRED_FACTS = (ORDER_LINE_ITEM, SHIPMENT_TRANSACTION)
REQUIRED_DIMENSIONS = ("D_OrderDetail", "D_Order", "D_Product", "D_Shipper")
REQUIRED_TABLES = (*REQUIRED_DIMENSIONS, *(fact.name for fact in REQUIRED_FACTS))


class Panel(NamedTuple):
    tab: str
    measure: str
    """The column that the panel's chart plots."""


PANELS = {
    "sales_by_country": Panel("sales", "TotalAmt"),
    "sales_by_region_month": Panel("sales", "TotalAmt"),
    "sales_by_month": Panel("sales", "TotalAmt"),
    "delivery_scorecard": Panel("shipment", "Value"),
    "units_by_shipper_name": Panel("shipment", "Quantity"),
    "products_under_reorder": Panel("inventory", "Delta"),
    "backordered_products": Panel("inventory", "UnitsBackordered"),
}


def refresh_dashboard(
    spark: SparkSession,
    warehouse_path: str,
    output_path: str,
    countries_df: DataFrame | None = None,
) -> TableStore:
    """Overwrite each panel's table under ``output_path`` using only the published warehouse.

    Country codes for the map come from ``countries_df``, which defaults to the ISO list. Raises
    ``MissingTableError`` before writing anything if a required warehouse table is missing.
    """
    warehouse_store = TableStore(spark, warehouse_path)
    panel_store = TableStore(spark, output_path)
    if missing := sorted(set(REQUIRED_TABLES).difference(warehouse_store.names())):
        raise MissingTableError(
            f"The warehouse in {warehouse_path} lacks {', '.join(missing)}"
        )
    star = PublishedStarSchema(warehouse_store)
    countries_df = load_iso_countries(spark) if countries_df is None else countries_df

    with ActionPool(spark) as pool:
        # Materialize the expensive join once for both the map and the regional chart.
        sales_future = pool.submit(
            lambda: materialize(sales.charted_sales(star), "charted-sales")
        )
        report_builders: dict[str, Callable[[], DataFrame]] = {
            "sales_by_country": lambda: sales.aggregate_by_country(
                sales_future.result(), countries_df
            ),
            "sales_by_region_month": lambda: sales.aggregate_by_region_and_month(
                sales_future.result()
            ),
            "sales_by_month": lambda: sales.aggregate_by_month(star),
            "delivery_scorecard": lambda: shipping.build_scorecard(star),
            "units_by_shipper_name": lambda: shipping.aggregate_units_by_company(star),
            "products_under_reorder": lambda: inventory.find_products_below_reorder_level(
                star
            ),
            "backordered_products": lambda: inventory.find_backordered_products(star),
        }
        list(
            pool.map(
                lambda name: panel_store.replace(name, report_builders[name]()), PANELS
            )
        )
    return panel_store
