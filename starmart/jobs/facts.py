"""Jobs that build a single fact table directly from the source, bypassing the wide dimensions.

Surrogate keys match those assigned to the dimensions by an initial load. An order line is included
only if every key in the fact's grain resolves: its parents must be clean and its dates valid.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.measures import cast_decimals_to_double
from starmart.operators import facts
from starmart.reports.star import SourceStarSchema
from starmart.sources.catalog import SourceFolder
from starmart.sources.store import TableStore


def _build_fact(
    spark: SparkSession, data_dir: str, warehouse: str | None, spec: facts.FactSpec
) -> DataFrame:
    grain_tables = [key.removesuffix("Key") for key in spec.grain]
    star = SourceStarSchema(SourceFolder(spark, data_dir), ranked=grain_tables)
    return cast_decimals_to_double(
        TableStore(spark, warehouse).replace(spec.name, star.fact(spec))
    )


def fact_order_line_item(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write ``F_OrderLineItem``: units and amounts per order and product."""
    return _build_fact(spark, data_dir, warehouse, facts.ORDER_LINE_ITEM)


def fact_order_transaction(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write ``F_OrderTransaction``: units and amounts per order, including unknown products."""
    return _build_fact(spark, data_dir, warehouse, facts.ORDER_TRANSACTION)


def fact_shipment_transaction(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write ``F_ShipmentTransaction``: units, amounts and freight per shipped order.

    ``Freight`` is the order's freight times its line count; see ``fact_shipment_freight_once``.
    """
    return _build_fact(spark, data_dir, warehouse, facts.SHIPMENT_TRANSACTION)


def fact_purchase_order(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write ``F_Purchase_Order``: totals per order and supplier, regardless of date validity."""
    return _build_fact(spark, data_dir, warehouse, facts.PURCHASE_ORDER)


def fact_shipment_freight_once(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write ``F_ShipmentFreightOnce``: the shipment fact with an additive ``Freight`` measure."""
    spec = replace(
        facts.SHIPMENT_TRANSACTION, name="F_ShipmentFreightOnce", freight="per_order"
    )
    return _build_fact(spark, data_dir, warehouse, spec)
