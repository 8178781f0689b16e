"""Fact table definitions. Each aggregates the denormalized order lines to its own grain."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.measures import sum_columns

_PRICING_COLUMNS = ("Quantity", "OrderDetailUnitPrice", "Discount")


@dataclass(frozen=True)
class FactSpec:
    """A fact table with one row per combination of the keys in ``grain``.

    ``freight`` adds the order's freight. ``per_line`` sums it like any other measure, which counts
    it once for each line; ``per_order`` counts it once per order.
    """

    name: str
    grain: tuple[str, ...]
    freight: Literal["per_line", "per_order"] | None = None

    @property
    def inputs(self) -> tuple[str, ...]:
        """The columns of ``D_OrderDetail`` that the fact reads."""
        return (*self.grain, *_PRICING_COLUMNS, *(("Freight",) if self.freight else ()))

    def lines(self, order_details: DataFrame) -> DataFrame:
        """Drop lines with a null grain key or quantity, and compute amounts for the rest.

        Amounts use the price on the line, not the list price, and are not rounded.
        """
        # A single predicate spanning line and parent columns keeps upstream lookups as left joins.
        # If they were optimized into inner joins, Spark could choose to broadcast the lines.
        return order_details.dropna(subset=[*self.grain, "Quantity"]).selectExpr(
            "*",
            "1 AS Lines",
            "Quantity * OrderDetailUnitPrice AS ExtendedAmt",
            "(1 - Discount) * (Quantity * OrderDetailUnitPrice) AS TotalAmt",
        )

    def summed(self, lines: DataFrame) -> DataFrame:
        """Aggregate ``lines``, or partial aggregates of them, to the fact's grain."""
        measures = [
            *sum_columns("Quantity", "ExtendedAmt", "TotalAmt"),
            F.expr("sum(ExtendedAmt) - sum(TotalAmt) AS DiscountAmt"),
        ]
        if self.freight:
            freight_sql = {
                "per_line": "sum(Freight * Lines)",
                "per_order": "max(Freight)",
            }
            measures.append(F.expr(freight_sql[self.freight]).alias("Freight"))
        return lines.groupBy(*self.grain).agg(*measures)

    def build(self, order_details: DataFrame) -> DataFrame:
        """Build the fact table from ``D_OrderDetail``."""
        return self.summed(self.lines(order_details))


ORDER_LINE_ITEM = FactSpec(
    "F_OrderLineItem",
    (
        "OrderKey",
        "OrderDateKey",
        "RequiredDateKey",
        "CustomerKey",
        "ProductKey",
        "EmployeeKey",
    ),
)
ORDER_TRANSACTION = FactSpec(
    "F_OrderTransaction",
    ("OrderKey", "OrderDateKey", "RequiredDateKey", "CustomerKey", "EmployeeKey"),
)
SHIPMENT_TRANSACTION = FactSpec(
    "F_ShipmentTransaction",
    (
        "OrderKey",
        "OrderDateKey",
        "RequiredDateKey",
        "ShippedDateKey",
        "CustomerKey",
        "EmployeeKey",
        "ShipperKey",
    ),
    freight="per_line",
)
PURCHASE_ORDER = FactSpec("F_Purchase_Order", ("OrderKey", "SupplierKey", "ShipperKey"))

FACTS = (ORDER_LINE_ITEM, ORDER_TRANSACTION, SHIPMENT_TRANSACTION, PURCHASE_ORDER)
