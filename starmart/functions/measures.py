"""Monetary and quantity measures. Amounts remain exact decimals until the final output."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from starmart.functions.names import quoted


def net_amount() -> Column:
    """Compute a raw order line's amount after discount; 0 if any input is null."""
    return F.expr("coalesce((1 - Discount) * Quantity * UnitPrice, 0)")


def coalesce_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, preserving its name; empty or all-null input yields 0."""
    return [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in columns]


def unit_difference(required: str, available: str) -> Column:
    """Subtract ``available`` from ``required`` as a long to avoid integer overflow."""
    return F.col(required).cast("long") - F.col(available)


def percentage(value: Column, total: Column) -> Column:
    """Return ``value`` as a percentage of ``total``; null if ``total`` is 0."""
    return F.try_divide(value * 100.0, total)


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast a final result's decimal columns to double, as charts and notebooks expect."""
    return df.selectExpr(
        *(
            (
                f"double({quoted(field.name)}) AS {quoted(field.name)}"
                if isinstance(field.dataType, DecimalType)
                else quoted(field.name)
            )
            for field in df.schema
        )
    )
