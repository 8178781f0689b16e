"""Column expressions for chart labels. Numbers use half-even rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_label(year: str, month: str) -> Column:
    """Format a label such as ``2021-9``. It is not zero-padded, so do not use it as a sort key."""
    return F.concat_ws("-", year, month)


def sales_label(amount: str) -> Column:
    """Format a label such as ``Total Sales: 1234.50``, never using scientific notation."""
    return F.concat(F.lit("Total Sales: "), F.bround(amount, 2).cast("decimal(38,2)"))


def country_label(country: str, amount: str) -> Column:
    """Format a label such as ``Country: Peru<br>Total Sales: 1234.50``."""
    return F.concat(
        F.lit("Country: "), F.col(country), F.lit("<br>"), sales_label(amount)
    )


def difference_label(difference: str) -> Column:
    """Format a label such as ``Difference 5``."""
    return F.concat(F.lit("Difference "), F.col(difference))


def share_label(count: Column, total: Column) -> Column:
    """Format a label such as ``4 (50.0%)`` or ``1 (33.33%)``; null if ``total`` is 0."""
    raw_percent = F.try_divide(count.cast("decimal(19,0)") * 100, total)
    percent_text = F.regexp_replace(F.bround(raw_percent, 2).cast("string"), "0$", "")
    return F.concat(count, F.lit(" ("), percent_text, F.lit("%)"))
