"""Column expressions for the warehouse calendar, independent of time zone and locale.

Source dates are free text. Only valid dates within the calendar range and formatted exactly as
``YYYY-MM-DD`` are parsed; anything else becomes null, with no format inference.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.names import quoted

CALENDAR_START_DATE = date(1900, 1, 1)
CALENDAR_END_DATE = date(2100, 12, 31)
CALENDAR_DAYS = (CALENDAR_END_DATE - CALENDAR_START_DATE).days + 1

# Anchored with \z because $ also matches before a trailing newline.
ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

_DATE_KEY_SQL = f"CAST(datediff({{day}}, DATE '{CALENDAR_START_DATE}') AS BIGINT)"
_DAY_NAME_SQL = (
    "elt(dayofweek({day}), 'Sunday', 'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', "
    "'Saturday')"
)
_MONTH_NAME_SQL = (
    "elt(month({day}), 'January', 'February', 'March', 'April', 'May', 'June', 'July', 'August', "
    "'September', 'October', 'November', 'December')"
)

# SQL templates for the calendar columns, in schema order. Week is the ISO week while Year is the
# calendar year, so 1999-01-03 has Week 53 and Year 1999.
CALENDAR_COLUMN_SQL = {
    "DateKey": _DATE_KEY_SQL,
    "DateId": _DATE_KEY_SQL,
    "Date": "CAST({day} AS STRING)",
    "DayNameNum": "CAST(dayofweek({day}) - 1 AS STRING)",
    "DayNameFull": _DAY_NAME_SQL,
    "DayNameAbbrev": f"left({_DAY_NAME_SQL}, 3)",
    "MonthNum": "month({day})",
    "MonthFull": _MONTH_NAME_SQL,
    "MonthAbbrev": f"left({_MONTH_NAME_SQL}, 3)",
    "Day": "day({day})",
    "Year": "year({day})",
    "Week": "weekofyear({day})",
    "Quarter": "quarter({day})",
    "Half": "CAST(ceil(month({day}) / 6) AS INT)",
}


def parse_date_sql(expr: str) -> str:
    """Return SQL that parses the SQL expression ``expr`` as a date, yielding null if invalid."""
    string_expr = f"CAST({expr} AS STRING)"
    return (
        f"CASE WHEN {string_expr} BETWEEN '{CALENDAR_START_DATE}' AND '{CALENDAR_END_DATE}' "
        f"AND {string_expr} RLIKE r'{ISO_DATE_PATTERN}' THEN try_cast({string_expr} AS DATE) END"
    )


def parse_date(column: str) -> Column:
    """Parse a string column as a date; null if invalid or outside the calendar range."""
    return F.expr(parse_date_sql(quoted(column)))


def parse_month_start(column: str) -> Column:
    """Truncate ``parse_date(column)`` to the first day of the month."""
    return F.trunc(parse_date(column), "month")


def date_to_key(date_column: Column) -> Column:
    """Convert a date to its date key."""
    return F.datediff(
        date_column, F.lit(CALENDAR_START_DATE.isoformat()).cast("date")
    ).cast("long")


def key_to_date(column: str) -> Column:
    """Convert a date key back to a date."""
    return F.expr(
        f"date_add(DATE '{CALENDAR_START_DATE}', CAST({quoted(column)} AS INT))"
    )


def month_index(date_column: Column | str) -> Column:
    """Return a month index that is consecutive across year boundaries."""
    return F.year(date_column) * 12 + F.month(date_column)


def calendar_columns(date_column: str, role: str = "") -> list[Column]:
    """Derive all calendar columns from a date column, prefixing each name with ``role``."""
    return [
        F.expr(f"{sql.format(day=quoted(date_column))} AS {quoted(role + attribute)}")
        for attribute, sql in CALENDAR_COLUMN_SQL.items()
    ]


def date_roles(columns: list[str]) -> list[str]:
    """Extract date dimension roles from column names, e.g. ``Shipped`` from ``ShippedDate``."""
    return [name.removesuffix("Date") for name in columns if name.endswith("Date")]


def calendar_attributes(role: str) -> list[str]:
    """Return the names of the dimension columns derived from ``<role>Date``."""
    return [
        role + attribute for attribute in CALENDAR_COLUMN_SQL if attribute != "Date"
    ]


def with_calendar_attributes(df: DataFrame, roles: list[str]) -> DataFrame:
    """Add the ``calendar_attributes`` for each role; they are null where its date is invalid."""
    aliases = {role: f"_day_{index}" for index, role in enumerate(roles)}
    parsed = (
        f"{parse_date_sql(quoted(role + 'Date'))} AS {col}"
        for role, col in aliases.items()
    )
    attribute_exprs = (
        f"{sql.format(day=col)} AS {quoted(role + attribute)}"
        for role, col in aliases.items()
        for attribute, sql in CALENDAR_COLUMN_SQL.items()
        if attribute != "Date"
    )
    return (
        df.selectExpr("*", *parsed)
        .selectExpr("*", *attribute_exprs)
        .drop(*aliases.values())
    )
