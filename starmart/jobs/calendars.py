"""Jobs that create the date dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import date_roles, date_to_key, parse_date
from starmart.plans.calendars import (
    stored_calendar,
    stored_compact_calendar,
    stored_role_calendars,
)
from starmart.sources.catalog import SourceFolder
from starmart.sources.store import TableStore


def _with_order_counts(
    calendar: DataFrame, join_key: str, orders: DataFrame
) -> DataFrame:
    """Add daily order counts, aggregating first so each distinct date string is parsed once."""
    raw_date_counts = orders.groupBy("OrderDate").agg(F.count("*").alias("Orders"))
    counts = raw_date_counts.select(
        date_to_key(parse_date("OrderDate")).alias(join_key), "Orders"
    )
    return calendar.join(counts, join_key, "left").fillna(0, ["Orders"])


def calendar_dimension(
    spark: SparkSession, data_dir: str, staging: str | None = None
) -> DataFrame:
    """Create ``D_Date`` if missing and return it with daily raw order counts in ``Orders``."""
    calendar = stored_calendar(TableStore(spark, staging))
    return _with_order_counts(
        calendar, "DateKey", SourceFolder(spark, data_dir)["Order"]
    )


def calendar_compact(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Create the compact, typed calendar if missing and return it with daily ``Orders`` counts."""
    calendar = stored_compact_calendar(TableStore(spark, output))
    return _with_order_counts(calendar, "Key", SourceFolder(spark, data_dir)["Order"])


def role_calendars(
    spark: SparkSession, data_dir: str, staging: str | None = None
) -> DataFrame:
    """Create missing role-playing date dimensions for orders and join all roles on the date key."""
    roles = date_roles(SourceFolder(spark, data_dir).as_stored("Order").columns)
    calendars = stored_role_calendars(TableStore(spark, staging), roles)
    first, *other_roles = roles
    joined = calendars[first]
    for role in other_roles:
        joined = joined.join(
            calendars[role], F.col(f"{first}DateKey") == F.col(f"{role}DateKey")
        )
    return joined
