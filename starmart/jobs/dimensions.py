"""Jobs that build, refresh and publish dimensions.

A dimension has one row per clean source row. Its surrogate key is the zero-based rank of the Id.
The keys and columns of all ancestor tables are denormalized into it, with nulls where unmatched.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import CALENDAR_COLUMN_SQL
from starmart.operators.profiling import key_totals
from starmart.plans.dimensions import (
    dimensions_from_sources,
    dimensions_with_calendars,
    publish,
    update_dimension,
)
from starmart.plans.staging import StagedTable
from starmart.reports.star import SOURCE_MODEL
from starmart.runtime.parallel import ActionPool
from starmart.sources.catalog import SourceFolder
from starmart.sources.dumps import dumps
from starmart.sources.store import TableStore


def _build_dimension(
    spark: SparkSession, data_dir: str, location: str | None, table: str
) -> DataFrame:
    sources = SourceFolder(spark, data_dir).tables(*SOURCE_MODEL.build_order([table]))
    return dimensions_from_sources(TableStore(spark, location), sources)[table]


def _calendar_detail_columns(*roles: str) -> list[str]:
    attributes = [
        name for name in CALENDAR_COLUMN_SQL if name not in ("Date", "DateKey")
    ]
    return [role + name for role in roles for name in attributes]


def dimension_order_detail(
    spark: SparkSession, data_dir: str, staging: str | None = None
) -> DataFrame:
    """Write ``D_OrderDetail``, the wide table that all facts read, and its ancestor dimensions.

    All 78 columns are written; the result omits calendar attributes other than the three date keys.
    """
    dimension = _build_dimension(spark, data_dir, staging, "OrderDetail")
    return dimension.drop(*_calendar_detail_columns("Order", "Required", "Shipped"))


def dimension_order(
    spark: SparkSession, data_dir: str, staging: str | None = None
) -> DataFrame:
    """Write ``D_Order``: each order with its customer, employee, shipper and three dates.

    All 62 columns are written; the result omits non-key attributes of the due and ship dates.
    """
    return _build_dimension(spark, data_dir, staging, "Order").drop(
        *_calendar_detail_columns("Required", "Shipped")
    )


def dimension_product(
    spark: SparkSession, data_dir: str, staging: str | None = None
) -> DataFrame:
    """Write and return ``D_Product``: products joined to suppliers, for the inventory reports."""
    return _build_dimension(spark, data_dir, staging, "Product")


def dimension_customer_segment(
    spark: SparkSession, data_dir: str, staging: str | None = None
) -> DataFrame:
    """Write and return ``D_CustomerSegment``: bridge rows joined to customer and customer type."""
    return _build_dimension(spark, data_dir, staging, "CustomerSegment")


def refresh_dimension(
    spark: SparkSession, data_dir: str, staging: str | None = None
) -> DataFrame:
    """Apply the latest product snapshot to ``D_Product`` and report the changes.

    The dimension is written as of the previous snapshot, then refreshed from the master table. Each
    row of either version is returned as ``kept``, ``added`` or ``removed``; ``I_Product`` holds the
    added and removed rows. Surrogate keys are stable, and deleted products are retained.
    """
    source = SourceFolder(spark, data_dir)
    store = TableStore(spark, staging)
    products = StagedTable(store, "Product")
    with ActionPool(spark) as pool:
        parents_future = pool.submit(
            dimensions_from_sources, store, source.tables("Supplier")
        )
        *previous_loads, latest_load = dumps(source.verified("ProductSnapshots"))
        for loads in filter(None, [previous_loads, [latest_load]]):
            for load_no, snapshot in loads:
                products.load(snapshot, load_no)
            update_dimension(products, SOURCE_MODEL, parents_future.result())

    changes = store.read("I_Product")
    unchanged = store.read("D_Product").join(changes, "ProductKey", "left_anti")
    return unchanged.withColumn("Change", F.lit("kept")).unionByName(changes)


def publish_dimensions(
    spark: SparkSession,
    data_dir: str,
    staging: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Stage and publish all dimensions and calendars, then return warehouse table statistics.

    Publishing runs twice to check that it overwrites rather than appends. The result lists each
    table's row count, column count, distinct key count and maximum key.
    """
    staged = TableStore(spark, staging)
    published = TableStore(spark, warehouse)
    dimensions_with_calendars(staged, SourceFolder(spark, data_dir).tables())
    publish(staged, published)
    publish(staged, published)

    tables = {name: published.read(name) for name in published.names()}
    keys = {
        name: df.selectExpr(f"{df.columns[0]} AS Key") for name, df in tables.items()
    }
    column_counts = F.map_from_arrays(
        F.lit(list(tables)), F.lit([len(df.columns) for df in tables.values()])
    )
    key_stats = key_totals(keys, "TableName")
    column_count = column_counts[F.col("TableName")].alias("ColumnCount")
    return key_stats.select(
        "TableName", "RowCount", column_count, "DistinctKeys", "MaxKey"
    )
