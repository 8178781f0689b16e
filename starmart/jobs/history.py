"""Change tracking over archived snapshots. Raw values are compared using null-safe equality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.measures import cast_decimals_to_double
from starmart.operators.changes import (
    build_change_log,
    find_singleton_rows,
    build_scd2_history,
)
from starmart.operators.duplicates import without_duplicates
from starmart.operators.joins import null_safe_natural_join
from starmart.operators.orders import order_totals
from starmart.plans.merges import CurrentRows, SurrogateKeyMap, ShippedOrders
from starmart.reports.inventory import compute_stock_history
from starmart.reports.restatements import compute_monthly_restatements
from starmart.sources.catalog import SourceFolder, read_tables
from starmart.sources.dumps import dumps, latest_dump
from starmart.sources.store import TableStore


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the current orders table (``new``) against its latest snapshot (``old``)."""
    orders, snapshots = read_tables(spark, data_dir, "Order", "OrderSnapshots")
    return find_singleton_rows(orders, latest_dump(snapshots))


def natural_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product snapshot rows that match a current row on every column, with ``LoadNo``."""
    snapshots, products = read_tables(spark, data_dir, "ProductSnapshots", "Product")
    return null_safe_natural_join(snapshots, products).drop("LoadedAt")


def order_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive inserts, updates and deletes per snapshot for a source without a CDC feed."""
    return build_change_log(SourceFolder(spark, data_dir)["OrderSnapshots"])


def late_order_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate monthly sales between snapshots for late-arriving, redated and deleted orders."""
    snapshots, lines = read_tables(spark, data_dir, "OrderSnapshots", "OrderDetail")
    return cast_decimals_to_double(compute_monthly_restatements(snapshots, lines))


def product_version_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write ``H_Product``: SCD Type 2 history of name, supplier and price, with load ranges."""
    snapshots = SourceFolder(spark, data_dir)["ProductSnapshots"]
    versions = build_scd2_history(snapshots, ["ProductName", "SupplierId", "UnitPrice"])
    return TableStore(spark, output).replace(
        "H_Product", versions.withColumnRenamed("Id", "ProductId")
    )


def stable_surrogate_keys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the order surrogate key map, extended per snapshot so facts never need rekeying."""
    key_map = SurrogateKeyMap(TableStore(spark, output), "Order")
    for load_no, snapshot in dumps(SourceFolder(spark, data_dir)["OrderSnapshots"]):
        key_map.extend(snapshot, load_no)
    return key_map.read()


def upsert_current_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert snapshots sequentially into one row per order, soft-deleting missing orders."""
    current_orders = CurrentRows(TableStore(spark, output), "CurrentOrders")
    for load_no, snapshot in dumps(SourceFolder(spark, data_dir)["OrderSnapshots"]):
        current_orders.merge(snapshot, load_no)
    return current_orders.read()


def upsert_shipment_fact(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge snapshots sequentially into a shipped-order fact table with totals from unique lines.

    The result matches a full rebuild from the latest snapshot, but each load writes only changes.
    """
    snapshots, lines = read_tables(spark, data_dir, "OrderSnapshots", "OrderDetail")
    store = TableStore(spark, output)
    totals = store.replace("LineTotals", order_totals(without_duplicates(lines)))
    fact = ShippedOrders(store)
    for load_no, snapshot in dumps(snapshots):
        fact.apply(snapshot, totals, load_no)
    return fact.read().withColumn("NetAmt", F.col("NetAmt").cast("double"))


def fact_stock_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write ``F_StockSnapshot``: stock levels per supplier and snapshot, for trend analysis."""
    stock_levels = compute_stock_history(
        SourceFolder(spark, data_dir)["ProductSnapshots"]
    )
    return cast_decimals_to_double(
        TableStore(spark, output).replace("F_StockSnapshot", stock_levels)
    )
