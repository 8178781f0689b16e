"""Streaming jobs. Each processes all available files, stops, and returns its output table.

Rerunning a job with the same ``output`` resumes from its checkpoint. The final table does not
depend on file arrival order or on micro-batch boundaries.
"""

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.measures import cast_decimals_to_double
from starmart.operators.joins import union_with_layer
from starmart.runtime.sizing import bounded_tasks
from starmart.sources.catalog import SourceFolder
from starmart.sources.dumps import DUMP_COLUMNS
from starmart.sources.store import TableStore
from starmart.streaming.monitors import DeliveryStatus, ReorderAlerts
from starmart.streaming.sales import (
    MonthlySales,
    OrderTotals,
    compute_running_order_totals,
)
from starmart.streaming.staging import DuplicateQuarantine, VersionMaster


def stream_order_master(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream order dumps into the master, filling missing values and deduplicating versions."""
    job = VersionMaster(TableStore(spark, output), "Order")
    job.catch_up(
        SourceFolder(spark, data_dir).stream("OrderSnapshots").drop(*DUMP_COLUMNS)
    )
    return job.master()


def stream_duplicate_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Route order lines to ``clean`` or ``reject``; a late duplicate retracts the clean row."""
    source = SourceFolder(spark, data_dir)
    job = DuplicateQuarantine(TableStore(spark, output), "OrderDetail")
    with bounded_tasks(spark, source["OrderDetail"]):
        job.catch_up(source.stream("OrderDetail"))
    return union_with_layer(clean=job.clean(), reject=job.rejects())


def stream_monthly_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain line counts, units and sales by order month and region from raw order lines."""
    source = SourceFolder(spark, data_dir)
    job = MonthlySales(TableStore(spark, output), source["Order"])
    job.catch_up(source.stream("OrderDetail"))
    return cast_decimals_to_double(job.totals())


def stream_order_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain running totals per order, whether the order or its lines arrive first."""
    source = SourceFolder(spark, data_dir)
    job = OrderTotals(TableStore(spark, output))
    job.catch_up(
        compute_running_order_totals(
            source.stream("Order"), source.stream("OrderDetail")
        )
    )
    return cast_decimals_to_double(job.totals())


def stream_delivery_status(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain counts of undelivered, on-time and late orders per shipper."""
    job = DeliveryStatus(TableStore(spark, output))
    job.catch_up(SourceFolder(spark, data_dir).stream("OrderSnapshots"))
    return job.counts()


def stream_reorder_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Record one alert each time a product's stock drops below its reorder level."""
    job = ReorderAlerts(TableStore(spark, output))
    job.catch_up(SourceFolder(spark, data_dir).stream("ProductSnapshots"))
    return job.alerts()
