"""Data quality checks on the raw source, for pre-load validation or post-load diagnosis."""

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.measures import cast_decimals_to_double
from starmart.operators.duplicates import with_duplicate_counts
from starmart.operators.profiling import profile_columns
from starmart.operators.references import propose_foreign_keys
from starmart.reports import audits
from starmart.runtime.parallel import parallel_map
from starmart.runtime.sizing import materialize_in_bounded_tasks
from starmart.sources.catalog import SOURCE_TABLES, SourceFolder, read_tables
from starmart.sources.store import TableStore

_FILE_NAMES = {table: spec.file for table, spec in SOURCE_TABLES.items()}


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, distinct values and numeric ranges for every source column."""
    tables = SourceFolder(spark, data_dir).tables()
    return profile_columns({_FILE_NAMES[table]: df for table, df in tables.items()})


def discover_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer foreign keys from column values so that non-standard keys can be declared.

    Candidate columns come from the files' physical schemas, regardless of their names.
    """
    tables = parallel_map(spark, SourceFolder(spark, data_dir).as_stored, _FILE_NAMES)
    return propose_foreign_keys(dict(zip(_FILE_NAMES.values(), tables)))


def flag_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each order line with the size and lowest Id of its duplicate group, for review."""
    return materialize_in_bounded_tasks(
        lambda lines: with_duplicate_counts(lines).select(
            "Id", "IsDuplicate", "Copies", "FirstId"
        ),
        SourceFolder(spark, data_dir)["OrderDetail"],
    )


def orphan_key_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count rows per foreign key by parent status: null, missing, quarantined or matched.

    Orphan rows are written to ``Orphans`` with their cause so they can be fixed at the source.
    """
    tables = SourceFolder(spark, data_dir).tables()
    orphans = TableStore(spark, output).replace("Orphans", audits.find_orphans(tables))
    return audits.count_orphans_by_cause(tables, orphans).replace(
        _FILE_NAMES, subset=["ChildTable"]
    )


def date_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count affected orders and lines by error type for each of the three order date columns."""
    return audits.audit_order_dates(
        *read_tables(spark, data_dir, "Order", "OrderDetail")
    )


def fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile source lines with the line-item fact: ``loaded``, or the reason for exclusion."""
    tables = SourceFolder(spark, data_dir).tables(
        "OrderDetail", "Order", "Product", "Customer", "Employee"
    )
    return cast_decimals_to_double(audits.reconcile_order_lines(tables))


def quarantined_sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much monthly sales are understated while quarantined lines await review."""
    orders, lines = read_tables(spark, data_dir, "Order", "OrderDetail")
    return cast_decimals_to_double(audits.summarize_quarantined_sales(orders, lines))
