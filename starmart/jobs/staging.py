"""Jobs that load source data into staging, in full or incrementally from dumps."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.functions.names import (
    ID,
    LOAD_NO,
    TYPE_MISMATCH_CELLS,
    surrogate_key_column,
    quoted,
)
from starmart.operators.cleaning import fill_missing_values
from starmart.operators.duplicates import group_duplicates
from starmart.operators.joins import union_with_layer, union_tables, add_missing_columns
from starmart.operators.ordering import with_surrogate_key
from starmart.operators.profiling import table_totals, with_boundary_rows
from starmart.plans.staging import FIRST_LOAD_NO, StagedTable
from starmart.runtime.parallel import parallel_map
from starmart.sources.catalog import SOURCE_TABLES, SourceFolder
from starmart.sources.dumps import dumps
from starmart.sources.sqlite import SqliteSource
from starmart.sources.store import TableStore
from starmart.sources.typed import write_typed


def extract_all_sources(
    spark: SparkSession, data_dir: str, staging: str | None = None
) -> DataFrame:
    """Load every source table into staging and return the control totals for the load.

    The totals give each table's received, rejected, accepted and master row counts, and the number
    of missing values filled. Operators use them to validate a load.
    """
    source = SourceFolder(spark, data_dir)
    store = TableStore(spark, staging)

    def extract_table(table: str) -> DataFrame:
        staged = StagedTable(store, table)
        staged.load(source.verified(table))
        source_table_col = F.lit(SOURCE_TABLES[table].file).alias("SourceTable")
        return (
            staged.ledger()
            .filter(F.col(LOAD_NO) == staged.loads()[-1])
            .select(source_table_col, "*")
        )

    return union_tables(parallel_map(spark, extract_table, SOURCE_TABLES)).drop(
        "DeltaRows", "AppendedRows", LOAD_NO
    )


def extract_clean_orders(
    spark: SparkSession, data_dir: str, staging: str | None = None
) -> DataFrame:
    """Load the orders; return raw ``reject`` rows and ``clean`` rows with missing values filled."""
    orders = StagedTable(TableStore(spark, staging), "Order")
    orders.load(SourceFolder(spark, data_dir).verified("Order"))
    return _read_last_load(orders)


def _read_last_load(staged: StagedTable) -> DataFrame:
    rejects_df = (
        staged.rejects().filter(F.col(LOAD_NO) == staged.loads()[-1]).drop(LOAD_NO)
    )
    return union_with_layer(
        clean=staged.staging.read(f"C_{staged.table}"), reject=rejects_df
    )


def extract_incremental(
    spark: SparkSession, data_dir: str, staging: str | None = None
) -> DataFrame:
    """Load the archived order dumps incrementally and return the master and rejected rows.

    Each load appends only previously unseen rows. ``LoadNo`` identifies the load that added a row.
    """
    orders = StagedTable(TableStore(spark, staging), "Order")
    for load_no, dump_df in dumps(
        SourceFolder(spark, data_dir).verified("OrderSnapshots")
    ):
        orders.load(dump_df, load_no)
    combined_df = union_with_layer(master=orders.master(), reject=orders.rejects())
    return combined_df.select(*SOURCE_TABLES["Order"].columns, "Layer", LOAD_NO)


def resume_interrupted_load(
    spark: SparkSession, data_dir: str, staging: str | None = None
) -> DataFrame:
    """Simulate failure recovery on the archived product dumps and return the load ledger.

    The last load is interrupted after writing its rejects but before writing its master rows. It
    is restarted using only the persisted tables, then replayed to check idempotency. The ledger
    must match that of an uninterrupted run.
    """
    store = TableStore(spark, staging)
    products = StagedTable(store, "Product")
    archive_df = SourceFolder(spark, data_dir).verified("ProductSnapshots")
    *earlier_dumps, (last_load_no, last_dump_df) = dumps(archive_df)
    for load_no, dump_df in earlier_dumps:
        products.load(dump_df, load_no)
    if interrupted_load := products.begin(last_dump_df, last_load_no):
        products.store_rejects(interrupted_load)

    restarted = StagedTable(TableStore(spark, store.root), "Product")
    restarted.load(last_dump_df, last_load_no)
    restarted.load(last_dump_df, last_load_no)
    ledger_df = restarted.ledger().filter("SnapshotRows > 0")
    return ledger_df.select(
        LOAD_NO, "SnapshotRows", "RejectedRows", "AppendedRows", "MasterRows"
    )


def release_first_copies(
    spark: SparkSession, data_dir: str, staging: str | None = None
) -> DataFrame:
    """Load the orders, then release the lowest Id in each duplicate group to the master table.

    This is the usual outcome of a review: the order was valid but was entered again by mistake.
    Returns the released orders as stored in the master table.
    """
    orders = StagedTable(TableStore(spark, staging), "Order")
    orders.load(SourceFolder(spark, data_dir).verified("Order"))
    return orders.release(group_duplicates(orders.rejects().drop(LOAD_NO)))


def load_dumps(
    spark: SparkSession,
    table: str,
    numbered_dumps: Iterable[tuple[int, DataFrame]],
    schema: StructType,
    staging: str | None = None,
) -> DataFrame:
    """Load numbered dumps with additive schema evolution and return the latest row for each Id.

    Each row has a surrogate key, the columns of ``schema`` (filled with defaults if no dump has
    supplied them yet), the first and last load that appended its Id, and a ``Versions`` count.
    """
    staged = StagedTable(TableStore(spark, staging), table)
    for load_no, dump_df in numbered_dumps:
        staged.load(dump_df, load_no)
    latest_df = (
        fill_missing_values(add_missing_columns(staged.master(), schema))
        .groupBy(ID)
        .agg(
            F.max_by(F.struct(*map(quoted, schema.names)), LOAD_NO).alias("Last"),
            F.min(LOAD_NO).alias(FIRST_LOAD_NO),
            F.max(LOAD_NO).alias("LastLoadNo"),
            F.count("*").alias("Versions"),
        )
        .select("Last.*", FIRST_LOAD_NO, "LastLoadNo", "Versions")
    )
    return with_surrogate_key(
        latest_df, [FIRST_LOAD_NO, ID], surrogate_key_column(table)
    )


def extract_sqlite_table(
    spark: SparkSession, files: str, table: str, staging: str | None = None
) -> DataFrame:
    """Load a table from the SQLite files matching the glob ``files``, tolerating type mismatches.

    Mismatched values are kept raw in ``U_<table>`` and included in duplicate detection. They are
    null in ``reject`` rows; in ``clean`` rows they become -2 for an empty string and -1 otherwise.
    Returns the stored rows, with the affected column names in ``BadColumns``.
    """
    source = SqliteSource(spark, files, loose=True)
    store = TableStore(spark, staging)
    staged = StagedTable(store, table, source.primary_keys()[table])
    staged.load(source[table])
    bad_columns = F.array_join(f"{TYPE_MISMATCH_CELLS}.ColumnName", ",")
    return (
        _read_last_load(staged)
        .withColumn("BadColumns", bad_columns)
        .drop(TYPE_MISMATCH_CELLS)
    )


def snapshot_sqlite_table(
    spark: SparkSession, files: str, table: str, staging: str | None = None
) -> DataFrame:
    """Overwrite ``S_<table>`` from the SQLite files matching the glob ``files`` and return it."""
    return TableStore(spark, staging).replace(
        f"S_{table}", SqliteSource(spark, files)[table]
    )


def sink_typed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the orders with typed date columns, for consumers that cannot read date strings.

    Invalid dates are set to null, flagged in ``BadColumns`` and preserved in ``Order_Unfit``.
    """
    date_schema = StructType.fromDDL(
        "OrderDate date, RequiredDate date, ShippedDate date"
    )
    orders_df = SourceFolder(spark, data_dir)["Order"]
    return write_typed(TableStore(spark, output), "Order", orders_df, date_schema)


def union_by_name(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Union the product dumps and the current products (null ``LoadNo``) into one archive table."""
    combined_df = union_tables(
        SourceFolder(spark, data_dir).tables("ProductSnapshots", "Product").values()
    )
    return (
        TableStore(spark, output)
        .replace("ProductArchive", combined_df)
        .drop("LoadedAt")
    )


def inject_boundary_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a test copy of the products with two boundary rows just outside their value range."""
    products_df = SourceFolder(spark, data_dir)["Product"]
    return TableStore(spark, output).replace("Product", with_boundary_rows(products_df))


def boundary_rows_all_sources(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a test copy of every source table with two boundary rows added.

    Returns each copy's row count and the Ids of its boundary rows, for tracing them through a load.
    """
    source = SourceFolder(spark, data_dir)
    store = TableStore(spark, output)

    def write_with_boundary_rows(table: str) -> DataFrame:
        written_df = store.replace(table, with_boundary_rows(source[table]))
        return written_df.selectExpr("Origin", "string(Id) AS Id")

    return table_totals(
        dict(
            zip(
                SOURCE_TABLES,
                parallel_map(spark, write_with_boundary_rows, SOURCE_TABLES),
            )
        ),
        "TableName",
        F.expr("max(Id) FILTER (WHERE Origin = 'null_row') AS NullRowId"),
        F.expr("max(Id) FILTER (WHERE Origin = 'value_row') AS ValueRowId"),
    )
