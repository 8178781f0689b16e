"""Tests for reading SQLite files."""

import json
import re
import sqlite3
from contextlib import closing
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.cli import main
from starmart.jobs.specs import load_spec_sql
from starmart.jobs.staging import extract_sqlite_table, snapshot_sqlite_table
from starmart.sources import sqlite
from starmart.sources.catalog import SOURCE_TABLES
from starmart.sources.sqlite import SqliteSource
from starmart.sources.store import TableStore
from tests.datasets import SMALL_SHOP
from tests.support import assert_same_rows, get_file_mtimes, query_duckdb

COLUMNS = (
    'Id INTEGER PRIMARY KEY, "Ship Name" VARCHAR(40), Freight DECIMAL(12,2), Day DATE'
)
# Synthetic rows with strings and numbers that are easily corrupted by type conversion.
ROWS = [
    (-(2**63), None, Decimal("9999999999.99"), "2023-02-29"),
    (0, "", Decimal("-0.01"), ""),
    (1, "NULL", Decimal("0.10"), None),
    (2, " 007\r\n", Decimal("5"), "2024-01-05 "),
    (2**63 - 1, "é😀\0'", None, "20240105"),
]


def add_table(path, table, columns, rows, options=""):
    with closing(sqlite3.connect(path)) as connection, connection:
        connection.execute(f'CREATE TABLE "{table}" ({columns}) {options}')
        for row in rows:
            values = [
                str(value) if isinstance(value, Decimal) else value for value in row
            ]
            connection.execute(
                f'INSERT INTO "{table}" VALUES ({",".join("?" * len(row))})', values
            )


@pytest.mark.parametrize("options", [{"rows_per_split": 2}, {}], ids=str)
def test_read_preserves_values_and_declared_types(spark, tmp_path, options):
    for name, rows in (("a b", ROWS[:4]), ("c", ROWS[4:]), ("empty", [])):
        add_table(tmp_path / f"{name}.db", "Order", COLUMNS, rows)
    mtimes_before = get_file_mtimes(tmp_path)
    orders = SqliteSource(spark, f"{tmp_path}/*.db", **options)["Order"]
    assert [dtype for _, dtype in orders.dtypes] == [
        "bigint",
        "string",
        "decimal(12,2)",
        "string",
    ]
    assert orders.columns == ["Id", "Ship Name", "Freight", "Day"]
    assert_same_rows(orders, ROWS)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_single_file_with_sparse_ids_is_partitioned_evenly(spark, tmp_path):
    ids = [*range(990), *(2**exponent for exponent in range(50, 60))]
    add_table(
        tmp_path / "one.db", "Gaps", "Id INTEGER PRIMARY KEY", [(n,) for n in ids]
    )
    df = SqliteSource(spark, str(tmp_path / "one.db"), rows_per_split=50)["Gaps"]
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1000
    assert max(partition_sizes) <= 1000 / spark.sparkContext.defaultParallelism + 50


def test_reads_tables_with_text_keys_and_without_rowids(spark, tmp_path):
    path = tmp_path / "shop.db"
    rows = [("b", 1.5, b"\xff", True), ("a", None, None, None)]
    columns = "Id TEXT PRIMARY KEY, Weight REAL, Photo BLOB, Active BOOLEAN"
    add_table(path, "Plain", columns, rows)
    add_table(path, "Clustered", columns, rows, "WITHOUT ROWID")
    tables = SqliteSource(spark, str(path), rows_per_split=1).tables()
    assert list(tables) == ["Clustered", "Plain"]
    for table in tables.values():
        assert_same_rows(table, rows)


def test_table_without_rowids_is_partitioned_by_primary_key(spark, tmp_path):
    rows = [(f"{'aB'[n % 2]}{n // 7}", n) for n in range(400)]
    columns = "Code TEXT COLLATE NOCASE, Line INTEGER, PRIMARY KEY (Code, Line)"
    add_table(tmp_path / "one.db", "Lines", columns, rows, "WITHOUT ROWID")
    source = SqliteSource(spark, str(tmp_path / "one.db"), rows_per_split=10)
    assert source.primary_keys() == {"Lines": "Code"}
    assert_same_rows(source["Lines"], rows)
    partition_sizes = (
        source["Lines"].groupBy(F.spark_partition_id()).count().toPandas()["count"]
    )
    assert max(partition_sizes) <= 400 / spark.sparkContext.defaultParallelism + 10


def test_rejects_paths_without_range_read_support(spark, monkeypatch):
    monkeypatch.setattr(sqlite, "matching_paths", lambda spark, pattern: [pattern])
    with pytest.raises(ValueError, match="mount it"):
        SqliteSource(spark, "hdfs:///shop.db")


def test_extract_quarantines_values_with_type_mismatches(spark, store, tmp_path):
    # Synthetic invalid values. Only rows 3 and 4 are duplicates in the raw data.
    rows = [
        (1, "", 1.005),
        (2, 1.5, "n/a"),
        (3, "x", 1),
        (4, "x", 1),
        (5, None, 1),
        (6, b"1", 1e3),
    ]
    columns = "No INTEGER PRIMARY KEY, Units SMALLINT, Price DECIMAL(4,2)"
    add_table(tmp_path / "loose.db", "Loose", columns, rows)
    expected = [
        (1, -2, -1, "clean", "Units,Price"),
        (2, -1, -1, "clean", "Units,Price"),
        (3, None, 1, "reject", "Units"),
        (4, None, 1, "reject", "Units"),
        (5, -1, 1, "clean", None),
        (6, -1, -1, "clean", "Units,Price"),
    ]
    args = spark, str(tmp_path / "loose.db"), "Loose", store.root
    assert_same_rows(extract_sqlite_table(*args), expected)
    raw_values = [
        (1, "Units", ""),
        (1, "Price", "1.005"),
        (6, "Units", "X'31'"),
        (6, "Price", "1000"),
    ]
    assert_same_rows(store.read("U_Loose").where("No IN (1, 6)"), raw_values)
    assert extract_sqlite_table(*args).isEmpty()


def test_read_fails_on_type_mismatch_or_missing_file(spark, tmp_path):
    add_table(
        tmp_path / "loose.db",
        "Loose",
        "Id INTEGER PRIMARY KEY, Units INTEGER",
        [(1, 1.5)],
    )
    with pytest.raises(Exception, match="Unfit cells in Loose.*Units.*1.5"):
        snapshot_sqlite_table(spark, str(tmp_path / "loose.db"), "Loose")
    with pytest.raises(FileNotFoundError):
        SqliteSource(spark, str(tmp_path / "absent.db"))


def test_cli_builds_dashboard_from_extended_sqlite_schema(spark, shop_dir, tmp_path):
    """The source has text IDs, float amounts and a loosely typed table with a custom primary key."""
    path = tmp_path / "shop.db"
    for table, spec in SOURCE_TABLES.items():
        columns = re.sub(
            r"decimal\(.*?\)", "real", re.sub("string|bigint", "text", spec.schema)
        )
        rows = SMALL_SHOP[table]
        if table == "Product":
            columns, rows = f"{columns}, RangeId integer", [(*row, 1) for row in rows]
        add_table(path, table, columns, rows)
    columns = "Code integer PRIMARY KEY, LaunchDate date, Logo blob, Shelves integer"
    add_table(path, "Range", columns, [(1, "1990-05-06", b"x", "")])

    warehouse_arg = f"--warehouse={tmp_path}/warehouse"
    main(["load", f"--sqlite={path}", f"--staging={tmp_path}/staging", warehouse_arg])
    main(["verify", warehouse_arg])
    main(["dashboard", warehouse_arg, f"--output={tmp_path}/panels"])

    warehouse = TableStore(spark, f"{tmp_path}/warehouse")
    expected = query_duckdb(shop_dir, load_spec_sql("fact_order_line_item"))
    assert_same_rows(warehouse.read("F_OrderLineItem"), expected)
    assert warehouse.exists("D_LaunchDate")
    inherited_df = warehouse.read("D_OrderDetail").select(
        "LaunchYear", "Logo", "Shelves"
    )
    assert_same_rows(inherited_df, [(1990, b"x", -2)] * 8)
    panels = TableStore(spark, f"{tmp_path}/panels")
    assert_same_rows(
        panels.read("sales_by_country"),
        query_duckdb(shop_dir, load_spec_sql("sales_by_country")),
    )


def test_cli_prints_schema(spark, tmp_path, capsys):
    add_table(
        tmp_path / "one.db",
        "Order",
        "Id INTEGER PRIMARY KEY, Freight NUMERIC(12, 2)",
        [],
    )
    main(["schema", f"--sqlite={tmp_path}/one.db"])
    assert json.loads(capsys.readouterr().out) == {
        "Order": {"Id": "bigint", "Freight": "decimal(12,2)"}
    }
