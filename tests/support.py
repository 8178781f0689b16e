"""Helpers for writing test tables and comparing results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from starmart.sources.catalog import TABLES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(4,2)": pa.decimal128(4, 2),
}
_SPARK_TYPE_NAMES = {"INTEGER": "int", "VARCHAR": "string"}


def make_arrow_table(schema: str, rows: Sequence[tuple]) -> pa.Table:
    columns = {}
    for position, (name, dtype) in enumerate(
        field.rsplit(" ", 1) for field in schema.split(", ")
    ):
        values = [row[position] for row in rows]
        if dtype.startswith("decimal"):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        columns[name] = pa.array(values, _ARROW_TYPES[dtype])
    return pa.table(columns)


def make_dataframe(
    spark: SparkSession, schema: str, rows: Sequence[tuple]
) -> DataFrame:
    """Create a DataFrame from rows. `schema` is a DDL string or a source table name."""
    ddl = TABLES[schema].schema if schema in TABLES else schema
    return spark.createDataFrame(make_arrow_table(ddl, rows))


def write_source(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write every source table as Parquet; tables missing from `tables` are written empty."""
    for name, spec in TABLES.items():
        arrow_table = make_arrow_table(spec.schema, tables.get(name, []))
        pq.write_table(arrow_table, data_dir / f"{spec.file}.parquet")
    return str(data_dir)


def query_duckdb(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the source tables in `data_dir`."""
    with duckdb.connect() as conn:
        for spec in TABLES.values():
            path = Path(data_dir) / f"{spec.file}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {spec.file} AS SELECT * FROM '{files}'")
        return conn.execute(sql).fetchall()


def collect_sorted_rows(result: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return rows as sorted tuples, with nulls first and floats used only to break ties."""

    def sort_key(row: tuple) -> list:
        non_float_values = [value for value in row if not isinstance(value, float)]
        return [(value is not None, value) for value in (*non_float_values, *row)]

    rows = result.collect() if isinstance(result, DataFrame) else result
    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
):
    """Assert that rows match in any order, including duplicate counts, with a tolerance for floats."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_cells_equal, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the result of the DuckDB query."""
    sql_schema = query_duckdb(data_dir, f"DESCRIBE {sql}")
    expected_dtypes = [
        (name, _SPARK_TYPE_NAMES.get(dtype, dtype.lower()))
        for name, dtype, *_ in sql_schema
    ]
    assert (
        result_df.dtypes == expected_dtypes
    ), f"{result_df.dtypes} instead of {expected_dtypes}"
    assert_same_rows(result_df, query_duckdb(data_dir, sql))


def _cells_equal(ours, theirs) -> bool:
    if isinstance(ours, float) and theirs is not None:
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs


def get_file_mtimes(directory: str) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each file under `directory`."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }
