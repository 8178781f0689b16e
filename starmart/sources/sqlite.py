"""Parallel, read-only access to tables in SQLite files."""

import pickle
import re
import sqlite3
import sys
from collections.abc import Iterator
from contextlib import closing
from itertools import pairwise
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.names import ID, TYPE_MISMATCH_CELLS, quoted
from starmart.runtime.filesystem import matching_paths

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS_PER_SPLIT = 20_000
ROWS_PER_FETCH = 10_000

# Spark types that are fetched from SQLite without conversion. All others are fetched as text.
_NATIVE_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "binary": pa.binary(),
}

# SQLite does not enforce column types. These predicates validate a cell against its Spark type.
_IS_NUMBER_SQL = "typeof({0}) IN ('integer', 'real')"
_TYPE_CHECKS = {
    "bigint": "typeof({0}) = 'integer'",
    "int": "typeof({0}) = 'integer' AND {0} BETWEEN -2147483648 AND 2147483647",
    "double": _IS_NUMBER_SQL,
    "boolean": "{0} IN (0, 1)",
    "string": "typeof({0}) != 'blob'",
    "binary": "typeof({0}) IN ('blob', 'text')",
}


def to_spark_type(declared: str) -> str:
    """Map a declared column type to a Spark type, following SQLite's affinity rules.

    Dates remain strings because SQLite does not validate them and the load must see malformed ones.
    """
    declared = declared.upper()
    if match := re.fullmatch(
        r"(?:DECIMAL|NUMERIC)\s*\(\s*(\d+)\s*(?:,\s*(\d+)\s*)?\)", declared
    ):
        return f"decimal({match[1]},{match[2] or 0})"
    for pattern, kind in (
        (r"(TINY|SMALL|MEDIUM)INT|INT[24]\b", "int"),
        ("INT", "bigint"),
        ("CHAR|CLOB|TEXT", "string"),
        ("BLOB", "binary"),
        ("REAL|FLOA|DOUB|DECIMAL|NUMERIC", "double"),
        ("BOOL", "boolean"),
    ):
        if re.search(pattern, declared):
            return kind
    return "string"


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _type_check_sql(column: str, kind: str) -> str:
    if match := re.fullmatch(r"decimal\((\d+),(\d+)\)", kind):
        precision, scale = map(int, match.groups())
        scale_check = (
            f"abs({column} - round({column}, {scale})) <= abs({column} * 1e-14)"
        )
        range_check = f"abs({column} * 1.0) < 1e{precision - scale}"
        return f"{_IS_NUMBER_SQL.format(column)} AND {scale_check} AND {range_check}"
    return _TYPE_CHECKS[kind].format(column)


def _connect_read_only(path: str) -> closing[sqlite3.Connection]:
    return closing(sqlite3.connect(f"file:{quote(path)}?mode=ro", uri=True))


class _Table(NamedTuple):
    name: str
    types: dict[str, str]
    primary_key: list[str]
    has_rowid: bool

    def _in_order(
        self, columns: str, start: tuple | None, end: tuple | None
    ) -> tuple[str, list]:
        """Build an ordered query and its parameters for the key range ``[start, end)``."""
        bounds = [(op, key) for op, key in ((">=", start), ("<", end)) if key]
        predicates = [
            f"({self._order()}) {op} ({','.join('?' * len(key))})" for op, key in bounds
        ]
        range_filter = " AND ".join(predicates) or "true"
        query = f"SELECT {columns} FROM {_quote_identifier(self.name)} AS t WHERE {range_filter}"
        return f"{query} ORDER BY {self._order()}", [
            value for _, key in bounds for value in key
        ]

    def _order(self) -> str:
        names = (
            ["_rowid_"] if self.has_rowid else map(_quote_identifier, self.primary_key)
        )
        return ", ".join(f"t.{name}" for name in names)

    def splits(self, path: str, rows: int) -> list[tuple]:
        """Split the table into key ranges of up to ``rows`` rows, regardless of gaps in the key."""
        boundaries = [None]
        with _connect_read_only(path) as connection:
            while len(boundaries) == 1 or boundaries[-1]:
                query, parameters = self._in_order(self._order(), boundaries[-1], None)
                cursor = connection.execute(
                    f"{query} LIMIT 1 OFFSET {rows}", parameters
                )
                boundaries.append(cursor.fetchone())
        return [(path, start, end) for start, end in pairwise(boundaries)]

    def wire_types(self) -> dict[str, str]:
        schema = {
            n: kind if kind in _NATIVE_TYPES else "string"
            for n, kind in self.types.items()
        }
        return schema | {TYPE_MISMATCH_CELLS: "string"}

    def fetch(
        self, path: str, start: tuple | None, end: tuple | None
    ) -> Iterator[pa.RecordBatch]:
        """Read a key range, nulling type mismatches and recording their raw text as JSON."""
        select_exprs, raw_exprs, checks = [], [], []
        for name, kind in self.types.items():
            column = f"t.{_quote_identifier(name)}"
            checks.append(f"({column} IS NULL OR {_type_check_sql(column, kind)})")
            as_text = f"iif(typeof({column}) = 'blob', quote({column}), CAST({column} AS TEXT))"
            select_exprs.append(
                f"iif({checks[-1]}, {column if kind in _NATIVE_TYPES else as_text}, NULL)"
            )
            raw_exprs.append(f"iif({checks[-1]}, NULL, {as_text})")
        select_exprs.append(
            f"iif({' AND '.join(checks)}, NULL, json_array({', '.join(raw_exprs)}))"
        )

        schema = self.wire_types()
        types = [_NATIVE_TYPES.get(kind, pa.string()) for kind in schema.values()]
        with _connect_read_only(path) as connection:
            cursor = connection.execute(
                *self._in_order(", ".join(select_exprs), start, end)
            )
            while rows := cursor.fetchmany(ROWS_PER_FETCH):
                yield pa.record_batch(
                    list(map(pa.array, zip(*rows), types)), names=list(schema)
                )


class SqliteSource:
    """A SQLite database in one file or in shards with the same tables. ``pattern`` is a glob.

    Tables are split by key range, so even a single file is read in parallel. This requires random
    access, so the files must be on a file system that is mounted on every node.

    A cell that does not match its column's type fails the read. With ``loose`` it becomes null
    instead, and its raw text is recorded in an additional column, ``UnfitCells``.
    """

    def __init__(
        self,
        spark: SparkSession,
        pattern: str,
        rows_per_split: int = ROWS_PER_SPLIT,
        loose: bool = False,
    ) -> None:
        self._spark = spark
        self._rows_per_split = rows_per_split
        self._loose = loose
        paths = matching_paths(spark, pattern)
        if not paths:
            raise FileNotFoundError(f"No SQLite file matches {pattern}")
        if not paths[0].startswith("file:"):
            raise ValueError(
                f"SQLite cannot read {pattern} in ranges; mount it on every machine"
            )
        self._paths = [path.removeprefix("file:") for path in paths]
        self._tables = self._read_catalog()

    def tables(self) -> dict[str, DataFrame]:
        """Read all tables, keyed by name."""
        return {table: self[table] for table in self._tables}

    def primary_keys(self) -> dict[str, str]:
        """Return the first column of each table's declared primary key, defaulting to ``Id``."""
        return {
            name: [*table.primary_key, ID][0] for name, table in self._tables.items()
        }

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table from all files, using the schema declared in the first file."""
        table = self._tables[name]
        paths = self._paths
        rows_per_split = self._rows_per_split

        def plan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for index in (
                index for batch in batches for index in batch["id"].to_pylist()
            ):
                splits = table.splits(paths[index], rows_per_split)
                yield pa.record_batch({"split": list(map(pickle.dumps, splits))})

        def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for pickled in (
                pickled for batch in batches for pickled in batch["split"].to_pylist()
            ):
                yield from table.fetch(*pickle.loads(pickled))

        raw_df = (
            self._spark.range(len(paths), numPartitions=len(paths))
            .mapInArrow(plan_splits, "split binary")
            .repartition(max(self._spark.sparkContext.defaultParallelism, len(paths)))
            .mapInArrow(
                read_splits,
                ", ".join(f"{quoted(n)} {t}" for n, t in table.wire_types().items()),
            )
        )
        columns = [
            F.col(quoted(n)).cast(kind).alias(n) for n, kind in table.types.items()
        ]
        cells = F.arrays_zip(
            F.lit(list(table.types)), F.from_json(TYPE_MISMATCH_CELLS, "array<string>")
        )
        cells = cells.cast("array<struct<ColumnName: string, RawValue: string>>")
        mismatches = F.filter(cells, lambda cell: cell.RawValue.isNotNull())
        if self._loose:
            return raw_df.select(*columns, mismatches.alias(TYPE_MISMATCH_CELLS))
        error_message = F.concat(
            F.lit(f"Unfit cells in {name}: "), F.to_json(mismatches)
        )
        return raw_df.filter(
            F.assert_true(F.isnull(TYPE_MISMATCH_CELLS), error_message).isNull()
        ).select(columns)

    def _read_catalog(self) -> dict[str, _Table]:
        tables_query = """SELECT name, NOT wr FROM pragma_table_list
            WHERE schema = 'main' AND type = 'table' AND name NOT GLOB 'sqlite_*' ORDER BY name"""
        tables = {}
        with _connect_read_only(self._paths[0]) as connection:
            for name, has_rowid in connection.execute(tables_query).fetchall():
                columns_query = (
                    "SELECT pk, name, type FROM pragma_table_info(?) ORDER BY cid"
                )
                columns = connection.execute(columns_query, [name]).fetchall()
                types = {
                    column: to_spark_type(declared) for _, column, declared in columns
                }
                primary_key = [
                    column for pk_position, column, _ in sorted(columns) if pk_position
                ]
                tables[name] = _Table(name, types, primary_key, has_rowid)
        return tables
