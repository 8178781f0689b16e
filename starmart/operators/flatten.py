"""Denormalize a table, its ancestors and its date roles into one wide dimension.

Relationships are inferred from column names. ``<Table>Id`` references that table's primary key, a
name ending in ``Date`` is a date role, and other foreign keys must be declared explicitly.

A dimension is built from the dimensions of its direct parents rather than from every ancestor in
turn. The largest table is therefore joined once per direct foreign key, and a parent has the same
surrogate key wherever it appears.
"""

from collections import Counter
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from graphlib import TopologicalSorter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import CALENDAR_COLUMN_SQL, date_roles, parse_date_sql
from starmart.functions.names import (
    ID,
    TYPE_MISMATCH_CELLS,
    natural_key_column,
    surrogate_key_column,
    quoted,
)
from starmart.operators.blocks import BLOCK, Blocks, KeyBlocks, BucketedTable
from starmart.runtime.parallel import run_concurrently

# Maximum size of the hash table built from one parent's rows in a single block.
MAX_HASH_JOIN_BYTES = 192 << 20

# Foreign keys whose parent table cannot be inferred from the column name.
DECLARED_FOREIGN_KEYS = {"ShipVia": "Shipper", "CustomerTypeId": "CustomerDemographic"}


class Origin(NamedTuple):
    """The lineage of a dimension column."""

    path: tuple[str, ...]
    """The join path to the column's source table; empty for the dimension's own columns."""
    column: str
    calendar_part: str | None = None
    """Set if the column is a calendar attribute of the date in ``column``."""


class Lookup(NamedTuple):
    """One denormalization step: a foreign key or date column, and the columns it adds."""

    through: Origin
    parent: str | None
    """The parent table, or ``None`` for a date role."""
    adds: dict[Origin, str]


class DimensionLayout(NamedTuple):
    """A dimension's ordered columns and the foreign key to each direct parent."""

    names: dict[Origin, str]
    foreign_keys: dict[str, str]


def _choose_join_strategy(block_keys_df: DataFrame, parent_df: DataFrame) -> str:
    """Choose a hash join if each block's parent rows fit in memory, else a spillable sort-merge."""
    if any(
        dtype.startswith(("array", "map", "struct", "variant"))
        for _, dtype in parent_df.dtypes
    ):
        return "merge"
    varlen_columns = [
        quoted(name)
        for name, dtype in parent_df.dtypes
        if dtype.startswith(("string", "binary"))
    ]
    size_exprs = [
        str(8 * len(parent_df.columns) + 64),
        *(f"nvl(octet_length({c}), 0) + 4" for c in varlen_columns),
    ]
    [avg_row_bytes], [max_block_rows] = run_concurrently(
        parent_df.sparkSession,
        parent_df.selectExpr(f"nvl(avg({' + '.join(size_exprs)}), 0)").first,
        block_keys_df.groupBy(BLOCK).count().selectExpr("nvl(max(count), 0)").first,
    )
    return (
        "shuffle_hash"
        if avg_row_bytes * max_block_rows <= MAX_HASH_JOIN_BYTES
        else "merge"
    )


class Snowflake:
    """A snowflake schema whose dimensions are inferred from the tables' column names.

    A table's primary key is ``Id`` unless overridden in ``keys``. In its dimension, ``Id`` is
    renamed to ``<Table>Id``; any other key name is unchanged.
    """

    def __init__(
        self,
        columns: Mapping[str, Sequence[str]],
        declared: Mapping[str, str] = DECLARED_FOREIGN_KEYS,
        keys: Mapping[str, str] | None = None,
    ) -> None:
        self.keys = dict.fromkeys(columns, ID) | dict(keys or {})
        self._columns = columns
        self._declared = declared
        self._layouts = {table: self._lay_out(table) for table in columns}
        for table, layout in self._layouts.items():
            names = {
                o: name for o, name in layout.names.items() if self._is_inherited(o)
            }
            self._layouts[table] = layout._replace(names=names)

    @classmethod
    def of(
        cls,
        tables: Mapping[str, DataFrame],
        declared: Mapping[str, str] = DECLARED_FOREIGN_KEYS,
        keys: Mapping[str, str] | None = None,
    ) -> "Snowflake":
        columns = {
            name: [c for c in df.columns if c != TYPE_MISMATCH_CELLS]
            for name, df in tables.items()
        }
        return cls(columns, declared, keys)

    def definition(self) -> dict:
        """Return the constructor arguments needed to recreate this model, as plain data."""
        return {
            "columns": dict(self._columns),
            "declared": dict(self._declared),
            "keys": self.keys,
        }

    def natural_key(self, table: str) -> str:
        """Return the name of a table's primary key in its own dimension."""
        return natural_key_column(table) if self.keys[table] == ID else self.keys[table]

    def copies(self, table: str, source_table: str) -> dict[str, str]:
        """Map columns from ``source_table`` to their names in the dimension of ``table``."""
        return {
            origin.column: name
            for origin, name in self._layouts[table].names.items()
            if (table, *origin.path)[-1] == source_table and not origin.calendar_part
        }

    def reference(self, table: str, source_table: str) -> str:
        """Return the dimension column of ``table`` holding the primary key of ``source_table``."""
        names = self._layouts[table].names
        path = (
            table,
            *next(o.path for o in names if (table, *o.path)[-1] == source_table),
        )
        if source_table == table:
            return self.natural_key(table)
        return names[Origin(path[1:-1], self.foreign_keys(path[-2])[source_table])]

    def columns(self, table: str) -> list[str]:
        """Return the columns of a table's dimension, in order."""
        return list(self._layouts[table].names.values())

    def parents(self, table: str) -> list[str]:
        return list(self._layouts[table].foreign_keys)

    def foreign_keys(self, table: str) -> dict[str, str]:
        """Map each direct parent to the foreign key column that references it."""
        return self._layouts[table].foreign_keys

    def date_roles(self) -> list[str]:
        """Return the distinct date roles across all dimensions."""
        return sorted(
            {
                role
                for table in self._columns
                for role in date_roles(self.columns(table))
            }
        )

    def build_order(self, tables: Iterable[str]) -> list[str]:
        """Topologically sort the tables and their ancestors, parents first. Raises on a cycle."""
        graph: dict[str, list[str]] = {}
        pending = list(tables)
        while pending:
            table = pending.pop()
            if table not in graph:
                graph[table] = self.parents(table)
                pending += graph[table]
        return list(TopologicalSorter(graph).static_order())

    def inputs(
        self, table: str, columns: Collection[str]
    ) -> tuple[list[str], dict[str, list[str]]]:
        """Return the source columns and per-parent columns needed to build ``columns``."""
        selected = self._select(table, columns)
        parent_columns = {
            parent: list(dict.fromkeys([self.natural_key(parent), *names]))
            for parent in self.parents(table)
            if (names := self._names_in_parent(parent, selected))
        }
        own_columns = {
            self.keys[table],
            *(origin.column for origin in selected if not origin.path),
        }
        own_columns.update(
            self.foreign_keys(table)[parent] for parent in parent_columns
        )
        return [
            name for name in self._columns[table] if name in own_columns
        ], parent_columns

    def flatten(
        self,
        table: str,
        df: DataFrame,
        dimensions: Mapping[str, DataFrame],
        columns: Collection[str] | None = None,
        blocks: Blocks | None = None,
    ) -> DataFrame:
        """Left join ``df``, which already has its surrogate key, to its parent ``dimensions``.

        All rows are preserved: a missing parent or an invalid date yields null columns. Parents
        that supply none of the requested ``columns`` are not joined. Calendar attributes are
        computed from the date, which is equivalent to joining the calendar dimension.

        With ``blocks``, referenced parent rows are replicated once per block to avoid foreign key
        skew. Each ancestor supplies only its own columns, so ``dimensions`` must then include all
        ancestors. Bucketed rows are not shuffled; others are shuffled once, before being widened.
        """
        columns = self.columns(table) if columns is None else columns
        if not (blocks and any(origin.path for origin in self._select(table, columns))):
            return self._joined(table, df, df, dimensions, columns, None)
        partitioned_df = df
        if isinstance(blocks, KeyBlocks):
            df = blocks.assigned(df, quoted(surrogate_key_column(table)))
            partitioned_df = blocks.dealt(df)
        return self._joined(
            table, partitioned_df, df, dimensions, columns, blocks
        ).drop(BLOCK)

    def _joined(
        self,
        table: str,
        df: DataFrame,
        key_source_df: DataFrame,
        dimensions: Mapping[str, DataFrame],
        columns: Collection[str],
        blocks: Blocks | None,
    ) -> DataFrame:
        """Flatten ``df``. With ``blocks``, retain ``_block`` and a parent's join key ``_asked``.

        ``key_source_df`` has the same rows and is used to read foreign keys without a shuffle.
        """
        selected = self._select(table, columns)
        own_columns = {
            origin: name for origin, name in selected.items() if not origin.path
        }
        join_keys = {
            parent: quoted(f"_link_{parent}")
            for parent in self.parents(table)
            if self._names_in_parent(parent, selected)
        }
        date_aliases = {
            origin.column: quoted(f"_day_{origin.column}")
            for origin in own_columns
            if origin.calendar_part
        }
        passthrough_columns = [
            name for name in (BLOCK, "_asked") if blocks and name in df.columns
        ]
        flat_df = df.selectExpr(
            *passthrough_columns,
            *(
                f"{quoted(o.column)} AS {quoted(own_columns[o])}"
                for o in own_columns
                if not o.calendar_part
            ),
            *(
                f"{quoted(self.foreign_keys(table)[p])} AS {join_key}"
                for p, join_key in join_keys.items()
            ),
            *(
                f"{parse_date_sql(quoted(column))} AS {alias}"
                for column, alias in date_aliases.items()
            ),
        )
        # Join narrow parents first so that the widest ones pass through the fewest shuffles.
        for parent in sorted(
            join_keys, key=lambda name: len(self._names_in_parent(name, selected))
        ):
            condition = f"{join_keys[parent]} = _parent_id"
            renames = self._names_in_parent(parent, selected)
            lookup_df = dimensions[parent]
            key_exprs = [f"{quoted(self.natural_key(parent))} AS _parent_id"]
            if blocks:
                foreign_keys_df = key_source_df.select(
                    BLOCK, quoted(self.foreign_keys(table)[parent])
                )
                lookup_df = self._sent_to_blocks(
                    parent, dimensions, renames, foreign_keys_df, blocks
                )
                key_exprs = [f"{BLOCK} AS _parent_block", "_asked AS _parent_id"]
                condition = f"{BLOCK} = _parent_block AND {condition}"
            lookup_df = lookup_df.selectExpr(
                *key_exprs,
                *(
                    f"{quoted(source)} AS {quoted(target)}"
                    for source, target in renames.items()
                ),
            )
            flat_df = flat_df.join(lookup_df, F.expr(condition), "left").drop(
                "_parent_block", "_parent_id"
            )
        return flat_df.selectExpr(
            *passthrough_columns,
            *(
                (
                    f"{CALENDAR_COLUMN_SQL[o.calendar_part].format(day=date_aliases[o.column])} AS {quoted(name)}"
                    if o.calendar_part and not o.path
                    else quoted(name)
                )
                for o, name in selected.items()
            ),
        )

    def _sent_to_blocks(
        self,
        parent: str,
        dimensions: Mapping[str, DataFrame],
        columns: Collection[str],
        foreign_keys_df: DataFrame,
        blocks: Blocks,
    ) -> DataFrame:
        """Replicate a parent's ``columns`` for each distinct block and key in ``foreign_keys_df``.

        Only the parent's own columns are shuffled. It is flattened again within each block, so an
        ancestor's strings are copied once per block rather than once per referencing row.
        """
        dimension_df = dimensions[parent]
        names = self._layouts[parent].names
        columns = list(dict.fromkeys([self.natural_key(parent), *columns]))
        own_columns, inherited_columns = self.inputs(parent, columns)
        shuffled_columns = (
            [surrogate_key_column(parent), *own_columns]
            if surrogate_key_column(parent) in columns
            else own_columns
        )
        parent_df = dimension_df.selectExpr(
            *(
                f"{quoted(names[Origin((), column)])} AS {quoted(column)}"
                for column in shuffled_columns
            )
        )
        key = quoted(self.keys[parent])
        block_keys_df = foreign_keys_df.toDF(BLOCK, "_asked").distinct()
        matched_df = block_keys_df.join(parent_df, F.expr(f"_asked = {key}"))
        partitioned_df = blocks.dealt(matched_df)
        if inherited_columns and isinstance(blocks, BucketedTable):
            matched_df = partitioned_df = blocks.stored(partitioned_df)
        flat_df = self._joined(
            parent, partitioned_df, matched_df, dimensions, columns, blocks
        )
        return flat_df.hint(
            _choose_join_strategy(
                block_keys_df, dimension_df.select([*map(quoted, columns)])
            )
        )

    def _select(self, table: str, columns: Collection[str]) -> dict[Origin, str]:
        unknown = set(columns).difference(self.columns(table))
        if unknown:
            raise ValueError(
                f"The dimension of {table} has no column {sorted(unknown)}"
            )
        return {
            o: name for o, name in self._layouts[table].names.items() if name in columns
        }

    def _names_in_parent(
        self, parent: str, selected: Mapping[Origin, str]
    ) -> dict[str, str]:
        """Map the selected columns inherited from ``parent`` to their names in the child."""
        parent_names = self._layouts[parent].names
        return {
            parent_names[origin._replace(path=origin.path[1:])]: name
            for origin, name in selected.items()
            if origin.path[:1] == (parent,)
        }

    def _is_inherited(self, origin: Origin) -> bool:
        """Return whether the column exists in every dimension along its join path."""
        if not origin.path:
            return True
        parent_origin = origin._replace(path=origin.path[1:])
        return parent_origin in self._layouts[
            origin.path[0]
        ].names and self._is_inherited(parent_origin)

    def _lay_out(self, table: str) -> DimensionLayout:
        """Resolve a dimension's column names by applying one lookup at a time.

        On a name collision, the existing column is prefixed with the dimension's table name and
        the new column with its parent's. A third column can then use the unprefixed name; if a
        fourth collides with it, the third is prefixed with its own source table instead.
        """
        if (key := self.keys[table]) not in self._columns[table]:
            raise ValueError(f"Table {table} lacks its primary key column {key}")
        names = {Origin((), column): column for column in self._columns[table]}
        foreign_keys = {}
        while lookup := next(self._open_lookups(table, names), None):
            prefix = lookup.parent or names[lookup.through]
            used_names = {name.lower(): origin for origin, name in names.items()}
            for origin, name in lookup.adds.items():
                if existing := used_names.get(name.lower()):
                    use_table_prefix = (
                        table + name
                    ).lower() not in used_names or not existing.path
                    names[existing] = (
                        table if use_table_prefix else existing.path[-1]
                    ) + names[existing]
                names[origin] = prefix + name if existing else name
            if lookup.parent and not lookup.through.path:
                foreign_keys[lookup.parent] = lookup.through.column
        for origin, name in names.items():
            if origin.path and name == self.natural_key(table):
                names[origin] = origin.path[-1] + name
        names[Origin((), key)] = self.natural_key(table)
        counts = Counter(
            name.lower() for name in [surrogate_key_column(table), *names.values()]
        )
        if duplicates := [name for name, count in counts.items() if count > 1]:
            raise ValueError(f"The dimension of {table} would have {duplicates} twice")
        return DimensionLayout(
            {
                Origin((), surrogate_key_column(table)): surrogate_key_column(table),
                **names,
            },
            foreign_keys,
        )

    def _open_lookups(
        self, table: str, names: Mapping[Origin, str]
    ) -> Iterator[Lookup]:
        """Yield pending lookups in priority order: inferred keys, dates, then declared keys."""
        joined_tables = {table, *(origin.path[-1] for origin in names if origin.path)}
        stored_columns = {
            name: origin for origin, name in names.items() if not origin.calendar_part
        }
        for name, origin in stored_columns.items():
            parent = name.removesuffix(ID)
            if (
                parent != name
                and parent in self._columns
                and parent not in joined_tables
            ):
                yield self._parent_lookup(origin, parent)
        for name, origin in stored_columns.items():
            has_date_key = (
                origin._replace(calendar_part="DateKey") in names
                or surrogate_key_column(name) in stored_columns
            )
            if name.endswith("Date") and not has_date_key:
                yield self._date_lookup(origin, name.removesuffix("Date"))
        for name, parent in self._declared.items():
            if name in stored_columns and parent not in joined_tables:
                if parent not in self._columns:
                    raise ValueError(
                        f"{name} of {table} is declared to need the table {parent}"
                    )
                yield self._parent_lookup(stored_columns[name], parent)

    def _parent_lookup(self, foreign_key: Origin, parent: str) -> Lookup:
        attributes = [
            name for name in self._columns[parent] if name != self.keys[parent]
        ]
        columns = [surrogate_key_column(parent), *attributes]
        path = (*foreign_key.path, parent)
        return Lookup(
            foreign_key, parent, {Origin(path, name): name for name in columns}
        )

    @staticmethod
    def _date_lookup(date_origin: Origin, role: str) -> Lookup:
        parts = [part for part in CALENDAR_COLUMN_SQL if part != "Date"]
        return Lookup(
            date_origin,
            None,
            {date_origin._replace(calendar_part=p): role + p for p in parts},
        )
