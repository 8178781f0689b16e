"""Warehouse naming conventions."""

ID = "Id"
LOAD_NO = "LoadNo"
DELETED = "Deleted"
DIMENSION_PREFIX = "D_"
# Column in which a loosely typed source lists each row's cells that have a type mismatch.
TYPE_MISMATCH_CELLS = "UnfitCells"


def quoted(column: str) -> str:
    """Quote a column name as a SQL identifier, allowing spaces, dots and reserved words."""
    return "`" + column.replace("`", "``") + "`"


def surrogate_key_column(table: str) -> str:
    """Return the name of a table's surrogate key column."""
    return f"{table}Key"


def natural_key_column(table: str) -> str:
    """Return the name of a table's natural key column in its dimension and child tables."""
    return f"{table}{ID}"
