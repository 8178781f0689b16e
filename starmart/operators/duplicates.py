"""Detect duplicates: rows that match on every non-key column, using null-safe equality.

There is no way to tell which duplicate is authoritative, so none is treated as valid. Duplicates
are counted with an aggregation rather than a window: partial aggregation runs before the shuffle,
so a group of any size shuffles at most one row per task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.names import ID, quoted
from starmart.operators.joins import null_safe_join


def content_columns(rows: DataFrame, key: str = ID) -> list[str]:
    return [name for name in rows.columns if name != key]


def group_duplicates(rows: DataFrame, key: str = ID) -> DataFrame:
    """Group by the non-key columns, returning each group's smallest key and ``Copies`` count."""
    content_cols = [quoted(name) for name in content_columns(rows, key)]
    if not content_cols:
        return rows.withColumn("Copies", F.lit(1).cast("long"))
    groups = rows.groupBy(content_cols).agg(
        F.min(quoted(key)).alias(key), F.count("*").alias("Copies")
    )
    return groups.selectExpr(*map(quoted, rows.columns), "Copies")


def without_duplicates(rows: DataFrame, key: str = ID) -> DataFrame:
    """Drop every row that has a duplicate. A table with only a key column has no duplicates."""
    return group_duplicates(rows, key).filter("Copies = 1").drop("Copies")


def with_duplicate_counts(rows: DataFrame, key: str = ID) -> DataFrame:
    """Add ``IsDuplicate``, the group's size ``Copies`` and its smallest key ``FirstId``.

    Only groups with multiple rows are joined back, since most rows are unique.
    """
    duplicates = (
        group_duplicates(rows, key)
        .filter("Copies > 1")
        .withColumnRenamed(key, "FirstId")
    )
    return null_safe_join(
        rows, duplicates, content_columns(rows, key), "left"
    ).selectExpr(
        *map(quoted, rows.columns),
        "Copies IS NOT NULL AS IsDuplicate",
        "coalesce(Copies, 1) AS Copies",
        f"coalesce(FirstId, {quoted(key)}) AS FirstId",
    )
