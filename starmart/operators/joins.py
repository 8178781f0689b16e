"""Join and union helpers that Spark does not provide natively."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.functions.names import quoted
from starmart.operators.skew import SALT, HotKeys

MAX_BROADCAST_KEYS = 1_000_000


def broadcast_if_small(keys_df: DataFrame, row_count: int) -> DataFrame:
    """Broadcast a narrow DataFrame if its known ``row_count`` is within the broadcast limit.

    Intended for lists of hot keys, whose rows must be identified before any shuffle on that key.
    Larger lists fall back to a shuffle join.
    """
    return F.broadcast(keys_df) if row_count <= MAX_BROADCAST_KEYS else keys_df


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join on same-named columns using null-safe equality.

    The result has the left columns, followed by the right columns that are not join keys.
    """
    aliases = {name: f"_right_{position}" for position, name in enumerate(on)}
    predicates = [f"{quoted(name)} <=> {alias}" for name, alias in aliases.items()]
    condition = F.expr(" AND ".join(predicates) or "false")
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def null_safe_natural_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Perform a null-safe natural join. Column names are case-insensitive, as in Spark.

    Pass the table that may contain duplicates as ``left``.
    """
    right_types = {name.lower(): dtype for name, dtype in right.dtypes}
    common_columns = [name for name in left.columns if name.lower() in right_types]
    if not common_columns:
        raise ValueError(f"No shared column between {left.columns} and {right.columns}")
    # Hashes are only comparable for columns that have the same type on both sides.
    same_type_columns = [
        quoted(name)
        for name, dtype in left.dtypes
        if right_types.get(name.lower()) == dtype
    ]
    if not same_type_columns:
        return null_safe_join(left, right, common_columns)
    hot_keys = HotKeys.find(left, ", ".join(same_type_columns))
    join_keys = [*common_columns, *hot_keys.salt_columns]
    return null_safe_join(
        hot_keys.spread(left), hot_keys.replicate(right), join_keys
    ).drop(SALT)


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def add_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Add any columns of ``schema`` missing from ``df`` as typed nulls."""
    missing_fields = [field for field in schema if field.name not in df.columns]
    return df.select(
        "*", *(F.lit(None).cast(f.dataType).alias(f.name) for f in missing_fields)
    )


def union_with_layer(**layers: DataFrame) -> DataFrame:
    """Union the tables, adding each one's keyword argument name as a ``Layer`` column."""
    return union_tables(
        df.withColumn("Layer", F.lit(layer)) for layer, df in layers.items()
    )
