"""A sink that enforces a declared schema and quarantines values that fail to cast."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from starmart.functions.dates import parse_date_sql
from starmart.functions.names import ID, quoted
from starmart.runtime.parallel import run_concurrently
from starmart.sources.store import TableStore


def _try_cast_sql(field: StructField) -> str:
    if isinstance(field.dataType, DateType):
        return parse_date_sql(quoted(field.name))
    return f"try_cast({quoted(field.name)} AS {field.dataType.simpleString()})"


def write_typed(
    store: TableStore, name: str, df: DataFrame, schema: StructType, key: str = ID
) -> DataFrame:
    """Cast ``df`` to the types in ``schema``, overwrite table ``name`` and read it back.

    Columns missing from ``schema`` keep their type. A value that fails to cast becomes null, its
    column is listed in the row's ``BadColumns``, and the raw value is written as a string to the
    ``<name>_Unfit`` table with its row key and column name.
    """
    cast_columns = {
        field.name: F.expr(_try_cast_sql(schema[field.name]))
        for field in df.schema
        if field.name in schema.names and schema[field.name].dataType != field.dataType
    }
    failure_exprs = [
        F.when(
            F.isnotnull(quoted(column)) & cast_value.isNull(),
            F.struct(F.lit(column), F.col(quoted(column)).cast("string")),
        )
        for column, cast_value in cast_columns.items()
    ]
    cast_failures = F.array_compact(
        F.array(*failure_exprs).cast(
            "array<struct<ColumnName: string, RawValue: string>>"
        )
    )
    bad_columns = F.nullif(F.array_join(cast_failures["ColumnName"], ","), F.lit(""))
    flagged_df = df.withColumn("BadColumns", bad_columns)
    typed_df, _ = run_concurrently(
        store.spark,
        lambda: store.replace(name, flagged_df.withColumns(cast_columns)),
        lambda: store.replace(
            f"{name}_Unfit", df.select(quoted(key), F.inline(cast_failures))
        ),
    )
    return typed_df
