"""Missing value handling: the warehouse stores explicit placeholders for missing source values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StringType, StructType

from starmart.functions.names import TYPE_MISMATCH_CELLS, quoted

# Placeholders for null strings, empty strings, null numbers and empty strings in numeric columns.
UNKNOWN_TEXT = "Unknown Value"
MISSING_TEXT = "Missing Value"
UNKNOWN_NUMBER = -1
MISSING_NUMBER = -2


def fill_missing_sql(df: DataFrame, name: str) -> str:
    """Return SQL that fills a column's missing values. Only string and numeric types are filled."""
    column = quoted(name)
    data_type = df.schema[name].dataType
    if isinstance(data_type, StringType):
        return (
            f"if({column} = '', '{MISSING_TEXT}', coalesce({column}, '{UNKNOWN_TEXT}'))"
        )
    if isinstance(data_type, NumericType):
        placeholder = str(UNKNOWN_NUMBER)
        if TYPE_MISMATCH_CELLS in df.columns:
            empty_cell = f"struct(string(X'{name.encode().hex()}') AS ColumnName, '' AS RawValue)"
            placeholder = f"if(array_contains({TYPE_MISMATCH_CELLS}, {empty_cell}), {MISSING_NUMBER}, {placeholder})"
        return (
            f"coalesce({column}, try_cast({placeholder} AS {data_type.simpleString()}))"
        )
    return column


def fill_missing_values(df: DataFrame, *columns: str) -> DataFrame:
    """Fill nulls and empty strings in the given columns (default: all), preserving their types.

    Whitespace-only strings and the literal string ``NULL`` are not treated as missing.
    """
    return df.selectExpr(
        *(
            (
                f"{fill_missing_sql(df, field.name)} AS {quoted(field.name)}"
                if not columns or field.name in columns
                else quoted(field.name)
            )
            for field in df.schema
        )
    )


def missing_counts_sql(schema: StructType) -> dict[str, str]:
    """Return SQL, by category, counting a row's cells that ``fill_missing_values`` would fill."""

    def build_count_sql(data_type: type, predicate: str) -> str:
        columns = [
            quoted(field.name)
            for field in schema
            if isinstance(field.dataType, data_type)
        ]
        return " + ".join(f"int({column} {predicate})" for column in columns) or "0"

    return {
        "NullText": build_count_sql(StringType, "IS NULL"),
        "EmptyText": build_count_sql(StringType, "<=> ''"),
        "NullNumbers": build_count_sql(NumericType, "IS NULL"),
    }


def cast_dates_to_string(df: DataFrame) -> DataFrame:
    """Cast date columns to ``YYYY-MM-DD`` strings so that nulls can take the string placeholder."""
    date_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DateType)
    ]
    return df.withColumns(
        {name: F.col(quoted(name)).cast("string") for name in date_cols}
    )
