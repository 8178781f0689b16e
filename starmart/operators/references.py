"""Infer foreign key relationships from column values."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.names import ID, quoted
from starmart.operators.joins import union_tables

# Wildcard parent index that matches every value, so one aggregation also yields column totals.
_ANY = -1


def propose_foreign_keys(
    tables: Mapping[str, DataFrame], min_percent: int = 90
) -> DataFrame:
    """Match each column against every table's ``Id`` of the same type, including its own table's.

    A pair qualifies if at least ``min_percent`` of the column's non-null values are parent IDs.
    Small integers match IDs in many tables, so ``IsProposed`` marks the qualifying parent with the
    highest ID coverage, breaking ties by table name.

    All columns of one type share a single aggregation by value, so the work does not grow with the
    number of pairs, and a hot value costs one row per task.
    """
    columns = [(table, *column) for table, df in tables.items() for column in df.dtypes]
    primary_keys = {
        index: column_info
        for index, column_info in enumerate(columns)
        if column_info[1] == ID
    }
    candidate_pairs = [
        (child, parent)
        for child, (_, column, dtype) in enumerate(columns)
        for parent, (_, _, key_dtype) in primary_keys.items()
        if column != ID and dtype == key_dtype
    ]

    def match_values(dtype: str) -> DataFrame:
        same_type_columns = {
            i: (table, column)
            for i, (table, column, column_dtype) in enumerate(columns)
            if column_dtype == dtype
        }
        values_df = union_tables(
            tables[table].selectExpr(f"{index} AS Slot", f"{quoted(column)} AS Value")
            for index, (table, column) in same_type_columns.items()
        )
        count_exprs = [
            F.expr(f"struct({i} AS Slot, count_if(Slot = {i}) AS Cells)")
            for i in same_type_columns
        ]
        is_parent = f"slot -> slot IN ({', '.join(map(str, primary_keys))})"
        return (
            values_df.dropna()
            .groupBy("Value")
            .agg(F.array(*count_exprs).alias("Counts"))
            .selectExpr("filter(Counts, count -> count.Cells > 0) AS Counts")
            .selectExpr(
                "inline(Counts)", f"filter(Counts.Slot, {is_parent}) AS Parents"
            )
            .selectExpr(
                "Slot", "Cells", f"explode(array_append(Parents, {_ANY})) AS Parent"
            )
        )

    # Safe to collect: one row per column and parent, regardless of table size.
    totals_df = (
        union_tables(
            map(match_values, {dtype for _, _, dtype in primary_keys.values()})
        )
        .groupBy("Slot", "Parent")
        .agg(F.sum("Cells"), F.count("*"))
    )
    match_counts = {
        (index, parent): counts for index, parent, *counts in totals_df.collect()
    }

    def get_counts(index: int, parent: int) -> list[int]:
        return match_counts.get((index, parent), [0, 0])

    report_df = totals_df.sparkSession.createDataFrame(
        [
            (
                *columns[c][:2],
                columns[p][0],
                get_counts(c, _ANY)[0],
                *get_counts(c, p),
                get_counts(p, _ANY)[0],
            )
            for c, p in candidate_pairs
        ],
        "ChildTable string, ChildColumn string, ParentTable string, ChildRows bigint, "
        "MatchedRows bigint, MatchedValues bigint, ParentRows bigint",
    ).withColumn("Coverage", F.try_divide("MatchedValues", "ParentRows"))
    return report_df.withColumn("IsProposed", _is_best_parent(min_percent)).drop(
        "ParentRows"
    )


def _is_best_parent(min_percent: int) -> Column:
    meets_threshold = F.expr(
        f"MatchedRows > 0 AND 100 * MatchedRows >= {min_percent} * ChildRows"
    )
    child_window = Window.partitionBy("ChildTable", "ChildColumn")
    rank_window = child_window.orderBy(
        meets_threshold.desc(), F.desc("Coverage"), "ParentTable"
    )
    return meets_threshold & (F.row_number().over(rank_window) == 1)
