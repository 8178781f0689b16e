"""Data quality audits of the rows that a load would drop, and why. All read raw source rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import (
    ISO_DATE_PATTERN,
    parse_date,
    parse_date_sql,
    parse_month_start,
)
from starmart.functions.measures import net_amount, sum_columns
from starmart.functions.names import ID, quoted
from starmart.operators.cleaning import fill_missing_values
from starmart.operators.duplicates import group_duplicates, without_duplicates
from starmart.operators.flatten import Snowflake
from starmart.operators.joins import union_tables
from starmart.operators.orders import rename_id_to_order_id, with_order_totals
from starmart.runtime.parallel import parallel_map
from starmart.runtime.workspace import materialize


def foreign_keys(tables: Mapping[str, DataFrame]) -> list[tuple[str, str, str]]:
    """Return (child table, column, parent table) for each foreign key used by the dimensions."""
    snowflake = Snowflake.of(tables)
    return [
        (child, column, parent)
        for child in tables
        for parent, column in snowflake.foreign_keys(child).items()
    ]


def find_orphans(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per unmatched foreign key value, with the child's Id and the cause."""

    def get_parent_ids(table: str) -> DataFrame:
        valid_ids = without_duplicates(tables[table]).selectExpr(ID, "true AS IsKept")
        ids = tables[table].join(valid_ids, ID, "left")
        return materialize(
            ids.selectExpr(f"{ID} KeyValue", "IsKept IS NULL IsDuplicate"), "ids"
        )

    keys = foreign_keys(tables)
    names = sorted({parent for _, _, parent in keys})
    parents = dict(
        zip(names, parallel_map(tables[names[0]].sparkSession, get_parent_ids, names))
    )
    cause = """CASE WHEN KeyValue IS NULL THEN 'null_key' WHEN IsDuplicate THEN 'quarantined_parent'
                    ELSE 'missing_parent' END AS Cause"""
    return union_tables(
        tables[child]
        .selectExpr(ID, f"{quoted(column)} AS KeyValue")
        .join(parents[parent], "KeyValue", "left")
        .filter("IsDuplicate IS NOT false")
        .selectExpr(ID, "CAST(KeyValue AS STRING) AS KeyValue", cause)
        .withColumns({"ChildTable": F.lit(child), "ChildColumn": F.lit(column)})
        for child, column, parent in keys
    )


def count_orphans_by_cause(
    tables: Mapping[str, DataFrame], orphans: DataFrame
) -> DataFrame:
    """For each foreign key, count the matched child rows and the ``orphans`` by cause."""
    join_keys = ["ChildTable", "ChildColumn"]
    row_counts = union_tables(
        tables[child].select(
            F.lit(child).alias("ChildTable"),
            F.lit(column).alias("ChildColumn"),
            F.count("*").alias("ChildRows"),
        )
        for child, column, _ in foreign_keys(tables)
    )
    cause_counts = (
        orphans.groupBy(*join_keys, "Cause", "KeyValue")
        .count()
        .groupBy(join_keys)
        .agg(
            F.expr("sum(if(Cause = 'null_key', count, 0)) AS NullKeys"),
            F.expr("sum(if(Cause = 'missing_parent', count, 0)) AS MissingParent"),
            F.expr(
                "sum(if(Cause = 'quarantined_parent', count, 0)) AS QuarantinedParent"
            ),
            F.expr("count_if(Cause = 'missing_parent') AS DistinctMissing"),
        )
    )
    return (
        row_counts.join(cause_counts, join_keys, "left")
        .fillna(0)
        .selectExpr(
            "* EXCEPT (DistinctMissing)",
            "ChildRows - NullKeys - MissingParent - QuarantinedParent AS Matched",
            "DistinctMissing",
        )
    )


def _date_status_sql(column: str) -> str:
    return f"""CASE WHEN {column} IS NULL THEN 'null'
                    WHEN {column} = '' THEN 'empty'
                    WHEN {parse_date_sql(column)} IS NOT NULL THEN 'valid'
                    WHEN {column} RLIKE r'{ISO_DATE_PATTERN}' THEN 'not_in_calendar'
                    WHEN {parse_date_sql(f"left({column}, 10)")} IS NOT NULL THEN 'extra_text'
                    ELSE 'other' END"""


def audit_order_dates(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Count orders and their lines per date column and validation status (``Verdict``)."""
    date_columns = [name for name in orders.columns if name.endswith("Date")]
    return (
        with_order_totals(orders, lines)
        .selectExpr(
            "Lines", *(f"{_date_status_sql(name)} AS {name}" for name in date_columns)
        )
        .unpivot("Lines", date_columns, "DateColumn", "Verdict")
        .groupBy("DateColumn", "Verdict")
        .agg(F.count("*").alias("Orders"), *sum_columns("Lines"))
    )


def reconcile_order_lines(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Sum lines, units and amounts loaded into the line-item fact or rejected, by first reason.

    Duplicates of a line have the same outcome and amount, so each group is processed as one row
    weighted by its count.
    """

    def get_valid_ids(table: str) -> DataFrame:
        valid_rows = without_duplicates(tables[table])
        return valid_rows.selectExpr(f"{ID} AS {table}Id", f"true AS Has{table}")

    order_outcome = (
        F.when(F.isnull("HasCustomer"), "no_customer")
        .when(F.isnull("HasEmployee"), "no_employee")
        .when(parse_date("OrderDate").isNull(), "bad_order_date")
        .when(parse_date("RequiredDate").isNull(), "bad_required_date")
        .otherwise("loaded")
    )
    orders = (
        fill_missing_values(without_duplicates(tables["Order"]))
        .join(get_valid_ids("Customer"), "CustomerId", "left")
        .join(get_valid_ids("Employee"), "EmployeeId", "left")
        .select(F.col(ID).alias("OrderId"), order_outcome.alias("OrderOutcome"))
    )
    line_outcome = F.expr(
        """CASE WHEN Copies > 1 THEN 'duplicate' WHEN OrderOutcome IS NULL THEN 'no_order'
                WHEN HasProduct IS NULL THEN 'no_product' ELSE OrderOutcome END AS Outcome"""
    )
    return (
        fill_missing_values(group_duplicates(tables["OrderDetail"]))
        .join(orders, "OrderId", "left")
        .join(get_valid_ids("Product"), "ProductId", "left")
        .groupBy(line_outcome)
        .agg(
            F.sum("Copies").alias("Lines"),
            F.expr("sum(Copies * Quantity) AS Quantity"),
            F.sum(F.col("Copies") * net_amount()).alias("TotalAmt"),
        )
    )


def summarize_quarantined_sales(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Sum the sales excluded from the facts as quarantined duplicate lines, per order month.

    A duplicated line represents one real sale, but none of its copies is loaded. ``WithheldAmt``
    is the value of all copies, and ``RecoverableAmt`` is the value of one copy per line. The
    month is null if the order is missing or has no valid date.
    """
    per_order = (
        group_duplicates(lines)
        .filter("Copies > 1")
        .withColumn("RecoverableAmt", net_amount())
        .withColumn("WithheldAmt", F.expr("RecoverableAmt * Copies"))
        .groupBy("OrderId")
        .agg(
            F.count("*").alias("Groups"),
            *sum_columns("Copies", "WithheldAmt", "RecoverableAmt"),
        )
    )
    return (
        per_order.join(rename_id_to_order_id(orders), "OrderId", "left")
        .groupBy(parse_month_start("OrderDate").alias("OrderMonth"))
        .agg(*sum_columns("Groups", "Copies", "WithheldAmt", "RecoverableAmt"))
    )
