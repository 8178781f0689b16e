"""Sales rolled up through the employee hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.graphs import roll_up_hierarchy
from starmart.operators.orders import with_order_totals


def compute_team_totals(
    employees: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Compute each employee's position in the hierarchy and their team's size, orders and sales.

    A team is the employee plus all direct and indirect reports, each counted once even if the
    hierarchy contains a cycle.
    """
    employee_sales = (
        with_order_totals(orders, lines)
        .groupBy(F.col("EmployeeId").alias("Id"))
        .agg(F.count("*").alias("Orders"), F.sum("NetAmt").alias("NetAmt"))
    )
    nodes = employees.join(employee_sales, "Id", "left").selectExpr(
        "Id AS Node",
        "ReportsTo AS Parent",
        "1L AS TeamSize",
        "coalesce(Orders, 0) AS TeamOrders",
        "coalesce(NetAmt, 0) AS TeamNetAmt",
    )
    teams = roll_up_hierarchy(nodes, ["TeamSize", "TeamOrders", "TeamNetAmt"])
    return teams.withColumnsRenamed({"Node": "EmployeeId", "Top": "TopId"})
