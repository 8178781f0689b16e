"""Test customer, history and audit jobs against results hand-calculated from the business rules."""

from datetime import date, datetime

import pytest

from starmart.jobs.registry import discover_jobs
from tests.support import assert_same_rows, write_source

JANUARY, FEBRUARY, APRIL = (date(2024, month, 1) for month in (1, 2, 4))
LOAD_1 = 1, datetime(2024, 1, 30, 23)
LOAD_2 = 2, datetime(2024, 2, 2)
LOAD_5 = 5, datetime(2024, 4, 1)


def make_order(order_id, customer_id, order_date, required_date, shipped_date):
    return (
        order_id,
        customer_id,
        1,
        order_date,
        required_date,
        shipped_date,
        1,
        5,
        "North",
        "UK",
    )


# Synthetic shop data as of 2024-04-30. Orders 2, 3, 4 and 5 are open. Orders 6 and 7 are
# duplicates, as are order lines 4 and 5. The trailing 90-day window starts on 2024-02-01.
ORDERS = [
    make_order(1, 1, "2024-01-30", "2024-01-31", "2024-02-02"),
    make_order(2, 2, "2024-01-31", "2024-03-31", None),
    make_order(3, 1, "2024-02-01", "2024-03-30", None),
    make_order(4, 3, "2024-04-30", "2024-04-30", None),
    make_order(5, None, "soon", None, None),
    make_order(6, 1, "2024-06-01", "2024-06-02", None),
    make_order(7, 1, "2024-06-01", "2024-06-02", None),
]
SHOP = {
    "Order": ORDERS,
    "OrderDetail": [
        (1, 1, 1, 10, 2, 0.5),
        (2, 2, 1, 10, 4, 0),
        (3, 3, 1, 12, 3, 0),
        (4, 3, 2, 7, 1, 0),
        (5, 3, 2, 7, 1, 0),
        (6, 4, 9, 1, 6, None),
        (7, 5, 1, 10, 5, 0),
        (8, 6, 1, 10, 1, 0),
    ],
    "Product": [(1, "Tea", 1, 11, 5, 3, 4), (2, "Rice", 1, 7, None, 0, 1)],
    "Customer": [(1, "Alpha", None, None), (2, "Beta", None, None)],
    "Employee": [(1, "Ng", None, None, None)],
    "OrderSnapshots": [
        (*ORDERS[0], *LOAD_1),
        (*ORDERS[0], *LOAD_5),
        (*ORDERS[1], *LOAD_1),
        *[(*make_order(2, 2, "2024-02-05", "2024-03-31", ""), *LOAD_2)] * 2,
        (*make_order(2, 2, "2024-02-05", "2024-03-31", ""), *LOAD_5),
    ],
    "ProductSnapshots": [
        *[(1, "Tea", 1, 9, 2, 6, 4, *LOAD_1)] * 2,
        (1, "Tea", 1, 9, 8, 0, 4, *LOAD_2),
        (1, "Tea", 1, 11, 5, 3, 4, *LOAD_5),
        (2, "Rice", 1, 7, 3, 0, 1, *LOAD_1),
        (2, "Rice", 1, 7, None, 0, 1, *LOAD_5),
    ],
}

EXPECTED = {
    "customer_rfm": [
        (1, 89, 2, 46, 2, 4, 4),
        (2, 90, 1, 40, 1, 1, 2),
        (3, 0, 1, 0, 4, 1, 1),
    ],
    "customer_cohort_retention": [
        (JANUARY, 0, 2, 2, 2, 1),
        (JANUARY, 1, 1, 1, 2, 0.5),
        (APRIL, 0, 1, 1, 1, 1),
    ],
    "open_order_aging": [
        (2, "1_to_30", 1, 40),
        (1, "31_to_90", 1, 36),
        (3, "not_due", 1, 0),
        (-1, "unknown", 1, 50),
    ],
    "stock_cover_days": [(1, 3, 12, 150, 4), (2, 0, 0, None, 0)],
    "allocate_stock_to_open_orders": [
        (3, 3, 1, 3, 3, 0, 0, "ready"),
        (2, 2, 1, 4, 2, 2, 0, "waiting"),
        (7, 5, 1, 5, 0, 1, 4, "short"),
        (6, 4, 9, 6, 0, 0, 6, "short"),
    ],
    "order_change_log": [
        (2, 1, "delete", None),
        (2, 2, "update", "OrderDate,ShippedDate"),
        (5, 1, "insert", None),
    ],
    "product_version_history": [
        (1, 1, "Tea", 1, 9, 1, 5, False),
        (1, 2, "Tea", 1, 11, 5, None, True),
        (2, 1, "Rice", 1, 7, 1, 2, False),
        (2, 2, "Rice", 1, 7, 5, None, True),
    ],
    "late_order_restatement": [
        (2, JANUARY, 0, 0, 2, 0, 50),
        (2, FEBRUARY, 1, 1, 0, 40, 0),
        (5, JANUARY, 1, 1, 0, 10, 0),
        (5, FEBRUARY, 1, 0, 0, 40, 40),
    ],
    "list_price_at_order_date": [
        (1, 1, 9, 1),
        (2, 1, 9, 1),
        (3, 1, 9, 3),
        (4, 1, 7, 0),
        (5, 1, 7, 0),
        (6, None, None, None),
        (7, None, None, None),
        (8, 5, 11, -1),
    ],
    "fact_reconciliation": [
        ("loaded", 3, 9, 86),
        ("duplicate", 2, 2, 14),
        ("no_product", 1, 6, 12),
        ("no_customer", 1, 5, 50),
        ("no_order", 1, 1, 10),
    ],
    "fact_stock_snapshot": [
        (1, 1, 2, 5, 39, 1, 4),
        (2, 1, 1, 8, 72, 0, 0),
        (5, 1, 2, 5, 55, 0, 0),
    ],
    "quarantined_sales_by_month": [(FEBRUARY, 1, 2, 14, 7)],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("worked"), SHOP)


@pytest.mark.parametrize("job", EXPECTED)
def test_job_returns_expected_rows(spark, folder, job):
    assert_same_rows(discover_jobs()[job](spark, folder), EXPECTED[job])


def test_daily_order_backlog_counts(spark, folder):
    backlog_df = discover_jobs()["daily_order_backlog"](spark, folder)
    counts_by_day = {str(row.Day): row[2:] for row in backlog_df.collect()}
    expected_counts = {  # (placed, shipped, open, overdue)
        "2024-01-30": (1, 0, 1, 0),
        "2024-01-31": (1, 0, 2, 0),
        "2024-02-01": (1, 0, 3, 1),
        "2024-02-02": (0, 1, 2, 0),
        "2024-03-30": (0, 0, 2, 0),
        "2024-03-31": (0, 0, 2, 1),
        "2024-04-30": (1, 0, 3, 2),
    }
    assert len(counts_by_day) == 92 and counts_by_day.items() >= expected_counts.items()
