"""Test sketches against exact counts and models against held-out data."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date

import numpy as np
import pytest

from starmart.jobs import customers, products
from starmart.jobs.specs import with_shared_views
from starmart.models.forecast import forecast_orders
from starmart.models.orders import (
    predict_freight,
)
from starmart.reports.products import find_best_sellers
from starmart.sources.catalog import read_tables
from starmart.sources.store import TableStore
from tests.support import assert_same_rows, make_dataframe, query_duckdb

FILLED_REGION_SQL = (
    "if(ShipRegion = '', 'Missing Value', coalesce(ShipRegion, 'Unknown Value'))"
)


@pytest.fixture(params=["larger_sample_dir", "awkward_dir", "shop_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def has_signal(data_dir, larger_sample_dir):
    """Return whether the dataset is large enough to train on; the rest only get sanity checks."""
    return data_dir == larger_sample_dir


def query_ground_truth(data_dir, sql):
    return query_duckdb(data_dir, with_shared_views(sql))


def test_active_customers_are_within_five_percent(spark, data_dir):
    exact_counts = query_ground_truth(
        data_dir,
        f"""SELECT Region, Period, count(DISTINCT CustomerId) FROM (
               SELECT {FILLED_REGION_SQL} AS Region,
                      unnest([OrderDate[:7], OrderDate[:4], 'all']) AS Period, CustomerId
               FROM dated_orders WHERE Placed IS NOT NULL AND CustomerId IS NOT NULL
           ) GROUP BY ALL""",
    )
    rows = customers.approx_active_customers(spark, data_dir).collect()
    estimates = {row[:2]: row[2] for row in rows}
    assert estimates == {
        row[:2]: pytest.approx(row[2], rel=0.05, abs=2) for row in exact_counts
    }


def test_order_value_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    values_by_year = dict(
        query_ground_truth(
            data_dir,
            """SELECT year(Placed), list(Value ORDER BY Value) FROM dated_orders
               JOIN (SELECT OrderId AS Id, sum(Amount)::DOUBLE AS Value
                     FROM priced_lines GROUP BY 1)
               USING (Id) WHERE Placed IS NOT NULL GROUP BY 1""",
        )
    )
    rows = customers.approx_order_value_quantiles(spark, data_dir).collect()
    assert len(rows) == 5 * len(values_by_year)
    for year, percentile, order_count, value in rows:
        values = values_by_year[year]
        assert order_count == len(values) and value in values
        assert 100 * bisect_right(values, value) >= (percentile - 0.5) * order_count
        assert 100 * bisect_left(values, value) <= (percentile + 0.5) * order_count


def assert_best_sellers(actual_df, exact_counts):
    total = sum(exact_counts.values())
    estimates = {row.ProductId: row for row in actual_df.collect()}
    assert {
        product
        for product, line_count in exact_counts.items()
        if line_count >= 0.002 * total
    } <= set(estimates)
    for product, row in estimates.items():
        assert row.TotalLines == total and exact_counts[product] >= 0.001 * total
        assert abs(row.Lines - exact_counts[product]) <= 0.0005 * total


def test_best_sellers(spark, data_dir):
    sql = "SELECT ProductId, count(*) FROM src_order_detail WHERE ProductId IS NOT NULL GROUP BY 1"
    assert_best_sellers(
        products.approx_best_sellers(spark, data_dir), dict(query_duckdb(data_dir, sql))
    )


def test_best_sellers_when_cardinality_exceeds_sketch_capacity(spark):
    product_expr = "if(id % 500 < 100, -1 - id % 500, id) AS ProductId"
    lines = spark.range(400_000, numPartitions=5).selectExpr(product_expr)
    exact_counts = Counter(-1 - n % 500 if n % 500 < 100 else n for n in range(400_000))
    assert_best_sellers(find_best_sellers(lines), exact_counts)


def test_future_orders_do_not_leak_into_forecast(spark, sample_dir):
    (orders,) = read_tables(spark, sample_dir, "Order")
    horizon = date(2024, 10, 1), date(2024, 10, 31)
    history_only_forecast = forecast_orders(
        orders.filter("OrderDate < '2024-10-01'"), *horizon
    )
    assert_same_rows(
        history_only_forecast.drop("Orders"),
        forecast_orders(orders, *horizon).drop("Orders"),
    )


@pytest.mark.parametrize(
    "days", [["2024-09-30"], ["2021-01-04"], ["1900-01-01", "2024-09-20"]], ids=str
)
def test_forecast_is_bounded_with_sparse_history(spark, days):
    orders = make_dataframe(
        spark, "OrderDate string, ShipRegion string", [(day, "North") for day in days]
    )
    rows = forecast_orders(orders, date(2024, 10, 1), date(2024, 12, 31)).collect()
    assert len(rows) == 92 and all(0 <= row.Forecast <= 1.01 for row in rows)


def test_forecast_learns_weekly_seasonality_from_orders_over_four_years_old(spark):
    monday_expr = "string(date_add(DATE '2017-01-02', int(id % 190 * 7))) AS OrderDate"
    orders = spark.range(20_000).selectExpr(monday_expr, "'North' AS ShipRegion")
    rows = forecast_orders(orders, date(2024, 10, 1), date(2024, 10, 7)).collect()
    *other_days, peak_day = sorted(rows, key=lambda row: row.Forecast)
    assert (
        peak_day.Day.weekday() == 0
        and peak_day.Forecast > 5 * other_days[-1].Forecast > 0
    )


def test_forecast_is_robust_to_placeholder_date(spark):
    uniform_date_expr = (
        "string(date_sub(DATE '2024-09-30', int(id % 400))) AS OrderDate"
    )
    orders = spark.range(4000).selectExpr(uniform_date_expr, "'North' AS ShipRegion")
    placeholder = make_dataframe(
        spark, "OrderDate string, ShipRegion string", [("1900-01-01", "North")]
    )
    forecast = forecast_orders(
        orders.union(placeholder), date(2024, 10, 1), date(2024, 12, 31)
    )
    assert [row.Forecast for row in forecast.collect()] == pytest.approx(
        [10] * 92, rel=0.02
    )


def test_freight_model_learns_rare_shipper_despite_high_country_cardinality(spark):
    orders = spark.range(40_002).selectExpr(
        "id AS Id",
        "if(id < 2, '2024-06-01', '2023-06-01') AS OrderDate",
        "if(id BETWEEN 1 AND 15, 2, 1) AS ShipVia",
        "'North' AS ShipRegion",
        "'Country ' || id % 2000 AS ShipCountry",
        "if(ShipVia = 2, 500, 10) AS Freight",
    )
    lines = make_dataframe(spark, "OrderDetail", [])
    model_path = TableStore(spark).path("Model")
    common, rare = (
        predict_freight(orders, lines, date(2024, 1, 1), model_path)
        .orderBy("Id")
        .collect()
    )
    assert (common.EstimatedFreight, rare.EstimatedFreight) == pytest.approx(
        (10, 500), rel=0.1
    )
