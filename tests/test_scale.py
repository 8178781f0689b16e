"""Test query plans and data skew to catch scaling problems that small results would not reveal."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starmart.jobs import history, products, sales, shipping
from starmart.operators.allocation import allocate_freight
from starmart.operators.changes import changed_keys
from starmart.operators.duplicates import with_duplicate_counts, without_duplicates
from starmart.operators.flatten import Snowflake
from starmart.operators.joins import null_safe_natural_join
from starmart.operators.ordering import with_running_total
from starmart.reports.audits import find_orphans
from starmart.reports.inventory import summarize_suppliers, allocate_stock
from starmart.reports.products import compute_price_variance

ROWS, TASKS = 24_000, 12
HOT_KEY_PREDICATE = "id % 3 = 0"


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session that simulates large inputs by disabling auto-broadcast and coalescing."""
    session = spark.newSession()
    for name, value in {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": TASKS,
        "spark.sql.files.minPartitionNum": TASKS,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    }.items():
        session.conf.set(name, value)
    return session


@pytest.fixture
def numbers(cluster):
    return cluster.range(ROWS, numPartitions=TASKS)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def assert_no_partition_skew(df):
    """Assert that no partition holds over a quarter of the rows, even if a third share one key."""
    partition_sizes = (
        df.withColumn("Task", F.spark_partition_id()).toPandas().Task.value_counts()
    )
    assert sum(partition_sizes) == ROWS
    assert max(partition_sizes) <= ROWS / 4


def test_flatten_avoids_skew_on_hot_foreign_key(numbers):
    lines = numbers.selectExpr(
        "id AS LineKey", "id AS Id", f"if({HOT_KEY_PREDICATE}, 0, id) AS ItemId"
    )
    items = numbers.selectExpr("id AS ItemKey", "id AS ItemId")
    model = Snowflake({"Line": ["Id", "ItemId"], "Item": ["Id"]})
    assert_no_partition_skew(model.flatten("Line", lines, {"Item": items}))


@pytest.fixture
def shop(numbers):
    """Return lines, orders and products. One product and one customer each have a third of the lines."""
    skewed_key_expr = f"if({HOT_KEY_PREDICATE}, 0, id)"
    price_expr = "decimal(1 + id % 97) AS UnitPrice"
    lines = numbers.selectExpr(
        "id AS Id",
        "id AS OrderId",
        f"{skewed_key_expr} AS ProductId",
        price_expr,
        "1 AS Quantity",
        "0 AS Discount",
    )
    date_exprs = (
        "'2024-01-01' AS OrderDate",
        "string(id) AS RequiredDate",
        "string(NULL) AS ShippedDate",
    )
    orders = numbers.selectExpr(
        "id AS Id", f"{skewed_key_expr} AS CustomerId", *date_exprs
    )
    stock_exprs = (
        f"5 AS {name}" for name in ("UnitsInStock", "UnitsOnOrder", "ReorderLevel")
    )
    return (
        lines,
        orders,
        numbers.selectExpr("id AS Id", "id AS SupplierId", price_expr, *stock_exprs),
    )


def test_price_variance_avoids_skew_on_hot_product(shop):
    lines, orders, products_df = shop
    archive = products_df.selectExpr(
        "*", "1 AS LoadNo", "TIMESTAMP_NTZ '2020-01-01' AS LoadedAt"
    )
    assert_no_partition_skew(compute_price_variance(lines, orders, archive))


def test_supplier_summary_uses_skew_join_for_hot_product(shop, plan_of):
    lines, _, products_df = shop
    totals = summarize_suppliers(
        products_df.selectExpr("Id", "'' AS CompanyName"), products_df, lines
    )
    totals.collect()
    assert "(skew=true)" in plan_of(totals)


def test_stock_allocation_avoids_skew_on_hot_product(shop):
    assert_no_partition_skew(allocate_stock(*reversed(shop)))


def test_orphan_audit_avoids_skew_on_null_keys(numbers):
    children = numbers.selectExpr(
        "xxhash64(id) AS Id", f"if({HOT_KEY_PREDICATE}, NULL, -id) AS ItemId"
    )
    assert_no_partition_skew(
        find_orphans({"Line": children, "Item": numbers.toDF("Id")})
    )


def test_large_duplicate_group_is_aggregated_before_shuffle(numbers, plan_of):
    df = numbers.selectExpr("id AS Id", f"if({HOT_KEY_PREDICATE}, NULL, id) AS Value")
    plan = plan_of(without_duplicates(df))
    assert (
        "partial_count" in plan and plan.count("Exchange") == 1 and "Window" not in plan
    )
    assert_no_partition_skew(with_duplicate_counts(df))


def test_natural_join_salts_exact_duplicates(numbers):
    archive = numbers.selectExpr(
        f"if({HOT_KEY_PREDICATE}, 0, id) AS Id", "string(NULL) AS Note"
    )
    assert_no_partition_skew(null_safe_natural_join(archive, archive.distinct()))


def test_freight_allocation_avoids_skew_on_large_order(numbers):
    lines = numbers.selectExpr(
        "id AS Id", f"if({HOT_KEY_PREDICATE}, 0, id) AS OrderId", "id % 7 AS Quantity"
    )
    orders = numbers.selectExpr("id AS Id", "123.45 AS Freight")
    allocated_df = allocate_freight(orders, lines, max_lines=100)
    assert_no_partition_skew(allocated_df)
    totals = allocated_df.groupBy("OrderId").agg(
        F.sum("AllocatedFreight").alias("Total")
    )
    assert totals.where("Total != 123.45").isEmpty()


def test_running_total_avoids_skew_on_tied_values(numbers):
    df = numbers.selectExpr("id", f"if({HOT_KEY_PREDICATE}, 0, id) AS Weight")
    assert_no_partition_skew(with_running_total(df, ["Weight", "id"], "Weight"))


@pytest.mark.parametrize(
    "job",
    [
        sales.sales_by_country,
        sales.sales_cube,
        sales.top_products_by_region,
        shipping.lookup_country_code,
        shipping.daily_order_backlog,
        products.list_price_at_order_date,
        products.products_bought_together,
        products.backordered_products,
        history.order_change_log,
    ],
    ids=lambda job: job.__name__,
)
def test_plan_has_no_cross_join_python_udf_or_unpartitioned_window(
    spark, sample_dir, plan_of, job
):
    plan = plan_of(job(spark, sample_dir))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    )
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)


def test_report_reads_only_required_tables(spark, sample_dir):
    files = shipping.delivery_scorecard(spark, sample_dir).inputFiles()
    assert {Path(file).stem for file in files} == {"src_order", "src_order_detail"}


def test_top_products_applies_group_limit_before_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(sales.top_products_by_region(spark, sample_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_snapshot_filter_is_pushed_down_to_scan(spark, sample_dir, plan_of):
    assert "EqualTo(LoadNo," in plan_of(history.snapshot_diff(spark, sample_dir))


def get_shuffled_columns(df):
    """Return the input column names of each shuffle in the plan, from last shuffle to first."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    return [
        set(re.findall(r"(\w+)#", columns)) for columns in reversed(exchange_inputs)
    ]


def test_change_detection_shuffles_only_keys_and_hashes(numbers):
    wide_df = numbers.selectExpr("-id AS Key", "repeat('text', 100) || id AS Notes")
    shuffles = get_shuffled_columns(
        changed_keys(wide_df, wide_df.where("Key < 0"), "Key")
    )
    assert shuffles == [{"Key", "_old"}, {"Key", "_new"}]


def test_sales_report_aggregates_to_order_grain_before_joining_orders(
    cluster, sample_dir
):
    shuffles = get_shuffled_columns(sales.sales_by_region_month(cluster, sample_dir))
    region_shuffles = [columns for columns in shuffles if "ShipRegion" in columns]
    assert region_shuffles and not any(
        {"ProductId", "ProductKey"} & columns for columns in region_shuffles
    )
