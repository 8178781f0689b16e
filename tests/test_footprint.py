"""Tests for job disk usage and partition sizing. All data is synthetic."""

import re
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from starmart.jobs import audits, products, streams
from starmart.jobs.specs import load_spec_sql
from starmart.operators.baskets import Baskets
from starmart.operators.flatten import KeyBlocks, Snowflake
from starmart.runtime import sizing, transfer
from starmart.runtime.session import get_shuffle_partitions
from starmart.runtime.workspace import new_temp_location
from starmart.sources.catalog import read_tables
from tests.support import assert_matches_sql, assert_same_rows

SPLIT_SIZE_SETTING = "spark.sql.files.maxPartitionBytes"


def list_working_tables(spark):
    return set(
        Path(new_temp_location(spark, "probe").removeprefix("file:")).parent.iterdir()
    )


def test_repeated_copy_falls_back_from_hard_links_to_byte_copy(spark, store):
    original = store.replace("Original", spark.range(9))
    store.copy("Copy", store, "Original")
    transfer.copy_files(
        spark, *(f"file:{store.path(name)}" for name in ("Original", "Copy"))
    )
    assert {file.stat().st_nlink for file in Path(store.root).glob("*/*.parquet")} == {
        1
    }
    assert_same_rows(original, spark.range(9))
    assert_same_rows(store.read("Copy"), original)


def test_key_blocks_produce_same_dimension_in_balanced_partitions(spread_out):
    model = Snowflake(
        {
            "Line": ["Id", "SaleId", "ItemId"],
            "Sale": ["Id", "SaleDate"],
            "Item": ["Id", "Name"],
        }
    )
    lines = spread_out.range(600).selectExpr(
        "id AS LineKey",
        "id AS Id",
        "nullif(id % 50, 7) AS SaleId",
        "if(id < 400, 0, id) AS ItemId",
    )
    date_expr = "if(id = 3, NULL, '2024-02-' || id) AS SaleDate"
    sales = spread_out.range(40).selectExpr("id AS SaleKey", "id AS Id", date_expr)
    items = spread_out.range(500).selectExpr(
        "id AS ItemKey", "int(id) ItemId", "string(id) Name"
    )
    parents = {"Sale": model.flatten("Sale", sales, {}), "Item": items}
    partitioned_df = model.flatten("Line", lines, parents, blocks=KeyBlocks(3, 200))
    expected_df = model.flatten("Line", lines, parents)
    assert partitioned_df.dtypes == expected_df.dtypes
    assert_same_rows(partitioned_df, expected_df)
    rows = partitioned_df.selectExpr("*", "spark_partition_id() AS Task").collect()
    assert all(row.Task == row.LineKey // 200 for row in rows)


def test_bounded_tasks_scales_partitions_with_input_and_restores_config(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sizing, "PARTITION_BYTES", 1_000)
    session = spark.newSession()
    input_dir = tmp_path / "100% of it"
    session.range(20_000).selectExpr("xxhash64(id) AS Id").write.parquet(str(input_dir))
    input_bytes = sum(file.stat().st_size for file in input_dir.glob("*.parquet"))
    with sizing.bounded_tasks(session, session.read.parquet(str(input_dir))):
        with sizing.bounded_tasks(session):
            assert get_shuffle_partitions(session) == input_bytes // 1_000
        assert get_shuffle_partitions(session) == input_bytes // 1_000
        assert session.conf.get(SPLIT_SIZE_SETTING) == str(8 << 20)
    assert get_shuffle_partitions(session) == 8
    assert session.conf.get(SPLIT_SIZE_SETTING, None) is None


@pytest.fixture
def run_sized(spark, shop_dir, monkeypatch, capsys):
    """Run a job on input sized for 10 shuffle partitions and check every write gets at least 10."""
    input_bytes = Path(shop_dir, "src_order_detail.parquet").stat().st_size
    monkeypatch.setattr(sizing, "PARTITION_BYTES", input_bytes // 10)
    original_write = DataFrameWriter.parquet
    partition_counts = []

    def write_spy(self, path):
        partition_counts.append(get_shuffle_partitions(spark))
        original_write(self, path)

    def run_job(job):
        result = job(spark, shop_dir)
        result.explain()
        assert "Exchange" not in capsys.readouterr().out
        assert min(partition_counts) >= 10 > get_shuffle_partitions(spark)
        return result

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    return run_job


def test_stream_duplicate_quarantine_scales_partitions_with_input(shop_dir, run_sized):
    layers = run_sized(streams.stream_duplicate_quarantine)
    assert_matches_sql(layers, shop_dir, load_spec_sql("stream_duplicate_quarantine"))


def test_frequent_product_sets_scales_partitions_with_input(shop_dir, run_sized):
    bundles = run_sized(products.frequent_product_sets)
    assert_matches_sql(bundles, shop_dir, load_spec_sql("frequent_product_sets"))


def test_products_bought_together_scales_partitions_with_input(shop_dir, run_sized):
    pairs = run_sized(products.products_bought_together)
    assert_matches_sql(pairs, shop_dir, load_spec_sql("products_bought_together"))


def test_pairs_plan_has_no_cross_join_python_udf_or_single_partition_sort(
    spark, sample_dir, capsys
):
    Baskets(
        *read_tables(spark, sample_dir, "OrderDetail"), 5
    ).pairs_with_lift().explain()
    plan = capsys.readouterr().out
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    )
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)


def test_flag_duplicates_scales_partitions_with_input(shop_dir, run_sized):
    assert_matches_sql(
        run_sized(audits.flag_duplicates), shop_dir, load_spec_sql("flag_duplicates")
    )
