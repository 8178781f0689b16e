"""End-to-end warehouse tests with hand-calculated expected values."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from starmart.cli import main
from starmart.jobs.registry import discover_jobs
from starmart.operators.facts import SHIPMENT_TRANSACTION
from starmart.plans.dashboard import refresh_dashboard
from starmart.sources.catalog import TABLES, SourceFolder
from starmart.sources.store import MissingTableError
from tests.support import make_arrow_table


@pytest.fixture(scope="module")
def source(spark, shop_dir):
    return SourceFolder(spark, shop_dir)


def test_dashboard_writes_nothing_when_warehouse_is_incomplete(
    spark, source, store, tmp_path
):
    store.replace("D_Product", spark.range(1))
    with pytest.raises(MissingTableError, match="D_OrderDetail"):
        refresh_dashboard(
            spark, store.root, str(tmp_path / "panels"), source["CountryCodes"]
        )
    assert not (tmp_path / "panels").exists()


@pytest.mark.parametrize(
    "job",
    [
        "extract_all_sources",
        "extract_clean_orders",
        "extract_incremental",
        "resume_interrupted_load",
        "release_first_copies",
        "refresh_dimension",
        "stream_order_master",
    ],
)
def test_master_table_jobs_reject_files_with_missing_column(spark, tmp_path, job):
    for spec in TABLES.values():
        incomplete_table = make_arrow_table(spec.schema, []).remove_column(1)
        pq.write_table(incomplete_table, tmp_path / f"{spec.file}.parquet")
    with pytest.raises(ValueError, match="lacks"):
        discover_jobs()[job](spark, str(tmp_path))


def test_cli_runs_job(spark, shop_dir, tmp_path):
    main(
        [
            "run",
            "backordered_products",
            "--source",
            shop_dir,
            "--save",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 2
    with pytest.raises(SystemExit, match="takes no --staging"):
        main(
            [
                "run",
                "backordered_products",
                "--source",
                shop_dir,
                "--staging",
                str(tmp_path),
            ]
        )
