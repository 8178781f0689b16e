"""Test streaming jobs against batch SQL, with out-of-order input and a mid-stream failure."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starmart.jobs import streams
from starmart.jobs.specs import load_spec_sql
from starmart.sources.catalog import TABLES
from starmart.sources.store import BatchTable
from starmart.streaming.monitors import DeliveryStatus, ReorderAlerts
from starmart.streaming.sales import MonthlySales, OrderTotals
from starmart.streaming.staging import DuplicateQuarantine, VersionMaster
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    make_dataframe,
)

NUM_BATCHES = 3
STREAMS = [
    (streams.stream_order_master, VersionMaster, ["OrderSnapshots"]),
    (streams.stream_duplicate_quarantine, DuplicateQuarantine, ["OrderDetail"]),
    (streams.stream_monthly_sales, MonthlySales, ["OrderDetail"]),
    (streams.stream_order_totals, OrderTotals, ["Order", "OrderDetail"]),
    (streams.stream_delivery_status, DeliveryStatus, ["OrderSnapshots"]),
    (streams.stream_reorder_alerts, ReorderAlerts, ["ProductSnapshots"]),
]


def write_input_batch(
    data_dir: str, input_dir: Path, table: str, batch_id: int, num_batches: int
) -> None:
    name = f"{TABLES[table].file}.parquet"
    rows = pq.read_table(Path(data_dir) / name)
    (input_dir / name).mkdir(parents=True, exist_ok=True)
    temp_path = input_dir / name / f".{batch_id}"
    pq.write_table(rows.take(list(range(batch_id, len(rows), num_batches))), temp_path)
    temp_path.rename(input_dir / name / f"{batch_id}.parquet")


@pytest.mark.parametrize(
    ("job", "kind", "streamed"), STREAMS, ids=[s[1].name for s in STREAMS]
)
def test_stream_recovers_from_failure_and_matches_batch_sql(
    spark, awkward_dir, tmp_path, monkeypatch, job, kind, streamed
):
    """Also check that the failing micro-batch reads only running totals from earlier batches."""
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    original_apply = kind.apply
    original_read = BatchTable.read
    if "Order" not in streamed:
        write_input_batch(awkward_dir, input_dir, "Order", 0, 1)

    def read_running_totals_only(table, batches=None):
        assert table.name in ("DeliveryStatus", "MonthlySales") and len(batches) == 1
        return original_read(table, batches)

    def apply_then_crash(self, batch_df, batch_id):
        original_apply(self, batch_df, batch_id)
        raise RuntimeError("stopped before the batch was acknowledged")

    for input_batch_id in range(NUM_BATCHES):
        for table in streamed:
            write_input_batch(
                awkward_dir, input_dir, table, input_batch_id, NUM_BATCHES
            )
        if input_batch_id == 1:
            expect_failure = pytest.raises(StreamingQueryException, match="stopped")
            with monkeypatch.context() as patch, expect_failure:
                patch.setattr(kind, "apply", apply_then_crash)
                patch.setattr(BatchTable, "read", read_running_totals_only)
                job(spark, str(input_dir), output_dir)
        else:
            result_df = job(spark, str(input_dir), output_dir)
    assert_matches_sql(result_df, awkward_dir, load_spec_sql(job.__name__))


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that writes rows to a new input file and runs a streaming job."""

    def write_and_run(job, table, rows):
        table_dir = tmp_path / f"{TABLES[table].file}.parquet"
        table_dir.mkdir(exist_ok=True)
        file_path = table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(TABLES[table].schema, rows), file_path)
        return job(spark, str(tmp_path), str(tmp_path / "output"))

    return write_and_run


def test_late_duplicates_retract_accepted_line_once_and_preserve_nulls(feed):
    job = streams.stream_duplicate_quarantine
    first, second, third = ((line_id, 1, None, 2, 3, 0) for line_id in (5, 4, 3))
    sentinel_line = (9, 1, -1, 2, 3, 0)
    assert_same_rows(feed(job, "OrderDetail", [first]), [(5, 1, -1, 2, 3, 0, "clean")])
    feed(job, "OrderDetail", [second, sentinel_line])
    rejects = [(*line, "reject") for line in (first, second, third)]
    assert_same_rows(
        feed(job, "OrderDetail", [third]), [(*sentinel_line, "clean"), *rejects]
    )


def test_late_snapshots_retract_and_restore_alert(feed):
    for load_no, stock, expected_loads in [(3, 0, [3]), (1, 1, [1]), (2, 5, [1, 3])]:
        snapshot = (7, "Tea", 1, 1, stock, 0, 5, load_no, None)
        alerts_df = feed(streams.stream_reorder_alerts, "ProductSnapshots", [snapshot])
        assert_same_rows(
            alerts_df.select("LoadNo"), [(load_no,) for load_no in expected_loads]
        )


@pytest.mark.parametrize(
    ("job", "kind", "streamed"), STREAMS, ids=[s[1].name for s in STREAMS]
)
def test_empty_input_returns_no_rows(spark, empty_dir, tmp_path, job, kind, streamed):
    for table in {"Order", *streamed}:
        (tmp_path / f"{TABLES[table].file}.parquet").mkdir()
    assert_matches_sql(
        job(spark, str(tmp_path)), empty_dir, load_spec_sql(job.__name__)
    )


def test_lines_with_missing_order_or_invalid_date_are_quarantined(spark, store):
    orders = [(1, "2024-03-09", None), (2, "soon", "North")]
    schema = "Id bigint, OrderDate string, ShipRegion string"
    job = MonthlySales(store, make_dataframe(spark, schema, orders))
    lines = [
        (line_id, order_id, 1, 2, 3, 0)
        for line_id, order_id in enumerate([1, 2, 3, None])
    ]
    job.apply(make_dataframe(spark, "OrderDetail", lines), 0)
    assert_same_rows(job.totals().drop("OrderMonth"), [("Unknown Value", 1, 3, 6)])
    expected = [(1, "bad_order_date"), (2, "no_order"), (3, "no_order")]
    assert_same_rows(job.set_aside().select("Id", "Reason"), expected)
