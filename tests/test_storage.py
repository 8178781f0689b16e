"""Tests for table storage: overwrite, append, copy, upsert and type casting."""

from contextlib import ExitStack
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.types import StructType

from starmart.plans.merges import CurrentRows, SurrogateKeyMap, ShippedOrders
from starmart.runtime import transfer
from starmart.runtime.session import preferring
from starmart.runtime.workspace import (
    CHECKPOINT_SETTING,
    drop_materialized,
    materialize,
    new_temp_location,
)
from starmart.sources.keyed import KeyedTable
from starmart.sources.store import BatchTable, MissingTableError, TableStore
from starmart.sources.typed import write_typed
from tests.support import assert_same_rows, get_file_mtimes, make_dataframe

ID_VALUE_SCHEMA = "Id bigint, Value string"


def make_failing_dataframe(spark):
    return spark.range(2).selectExpr("id AS Id", "string(raise_error('lost')) AS Value")


def test_materialize_writes_to_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set(CHECKPOINT_SETTING, str(tmp_path))
    files = materialize(session.range(3), "numbers").inputFiles()
    assert files and all(file.startswith(tmp_path.as_uri()) for file in files)


def test_drop_materialized_only_drops_intermediate_tables(spark, store):
    materialized_df = materialize(spark.range(3), "numbers")
    table_dir = Path(materialized_df.inputFiles()[0].removeprefix("file://")).parent
    drop_materialized(materialized_df)
    assert table_dir.parent.exists() and not table_dir.exists()
    with pytest.raises(KeyError):
        drop_materialized(store.replace("Kept", spark.range(3)))


def test_preferred_config_persists_until_last_context_exits(spark):
    session = spark.newSession()
    config_key = "spark.sql.codegen.maxFields"
    first, second = ExitStack(), ExitStack()
    for stack in (first, second):
        stack.enter_context(preferring(session, {config_key: "7"}))
    first.close()
    assert session.conf.get(config_key) == "7"
    second.close()
    assert session.conf.get(config_key, None) is None


def test_interrupted_rewrite_recovers_all_batches_on_retry(spark, store, monkeypatch):
    table = BatchTable(store, "Log")
    for batch_id in (1, 2):
        table.append(
            batch_id, make_dataframe(spark, ID_VALUE_SCHEMA, [(batch_id, "secret")])
        )

    def redact_values(df):
        return df.selectExpr("Id", "'' AS Value")

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(transfer, "copy_files", lambda *_: 1 / 0)
        store.rewrite("Log", redact_values)
    assert table.batches() == [2]
    store.rewrite("Log", redact_values)
    assert_same_rows(table.read(), [(1, "", 1), (2, "", 2)])
    assert not get_file_mtimes(f"{store.root}/_rewriting")


def test_temp_location_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_temp_location(
            SimpleNamespace(sparkContext=spark_context, conf={}), "numbers"
        )


@pytest.mark.parametrize("name", ["", "..", "a/../..", "/etc", "_hidden", "a*"])
def test_path_rejects_unsafe_table_names(store, name):
    with pytest.raises(ValueError, match="Not a table name"):
        store.path(name)


def test_partially_written_table_is_treated_as_missing(spark, store):
    with pytest.raises(Exception, match="lost"):
        store.replace("Broken", make_failing_dataframe(spark))
    with pytest.raises(MissingTableError):
        store.read("Broken")
    assert store.create_once("Broken", spark.range(2)).count() == 2
    assert store.create_once("Broken", spark.range(5)).count() == 2


def test_reappending_batch_overwrites_only_that_batch(spark, store):
    table = BatchTable(store, "Log")
    assert table.latest_before(2, spark.range(0).schema).isEmpty()
    for batch_id, num_rows in ((2, 1), (10, 5), (10, 2)):
        table.append(batch_id, spark.range(num_rows))
    assert_same_rows(table.read(), [(0, 2), (0, 10), (1, 10)])
    assert_same_rows(table.latest(), [(0,), (1,)])


@pytest.mark.parametrize("reachable", [True, False], ids=["by file", "by rewrite"])
def test_copy_overwrites_target(spark, store, tmp_path, monkeypatch, reachable):
    if not reachable:
        monkeypatch.setattr(transfer, "is_reachable", lambda path: False)
    target_store = TableStore(spark, str(tmp_path / "100% other"))
    target_store.replace("Copy", spark.range(9))
    source_df = store.replace(
        "Original",
        make_dataframe(spark, ID_VALUE_SCHEMA, [(1, "a"), (2, None)]).repartition(2),
    )

    assert target_store.copy("Copy", store, "Original").schema == source_df.schema
    assert_same_rows(spark.read.parquet(target_store.path("Copy")), source_df)
    target_store.copy("Copy", store, "Original", Change="added")
    expected = [(1, "a", "added"), (2, None, "added")]
    assert_same_rows(spark.read.parquet(target_store.path("Copy")), expected)
    assert_same_rows(store.copy("Back", target_store, "Copy"), expected)


def test_copy_rejects_same_source_and_target(spark, store):
    store.replace("Only", spark.range(3))
    with pytest.raises(ValueError, match="over itself"):
        TableStore(spark, Path(store.root).as_uri()).copy("Only", store, "Only")
    assert store.read("Only").count() == 3


@pytest.mark.parametrize("snapshot_every", [2, 10])
def test_keyed_table_applies_upserts_and_deletes(spark, store, snapshot_every):
    table = KeyedTable(store, "Keyed", ["Id"], snapshot_every)
    steps = [
        ([(1, "a", False), (2, "b", False)], [(1, "a"), (2, "b")]),
        ([(1, None, True), (3, "c", False)], [(2, "b"), (3, "c")]),
        ([(1, "again", False), (2, None, False)], [(1, "again"), (2, None), (3, "c")]),
        ([(3, "c", True), (4, "never there", True)], [(1, "again"), (2, None)]),
    ]
    before = []
    for batch_id, (changes, after) in enumerate(steps):
        table.commit(
            batch_id,
            make_dataframe(spark, f"{ID_VALUE_SCHEMA}, Deleted boolean", changes),
        )
        assert_same_rows(table.read(), after)
        assert_same_rows(
            table.read_before(batch_id, StructType.fromDDL(ID_VALUE_SCHEMA)), before
        )
        before = after


def test_failed_merge_leaves_table_readable(spark, store):
    current_rows = CurrentRows(store, "Current")
    current_rows.merge(
        make_dataframe(spark, ID_VALUE_SCHEMA, [(1, "a"), (1, "a"), (2, "b")]), 1
    )
    with pytest.raises(Exception, match="lost"):
        current_rows.merge(make_failing_dataframe(spark), 2)
    assert_same_rows(
        current_rows.read(), [(1, "a", 1, 1, False), (2, "b", 1, 1, False)]
    )
    for _ in range(2):
        current_rows.merge(make_dataframe(spark, ID_VALUE_SCHEMA, [(1, None)]), 2)
        assert_same_rows(
            current_rows.read(), [(1, None, 1, 2, False), (2, "b", 1, 1, True)]
        )


def test_key_map_preserves_existing_surrogate_keys(spark, store):
    key_map = SurrogateKeyMap(store, "Order")
    key_map.extend(make_dataframe(spark, "Id bigint", [(9,), (5,), (9,)]), 1)
    mtimes_before = get_file_mtimes(store.root)
    key_map.extend(make_dataframe(spark, "Id bigint", [(1,), (9,)]), 2)
    assert_same_rows(key_map.read(), [(5, 1, 0), (9, 1, 1), (1, 2, 2)])
    assert mtimes_before.items() <= get_file_mtimes(store.root).items()


def test_shipped_orders_writes_only_changed_rows(spark, store):
    def make_orders(*shipments):
        rows = [
            (order_id, 1, 1, None, None, day, 1, 2, None, None)
            for order_id, day in shipments
        ]
        return make_dataframe(spark, "Order", rows)

    totals_df = spark.range(1, 6).selectExpr("id AS OrderId", "1L AS Lines")
    fact = ShippedOrders(store)
    day = "1900-01-02"
    next_day = "1900-01-03"
    fact.apply(
        make_orders((1, day), (2, day), (3, day), (4, day), (5, None)), totals_df, 1
    )
    fact.apply(
        make_orders((1, day), (2, next_day), (3, None), (5, day), (6, day)),
        totals_df,
        2,
    )

    assert_same_rows(
        fact.read().select("OrderId", "ShippedDateKey"), [(1, 1), (2, 2), (5, 1)]
    )
    changes_df = (
        BatchTable(store, "F_ShippedOrder").read([2]).select("OrderId", "Deleted")
    )
    assert_same_rows(changes_df, [(2, False), (3, True), (4, True), (5, False)])


def test_write_typed_quarantines_values_that_fail_to_cast(spark, store):
    rows = [(1, "2024-02-29", "7", "x"), (2, "", "seven", None), (3, None, None, "")]
    raw_df = make_dataframe(
        spark, "Id bigint, Day string, Count string, Note string", rows
    )
    typed_df = write_typed(
        store, "Typed", raw_df, StructType.fromDDL("Count int, Day date")
    )
    expected = [
        (1, date(2024, 2, 29), 7, "x", None),
        (2, None, None, None, "Day,Count"),
        (3, None, None, "", None),
    ]
    assert_same_rows(typed_df, expected)
    assert_same_rows(store.read("Typed_Unfit"), [(2, "Day", ""), (2, "Count", "seven")])

    assert_same_rows(
        write_typed(store, "Typed", raw_df, StructType()).drop("BadColumns"), rows
    )
    assert store.read("Typed_Unfit").isEmpty()
