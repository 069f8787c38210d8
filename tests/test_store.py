"""Tests for idempotent, crash-safe table publishing and the shared checkpoint directory."""

import itertools
from datetime import date
from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from pyspark.sql import functions as F

from exposurelink.sources import batches
from exposurelink.sources.batches import UpsertTable
from exposurelink.sources.store import SchemaMismatchError
from exposurelink.sources.workspace import materialize, get_checkpoint_dir
from tests.helpers import SimulatedCrash, make_df, collect_sorted_rows


def test_publish_overwrites_rows_and_schema_of_its_source_table(spark, store):
    store.publish("numbers", spark.range(3))
    assert collect_sorted_rows(
        store.publish("numbers", store.read("numbers").filter("id > 0"))
    ) == [(1,), (2,)]
    store.publish(
        "numbers",
        store.read("numbers").select(F.col("id").cast("string").alias("as text")),
    )
    assert store.read("numbers").dtypes == [("as text", "string")]
    assert collect_sorted_rows(store.read("numbers")) == [("1",), ("2",)]


def test_failed_write_preserves_existing_rows(spark, store):
    store.publish("numbers", spark.range(2))
    failing_df = spark.range(100).selectExpr(
        "if(id = 99, raise_error('lost'), id) AS id"
    )
    with pytest.raises(Exception, match="lost"):
        store.publish("numbers", failing_df)
    assert collect_sorted_rows(store.read("numbers")) == [(0,), (1,)]


def publish_with_statement_limit(store, table, df, max_statements):
    """Publish, simulating a crash before exceeding the SQL statement limit. Return whether publishing completed."""
    original_sql = store.spark.sql
    remaining_calls = iter(range(max_statements))

    def sql_with_limit(*args):
        if next(remaining_calls, None) is None:
            raise SimulatedCrash
        return original_sql(*args)

    with patch.object(store.spark, "sql", sql_with_limit):
        try:
            store.publish(table, df)
        except SimulatedCrash:
            return False
    return True


@pytest.mark.parametrize(
    ("is_managed", "columns"),
    [(False, ["other"]), (True, ["id", "more"]), (True, ["other"])],
)
def test_publish_is_atomic_on_crash_at_any_catalog_call(
    spark, store, is_managed, columns
):
    old_df = spark.range(0, 2, 1, 1)
    new_df = spark.range(0, 3, 1, 1).selectExpr(*(f"id AS {name}" for name in columns))
    for max_statements in itertools.count():
        table = f"numbers{max_statements}"
        (
            old_df.write.saveAsTable(store.name(table))
            if is_managed
            else store.publish(table, old_df)
        )
        is_done = publish_with_statement_limit(store, table, new_df, max_statements)
        if is_managed and "id" not in columns:
            assert store.exists(table)
        assert spark.table(store.name(table)).count() in (2, 3)
        if is_done:
            break
    assert (store.read(table).columns, store.read(table).count()) == (columns, 3)


def test_replaced_managed_table_is_kept_as_backup(spark, store):
    spark.range(2).write.saveAsTable(store.name("numbers"))
    store.publish("numbers", spark.range(1).toDF("other"), notes={"by": "test"})
    [backup_table] = [
        table.name
        for table in spark.catalog.listTables(store.schema)
        if "_replaced_" in table.name
    ]
    assert (collect_sorted_rows(store.read(backup_table)), store.notes("numbers")) == (
        [(0,), (1,)],
        {"by": "test"},
    )


def test_publish_partition_overwrites_only_target_partition(spark, store):
    first_day = date(2025, 1, 1)
    second_day = date(2025, 1, 2)
    store.publish(
        "days",
        make_df(spark, "id bigint, day date", [(1, first_day), (2, second_day)]),
        partition_by="day",
    )
    store.publish_partition("days", spark.range(7, 8), "day", second_day)
    assert collect_sorted_rows(store.read("days")) == [(1, first_day), (7, second_day)]
    store.publish_partition("days", spark.range(0), "day", first_day)
    assert collect_sorted_rows(store.read("days")) == [(7, second_day)]


def test_read_reports_all_schema_mismatches(spark, store):
    store.publish("news", make_df(spark, "ID string, Headline string", [("1", "Oil")]))
    assert collect_sorted_rows(store.read("news", "headline string")) == [("Oil",)]
    with pytest.raises(
        SchemaMismatchError,
        match="id should be bigint but is string; feed should be string but is missing",
    ):
        store.read("news", "id bigint, feed string")


def test_upsert_log_compaction_preserves_results_on_batch_replay(
    spark, store, monkeypatch
):
    monkeypatch.setattr(batches, "BATCHES_PER_COMPACTION", 3)
    table = UpsertTable(
        store, "prices", "item string, version int", ["item"], ["version"]
    )
    for batch_id, rows in [
        (0, [("a", 5), ("b", 1)]),
        (1, [("a", 2)]),
        (2, []),
        (3, [("b", 9)]),
        (3, [("b", 9)]),
    ]:
        table.upsert(make_df(spark, "item string, version int", rows), batch_id)
    assert collect_sorted_rows(table.read()) == [("a", 5), ("b", 9)]
    assert collect_sorted_rows(table.before(3)) == [("a", 5), ("b", 1)]
    assert collect_sorted_rows(store.read("prices_log"), "batch_id") == [
        (2,),
        (2,),
        (3,),
    ]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(5))
    assert set(checkpoint_dir.glob("*/rdd-*")) - checkpoints_before
    assert materialized_df.count() == 5


def test_missing_checkpoint_dir_raises_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)
