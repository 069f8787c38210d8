"""Test that the shard lookup table is balanced and stable, and that writing shards preserves every row."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from exposurelink.llm import queries, sharding
from exposurelink.llm.sharding import assign_shards, build_slot_table, write_shards
from tests.helpers import assert_rows_equal, get_physical_plan, collect_sorted_rows
from tests.llm.texts import EDGE_CASE_ROWS, documents, add_conflicting_columns


def test_assigns_slots_round_robin_by_shard_preference(monkeypatch):
    preferences = {
        0: [3, 0, 4, 1, 5, 2, 6],
        1: [0, 2, 4, 6, 1, 3, 5],
        2: [3, 4, 5, 6, 0, 1, 2],
    }
    monkeypatch.setattr(
        sharding, "_preferences", lambda shard, slots: iter(preferences[shard])
    )
    assert build_slot_table([2, 0, 1], 7) == [1, 0, 1, 0, 2, 2, 0]


def test_slots_are_balanced_and_few_are_reassigned_on_shard_removal():
    before = build_slot_table(range(64))
    after = build_slot_table([shard for shard in range(64) if shard != 17])
    assert set(Counter(before).values()) == {1024, 1025}
    assert sum(
        old_shard not in (new_shard, 17) for old_shard, new_shard in zip(before, after)
    ) < 0.01 * len(before)


@pytest.mark.parametrize(
    ("shards", "slots"),
    [([0], 9), ([], 7), ([1, 1], 7), (range(8), 7), ([0], 2**31 - 1)],
)
def test_rejects_invalid_slot_table_arguments(shards, slots):
    with pytest.raises(ValueError):
        build_slot_table(shards, slots)


def test_edge_case_rows_round_trip_through_shards(spark, tmp_path):
    sharded_df = assign_shards(
        add_conflicting_columns(documents(spark, EDGE_CASE_ROWS)),
        "doc_id",
        range(4),
        101,
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    slot_table = build_slot_table(range(4), 101)
    assert_rows_equal(
        collect_sorted_rows(stored_df, "doc_id", "text", "key"),
        [(*row, "mine") for row in EDGE_CASE_ROWS],
    )
    assert all(
        shard == slot_table[key_hash % 101]
        for shard, key_hash in collect_sorted_rows(
            stored_df.select("shard", F.xxhash64("doc_id"))
        )
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), "doc_id", [0]).collect() == []


def test_query_assigns_every_document_without_shuffle_or_python_udfs(spark, sample_dir):
    sharded_df = queries.sharded_documents(spark, sample_dir)
    shard_sizes = Counter(collect_sorted_rows(sharded_df, "shard"))
    assert len(shard_sizes) == queries.SHARDS and shard_sizes.total() == 1000
    assert "BroadcastHashJoin" in get_physical_plan(sharded_df)
    assert "Shuffle" not in get_physical_plan(
        sharded_df
    ) and "Python" not in get_physical_plan(sharded_df)
