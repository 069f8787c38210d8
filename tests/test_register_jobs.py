"""Tests for the jobs that update the company register and its name index."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from exposurelink.jobs.indexes import InvalidKeyError, build_name_index
from exposurelink.jobs.register import compact_changes, merge_extract, write_change_set
from exposurelink.jobs.resolution import refresh_stale_resolutions, resolve_by_spelling
from exposurelink.operators import register
from exposurelink.plans import register_sql, streams_sql
from exposurelink.sources.datasets import create_scratch_store
from exposurelink.sources.store import Store
from exposurelink.streaming.entities import sync_name_index
from exposurelink.streaming.runs import read_file_stream
from tests.helpers import (
    assert_rows_equal,
    write_stream_file,
    make_df,
    publish,
    collect_sorted_rows,
    run_sql,
    stopping,
)


@pytest.fixture
def tables(spark, awkward_dir):
    return create_scratch_store(
        spark, awkward_dir, "company_names", "company_extract", "company_changes"
    )


@pytest.mark.parametrize("versions_per_slice", [1, 4, 1000])
def test_name_history_matches_sequential_change_replay(
    spark, monkeypatch, versions_per_slice
):
    monkeypatch.setattr(register, "VERSIONS_PER_SLICE", versions_per_slice)
    choice = random.Random(5).choice
    change_types = ["insert", "update_postimage", "update_preimage", "delete"]
    changes = [
        (
            change_id,
            choice(range(40)),
            choice(["A", "A", "B", None]),
            choice(change_types),
            choice(range(1, 31)),
        )
        for change_id in range(1500)
    ]
    expected = []
    for company_id in range(42):
        states = [["A"] if company_id % 2 else []]
        for version in range(1, 32):
            events = [
                row
                for row in changes
                if (row[1], row[4]) == (company_id, version)
                and row[3] != "update_preimage"
            ]
            states.append(
                states[-1]
                if not events
                else [] if events[-1][3] == "delete" else [events[-1][2]]
            )
        for state, group in itertools.groupby(range(32), states.__getitem__):
            versions = list(group)
            valid_to = versions[-1] + 1 if versions[-1] < 31 else None
            expected += [(company_id, versions[0], valid_to, name) for name in state]
    companies_df = make_df(
        spark, "company_names", [(company_id, "A") for company_id in range(1, 42, 2)]
    )
    assert_rows_equal(
        collect_sorted_rows(
            register.build_name_history(
                companies_df, make_df(spark, "company_changes", changes)
            )
        ),
        expected,
    )


def test_merge_extract_is_idempotent(tables):
    first_merge_rows = collect_sorted_rows(
        merge_extract(tables), "id", "name", "embedding"
    )
    second_merge_df = merge_extract(tables)
    assert_rows_equal(
        collect_sorted_rows(second_merge_df, "id", "name", "embedding"),
        first_merge_rows,
    )
    assert set(collect_sorted_rows(second_merge_df, "action")) == {("unchanged",)}
    assert (
        collect_sorted_rows(tables.read("company_extract_quarantine"), "name")
        == [("No Id",)] * 2
    )


def test_change_set_syncs_index_with_new_extract(spark, tables, awkward_dir, tmp_path):
    write_change_set(tables, str(tmp_path), commit_version=1)
    index_df = sync_name_index(
        tables, read_file_stream(spark, str(tmp_path), "company_changes")
    )
    expected = run_sql(awkward_dir, register_sql.COMPANY_EXTRACT_MERGE)
    assert collect_sorted_rows(index_df, "id", "name") == collect_sorted_rows(
        expected, "id", "name"
    )


def test_compacted_snapshot_matches_full_log_replay(tables, awkward_dir):
    compact_changes(tables)
    expected = collect_sorted_rows(
        run_sql(awkward_dir, streams_sql.NAME_INDEX_SYNC), "id", "name"
    )
    assert (
        collect_sorted_rows(tables.read("company_names_snapshot"), "id", "name")
        == expected
    )


@pytest.mark.parametrize("ids", [(1, 1), (1, None)])
def test_duplicate_or_null_key_raises_and_preserves_existing_index(tables, ids):
    original_rows = collect_sorted_rows(build_name_index(tables))
    assert collect_sorted_rows(build_name_index(tables)) == original_rows
    publish(tables, "company_names", [(company_id, "Northwind") for company_id in ids])
    with pytest.raises(InvalidKeyError):
        build_name_index(tables)
    assert collect_sorted_rows(tables.read("company_names_idx")) == original_rows


def test_invalid_name_does_not_fail_other_requests(spark, tables):
    # The second name is synthetic: its last byte is not valid UTF-8.
    raw_df = make_df(
        spark,
        "request_id bigint, master_entity binary",
        [(1, b"Northwind Trading"), (2, b"Northwind\xff")],
    )
    tables.publish(
        "asked",
        raw_df.withColumn("master_entity", F.col("master_entity").cast("string")),
    )
    resolve_by_spelling(tables, "asked", candidates=2)
    valid_row, invalid_row = (
        tables.read("asked_resolution")
        .orderBy("request_id")
        .drop("master_entity")
        .collect()
    )
    assert (
        valid_row.status,
        valid_row.resolution_result.score,
        len(valid_row.candidates),
    ) == ("matched", 4, 2)
    assert tuple(invalid_row.resolution_result) == (
        "error",
        0,
        "Error occurred: the name is not valid UTF-8",
    )
    assert tables.exists("company_names_idx")


def test_interrupted_merge_preserves_stored_register(tables):
    with stopping(Store, "publish_all"):
        merge_extract(tables)
    assert_rows_equal(
        collect_sorted_rows(tables.read("company_register")),
        collect_sorted_rows(tables.read("company_names")),
    )


def test_sql_reads_and_searches_reflect_index_syncs_and_rebuilds(
    spark, store, tmp_path
):
    def sync_and_read_index(*changes):
        write_stream_file(tmp_path, "company_changes", changes)
        sync_name_index(
            store, read_file_stream(spark, str(tmp_path), "company_changes")
        )
        return collect_sorted_rows(
            spark.sql(f"SELECT id, name FROM {store.name('company_names_idx')}")
        )

    publish(store, "company_names", [(1, "Alpha First"), (2, "Beta")])
    assert sync_and_read_index(
        (1, 1, "Alpha Mid", "update_postimage", 4), (2, 2, "Beta", "delete", 5)
    ) == [(1, "Alpha Mid")]
    publish(store, "company_names", [(1, "Alpha Final"), (2, "Beta Back")])
    build_name_index(store)
    late_change = (3, 1, "Alpha Late", "update_postimage", 5)
    new_change = (4, 3, "Gamma", "insert", 6)
    assert sync_and_read_index(late_change, new_change) == [
        (1, "Alpha Final"),
        (2, "Beta Back"),
        (3, "Gamma"),
    ]
    publish(
        store, "master_entities", [(1, "alpha final"), (2, "beta back"), (3, "gamma")]
    )
    assert collect_sorted_rows(
        resolve_by_spelling(store), "request_id", "company_id"
    ) == [(1, 1), (2, 2), (3, 3)]


@pytest.mark.parametrize(("key_type", "key"), [("smallint", 7), ("string", "K7")])
def test_name_index_supports_custom_key_and_text_columns(store, key_type, key):
    publish(store, "funds", [(key, "Ab-Cd, Inc.")], f"code {key_type}, title string")
    index_df = build_name_index(store, "funds", "code", "title", version=3)
    assert collect_sorted_rows(index_df) == [
        (key, "Ab-Cd, Inc.", "ab cd", [" ab", " cd", "ab ", "b c", "cd "], 3)
    ]


def test_refresh_updates_only_stale_resolutions_and_is_idempotent(store):
    names = list(
        enumerate(["Alder Mills", "Birch Foods", "Cedar Steel", "Dogwood Oil"])
    )
    publish(store, "company_names", names)
    publish(store, "master_entities", names)
    changes = [
        (0, "Alder Mills AG", "update_postimage"),
        (1, "Birch Foods", "delete"),
        (9, "Birch Foods", "insert"),
    ]
    changes += [
        (2, "Other", "update_postimage"),
        (2, "Cedar Steel", "update_postimage"),
    ]
    publish(
        store,
        "company_changes",
        [
            (change_id, *change, change_id + 1)
            for change_id, change in enumerate(changes)
        ],
    )
    resolve_by_spelling(store)
    assert collect_sorted_rows(
        refresh_stale_resolutions(store),
        "request_id",
        "reason",
        "new_company_id",
        "new_score",
    ) == [
        (0, "renamed", 0, 4),
        (1, "deleted", 9, 5),
    ]
    assert refresh_stale_resolutions(store).isEmpty()
    resolutions_df = store.read("master_entities_resolution").select(
        "request_id", "company_id", "resolution_result.score"
    )
    assert collect_sorted_rows(resolutions_df) == [
        (0, 0, 4),
        (1, 9, 5),
        (2, 2, 5),
        (3, 3, 5),
    ]
