"""Tests that streaming results match batch results despite crashes, restarts, duplicates and late data."""

import pytest

from exposurelink import commands
from exposurelink.plans import streams_sql
from exposurelink.sources.datasets import create_scratch_store
from exposurelink.sources.store import Store
from exposurelink.streaming.runs import (
    STATE_SETTINGS,
    read_file_stream,
    deduplicate_stream,
    replay_as_stream,
    process_available_batches,
)
from tests import awkward
from tests.helpers import (
    at,
    write_stream_file,
    collect_sorted_rows,
    run_sql,
    settings,
    stopping,
)

STREAMS = [
    (commands.stream_risk_analysis, "news_headlines", streams_sql.STREAM_RISK_ANALYSIS),
    (commands.stream_member_alerts, "news_headlines", streams_sql.STREAM_MEMBER_ALERTS),
    (
        commands.stream_priority_shares,
        "news_headlines",
        streams_sql.STREAM_PRIORITY_SHARES,
    ),
    (
        commands.stream_hourly_counts,
        "news_headlines",
        streams_sql.STREAM_ASSET_HOURLY_COUNTS,
    ),
    (
        commands.stream_model_answers,
        "headline_replies",
        streams_sql.STREAM_REPLY_UPSERT,
    ),
    (commands.stream_register_changes, "company_changes", streams_sql.NAME_INDEX_SYNC),
    (
        commands.stream_resolutions,
        "master_entities",
        streams_sql.STREAM_ENTITY_RESOLUTION,
    ),
]


@pytest.fixture
def tables(spark, awkward_dir):
    return create_scratch_store(
        spark,
        awkward_dir,
        "asset_phrases",
        "member_exposures",
        "clearing_members",
        "company_names",
    )


@pytest.mark.parametrize(
    ("run", "dataset", "sql"), STREAMS, ids=[run.__name__ for run, _, _ in STREAMS]
)
def test_replay_of_written_but_uncommitted_batch_is_idempotent(
    tables, awkward_dir, tmp_path, run, dataset, sql
):
    rows = awkward.TABLES[dataset]
    source_dir = str(tmp_path)
    write_stream_file(source_dir, dataset, rows[: len(rows) // 4])
    run(tables, source_dir)
    write_stream_file(source_dir, dataset, rows[len(rows) // 8 :])
    with stopping(Store, "publish_partition", afterwards=True):
        run(tables, source_dir)
    expected = run_sql(awkward_dir, sql)
    assert collect_sorted_rows(
        run(tables, source_dir), *expected.column_names
    ) == collect_sorted_rows(expected)


def test_alert_is_emitted_in_first_batch_containing_headline(tables, tmp_path):
    source_dir = str(tmp_path)
    unlabelled_fields = (None, None, "wire", None)
    write_stream_file(
        source_dir, "news_headlines", [(1, "Oil up", *unlabelled_fields, at(9))]
    )
    commands.stream_member_alerts(tables, source_dir)
    write_stream_file(
        source_dir,
        "news_headlines",
        [
            (2, "Oil up", *unlabelled_fields, at(9)),
            (3, "Oil down", *unlabelled_fields, at(1)),
        ],
    )
    with stopping(Store, "publish_partition"):
        commands.stream_member_alerts(tables, source_dir)
    commands.stream_member_alerts(tables, source_dir)
    assert set(
        collect_sorted_rows(tables.read("member_alerts"), "batch_id", "headline")
    ) == {(0, "Oil up"), (1, "Oil down")}


def test_state_store_contains_only_headlines_that_can_trigger_alerts(
    spark, tables, tmp_path
):
    texts = ["Oil up", "Oil up", "A quiet day", None]
    write_stream_file(tmp_path, "news_headlines", list(enumerate(texts)))
    commands.stream_member_alerts(tables, str(tmp_path))
    with settings(spark, STATE_SETTINGS):
        state_df = spark.read.format("statestore").load(
            f"{tables.location}/member_alerts.progress"
        )
        assert collect_sorted_rows(state_df.select("key.*")) == [("Oil up",)]


def test_duplicate_malformed_reply_is_quarantined_once(tables, tmp_path):
    # The reply is synthetic test data.
    for _ in range(2):
        write_stream_file(
            tmp_path,
            "headline_replies",
            [(1, "Oil up", "small_model", "Maybe", None, None, at(1))] * 2,
        )
        assert commands.stream_model_answers(tables, str(tmp_path)).isEmpty()
    quarantined = collect_sorted_rows(
        tables.read("model_answers_quarantine"),
        "reply_id",
        "relevance_pred_raw",
        "reason",
    )
    assert quarantined == [(1, "Maybe", "relevance: malformed")]


def test_sync_without_new_changes_does_not_rewrite_index_files(tables, tmp_path):
    write_stream_file(tmp_path, "company_changes", awkward.CHANGES)
    files_before, files_after = (
        sorted(commands.stream_register_changes(tables, str(tmp_path)).inputFiles())
        for _ in range(2)
    )
    assert files_before == files_after


def test_hot_keys_are_partially_deduplicated_before_stateful_operator(spark, tmp_path):
    write_stream_file(
        tmp_path / "feed",
        "company_extract",
        [(1, "Flood"), (None, "No id")] * 30_000 + [(2, "Other")],
    )
    deduplicated_df = deduplicate_stream(
        read_file_stream(spark, f"{tmp_path}/feed", "company_extract"), "id"
    )
    writer = deduplicated_df.writeStream.option(
        "checkpointLocation", f"{tmp_path}/progress"
    ).trigger(availableNow=True)
    query = writer.start(f"{tmp_path}/output")
    query.awaitTermination()
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/output"), "id") == [
        (None,),
        (1,),
        (2,),
    ]
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < 100
    )


def test_replay_as_stream_emits_all_rows_in_multiple_batches(store, awkward_dir):
    changes_df = replay_as_stream(store, awkward_dir, "company_changes")
    batch_sizes = []
    process_available_batches(
        store,
        "sizes",
        changes_df,
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
    )
    assert len(batch_sizes) > 1
    assert sum(batch_sizes) == len(awkward.TABLES["company_changes"])
