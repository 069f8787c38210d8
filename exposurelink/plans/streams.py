"""Queries that replay a table through a streaming job in micro-batches and return the final output."""

from pyspark.sql import DataFrame, SparkSession

from exposurelink.jobs.exposures import read_holdings
from exposurelink.jobs.indexes import build_name_index, build_vector_index
from exposurelink.jobs.news import load_phrase_scorer
from exposurelink.sources.datasets import create_scratch_store
from exposurelink.streaming.entities import (
    append_resolutions,
    sync_cell_vectors,
    sync_name_index,
)
from exposurelink.streaming.news import (
    alert_members,
    append_risk_analysis,
    track_hourly_counts,
    track_priority_shares,
)
from exposurelink.streaming.replies import upsert_answers
from exposurelink.streaming.runs import replay_as_stream


def stream_risk_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each incoming headline, append it exactly once and return the risk table."""
    store = create_scratch_store(spark, data_dir, "asset_phrases")
    return append_risk_analysis(
        store,
        replay_as_stream(store, data_dir, "news_headlines"),
        load_phrase_scorer(store),
    )


def stream_member_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per high-priority story and exposed member, deduplicating stories repeated by news outlets."""
    store = create_scratch_store(
        spark, data_dir, "asset_phrases", "member_exposures", "clearing_members"
    )
    headlines = replay_as_stream(store, data_dir, "news_headlines")
    return alert_members(
        store, headlines, load_phrase_scorer(store), read_holdings(store)
    )


def stream_priority_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running counts and shares per priority and asset after the final micro-batch."""
    store = create_scratch_store(spark, data_dir, "asset_phrases")
    summary = track_priority_shares(
        store,
        replay_as_stream(store, data_dir, "news_headlines"),
        load_phrase_scorer(store),
    )
    return summary.drop("last_received_at", "as_of_batch")


def stream_asset_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count high-priority headlines per asset and publication hour, including late-arriving records."""
    store = create_scratch_store(spark, data_dir, "asset_phrases")
    return track_hourly_counts(
        store,
        replay_as_stream(store, data_dir, "news_headlines"),
        load_phrase_scorer(store),
    )


def stream_reply_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the reply log and upsert the latest valid prediction per model and text."""
    store = create_scratch_store(spark, data_dir)
    return upsert_answers(store, replay_as_stream(store, data_dir, "headline_replies"))


def name_index_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the name index, then apply the company register's change feed."""
    store = create_scratch_store(spark, data_dir, "company_names")
    build_name_index(store)
    return sync_name_index(store, replay_as_stream(store, data_dir, "company_changes"))


def vector_index_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 64-cell vector index, then apply the company register's change feed and its supplied embeddings."""
    store = create_scratch_store(
        spark, data_dir, "company_names", "company_change_vectors"
    )
    build_vector_index(store, cell_count=64)
    index_entries = sync_cell_vectors(
        store, replay_as_stream(store, data_dir, "company_changes")
    )
    return index_entries.select("id", "name", "commit_version", "embedding", "cell_id")


def stream_entity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each incoming request, append it exactly once and return the resolutions."""
    store = create_scratch_store(spark, data_dir, "company_names")
    return append_resolutions(
        store, replay_as_stream(store, data_dir, "master_entities")
    ).drop("justification")
