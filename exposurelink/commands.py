"""Registry of the jobs exposed on the command line.

Most take only table names and are registered directly. The wrappers in this module connect the rest to a hosted
model, a phrase list or a file stream source.
"""

from datetime import date

from pyspark.sql import DataFrame

from exposurelink.jobs import (
    exposures,
    indexes,
    learning,
    monthly,
    replies,
    resolution,
    search,
    uploads,
)
from exposurelink.jobs.hosted_news import analyse_with_model
from exposurelink.jobs.news import (
    analyse_from_replies,
    analyse_with_phrases,
    load_phrase_scorer,
    publish_reports,
    publish_text_scores,
)
from exposurelink.jobs.register import compact_changes, merge_extract, write_change_set
from exposurelink.operators.model_calls import EmbeddingModel, LanguageModel
from exposurelink.sources.endpoints import Endpoint
from exposurelink.sources.store import Store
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
from exposurelink.streaming.runs import read_file_stream
from exposurelink.vocabulary import DEFAULT_CANDIDATES, VECTOR_SIZE


def analyse_month(
    store: Store,
    month: date,
    news: str = "news_headlines",
    phrases: str = "asset_phrases",
    feed: str | None = None,
) -> None:
    """Upsert one month's headlines into ``<news>_monthly_risk_analysis``, scoring only new texts."""
    monthly.analyse_month(store, month, load_phrase_scorer(store, phrases), news, feed)


def analyse_with_hosted_model(
    store: Store,
    url: str,
    chat_model: str,
    token_variable: str | None = None,
    news: str = "news_headlines",
    replies: str = "headline_replies",
) -> DataFrame:
    """Query a hosted chat model for answers missing from its reply log, and publish the risk analysis."""
    return analyse_with_model(
        store, _build_chat_model(url, chat_model, token_variable), news, replies
    )


def search_with_hosted_model(
    store: Store,
    url: str,
    embedding_model: str,
    vector_size: int = VECTOR_SIZE,
    token_variable: str | None = None,
    requests: str = "master_entities",
    register: str = "company_names",
    key: str = "id",
    text: str = "name",
    count: int = DEFAULT_CANDIDATES,
) -> DataFrame:
    """Publish each requested name's nearest neighbours and similarity scores, using only a hosted embedding model."""
    embedder = _build_embedding_model(url, embedding_model, token_variable, vector_size)
    return search.search_by_text(store, embedder, requests, register, key, text, count)


def embed_register(
    store: Store,
    url: str,
    embedding_model: str,
    vector_size: int = VECTOR_SIZE,
    token_variable: str | None = None,
    register: str = "company_names",
    changes: str | None = None,
    key: str = "id",
    text: str = "name",
) -> None:
    """Embed the new and changed company names with a hosted model, and upsert them into the vector index."""
    embedder = _build_embedding_model(url, embedding_model, token_variable, vector_size)
    indexes.embed_and_index(store, embedder, register, changes, key, text)


def resolve_with_hosted_models(
    store: Store,
    url: str,
    embedding_model: str,
    chat_model: str,
    vector_size: int = VECTOR_SIZE,
    token_variable: str | None = None,
    requests: str = "master_entities",
    register: str = "company_names",
    changes: str | None = None,
    candidates: int = DEFAULT_CANDIDATES,
) -> DataFrame:
    """Resolve raw names, using a hosted embedding model to retrieve candidates and a chat model to select the match."""
    embedder = _build_embedding_model(url, embedding_model, token_variable, vector_size)
    model = _build_chat_model(url, chat_model, token_variable)
    return resolution.resolve_with_models(
        store, embedder, model, requests, register, changes, candidates
    )


def stream_risk_analysis(
    store: Store, folder: str, phrases: str = "asset_phrases"
) -> DataFrame:
    """Classify headlines streamed from a directory and append them to ``live_risk_analysis``."""
    return append_risk_analysis(
        store, _read_news_stream(store, folder), load_phrase_scorer(store, phrases)
    )


def stream_member_alerts(
    store: Store, folder: str, phrases: str = "asset_phrases"
) -> DataFrame:
    """Write ``member_alerts`` for the members exposed to each new high-priority story streamed from a directory."""
    holdings = exposures.read_holdings(store, phrases=phrases)
    return alert_members(
        store,
        _read_news_stream(store, folder),
        load_phrase_scorer(store, phrases),
        holdings,
    )


def stream_priority_shares(
    store: Store, folder: str, phrases: str = "asset_phrases"
) -> DataFrame:
    """Update the ``priority_shares`` summary with headlines streamed from a directory."""
    return track_priority_shares(
        store, _read_news_stream(store, folder), load_phrase_scorer(store, phrases)
    )


def stream_hourly_counts(
    store: Store, folder: str, phrases: str = "asset_phrases"
) -> DataFrame:
    """Update ``asset_hourly_counts`` with headlines streamed from a directory."""
    return track_hourly_counts(
        store, _read_news_stream(store, folder), load_phrase_scorer(store, phrases)
    )


def stream_model_answers(store: Store, folder: str) -> DataFrame:
    """Upsert classifier replies streamed from a directory into ``model_answers``."""
    return upsert_answers(
        store, read_file_stream(store.spark, folder, "headline_replies")
    )


def stream_register_changes(
    store: Store, folder: str, register: str = "company_names"
) -> DataFrame:
    """Apply register changes streamed from a directory to the name index."""
    return sync_name_index(
        store, read_file_stream(store.spark, folder, "company_changes"), register
    )


def stream_register_vectors(
    store: Store,
    folder: str,
    vectors: str = "company_change_vectors",
    register: str = "company_names",
) -> DataFrame:
    """Apply register changes streamed from a directory to the vector index, using their precomputed vectors."""
    return sync_cell_vectors(
        store,
        read_file_stream(store.spark, folder, "company_changes"),
        vectors,
        register,
    )


def stream_resolutions(
    store: Store, folder: str, register: str = "company_names"
) -> DataFrame:
    """Resolve requests streamed from a directory and append the results to ``live_resolutions``."""
    return append_resolutions(
        store, read_file_stream(store.spark, folder, "master_entities"), register
    )


def _build_chat_model(url: str, name: str, token_variable: str | None) -> LanguageModel:
    return LanguageModel(Endpoint(url, name, token_variable).chat, name=name)


def _build_embedding_model(
    url: str, name: str, token_variable: str | None, vector_size: int
) -> EmbeddingModel:
    return EmbeddingModel(
        Endpoint(url, name, token_variable).embed, vector_size, name=name
    )


def _read_news_stream(store: Store, folder: str) -> DataFrame:
    return read_file_stream(store.spark, folder, "news_headlines")


JOBS = (
    uploads.load_uploads,
    uploads.trace_uploads,
    analyse_with_phrases,
    analyse_from_replies,
    analyse_with_hosted_model,
    learning.analyse_with_learned_models,
    monthly.lay_out_by_month,
    analyse_month,
    publish_reports,
    publish_text_scores,
    replies.write_relevance_requests,
    replies.write_asset_requests,
    replies.validate_headline_replies,
    replies.validate_match_replies,
    exposures.quarantine_positions,
    exposures.propose_members,
    exposures.publish_impact,
    exposures.lay_out_by_day,
    exposures.publish_daily_impact,
    write_change_set,
    merge_extract,
    compact_changes,
    indexes.build_name_index,
    indexes.build_vector_index,
    indexes.sync_vector_index,
    embed_register,
    search_with_hosted_model,
    resolution.resolve_by_spelling,
    resolution.resolve_with_aliases,
    resolution.resolve_by_vector,
    resolution.resolve_from_replies,
    resolve_with_hosted_models,
    learning.resolve_with_learned_matcher,
    resolution.refresh_stale_resolutions,
    learning.train_relevance,
    learning.train_asset,
    learning.train_entity_matcher,
    stream_risk_analysis,
    stream_member_alerts,
    stream_priority_shares,
    stream_hourly_counts,
    stream_model_answers,
    stream_register_changes,
    stream_register_vectors,
    stream_resolutions,
)
