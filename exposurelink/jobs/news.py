"""Classify a news table and publish the risk analysis.

The news table must have a ``headline`` column. If it also has a ``headline_id``, duplicate rows are dropped.
"""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposurelink.operators import reports
from exposurelink.operators.news import Classifier, classify, classify_distinct_texts
from exposurelink.operators.phrases import PhraseScorer
from exposurelink.operators.replies import (
    LookupClassifier,
    get_latest_attempts,
    quarantine_reason,
)
from exposurelink.sources.datasets import SCHEMAS
from exposurelink.sources.store import Store, quoted
from exposurelink.sources.workspace import materialize, run_concurrently
from exposurelink.vocabulary import SMALL_MODEL

_HEADLINES_SCHEMA = "headline_id bigint, headline string"
_CLASSIFICATION_SCHEMA = "is_relevant int, exposure_asset string"


def load_phrase_scorer(store: Store, phrases: str = "asset_phrases") -> PhraseScorer:
    """Build a classifier from a table of phrases."""
    return PhraseScorer(store.read(phrases, SCHEMAS["asset_phrases"]))


def publish_risk_analysis(
    store: Store, news: str, classifier: Classifier, as_of: datetime | None = None
) -> DataFrame:
    """Overwrite ``<news>_risk_analysis`` with the classified news, timestamped with ``as_of`` (default: now).

    The stored rows are returned and registered as the temp view ``<news>_scored``, so all readers see the
    same scores without rerunning the classifier. The three summary tables are refreshed from these rows.
    """
    has_headline_id = "headline_id" in map(str.lower, store.read(news).columns)
    headlines_df = (
        store.read(news, _HEADLINES_SCHEMA).distinct()
        if has_headline_id
        else store.read(news, "headline string")
    )
    analysis_df = classify(headlines_df, classifier).withColumn(
        "analysis_timestamp", F.lit(as_of or datetime.now(UTC))
    )
    published_df = store.publish(f"{news}_risk_analysis", analysis_df)
    published_df.createOrReplaceTempView(quoted(f"{news}_scored"))
    publish_reports(store, news)
    return published_df


def publish_reports(store: Store, news: str = "news_headlines") -> list[DataFrame]:
    """Summarise ``<news>_risk_analysis`` in three tables: relevance shares, summary counts and asset shares."""
    counts_df = materialize(
        reports.count_by_class(
            store.read(f"{news}_risk_analysis", _CLASSIFICATION_SCHEMA)
        )
    )
    return store.publish_all(
        {
            f"{news}_relevance_stats": reports.compute_relevance_shares(counts_df),
            f"{news}_summary_stats": reports.compute_summary_counts(counts_df),
            f"{news}_asset_distribution": reports.compute_asset_shares(counts_df),
        }
    )


def analyse_with_phrases(
    store: Store, news: str = "news_headlines", phrases: str = "asset_phrases"
) -> DataFrame:
    """Classify the news by phrase matching, and publish the risk analysis and its three summary tables."""
    return publish_risk_analysis(store, news, load_phrase_scorer(store, phrases))


def analyse_from_replies(
    store: Store,
    news: str = "news_headlines",
    replies: str = "headline_replies",
    endpoint: str = SMALL_MODEL,
) -> DataFrame:
    """Classify the news from an endpoint's logged replies, writing invalid ones to ``<news>_reply_quarantine``."""
    attempts_df = get_latest_attempts(
        store.read(replies, SCHEMAS["headline_replies"]), endpoint
    )
    return publish_attempts(store, news, materialize(attempts_df))


def publish_text_scores(
    store: Store, news: str = "news_headlines", phrases: str = "asset_phrases"
) -> DataFrame:
    """Score each distinct text once and publish the scores as ``<news>_text_scores``."""
    scores_df = classify_distinct_texts(
        store.read(news, _HEADLINES_SCHEMA), load_phrase_scorer(store, phrases)
    )
    return store.publish(f"{news}_text_scores", scores_df)


def publish_attempts(store: Store, news: str, attempts_df: DataFrame) -> DataFrame:
    """Publish the risk analysis from one validated, materialized attempt per text, and quarantine invalid attempts."""
    texts_df = store.read(news, "headline string")
    invalid_df = attempts_df.filter(~F.col("parse_ok")).join(
        texts_df.distinct(), "headline"
    )
    published_df, _ = run_concurrently(
        store.spark,
        partial(
            publish_risk_analysis,
            store,
            news,
            LookupClassifier(attempts_df, sample_from=texts_df),
        ),
        partial(
            store.publish,
            f"{news}_reply_quarantine",
            invalid_df.withColumn("reason", quarantine_reason()),
        ),
    )
    return published_df
