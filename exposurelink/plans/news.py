"""Queries that profile the news feed and classify headlines by phrase matching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposurelink.jobs.monthly import (
    analyse_month,
    lay_out_by_month,
    read_monthly_analysis,
)
from exposurelink.jobs.news import (
    analyse_with_phrases,
    load_phrase_scorer,
    publish_text_scores,
)
from exposurelink.operators.evaluation import compute_asset_confusion_matrix
from exposurelink.operators.feed import find_frequent_texts, estimate_scoring_volume
from exposurelink.operators.phrase_upkeep import build_hit_report, suggest_phrases
from exposurelink.operators.phrases import PhraseScorer, find_asset_mentions
from exposurelink.operators.rows import preview
from exposurelink.sources.datasets import read_dataset, create_scratch_store


def headline_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten headlines for inspection before a run."""
    return preview(read_dataset(spark, data_dir, "news_headlines"), "headline_id")


def scoring_volume_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct headlines per day and overall, to budget for model calls."""
    return estimate_scoring_volume(read_dataset(spark, data_dir, "news_headlines"))


def frequent_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find boilerplate headlines that occur frequently in the feed."""
    return find_frequent_texts(read_dataset(spark, data_dir, "news_headlines"))


def risk_analysis_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each headline's phrase-based relevance, asset and priority, along with the summaries."""
    return analyse_with_phrases(
        create_scratch_store(spark, data_dir, "news_headlines", "asset_phrases")
    )


def risk_analysis_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the risk table incrementally by month received, scoring only previously unseen headlines in each run."""
    store = create_scratch_store(spark, data_dir, "news_headlines", "asset_phrases")
    months = lay_out_by_month(store).agg(F.collect_set("received_month"))
    classifier = load_phrase_scorer(store)
    for month in sorted(months.first()[0]):
        analyse_month(store, month, classifier, feed="news_headlines_by_month")
    return read_monthly_analysis(store)


def distinct_headline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each distinct headline and store the results to avoid rescoring duplicates."""
    return publish_text_scores(
        create_scratch_store(spark, data_dir, "news_headlines", "asset_phrases")
    )


def headline_asset_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all assets mentioned in each headline and list the matching phrases."""
    return find_asset_mentions(*_load_news_and_scorer(spark, data_dir))


def phrase_hit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each phrase matches and how analysts labelled the matching headlines."""
    return build_hit_report(*_load_news_and_scorer(spark, data_dir))


def phrase_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to ten phrases per asset, each covering additional labelled headlines that are misclassified."""
    return suggest_phrases(*_load_news_and_scorer(spark, data_dir))


def asset_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of phrase-based asset predictions against analyst labels."""
    return compute_asset_confusion_matrix(*_load_news_and_scorer(spark, data_dir))


def _load_news_and_scorer(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, PhraseScorer]:
    phrases = read_dataset(spark, data_dir, "asset_phrases")
    return read_dataset(spark, data_dir, "news_headlines"), PhraseScorer(phrases)
