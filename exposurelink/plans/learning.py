"""Queries that train models on manually labelled data and run inference."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from exposurelink.jobs.learning import (
    analyse_with_learned_models,
    resolve_with_learned_matcher,
    train_asset,
    train_entity_matcher,
    train_relevance,
)
from exposurelink.operators.adjudication import RESOLUTION_FIELDS
from exposurelink.operators.learning import (
    build_asset_examples,
    predict_asset,
    predict_relevance,
    build_relevance_examples,
)
from exposurelink.sources.datasets import create_scratch_store

# Labels on or after this date are held out for testing.
TEST_FROM = date(2025, 3, 14)


def learned_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each headline's relevance probability with a model trained on labels before ``TEST_FROM``."""
    store = create_scratch_store(spark, data_dir, "news_headlines")
    examples = build_relevance_examples(store.read("news_headlines"), TEST_FROM)
    predictions = predict_relevance(examples, train_relevance(store, TEST_FROM))
    return predictions.select("headline_id", "split", "probability", "is_relevant")


def learned_asset_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the asset class of each headline labelled relevant, including those that match no phrase."""
    store = create_scratch_store(spark, data_dir, "news_headlines")
    examples = build_asset_examples(store.read("news_headlines"), TEST_FROM)
    predictions = predict_asset(examples, train_asset(store, TEST_FROM))
    return predictions.select("headline_id", "split", "exposure_asset", "confidence")


def learned_risk_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each headline's relevance, asset and priority using the trained relevance and asset models."""
    return analyse_with_learned_models(
        create_scratch_store(spark, data_dir, "news_headlines"), TEST_FROM
    )


def learned_entity_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each labelled pair's match probability with a model trained on labels before ``TEST_FROM``."""
    store = create_scratch_store(
        spark, data_dir, "match_labels", "master_entities", "company_names"
    )
    predictions = train_entity_matcher(store, TEST_FROM)
    return predictions.select(
        "label_id", "request_id", "company_id", "split", "probability", "is_match"
    )


def learned_entity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each request's top five candidates by name similarity and the match selected by the trained model."""
    store = create_scratch_store(
        spark, data_dir, "match_labels", "master_entities", "company_names"
    )
    resolutions = resolve_with_learned_matcher(store, TEST_FROM)
    return resolutions.select(
        "request_id", "master_entity", "candidates", *RESOLUTION_FIELDS
    )
