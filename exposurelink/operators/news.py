"""Classify news per headline or per distinct text, using any classifier."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposurelink.functions.names import tokenize_name, norm_name
from exposurelink.functions.news import risk_priority
from exposurelink.operators.rows import with_column_computed_once
from exposurelink.operators.sequences import find_sequences
from exposurelink.vocabulary import HIGH_PRIORITY

# Adds ``is_relevant`` and ``exposure_asset`` to rows that have a ``headline``, and keeps every row.
Classifier = Callable[[DataFrame], DataFrame]


def classify(news: DataFrame, classifier: Classifier) -> DataFrame:
    """Add ``is_relevant``, ``exposure_asset`` and ``risk_priority`` to every row."""
    priority = risk_priority(F.col("is_relevant"), F.col("exposure_asset"))
    return classifier(news).withColumn("risk_priority", priority)


def filter_high_priority(news: DataFrame, classifier: Classifier) -> DataFrame:
    """Classify the rows and keep those that are relevant and concern one of the assets."""
    return classify(news, classifier).filter(F.col("risk_priority") == HIGH_PRIORITY)


def deduplicate_headlines(headlines: DataFrame, *columns: str) -> DataFrame:
    """Select ``headline_id``, ``headline`` and the given ``columns``, dropping redelivered duplicates."""
    return headlines.select("headline_id", "headline", *columns).distinct()


def distinct_texts(headlines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per text, including null, with its ``headline_count`` and any ``extra_aggs``."""
    return headlines.groupBy("headline").agg(
        F.count_distinct("headline_id").alias("headline_count"), *extra_aggs
    )


def classify_distinct_texts(headlines: DataFrame, classifier: Classifier) -> DataFrame:
    """Classify each distinct non-null text once."""
    first_id = F.min("headline_id").alias("first_headline_id")
    return classifier(
        distinct_texts(headlines.filter(F.col("headline").isNotNull()), first_id)
    )


def find_company_mentions(news: DataFrame, companies: DataFrame) -> DataFrame:
    """Link relevant classified headlines to the registered names that occur in them as whole tokens."""
    names = (
        with_column_computed_once(companies, "norm_name", norm_name("name"))
        .filter(F.col("norm_name").isNotNull())
        .groupBy("norm_name")
        .agg(F.min("id").alias("company_id"), F.count("*").alias("company_count"))
    )
    relevant = with_column_computed_once(
        news.filter(F.col("is_relevant") == 1), "tokens", tokenize_name("headline")
    )
    texts = relevant.select("headline_id", "exposure_asset", "risk_priority", "tokens")
    return find_sequences(texts, "headline_id", names, "norm_name").select(
        "headline_id",
        "norm_name",
        "company_id",
        "company_count",
        "exposure_asset",
        "risk_priority",
    )
