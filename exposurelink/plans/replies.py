"""Queries over the hosted headline classifier's requests and logged replies."""

from pyspark.sql import DataFrame, SparkSession

from exposurelink.jobs.news import analyse_from_replies
from exposurelink.jobs.replies import (
    validate_headline_replies,
    write_asset_requests,
    write_relevance_requests,
)
from exposurelink.operators import reports
from exposurelink.operators.evaluation import compute_relevance_metrics
from exposurelink.operators.model_calls import score_relevance
from exposurelink.operators.news import classify, distinct_texts, deduplicate_headlines
from exposurelink.operators.phrases import PhraseScorer
from exposurelink.operators.replies import (
    LookupClassifier,
    agreement,
    get_rescore_backlog,
    find_disagreements,
    get_latest_attempts,
)
from exposurelink.sources.datasets import (
    read_dataset,
    read_datasets,
    create_scratch_store,
)
from exposurelink.vocabulary import LARGE_MODEL, SMALL_MODEL

_NEWS_AND_REPLIES = ("news_headlines", "headline_replies")


def relevance_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a relevance prompt for each headline and write the prompts for batch inference."""
    store = create_scratch_store(spark, data_dir, "news_headlines")
    return write_relevance_requests(store, store.new_folder("relevance_requests"))


def asset_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an asset prompt for each text the model marked relevant and write the prompts for batch inference."""
    store = create_scratch_store(spark, data_dir, *_NEWS_AND_REPLIES)
    return write_asset_requests(store, store.new_folder("asset_requests"))


def batch_scorer_with_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each headline with an example custom scorer, capturing its failures as error rows."""

    def score_by_percent_sign(text: str | None) -> str:
        if not (text or "").strip(" "):
            raise ValueError("empty input")
        if len(text) > 512:
            raise ValueError("input too long")
        return '{"relevant":"1"}' if "%" in text else '{"relevant":"0"}'

    headlines = deduplicate_headlines(read_dataset(spark, data_dir, "news_headlines"))
    return score_relevance(headlines, score_by_percent_sign, batch_size=1000).drop(
        "headline"
    )


def headline_reply_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each logged classifier reply and quarantine invalid replies."""
    return validate_headline_replies(
        create_scratch_store(spark, data_dir, "headline_replies")
    )


def risk_analysis_from_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each headline's relevance, asset and priority, based on the small model's latest reply."""
    return analyse_from_replies(
        create_scratch_store(spark, data_dir, *_NEWS_AND_REPLIES)
    )


def relevance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentages of relevant, irrelevant and unscored headlines."""
    return reports.compute_relevance_shares(_load_class_counts(spark, data_dir))


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count a run's total headlines, relevant headlines and headlines mapped to an asset."""
    return reports.compute_summary_counts(_load_class_counts(spark, data_dir))


def asset_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of relevant headlines by asset."""
    return reports.compute_asset_shares(_load_class_counts(spark, data_dir))


def priority_ranked_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all headlines by risk priority for analyst review."""
    headlines, replies = read_datasets(spark, data_dir, *_NEWS_AND_REPLIES)
    classifier = LookupClassifier(get_latest_attempts(replies), sample_from=headlines)
    return reports.rank_by_priority(
        classify(deduplicate_headlines(headlines), classifier)
    )


def rescore_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the texts that still need a valid prediction, so an interrupted scoring run can resume."""
    return get_rescore_backlog(*read_datasets(spark, data_dir, *_NEWS_AND_REPLIES))


def reply_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return texts with conflicting predictions from the same model, along with the majority prediction."""
    return find_disagreements(read_dataset(spark, data_dir, "headline_replies"))


def endpoint_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the small and large models' predictions to support model selection."""
    return agreement(read_dataset(spark, data_dir, "headline_replies"))


def relevance_scorer_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision and recall for the phrase scorer and both models against analyst labels."""
    headlines, replies, phrases = read_datasets(
        spark, data_dir, *_NEWS_AND_REPLIES, "asset_phrases"
    )
    model_scorers = {
        name: LookupClassifier(get_latest_attempts(replies, name)).for_texts
        for name in (SMALL_MODEL, LARGE_MODEL)
    }
    return compute_relevance_metrics(
        headlines, {"phrases": PhraseScorer(phrases), **model_scorers}
    )


def _load_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count headlines per class, aggregating by text before the join to replies to avoid join key skew."""
    headlines, replies = read_datasets(spark, data_dir, *_NEWS_AND_REPLIES)
    classified_texts = LookupClassifier(get_latest_attempts(replies)).for_texts(
        distinct_texts(headlines)
    )
    return reports.count_by_class(classified_texts, weight="headline_count")
