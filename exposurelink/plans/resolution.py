"""Entity resolution queries that match requested names to registered companies."""

from pyspark.sql import DataFrame, SparkSession

from exposurelink.jobs.replies import validate_match_replies
from exposurelink.jobs.resolution import (
    refresh_stale_resolutions,
    resolve_by_spelling,
    resolve_by_vector,
    resolve_from_replies,
    resolve_with_aliases,
)
from exposurelink.operators.adjudication import (
    RESOLUTION_FIELDS,
    by_rules,
    get_logged_attempts,
    compare_rules_to_model,
)
from exposurelink.operators.evaluation import evaluate_resolutions
from exposurelink.operators.name_search import NameSearch, index_names
from exposurelink.operators.pair_features import FEATURES, with_features, with_names
from exposurelink.operators.replies import MATCH_FIELDS
from exposurelink.sources.datasets import read_datasets, create_scratch_store

_REQUESTS_AND_REGISTER = ("master_entities", "company_names")


def entity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request against its top five candidates by name similarity and publish the results."""
    resolutions = resolve_by_spelling(
        create_scratch_store(spark, data_dir, *_REQUESTS_AND_REGISTER)
    )
    return resolutions.select(
        "request_id", "master_entity", "candidates", *RESOLUTION_FIELDS
    )


def entity_resolution_with_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish resolutions against the current register, matching on spelling, acronym, former name or trading name."""
    store = create_scratch_store(
        spark, data_dir, *_REQUESTS_AND_REGISTER, "company_changes", "company_aliases"
    )
    return resolve_with_aliases(store).select(
        "request_id", "master_entity", *RESOLUTION_FIELDS
    )


def entity_resolution_by_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request against its top five candidates by vector similarity and publish the results."""
    resolutions = resolve_by_vector(
        create_scratch_store(spark, data_dir, *_REQUESTS_AND_REGISTER)
    )
    return resolutions.select(
        "request_id", "master_entity", "candidate_ids", *RESOLUTION_FIELDS
    )


def entity_resolution_from_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request from the hosted adjudicator's latest reply, distinguishing errors from non-matches."""
    resolutions = resolve_from_replies(
        create_scratch_store(spark, data_dir, "master_entities", "match_replies")
    )
    return resolutions.select(
        "request_id", "master_entity", "candidates", "status", *MATCH_FIELDS
    )


def stale_resolutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored matches whose company has since been renamed or deleted, with their refreshed resolutions."""
    store = create_scratch_store(
        spark, data_dir, *_REQUESTS_AND_REGISTER, "company_changes"
    )
    resolve_by_spelling(store)
    return refresh_stale_resolutions(store)


def match_reply_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each logged adjudicator reply and quarantine invalid replies."""
    return validate_match_replies(
        create_scratch_store(spark, data_dir, "match_replies")
    )


def candidate_adjudication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the matching rules to each candidate list sent to the hosted adjudicator."""
    attempts = get_logged_attempts(
        *read_datasets(spark, data_dir, "master_entities", "match_replies")
    )
    return by_rules(attempts).select("reply_id", "request_id", *MATCH_FIELDS)


def adjudicator_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hosted adjudicator's agreement with the rules per rule score, to identify avoidable model calls."""
    return compare_rules_to_model(
        *read_datasets(spark, data_dir, "master_entities", "match_replies")
    )


def candidate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute match features for each labelled request-company pair."""
    labels, requests, companies = read_datasets(
        spark, data_dir, "match_labels", *_REQUESTS_AND_REGISTER
    )
    pairs = labels.select("request_id", "company_id").distinct()
    pairs_with_names = with_names(
        pairs,
        requests.select("request_id", "master_entity"),
        companies,
        sample_from=labels,
    )
    return with_features(pairs_with_names).select(*pairs.columns, *FEATURES)


def resolution_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate resolutions against the labels per confidence score, to determine which scores are reliable."""
    labels, requests, companies = read_datasets(
        spark, data_dir, "match_labels", *_REQUESTS_AND_REGISTER
    )
    distinct_requests = requests.select("request_id", "master_entity").distinct()
    return evaluate_resolutions(
        by_rules(NameSearch(index_names(companies)).with_candidates(distinct_requests)),
        labels,
    )
