"""Queries that index the company register and search it by name or vector similarity."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposurelink.functions.vectors import is_valid_vector
from exposurelink.jobs.indexes import build_name_index, build_vector_index
from exposurelink.operators.aliases import find_acronym_matches
from exposurelink.operators.duplicates import cluster_names, find_near_duplicates
from exposurelink.operators.evaluation import compute_search_recall
from exposurelink.operators.name_search import NameSearch, index_names
from exposurelink.operators.news import classify, find_company_mentions
from exposurelink.operators.phrases import PhraseScorer
from exposurelink.operators.vector_index import build_index
from exposurelink.operators.vector_search import (
    find_approximate_neighbours,
    find_exact_neighbours,
)
from exposurelink.sources.datasets import (
    read_dataset,
    read_datasets,
    create_scratch_store,
)


def name_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the name index, which holds each company's normalized name and trigrams."""
    return build_name_index(
        create_scratch_store(spark, data_dir, "company_names")
    ).drop("commit_version")


def name_search_top5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar registered names for each request, with full recall."""
    return _run_name_search(spark, data_dir, NameSearch)


def name_search_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for each requested name at a lower similarity threshold to include weak matches, with full recall."""
    hits = _run_name_search(spark, data_dir, NameSearch.wide)
    return hits.select("request_id", "company_id", "candidate", "similarity", "rank")


def acronym_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate companies and match count for each request that matches a company acronym."""
    return find_acronym_matches(
        *read_datasets(spark, data_dir, "master_entities", "company_names")
    )


def duplicate_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of near-duplicate registered names that may refer to the same company."""
    return find_near_duplicates(read_dataset(spark, data_dir, "company_names"))


def company_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster companies with near-duplicate names and identify each cluster's canonical record."""
    return cluster_names(read_dataset(spark, data_dir, "company_names"))


def company_news_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the registered companies mentioned in each relevant headline."""
    headlines, phrases, companies = read_datasets(
        spark, data_dir, "news_headlines", "asset_phrases", "company_names"
    )
    return find_company_mentions(classify(headlines, PhraseScorer(phrases)), companies)


def vector_index_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a 64-cell vector index and return each company's cell and distance to the cell centroid."""
    index = build_vector_index(
        create_scratch_store(spark, data_dir, "company_names"), cell_count=64
    )
    return index.vectors.select("id", "cell_id", "distance")


def vector_search_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest companies to each clearing member by exact search over name embeddings."""
    members, companies = read_datasets(
        spark, data_dir, "clearing_members", "company_names"
    )
    return find_exact_neighbours(members, "lei", companies)


def vector_search_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each request's approximate top five companies by name embedding; use when both tables are large."""
    requests, companies = read_datasets(
        spark, data_dir, "master_entities", "company_names"
    )
    queries = requests.select("request_id", "embedding").distinct()
    hits = find_approximate_neighbours(queries, "request_id", build_index(companies))
    return hits.select("request_id", "company_id", "candidate", "similarity", "rank")


def vector_search_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure approximate vector search recall against exact search, using the clearing members as queries."""
    members, companies = read_datasets(
        spark, data_dir, "clearing_members", "company_names"
    )
    approximate_hits = find_approximate_neighbours(
        members, "lei", build_index(companies)
    )
    exact_hits = find_exact_neighbours(members, "lei", companies)
    return compute_search_recall(
        members.filter(is_valid_vector("embedding")),
        "lei",
        exact_hits,
        approximate_hits,
    )


def _run_name_search(
    spark: SparkSession, data_dir: str, search_of: Callable[[DataFrame], NameSearch]
) -> DataFrame:
    requests, companies = read_datasets(
        spark, data_dir, "master_entities", "company_names"
    )
    distinct_requests = requests.select("request_id", "master_entity").distinct()
    return (
        search_of(index_names(companies))
        .with_hits(distinct_requests)
        .select("request_id", F.inline("hits"))
    )
