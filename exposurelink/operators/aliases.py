"""Match requests to companies by alias: acronyms, trading names and former names.

Fuzzy name search misses these aliases because they share few n-grams with the registered name.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposurelink.functions.binding import bind_once
from exposurelink.functions.names import (
    MATCH_REASONS,
    acronym,
    tokenize_name,
    norm_name,
)
from exposurelink.operators.joins import salted_join, tiles
from exposurelink.operators.rows import (
    collect_in_rank_order,
    latest,
    top_k_per_group,
    with_column_computed_once,
)
from exposurelink.sources.workspace import materialize
from exposurelink.vocabulary import DEFAULT_CANDIDATES, ERROR, MATCHED

# Confidence scores (on the ``match_score`` scale) and justifications for alias matches.
ACRONYM_SCORE = 3
FORMER_NAME_SCORE = 4
FORMER_NAME_REASON = "The company used to bear this name"
TRADING_NAME_SCORE = 4
TRADING_NAME_REASON = "The company trades under this name"


def find_acronym_matches(
    requests: DataFrame, companies: DataFrame, count: int = DEFAULT_CANDIDATES
) -> DataFrame:
    """Match one-word requests to company acronyms, returning the total matches and the first ``count`` by id."""
    acronyms = _get_acronym_aliases(companies)
    totals = acronyms.groupBy("alias").agg(F.count("*").alias("company_count"))
    top_k = top_k_per_group(acronyms, ["alias"], ["id"], count)
    lookup = totals.join(
        top_k.groupBy("alias").agg(collect_in_rank_order("id", "name").alias("first")),
        "alias",
    )
    queries = _normalize_request_names(requests)
    return salted_join(
        queries.distinct(), lookup, "alias", ["request_id"], sample_from=queries
    ).select(
        "request_id",
        F.col("alias").alias("acronym"),
        "company_count",
        F.col("first.id").alias("candidate_ids"),
        F.col("first.name").alias("candidates"),
    )


def find_former_name_matches(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Match requests to former company names, returning each matched company and its current name."""
    queries = materialize(_normalize_request_names(requests).distinct())
    former = materialize(_get_former_names(materialize(history)))
    # A frequently requested former name shared by many companies is a hot key on both sides of the join.
    queries, former, join_keys = tiles(queries, former, "alias", ("request_id", "id"))
    return queries.join(former, join_keys).select(
        "request_id",
        F.col("id").alias("company_id"),
        "former_name",
        F.col("valid_to").alias("ended_version"),
        F.col("name").alias("current_name"),
    )


def get_current_names(history: DataFrame) -> DataFrame:
    """Return the ``id`` and current ``name`` of each active company in the output of ``build_name_history``."""
    return history.filter(F.col("valid_to").isNull()).select("id", "name")


def apply_alias_matches(
    resolutions: DataFrame, history: DataFrame, trading_names: DataFrame
) -> DataFrame:
    """Override each resolution whose name is an alias of exactly one company, if the alias match scores higher.

    Aliases shared by several companies are ignored, and error resolutions are left unchanged. ``trading_names``
    holds ``(company_id, alias_name)``; rows for nonexistent companies are ignored. ``resolutions`` and ``history``
    are read more than once.
    """
    acronyms = _get_acronym_aliases(get_current_names(history)).select(
        "*", F.lit(ACRONYM_SCORE), F.lit(MATCH_REASONS[ACRONYM_SCORE])
    )
    former = _get_former_names(history).select(
        "alias", "id", "name", F.lit(FORMER_NAME_SCORE), F.lit(FORMER_NAME_REASON)
    )
    match_columns = ["company_id", "best_match", "score", "justification"]
    normalized = trading_names.select(
        F.col("company_id").alias("id"), norm_name("alias_name").alias("alias")
    ).dropna()
    trading = salted_join(
        normalized, get_current_names(history), "id", ["alias"]
    ).select(
        "alias", "id", "name", F.lit(TRADING_NAME_SCORE), F.lit(TRADING_NAME_REASON)
    )
    aliases = acronyms.union(former).union(trading).toDF("alias", *match_columns)
    is_unique = (F.min("company_id") == F.max("company_id")).alias("is_unique")
    unique_aliases = latest(
        aliases, ["alias"], ["score", "justification"], is_unique
    ).filter("is_unique")
    lookup = unique_aliases.select(
        "alias", F.struct(F.lit(MATCHED).alias("status"), *match_columns).alias("offer")
    )

    queries = resolutions.withColumn("alias", norm_name("master_entity"))
    is_better = (F.col("status") != ERROR) & (F.col("offer.score") > F.col("score"))
    updates = {
        name: F.when(is_better, F.col("offer")[name]).otherwise(F.col(name))
        for name in ("status", *match_columns)
    }
    return (
        salted_join(queries, lookup, "alias", ["request_id"], "left")
        .withColumns(updates)
        .select(*resolutions.columns)
    )


def _get_acronym_aliases(companies: DataFrame) -> DataFrame:
    acronyms = with_column_computed_once(
        companies, "alias", bind_once(tokenize_name("name"), acronym)
    )
    return acronyms.select("alias", "id", "name").dropna(subset="alias")


def _get_former_names(history: DataFrame) -> DataFrame:
    """Return the latest ``former_name`` per company and normalized name, excluding its current normalized name."""
    expired = history.filter(F.col("valid_to").isNotNull()).select(
        "id", F.col("name").alias("former_name"), "valid_to"
    )
    normalized = with_column_computed_once(
        expired, "alias", norm_name("former_name")
    ).dropna(subset="alias")
    return (
        latest(normalized, ["id", "alias"], ["valid_to"])
        .join(get_current_names(history), "id")
        .filter(~F.col("alias").eqNullSafe(norm_name("name")))
    )


def _normalize_request_names(requests: DataFrame) -> DataFrame:
    return (
        with_column_computed_once(requests, "alias", norm_name("master_entity"))
        .select("request_id", "alias")
        .dropna()
    )
