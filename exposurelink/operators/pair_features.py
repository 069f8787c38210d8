"""Similarity features for pairs of requested and registered names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposurelink.functions.measures import safe_divide
from exposurelink.functions.names import (
    gram_similarity,
    is_acronym,
    name_trigrams,
    tokenize_name,
)
from exposurelink.operators.joins import salted_join
from exposurelink.operators.rows import (
    repartition_for_parallelism,
    with_column_computed_once,
)

FEATURES = (
    "same_norm",
    "is_acronym",
    "tokens_contained",
    "edit_distance",
    "edit_ratio",
    "gram_similarity",
)


def with_names(
    pairs: DataFrame,
    requests: DataFrame,
    companies: DataFrame,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``(request_id, company_id)`` pairs to requests and companies, dropping pairs with an unmatched key."""
    sample_from = pairs if sample_from is None else sample_from
    with_requests = salted_join(
        pairs, requests.distinct(), "request_id", pairs.columns, sample_from=sample_from
    )
    company_lookup = companies.withColumnRenamed("id", "company_id")
    return salted_join(
        with_requests,
        company_lookup,
        "company_id",
        pairs.columns,
        sample_from=sample_from,
    )


def with_features(pairs: DataFrame) -> DataFrame:
    """Add the ``FEATURES`` comparing ``master_entity`` with ``name``. All are null if either has no tokens.

    Expects the output of ``with_names``. The token arrays are kept as ``request_tokens`` and ``company_tokens``.
    """
    pairs = repartition_for_parallelism(pairs, "request_id", "company_id")
    for side, name in (("request", "master_entity"), ("company", "name")):
        pairs = with_column_computed_once(pairs, f"{side}_tokens", tokenize_name(name))
        pairs = with_column_computed_once(
            pairs, f"{side}_grams", name_trigrams(F.array_join(f"{side}_tokens", " "))
        )
    request_tokens = F.col("request_tokens")
    company_tokens = F.col("company_tokens")
    request_norm = F.array_join(request_tokens, " ")
    company_norm = F.array_join(company_tokens, " ")
    features = {
        "same_norm": request_tokens == company_tokens,
        "is_acronym": is_acronym(request_tokens, company_tokens),
        "tokens_contained": F.size(F.array_except(request_tokens, company_tokens)) == 0,
        "edit_distance": F.levenshtein(request_norm, company_norm),
        "gram_similarity": gram_similarity(
            F.col("request_grams"), F.col("company_grams")
        ),
    }
    is_comparable = (F.size(request_tokens) > 0) & (F.size(company_tokens) > 0)
    max_length = F.greatest(F.length(request_norm), F.length(company_norm))
    pair_features = pairs.withColumns(
        {name: F.when(is_comparable, value) for name, value in features.items()}
    )
    return pair_features.withColumn(
        "edit_ratio", safe_divide(F.col("edit_distance"), max_length)
    )
