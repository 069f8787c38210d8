"""Detect potential duplicate companies in the register."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposurelink.functions.names import norm_name
from exposurelink.operators.components import connected_components
from exposurelink.operators.joins import salted_join
from exposurelink.operators.rows import with_column_computed_once
from exposurelink.operators.similarity import SimilarityJoin
from exposurelink.sources.workspace import materialize

# Minimum n-gram similarity for two names to count as near-duplicates.
DUPLICATE_THRESHOLD = 0.75


def find_near_duplicates(
    companies: DataFrame, threshold: float = DUPLICATE_THRESHOLD
) -> DataFrame:
    """Return near-duplicate pairs of distinct normalized names, with each name's smallest id and company count."""
    a, b = F.least("a", "b"), F.greatest("a", "b")
    unique_names = _group_by_normalized_name(
        with_column_computed_once(companies, "norm_name", norm_name("name"))
    )
    return (
        SimilarityJoin(unique_names.select("id", "norm_name", "count"), threshold)
        .pairs_within()
        .select(
            a["id"],
            b["id"],
            a["norm_name"],
            b["norm_name"],
            a["count"],
            b["count"],
            "similarity",
        )
        .toDF("id_a", "id_b", "name_a", "name_b", "count_a", "count_b", "similarity")
    )


def cluster_names(
    companies: DataFrame, threshold: float = DUPLICATE_THRESHOLD
) -> DataFrame:
    """Cluster companies transitively by near-duplicate names, using the smallest id as the canonical record."""
    normalized = materialize(
        companies.select("id", "name", norm_name("name").alias("norm_name"))
    )
    unique_names = _group_by_normalized_name(normalized)
    edges = SimilarityJoin(
        unique_names.select("id", "norm_name"), threshold
    ).spanning_links()
    components = connected_components(edges).toDF("id", "component")
    unique_names = unique_names.join(components, "id", "left").withColumn(
        "component", F.coalesce("component", "id")
    )
    clusters = (
        unique_names.groupBy("component")
        .agg(
            F.min("id").alias("first_id"),
            F.sum("count").alias("size"),
            F.min_by("name", "id").alias("first_name"),
        )
        .filter(F.col("size") > 1)
    )
    cluster_lookup = salted_join(
        unique_names.select("norm_name", "component"),
        clusters,
        "component",
        ["norm_name"],
        sample_from=components,
    )
    return salted_join(normalized, cluster_lookup, "norm_name", ["id"], "left").select(
        "id",
        F.coalesce("first_id", "id").alias("cluster_id"),
        F.coalesce("size", F.lit(1)).alias("cluster_size"),
        F.coalesce("first_name", "name").alias("canonical_name"),
    )


def _group_by_normalized_name(companies: DataFrame) -> DataFrame:
    """Aggregate to one row per normalized name, so exact duplicates are counted instead of compared pairwise."""
    return materialize(
        companies.filter(F.col("norm_name").isNotNull())
        .groupBy("norm_name")
        .agg(
            F.min("id").alias("id"),
            F.min_by("name", "id").alias("name"),
            F.count("*").alias("count"),
        )
    )
