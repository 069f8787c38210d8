"""Name indexing and fuzzy search over the company register."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposurelink.functions.names import name_trigrams, norm_name
from exposurelink.operators.joins import salted_join
from exposurelink.operators.rows import top_k_per_group, with_column_computed_once
from exposurelink.operators.similarity import NearestNameSearch
from exposurelink.sources.workspace import materialize
from exposurelink.vocabulary import DEFAULT_CANDIDATES

# Minimum trigram similarity for entity resolution and for wide exploratory search, respectively.
MATCH_THRESHOLD = 0.5
WIDE_THRESHOLD = 0.3


def index_names(companies: DataFrame) -> DataFrame:
    """Add the ``norm_name`` and ``grams`` of each row's ``name``."""
    return with_column_computed_once(
        companies, "norm_name", norm_name("name")
    ).withColumn("grams", name_trigrams("norm_name"))


class NameSearch:
    """Batch search over a name index for the ``count`` most similar companies per query name.

    Ties are broken by lowest id, so only the first ``count`` companies per normalized name can
    be returned. Queries are deduplicated by normalized name before searching.
    """

    def __init__(
        self,
        index: DataFrame,
        count: int = DEFAULT_CANDIDATES,
        threshold: float = MATCH_THRESHOLD,
    ):
        valid_names = index.select("id", "name", "norm_name").filter(
            F.col("norm_name").isNotNull()
        )
        entries = materialize(
            top_k_per_group(valid_names, ["norm_name"], ["id"], count).drop("rank")
        )
        self._nearest = NearestNameSearch(entries, count, threshold)

    @classmethod
    def wide(cls, index: DataFrame, count: int = DEFAULT_CANDIDATES) -> "NameSearch":
        """Create a search that includes low-similarity hits. It keeps full recall, so it compares more pairs."""
        return cls(index, count, WIDE_THRESHOLD)

    def with_hits(self, requests: DataFrame) -> DataFrame:
        """Add ``hits``, the ranked ``(rank, company_id, candidate, similarity)`` matches for ``master_entity``."""
        queries = materialize(
            requests.withColumn("norm_name", norm_name("master_entity"))
        )
        hits = self._nearest.hits(
            materialize(queries.select("norm_name").dropna().distinct())
        )
        joined = salted_join(queries, hits, "norm_name", requests.columns, "left")
        return joined.select(
            *requests.columns, F.coalesce("hits", F.array()).alias("hits")
        )

    def with_candidates(self, requests: DataFrame) -> DataFrame:
        """Add the columns that an adjudicator expects. A name with invalid UTF-8 fails only its own row."""
        error_text = F.when(
            ~F.is_valid_utf8("master_entity"), "the name is not valid UTF-8"
        )
        return self.with_hits(requests).select(
            *requests.columns,
            F.col("hits.candidate").alias("candidates"),
            F.col("hits.company_id").alias("candidate_ids"),
            error_text.alias("error_text"),
        )
