"""Batch nearest-neighbour search over company name embeddings, either exact or using the vector index.

Queries have a unique ``key`` and an ``embedding``; those with an invalid embedding get no hits. The results
have one row per hit: ``(key, rank, company_id, candidate, similarity)``.
"""

import math
from collections.abc import Iterable
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposurelink.functions.vectors import is_valid_vector
from exposurelink.operators.joins import sample_for_skew, salted_join, tiles
from exposurelink.operators.rows import (
    collect_in_rank_order,
    repartition_for_parallelism,
    top_k_per_group,
)
from exposurelink.operators.vector_index import VectorIndex, filter_indexable_companies
from exposurelink.operators.vector_math import find_top_k_matches, split_by_shard
from exposurelink.sources.workspace import Temporary, materialize
from exposurelink.vocabulary import DEFAULT_CANDIDATES, VECTOR_SIZE

NO_VECTOR = "the name has no usable vector"

# Broadcast up to this many queries to avoid shuffling the companies.
MAX_BROADCAST_QUERIES = 10_000

# Neighbouring cells are searched together as a shard. A query is replicated once per shard that it probes.
CELLS_PER_SHARD = 64

# Each task compares about this many queries with about this many companies, regardless of shard size.
VECTORS_PER_TILE_SIDE = 20_000

# Beyond this many shards, scale up shard and tile sizes instead of adding more, capped to fit in a task's memory.
SHARD_COUNT = 16
MAX_WIDENING = 32

# Queries are searched in batches (waves) so that only one batch's replicated rows are on disk at a time. Every batch
# reads the index, so the batch size is the larger of a fixed size and one proportional to the number of cells.
QUERIES_PER_WAVE = 200_000
WAVE_QUERIES_PER_CELL = 8

# By default a query probes PROBE_FACTOR * cbrt(n) of n regions, and likewise for cells.
PROBE_FACTOR = 8

# Push an IN filter down to the index scan to skip unprobed cells when at most this many are probed.
MAX_LISTED_CELLS = 4096


def find_exact_neighbours(
    queries: DataFrame,
    key: str,
    companies: DataFrame,
    count: int = DEFAULT_CANDIDATES,
    vector_size: int = VECTOR_SIZE,
) -> DataFrame:
    """Find each query's ``count`` nearest companies by brute-force search."""
    queries = _filter_usable_queries(queries, key, vector_size).withColumns(
        {"shard": F.lit(0), "cell_ids": F.lit([0])}
    )
    companies = filter_indexable_companies(companies, vector_size).withColumns(
        {"shard": F.lit(0), "cell_id": F.lit(0)}
    )
    collected_queries = queries.limit(MAX_BROADCAST_QUERIES + 1).toArrow()
    if not 0 < collected_queries.num_rows <= MAX_BROADCAST_QUERIES:
        candidates = materialize(_cap_duplicate_vectors(companies, count))
        return _rank_hits(
            _search_shards(queries, sample_for_skew(queries), candidates, count),
            key,
            count,
        )
    broadcast_queries = queries.sparkSession.sparkContext.broadcast(collected_queries)

    def search_partition(batches):
        for batch in batches:
            yield from find_top_k_matches(
                broadcast_queries.value, pa.table(batch), count
            ).to_batches()

    return _rank_hits(
        companies.mapInArrow(search_partition, _hit_schema(queries, companies)),
        key,
        count,
    )


def find_approximate_neighbours(
    queries: DataFrame,
    key: str,
    index: VectorIndex,
    count: int = DEFAULT_CANDIDATES,
    probes: int | None = None,
) -> DataFrame:
    """Compare each query with the companies in its ``probes`` nearest cells. Similarities are exact."""
    query_vectors = materialize(queries.select(key, "embedding"))
    return with_vector_hits(query_vectors, index, count, probes).select(
        key, F.inline("hits")
    )


def with_vector_hits(
    rows: DataFrame,
    index: VectorIndex,
    count: int = DEFAULT_CANDIDATES,
    probes: int | None = None,
) -> DataFrame:
    """Add a ranked ``hits`` column, searching each distinct ``embedding`` once. ``rows`` must be materialized."""
    embeddings = (
        rows.select("embedding")
        .filter(is_valid_vector("embedding", index.vector_size))
        .distinct()
    )
    queries = materialize(
        repartition_for_parallelism(embeddings).select(
            F.monotonically_increasing_id().alias("query"), "embedding"
        )
    )
    hits = (
        _rank_hits(_search_index(queries, index, count, probes), "query", count)
        .groupBy("query")
        .agg(
            collect_in_rank_order("company_id", "candidate", "similarity").alias("hits")
        )
    )
    joined = salted_join(
        rows,
        queries.join(hits, "query").drop("query"),
        "embedding",
        rows.columns,
        "left",
    )
    return joined.select(*rows.columns, F.coalesce("hits", F.array()).alias("hits"))


def with_vector_candidates(
    requests: DataFrame, index: VectorIndex, count: int = DEFAULT_CANDIDATES
) -> DataFrame:
    """Add the candidate columns that an adjudicator expects. An invalid vector is an error, not a non-match."""
    return with_vector_hits(materialize(requests), index, count).select(
        *requests.columns,
        F.col("hits.candidate").alias("candidates"),
        F.col("hits.company_id").alias("candidate_ids"),
        F.when(~is_valid_vector("embedding", index.vector_size), NO_VECTOR).alias(
            "error_text"
        ),
    )


def default_probe_count(choices: int) -> int:
    """Return the default number of regions or cells to probe when ``choices`` are available."""
    return math.ceil(PROBE_FACTOR * choices ** (1 / 3))


def _search_index(
    queries: DataFrame, index: VectorIndex, count: int, probes: int | None
) -> DataFrame:
    """Return a superset of each query's top hits in its ``probes`` nearest cells. ``queries`` must be materialized."""
    region_probes = min(
        probes or default_probe_count(index.regions.num_rows), index.regions.num_rows
    )
    batch_count = (
        math.ceil(
            queries.count()
            / max(QUERIES_PER_WAVE, WAVE_QUERIES_PER_CELL * index.cell_count)
        )
        or 1
    )
    batch_id = F.pmod(F.xxhash64("query"), batch_count)
    cell_probes = probes or default_probe_count(index.cell_count)
    batches = (
        index.probe(queries.filter(batch_id == i), region_probes, cell_probes)
        for i in range(batch_count)
    )
    companies = index.vectors
    if batch_count == 1:
        batches = list(batches)
        cell_ids = (
            batches[0]
            .rows.select(F.explode("cell_ids"))
            .distinct()
            .limit(MAX_LISTED_CELLS + 1)
            .toArrow()
            .column(0)
        )
        if len(cell_ids) <= MAX_LISTED_CELLS:
            companies = companies.filter(
                f"cell_id IN ({', '.join(map(str, cell_ids.to_pylist())) or 'NULL'})"
            )
    return _search_cells(batches, companies, index.cell_count, count)


def _search_cells(
    batches: Iterable[Temporary], companies: DataFrame, cell_count: int, count: int
) -> DataFrame:
    """Return a superset of each query's top hits in its ``cell_ids``, releasing each batch once it is searched.

    A large index is searched in two phases. Each query first searches the shard of its ``home`` cell. The
    ``count``-th hit there sets a minimum similarity for the remaining shards, so that the number of hits does not
    scale with the number of shards. A batch's second phase shares a scan of the companies with the next batch's first.
    """
    scale_factor = min(
        max(math.ceil(cell_count / (SHARD_COUNT * CELLS_PER_SHARD)), 1), MAX_WIDENING
    )
    shard_size = scale_factor * CELLS_PER_SHARD
    candidates = Temporary(
        _cap_duplicate_vectors(
            companies.withColumn("shard", F.floor(F.col("cell_id") / shard_size)), count
        )
    )
    is_first_phase = (
        F.col("shard") == F.floor(F.col("home") / shard_size)
        if scale_factor > 1
        else F.lit(True)
    )

    def search(*phases: tuple[DataFrame, DataFrame, Column]) -> DataFrame:
        routed = _union(
            _route_to_shards(queries, shard_size).filter(predicate)
            for queries, _, predicate in phases
        )
        sample = _union(
            _route_to_shards(sampled, shard_size).filter(predicate)
            for _, sampled, predicate in phases
        )
        hits = _search_shards(
            routed.drop("home"), sample, candidates.rows, count, scale_factor
        )
        return materialize(_rank_hits(hits, "query", count))

    results = []
    second_phase = []
    pending_release = []
    for batch in batches:
        unbounded = batch.rows.withColumn("floor", F.lit(-math.inf))
        results.append(
            search(
                (unbounded, sample_for_skew(unbounded), is_first_phase), *second_phase
            )
        )
        if pending_release:
            pending_release.pop().release()
        pending_release.append(batch)
        if scale_factor > 1:
            thresholds = (
                results[-1]
                .filter(F.col("rank") == count)
                .select("query", F.col("similarity").alias("floor"))
            )
            bounded = batch.rows.join(thresholds, "query", "left").fillna(
                -math.inf, ["floor"]
            )
            second_phase = [(bounded, sample_for_skew(unbounded), ~is_first_phase)]
    if second_phase:
        results.append(search(*second_phase))
    for temporary in (*pending_release, candidates):
        temporary.release()
    return _union(results)


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def _route_to_shards(queries: DataFrame, cells_per_shard: int) -> DataFrame:
    """Return one row per query and probed ``shard``, with ``cell_ids`` restricted to that shard."""

    def split_batches(batches):
        for batch in batches:
            yield from split_by_shard(pa.table(batch), cells_per_shard).to_batches()

    passthrough_ddl = queries.drop("cell_ids").schema.toNullable().toDDL()
    return queries.mapInArrow(
        split_batches, f"{passthrough_ddl}, cell_ids array<int>, shard bigint"
    )


def _cap_duplicate_vectors(companies: DataFrame, count: int) -> DataFrame:
    """Keep the ``count`` companies with the smallest ids for each distinct embedding.

    Ties are broken by the smaller id, so further duplicates can never be hits. Hashing the vector speeds up the sort.
    """
    hashed = companies.withColumn("vector_hash", F.xxhash64("embedding"))
    capped = top_k_per_group(hashed, ["vector_hash", "embedding"], ["id"], count)
    return capped.select("id", "name", "embedding", "cell_id", "shard")


def _search_shards(
    queries: DataFrame,
    sample: DataFrame,
    companies: DataFrame,
    count: int,
    scale_factor: int = 1,
) -> DataFrame:
    """Return each query's top matches per tile of its ``shard``. ``sample`` is the queries' ``sample_for_skew``."""

    def search_tile(tile_queries: pa.Table, tile_companies: pa.Table) -> pa.Table:
        if not (tile_queries.num_rows and tile_companies.num_rows):
            return pa.table({})
        return find_top_k_matches(tile_queries, tile_companies, count)

    samples = (sample, sample_for_skew(companies))
    tile_size = scale_factor * VECTORS_PER_TILE_SIDE
    left, right, keys = tiles(
        queries, companies, "shard", ("query", "id"), samples, tile_size
    )
    return (
        left.groupBy(*keys)
        .cogroup(right.groupBy(*keys))
        .applyInArrow(search_tile, _hit_schema(queries, companies))
    )


def _filter_usable_queries(queries: DataFrame, key: str, vector_size: int) -> DataFrame:
    return queries.filter(is_valid_vector("embedding", vector_size)).select(
        F.col(key).alias("query"), "embedding"
    )


def _hit_schema(queries: DataFrame, companies: DataFrame) -> str:
    query_type = dict(queries.dtypes)["query"]
    company_id_type = dict(companies.dtypes)["id"]
    return f"query {query_type}, company_id {company_id_type}, candidate string, similarity double"


def _rank_hits(hits: DataFrame, key: str, count: int) -> DataFrame:
    top_hits = top_k_per_group(
        hits, ["query"], [F.desc("similarity"), "company_id"], count
    )
    return top_hits.select(
        F.col("query").alias(key), "rank", "company_id", "candidate", "similarity"
    )
