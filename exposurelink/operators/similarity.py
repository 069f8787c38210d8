"""Similarity joins and top-k search over the n-gram sets of names."""

from collections.abc import Callable, Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposurelink.operators.blocking import PrefixFilterBlocker
from exposurelink.operators.gram_math import (
    SLACK,
    GramSets,
    Postings,
    Tile,
    filter_leading_postings,
    prune_stored_names,
)
from exposurelink.operators.joins import PrepartitionedTable, sample_for_skew, tiles
from exposurelink.operators.name_packs import group_by_shard, pack_names, unpack_names
from exposurelink.sources.workspace import materialize

NAMES_PER_BATCH = 8192

# Maximum number of names a search buffers before packing them by shard.
NAMES_PER_PACKING = 32_768

# Signatures are partitioned into roughly one shard per GRAMS_PER_SHARD stored n-grams. A task compares the names
# in one shard, or in one tile of it if either side exceeds NAMES_PER_TILE_SIDE.
GRAMS_PER_SHARD = 50_000
NAMES_PER_TILE_SIDE = 150_000

# The next two thresholds affect the execution plan, not the result. At or above this many stored n-grams, blocking
# on n-gram pairs saves enough comparisons to outweigh the cost of the extra signatures.
GRAM_PAIRS_FROM = 500_000_000

# Names with at least this many candidates get a pre-pass (``scouting``) to find a lower bound on their top-k scores.
SCOUTING_FROM = 20_000


class SimilarityJoin:
    """Find the ``names`` whose n-gram similarity to other names is at least ``threshold``.

    ``names`` must have a unique ``id`` and a non-null ``norm_name``, and should be materialized. Each name is
    shuffled once to every shard that holds one of its signatures. Candidate pairs are pruned and scored within
    the shard, and only the pair data needed for the result is shuffled.
    """

    def __init__(self, names: DataFrame, threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError(
                f"threshold must be above 0 and at most 1, not {threshold}"
            )
        self._names = names
        self._threshold = float(threshold)
        self._blocking = PrefixFilterBlocker(names)
        self._has_pairs = self._blocking.gram_count >= GRAM_PAIRS_FROM
        self._shard_count = self._blocking.gram_count // GRAMS_PER_SHARD + 1

    def pairs_within(self) -> DataFrame:
        """Return each unordered pair of similar names once, as structs ``a`` and ``b`` with their ``similarity``."""
        threshold = self._threshold
        columns = self._names.columns
        row_type = self._names.schema.simpleString()
        signature_fn = self._blocking.signatures

        def compare(asked: pa.Table, stored: pa.Table) -> pa.Table:
            ids = np.concatenate([asked["id"], stored["id"]])
            left, right, scores = Tile(asked, stored, signature_fn).similar_pairs(
                ids, threshold
            )
            a, b = (side.select(columns).to_struct_array() for side in (asked, stored))
            return pa.table(
                {"a": a.take(left), "b": b.take(right), "similarity": scores}
            )

        # The shorter name of a pair probes with only its prefix signatures. Its length bounds its n-gram count.
        probe_filter = F.array_min("skipped") <= F.length("norm_name") * (
            (1 - threshold) / (1 + threshold) + SLACK
        )
        return self._within(
            compare, f"a {row_type}, b {row_type}, similarity double", probe_filter
        ).distinct()

    def spanning_links(self) -> DataFrame:
        """Return O(n) id edges ``(a, b)`` that form the same connected components as all similar pairs."""
        threshold = self._threshold
        signature_fn = self._blocking.signatures

        def compare(asked: pa.Table, stored: pa.Table) -> pa.Table:
            ids = np.concatenate([asked["id"], stored["id"]])
            edges = Tile(asked, stored, signature_fn).spanning_links(ids, threshold)
            return pa.table(list(edges), ["a", "b"])

        return self._within(compare, "a bigint, b bigint", F.lit(True))

    def _within(
        self, compare: Callable, schema: str, probe_filter: Column
    ) -> DataFrame:
        postings = materialize(self._post(self._names, self._has_pairs))
        join_sides = postings.filter(probe_filter), postings.toDF(*postings.columns)
        tiled = tiles(
            *join_sides, "shard", ("norm_name", "id"), rows_per_side=NAMES_PER_TILE_SIDE
        )
        return _in_tiles(*tiled, compare, schema)

    def _post(self, names: DataFrame, by_pairs: bool) -> DataFrame:
        """Return one row per name and ``shard``, with its ``signatures`` there and their ``skipped`` n-gram counts."""
        generate_postings = self._signing(NAMES_PER_BATCH, by_pairs)
        shard_count = self._shard_count

        def shard_postings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                group_by_shard(chunk, postings, shard_count)
                for chunk, postings in generate_postings(batches)
            )

        postings_ddl = "shard bigint, signatures array<bigint>, skipped array<bigint>"
        return names.mapInArrow(
            shard_postings, f"{names.schema.toNullable().toDDL()}, {postings_ddl}"
        )

    def _signing(
        self,
        chunk_size: int,
        by_pairs: bool,
        keep_single: bool = False,
        min_crowd: int = 0,
    ) -> Callable:
        """Return a function that rebatches names into chunks of up to ``chunk_size``, each with its postings.

        A name whose ``floor`` exceeds the threshold needs few signatures, so it uses only single n-grams. If
        ``min_crowd`` is set, postings are emitted only for names with at least that many candidates.
        """
        blocker = self._blocking
        threshold = self._threshold
        batch_size = NAMES_PER_BATCH

        def compute_postings(batch: pa.RecordBatch, row_offset: int) -> Postings:
            grams = GramSets(batch["norm_name"])
            min_scores = (
                batch["floor"].to_numpy()
                if "floor" in batch.schema.names
                else np.full(len(batch), threshold)
            )
            postings = blocker.sign(
                grams, min_scores, by_pairs & (min_scores == threshold), keep_single
            )
            if min_crowd:
                postings = postings.take(
                    (blocker.crowds(grams, min_scores) >= min_crowd)[postings.rows]
                )
            return postings._replace(rows=postings.rows + row_offset)

        def build_chunk(
            buffer: list[pa.RecordBatch],
        ) -> tuple[pa.RecordBatch, Postings]:
            postings = map(compute_postings, buffer, np.cumsum([0, *map(len, buffer)]))
            return pa.concat_batches(buffer), Postings(
                *map(np.concatenate, zip(*postings))
            )

        def generate_postings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[pa.RecordBatch, Postings]]:
            buffer = []
            for batch in (
                part
                for input_batch in batches
                for part in pa.table(input_batch).to_batches(batch_size)
            ):
                if buffer and sum(map(len, buffer)) + len(batch) > chunk_size:
                    yield build_chunk(buffer)
                    buffer = []
                buffer.append(batch)
            if buffer:
                yield build_chunk(buffer)

        return generate_postings


class NearestNameSearch(SimilarityJoin):
    """Find the ``count`` most similar stored names for each query. ``names`` must also have a ``name`` column.

    The search is exact for hits at or above the threshold. Stored names are indexed and shuffled once for all
    searches, and each query's hits are independent of the other queries in the batch.
    """

    def __init__(self, names: DataFrame, count: int, threshold: float):
        super().__init__(names, threshold)
        self._count = count

    def hits(self, queries: DataFrame) -> DataFrame:
        """Return the ranked ``hits`` of each distinct ``norm_name`` that has any. ``queries`` should be materialized.

        In a cluster of similar names, nearly every pair meets the threshold. For queries with many candidates, a
        pre-pass therefore scores the most promising ones, and the k-th best score is the full search's lower bound.
        """
        min_score = F.lit(self._threshold)
        prepass_queries = materialize(
            self._pack(
                queries.withColumn("floor", min_score),
                by_pairs=False,
                min_crowd=SCOUTING_FROM,
            )
        )
        if not prepass_queries.isEmpty():
            kth_score = F.get("hits", self._count - 1)["similarity"]
            queries = queries.join(
                self._best(prepass_queries, scouting=True).filter(
                    kth_score >= self._threshold
                ),
                "norm_name",
                "left",
            )
            min_score = F.coalesce(kth_score, min_score)
        packed_queries = materialize(
            self._pack(
                queries.select("norm_name", min_score.alias("floor")), self._has_pairs
            )
        )
        return self._best(packed_queries)

    @cached_property
    def _stored(self) -> PrepartitionedTable:
        pack = partial(self._pack, by_pairs=self._has_pairs, keep_single=True)
        sample = _explode_pack_shards(pack(sample_for_skew(self._names)))
        return PrepartitionedTable(
            pack(self._names), "shard", "id", sample, NAMES_PER_TILE_SIDE
        )

    def _pack(
        self,
        names: DataFrame,
        by_pairs: bool,
        keep_single: bool = False,
        min_crowd: int = 0,
    ) -> DataFrame:
        """Build the rows of ``_post`` packed into arrays, since per-row overhead dominates the shuffle cost.

        Set ``keep_single`` for stored names. The small pre-pass subset is packed again and flagged ``for_scouts``.
        """
        generate_postings = self._signing(
            NAMES_PER_BATCH if by_pairs else NAMES_PER_PACKING,
            by_pairs,
            keep_single,
            min_crowd,
        )
        shard_count = self._shard_count
        name_count = self._blocking.name_count

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk, postings in generate_postings(batches):
                yield pack_names(chunk, postings, shard_count, for_scouts=False)
                if keep_single:
                    yield pack_names(
                        chunk,
                        filter_leading_postings(postings, len(chunk) / name_count),
                        shard_count,
                        for_scouts=True,
                    )

        arrays_ddl = ", ".join(f"{name} array<{dtype}>" for name, dtype in names.dtypes)
        postings_ddl = "shard bigint, counts array<int>, signatures array<bigint>, skipped array<int>, for_scouts boolean"
        return names.mapInArrow(pack_batches, f"{arrays_ddl}, {postings_ddl}")

    def _best(self, asked: DataFrame, scouting: bool = False) -> DataFrame:
        """Return the top ``hits`` for each packed query.

        A full search on single n-grams finds each pair under its rarest shared n-gram, so only that shard emits it.
        """
        count = self._count
        blocker = self._blocking
        shard_count = self._shard_count
        deduplicate_pairs = not (scouting or self._has_pairs)

        def compare(asked: pa.Table, stored: pa.Table) -> pa.Table:
            shard = asked["shard"][0].as_py()
            asked = unpack_names(asked, "norm_name", "floor")
            stored = prune_stored_names(
                asked, unpack_names(stored, "id", "name", "norm_name"), scouting
            ).sort_by("id")
            if not stored.num_rows:
                return pa.table({})
            tile = Tile(asked, stored, blocker.signatures)
            left, right, scores = tile.best_partners(
                asked["floor"].to_numpy(), count, scouting
            )
            if deduplicate_pairs:
                owned_by_shard = (
                    tile.least_shared(left, right, blocker.signatures) % shard_count
                    == shard
                )
                left, right, scores = (
                    left[owned_by_shard],
                    right[owned_by_shard],
                    scores[owned_by_shard],
                )
            matches = {name: stored[name].take(right) for name in ("id", "name")}
            return pa.table(
                {
                    "norm_name": asked["norm_name"].take(left),
                    **matches,
                    "similarity": scores,
                }
            )

        schema = f"norm_name string, id {dict(self._names.dtypes)['id']}, name string, similarity double"
        sorted_hits = F.sort_array(
            F.collect_set(F.struct(-F.col("similarity"), "id", "name", "similarity"))
        )
        ranked_hits = F.transform(
            F.slice(sorted_hits, 1, count),
            lambda hit, index: F.struct(
                (index + 1).alias("rank"),
                hit["id"].alias("company_id"),
                hit["name"].alias("candidate"),
                hit["similarity"].alias("similarity"),
            ),
        )
        asked, stored, keys = self._stored.tiles(
            asked, "norm_name", _explode_pack_shards(sample_for_skew(asked))
        )
        scored_pairs = _in_tiles(
            asked, stored.filter(F.col("for_scouts") == scouting), keys, compare, schema
        )
        return scored_pairs.groupBy("norm_name").agg(ranked_hits.alias("hits"))


def _explode_pack_shards(packs: DataFrame) -> DataFrame:
    """Explode packs to one row per name, since tile size limits are measured in names."""
    return packs.filter(~F.col("for_scouts")).select("shard", F.explode("counts"))


def _in_tiles(
    asked: DataFrame, stored: DataFrame, keys: list[str], compare: Callable, schema: str
) -> DataFrame:
    def compare_if_nonempty(left: pa.Table, right: pa.Table) -> pa.Table:
        return (
            compare(left, right) if left.num_rows and right.num_rows else pa.table({})
        )

    return (
        asked.groupBy(*keys)
        .cogroup(stored.groupBy(*keys))
        .applyInArrow(compare_if_nonempty, schema)
    )
