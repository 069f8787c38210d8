"""Tests for the vector index and name embedding search, using brute-force search as the reference."""

from collections import defaultdict

import numpy as np
import pytest

from exposurelink.jobs.indexes import (
    build_vector_index,
    embed_and_index,
    read_vector_index,
    sync_vector_index,
)
from exposurelink.operators import vector_index, vector_search
from exposurelink.operators.model_calls import EmbeddingModel
from exposurelink.operators.vector_index import ConvergenceWarning, build_index
from exposurelink.operators.vector_search import (
    find_approximate_neighbours,
    find_exact_neighbours,
)
from exposurelink.plans import resolution, search, search_sql, streams, streams_sql
from exposurelink.plans.shared_sql import rule_scores_sql
from exposurelink.sources.batches import SyncedTable, UpsertTable
from exposurelink.sources.datasets import create_scratch_store
from exposurelink.sources.workspace import materialize
from exposurelink.streaming.entities import sync_cell_vectors
from exposurelink.streaming.runs import read_file_stream
from tests import awkward
from tests.helpers import (
    assert_rows_equal,
    list_checkpoint_dirs,
    write_stream_file,
    make_df,
    get_physical_plan,
    publish,
    collect_sorted_rows,
    run_sql,
    stopping,
)

VECTOR_SIZE = 6
RANDOM_VECTORS = (
    np.random.default_rng(4).normal(size=(400, VECTOR_SIZE)).astype(np.float32)
)
INDEX_VECTORS = np.concatenate([RANDOM_VECTORS[:300], [RANDOM_VECTORS[0]] * 150])
QUERY_VECTORS = np.concatenate([RANDOM_VECTORS[300:], [RANDOM_VECTORS[0] * 2] * 50])


def l2_normalize(vectors):
    vectors = np.array(vectors, float)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_nearest_neighbors():
    return [
        (query_id, rank, company_id, f"Firm {company_id}", similarities[company_id])
        for query_id, similarities in enumerate(
            l2_normalize(QUERY_VECTORS) @ l2_normalize(INDEX_VECTORS).T
        )
        for rank, company_id in enumerate(
            np.argsort(-similarities.round(12), kind="stable")[:5], 1
        )
    ]


def assert_recall(actual_pairs, exact_neighbours):
    for min_similarity, min_recall in [(-1, 0.9), (0.9, 0.97)]:
        expected_pairs = {
            (query_id, company_id)
            for query_id, company_id, similarity in exact_neighbours
            if similarity >= min_similarity
        }
        assert (
            len(expected_pairs & set(actual_pairs))
            >= min_recall * len(expected_pairs)
            > 0
        )


def make_exhaustive_search(data_dir):
    sources = (("request_id", "master_entities"), ("id", "company_names"))
    tables = (
        run_sql(data_dir, f"SELECT {key}, v FROM {search_sql.usable_vectors(table)}")
        for key, table in sources
    )
    (request_ids, query_vectors), (company_ids, company_vectors) = (
        zip(*collect_sorted_rows(table)) for table in tables
    )
    company_vectors = l2_normalize(company_vectors)
    neighbours = []
    for request_id, query_vector in zip(request_ids, l2_normalize(query_vectors)):
        similarities = (company_vectors @ query_vector).round(12)
        top_indices = np.flatnonzero(similarities >= np.partition(similarities, -5)[-5])
        neighbours += [
            (request_id, company_ids[i], similarities[i])
            for i in sorted(top_indices, key=lambda i: -similarities[i])[:5]
        ]
    return neighbours


@pytest.fixture
def companies(spark):
    valid_rows = [
        (company_id, f"Firm {company_id}", vector)
        for company_id, vector in enumerate(INDEX_VECTORS.tolist())
    ]
    invalid_vectors = [
        [0.0] * VECTOR_SIZE,
        [1.0],
        *(
            [1.0] * (VECTOR_SIZE - 1) + [value]
            for value in (None, np.nan, np.inf, -np.inf)
        ),
        None,
    ]
    return make_df(
        spark,
        "company_names",
        valid_rows
        + [(-i, "Bad", vector) for i, vector in enumerate(invalid_vectors, 1)],
    )


@pytest.fixture
def queries(spark):
    return make_df(
        spark,
        "key int, embedding array<float>",
        [*enumerate(QUERY_VECTORS.tolist()), (-1, None)],
    )


@pytest.mark.parametrize(
    "max_broadcast_queries", [10_000, 0], ids=["broadcast", "tiled"]
)
def test_exact_search_matches_brute_force(
    monkeypatch, hot_keys, queries, companies, max_broadcast_queries
):
    monkeypatch.setattr(vector_search, "MAX_BROADCAST_QUERIES", max_broadcast_queries)
    assert_rows_equal(
        collect_sorted_rows(
            find_exact_neighbours(queries, "key", companies, vector_size=VECTOR_SIZE)
        ),
        brute_force_nearest_neighbors(),
    )


def test_probing_all_cells_across_regions_matches_brute_force(
    monkeypatch, hot_keys, queries, companies
):
    monkeypatch.setattr(vector_search, "CELLS_PER_SHARD", 4)
    monkeypatch.setattr(vector_index, "CELLS_PER_REGION", 5)
    index = build_index(companies, cell_count=20, vector_size=VECTOR_SIZE)
    assert index.regions.num_rows == 4
    assert collect_sorted_rows(index.cells, "cell_id", "size") == collect_sorted_rows(
        index.vectors.groupBy("cell_id").count()
    )
    assert_rows_equal(
        collect_sorted_rows(
            find_approximate_neighbours(queries, "key", index, probes=20)
        ),
        brute_force_nearest_neighbors(),
    )


def test_shard_size_and_pass_count_do_not_change_results(
    monkeypatch, hot_keys, queries, companies
):
    monkeypatch.setattr(vector_index, "CELLS_PER_REGION", 5)
    index = build_index(companies, cell_count=20, vector_size=VECTOR_SIZE)
    expected = collect_sorted_rows(
        find_approximate_neighbours(queries, "key", index, probes=3)
    )
    monkeypatch.setattr(vector_search, "CELLS_PER_SHARD", 1)
    monkeypatch.setattr(vector_search, "SHARD_COUNT", 8)
    monkeypatch.setattr(vector_index, "CENTRE_BYTES_PER_PASS", 300)
    assert (
        collect_sorted_rows(
            find_approximate_neighbours(queries, "key", index, probes=3)
        )
        == expected
    )
    assert_rows_equal(
        collect_sorted_rows(
            find_approximate_neighbours(queries, "key", index, probes=20)
        ),
        brute_force_nearest_neighbors(),
    )


def test_queries_are_not_replicated_per_probed_cell(monkeypatch, queries, companies):
    replica_counts = []
    original_tiles = vector_search.tiles

    def tiles_spy(probes_df, *args, **kwargs):
        replica_counts.append(probes_df.count())
        return original_tiles(probes_df, *args, **kwargs)

    monkeypatch.setattr(vector_search, "tiles", tiles_spy)
    monkeypatch.setattr(vector_search, "CELLS_PER_SHARD", 1)
    index = build_index(companies, cell_count=96, vector_size=VECTOR_SIZE)
    assert_rows_equal(
        collect_sorted_rows(
            find_approximate_neighbours(queries, "key", index, probes=96)
        ),
        brute_force_nearest_neighbors(),
    )
    assert 0 < sum(replica_counts) <= 16 * len(np.unique(QUERY_VECTORS, axis=0))


@pytest.mark.parametrize(
    "cells_per_shard", [1, 2], ids=["home shard first", "all shards at once"]
)
def test_queries_are_replicated_one_batch_at_a_time(
    monkeypatch, queries, companies, cells_per_shard
):
    replica_counts = []
    original_tiles = vector_search.tiles

    def tiles_spy(probes_df, *args, **kwargs):
        replica_counts.append(probes_df.count())
        return original_tiles(probes_df, *args, **kwargs)

    monkeypatch.setattr(vector_search, "tiles", tiles_spy)
    monkeypatch.setattr(vector_search, "CELLS_PER_SHARD", cells_per_shard)
    index = build_index(companies, cell_count=20, vector_size=VECTOR_SIZE)
    expected = collect_sorted_rows(
        find_approximate_neighbours(queries, "key", index, probes=8)
    )
    unbatched_counts = replica_counts.copy()
    replica_counts.clear()
    monkeypatch.setattr(vector_search, "QUERIES_PER_WAVE", 34)
    monkeypatch.setattr(vector_search, "WAVE_QUERIES_PER_CELL", 1)
    assert (
        collect_sorted_rows(
            find_approximate_neighbours(queries, "key", index, probes=8)
        )
        == expected
    )
    assert sum(replica_counts) == sum(unbatched_counts) and max(
        replica_counts
    ) < 0.6 * max(unbatched_counts)


def test_multi_region_index_retains_one_checkpointed_copy_of_vectors(
    spark, monkeypatch
):
    monkeypatch.setattr(vector_index, "CELLS_PER_REGION", 2)
    register_df = spark.range(20_000).selectExpr(
        "id", "'Firm' name", "array(float(sin(id)), float(cos(id))) embedding"
    )

    def measure_checkpoint_bytes(func):
        checkpoints_before = list_checkpoint_dirs(spark)
        result = func()
        return (
            sum(
                file.stat().st_size
                for directory in list_checkpoint_dirs(spark) - checkpoints_before
                for file in directory.glob("*")
            ),
            result,
        )

    single_copy_bytes, _ = measure_checkpoint_bytes(register_df.checkpoint)
    index_bytes, index = measure_checkpoint_bytes(
        lambda: build_index(register_df, cell_count=6, vector_size=2)
    )
    assert index.regions.num_rows == 2 and index.vectors.count() == 20_000
    assert index_bytes < 1.5 * single_copy_bytes


def test_build_index_warns_when_clustering_does_not_converge(monkeypatch, companies):
    monkeypatch.setattr(vector_index, "MAX_STEPS", 1)
    with pytest.warns(ConvergenceWarning):
        build_index(companies, vector_size=VECTOR_SIZE)


@pytest.mark.parametrize("data", ["sample_dir", "large_dir", "awkward_dir"])
def test_approximate_search_meets_recall_thresholds(request, spark, data):
    data_dir = request.getfixturevalue(data)
    actual_pairs = collect_sorted_rows(
        search.vector_search_approx(spark, data_dir), "request_id", "company_id"
    )
    assert_recall(actual_pairs, make_exhaustive_search(data_dir))


def test_reported_recall_matches_neighbour_lists(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    report = collect_sorted_rows(search.vector_search_recall(spark, data_dir))
    exact_neighbours = collect_sorted_rows(
        run_sql(data_dir, search_sql.VECTOR_SEARCH_EXACT), "lei", "rank", "company_id"
    )
    assert [
        (lei, *hit)
        for lei, exact_ids, _, _ in report
        for hit in enumerate(exact_ids, 1)
    ] == exact_neighbours
    assert all(
        recall == len({*exact_ids} & {*approx_ids}) / 5
        for _, exact_ids, approx_ids, recall in report
    )
    assert np.mean([row[3] for row in report]) >= 0.9


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_cells_form_compact_clusters(spark, data_root, scale):
    data_dir = str(data_root / scale)
    ids, cell_ids, distances = map(
        np.array, zip(*collect_sorted_rows(search.vector_index_cells(spark, data_dir)))
    )
    embeddings = dict(
        collect_sorted_rows(
            run_sql(data_dir, "SELECT id, embedding FROM company_names")
        )
    )
    assert list(ids) == [
        key
        for key, vector in embeddings.items()
        if len(vector or []) == 32 and any(vector)
    ]
    assert distances == pytest.approx(
        assert_compact_clusters(
            l2_normalize([embeddings[key] for key in ids]), cell_ids
        ),
        abs=1e-9,
    )


def assert_compact_clusters(points, cell_ids):
    """Assert that the cells (at most 64) are converged and compact. Return each point's distance to its centroid."""
    assert 0 <= cell_ids.min() <= cell_ids.max() < 64
    unique_cell_ids, cell_indices = np.unique(cell_ids, return_inverse=True)
    centroid_distances = np.array(
        [
            np.linalg.norm(points - points[cell_ids == cell_id].mean(axis=0), axis=1)
            for cell_id in unique_cell_ids
        ]
    )
    distances = centroid_distances[cell_indices, np.arange(len(points))]
    assert np.mean(centroid_distances.argmin(axis=0) == cell_indices) >= 0.9
    assert (distances**2).sum() <= 0.7 * ((points - points.mean(axis=0)) ** 2).sum()
    return distances


def test_stored_index_colocates_identical_vectors_and_pushes_down_cell_filter(
    spark, awkward_dir
):
    index = build_vector_index(
        create_scratch_store(spark, awkward_dir, "company_names"), cell_count=64
    )
    assignments = {
        (tuple(vector), cell_id)
        for vector, cell_id in collect_sorted_rows(
            index.vectors, "embedding", "cell_id"
        )
    }
    assert len(assignments) == len(dict(assignments))
    assert collect_sorted_rows(index.cells, "cell_id", "size") == collect_sorted_rows(
        index.vectors.groupBy("cell_id").count()
    )
    assert "EqualTo(cell_id,3)" in get_physical_plan(
        index.vectors.filter("cell_id = 3")
    )


def test_sync_applies_register_changes_and_preserves_centroids(
    store, companies, queries
):
    stale_rows = [
        (company_id, "Old name", vector)
        for company_id, vector in enumerate(INDEX_VECTORS[:200].tolist())
    ]
    publish(
        store,
        "company_names",
        [
            *stale_rows,
            (200, "Moves", [1.0] * VECTOR_SIZE),
            (999, "Leaves", QUERY_VECTORS[0].tolist()),
        ],
    )
    initial_index = sync_vector_index(store, vector_size=VECTOR_SIZE)
    centroids = collect_sorted_rows(initial_index.cells, "cell_id", "mean")
    assignments = collect_sorted_rows(initial_index.vectors, "id", "cell_id")
    store.publish("company_names", companies)
    synced_index = sync_vector_index(store, vector_size=VECTOR_SIZE)
    assert collect_sorted_rows(synced_index.cells, "cell_id", "mean") == centroids
    assert (
        collect_sorted_rows(synced_index.vectors, "id", "cell_id")[:200]
        == assignments[:200]
    )
    assert (
        len(
            {
                cell_id
                for key, cell_id in collect_sorted_rows(
                    synced_index.vectors, "id", "cell_id"
                )
                if key == 0 or key >= 300
            }
        )
        == 1
    )
    assert (
        sync_vector_index(store, vector_size=VECTOR_SIZE).vectors.inputFiles()
        == synced_index.vectors.inputFiles()
    )
    assert collect_sorted_rows(
        synced_index.cells, "cell_id", "size"
    ) == collect_sorted_rows(synced_index.vectors.groupBy("cell_id").count())
    assert_rows_equal(
        collect_sorted_rows(
            find_approximate_neighbours(queries, "key", synced_index, probes=99)
        ),
        brute_force_nearest_neighbors(),
    )


def test_embed_and_index_cleans_up_checkpoints(spark, store, companies):
    register_df = materialize(companies)
    store.publish("company_names", register_df)
    checkpoints_before = list_checkpoint_dirs(spark)
    index = embed_and_index(
        store,
        EmbeddingModel(
            lambda names: [[len(name), 1.0] for name in names], vector_size=2
        ),
    )
    assert list_checkpoint_dirs(spark) <= checkpoints_before
    assert collect_sorted_rows(index.vectors, "id", "name") == collect_sorted_rows(
        register_df, "id", "name"
    )


def test_sync_recovers_from_rebuild_interrupted_between_table_writes(store, companies):
    store.publish("company_names", companies)
    build_vector_index(store, cell_count=9, vector_size=VECTOR_SIZE)
    with stopping(SyncedTable, "replace"):
        build_vector_index(store, cell_count=1, vector_size=VECTOR_SIZE)
    assert read_vector_index(store) is None
    index = sync_vector_index(store, vector_size=VECTOR_SIZE)
    assert collect_sorted_rows(index.cells, "cell_id", "size") == collect_sorted_rows(
        index.vectors.groupBy("cell_id").count()
    )
    assert index.vectors.count() == len(INDEX_VECTORS)


def test_streamed_changes_are_searchable_after_batch_replay(
    spark, awkward_dir, tmp_path
):
    store = create_scratch_store(
        spark, awkward_dir, "company_names", "company_change_vectors"
    )
    build_vector_index(store, cell_count=5)
    changes_df = read_file_stream(spark, str(tmp_path), "company_changes")
    write_stream_file(tmp_path, "company_changes", awkward.CHANGES[:7])
    with stopping(UpsertTable, "upsert", afterwards=True):
        sync_cell_vectors(store, changes_df)
    write_stream_file(tmp_path, "company_changes", awkward.CHANGES[5:])
    files = sorted(sync_cell_vectors(store, changes_df).inputFiles())
    assert sorted(sync_cell_vectors(store, changes_df).inputFiles()) == files

    actual = sync_vector_index(store).vectors.toArrow()
    expected = run_sql(awkward_dir, streams_sql.SYNCED_VECTORS)
    assert collect_sorted_rows(actual, *expected.column_names) == collect_sorted_rows(
        expected
    )
    assignments = {
        (tuple(vector), cell_id)
        for vector, cell_id in collect_sorted_rows(actual, "embedding", "cell_id")
    }
    assert len(assignments) == len(dict(assignments))


def test_cells_remain_compact_after_sync(spark, sample_dir):
    synced_table = streams.vector_index_sync(spark, sample_dir).toArrow()
    assert collect_sorted_rows(
        synced_table.drop_columns("cell_id")
    ) == collect_sorted_rows(run_sql(sample_dir, streams_sql.SYNCED_VECTORS))
    assert_compact_clusters(
        l2_normalize(synced_table["embedding"].to_pylist()),
        synced_table["cell_id"].to_numpy(),
    )


def test_vector_resolution_applies_scoring_rules_to_neighbours(spark, awkward_dir):
    resolved_rows = resolution.entity_resolution_by_vector(spark, awkward_dir).collect()
    exact_neighbours = make_exhaustive_search(awkward_dir)
    assert sorted((row.request_id, row.master_entity) for row in resolved_rows) == list(
        enumerate(awkward.REQUESTED_NAMES)
    )
    assert_recall(
        [
            (row.request_id, company_id)
            for row in resolved_rows
            for company_id in row.candidate_ids
        ],
        exact_neighbours,
    )

    cross_join_sql = "(SELECT request_id, master_entity, id, name AS candidate FROM master_entities, company_names)"
    scores = defaultdict(dict)
    for request_id, company_id, score in collect_sorted_rows(
        run_sql(awkward_dir, rule_scores_sql(cross_join_sql)),
        "request_id",
        "id",
        "score",
    ):
        scores[request_id][company_id] = score
    for row in resolved_rows:
        request_scores = scores[row.request_id]
        best_id = max(row.candidate_ids, key=request_scores.get, default=None)
        if row.request_id not in {hit[0] for hit in exact_neighbours}:
            assert (row.status, row.best_match, row.score, row.candidate_ids) == (
                "error",
                "error",
                0,
                [],
            )
        elif request_scores[best_id] > 1:
            assert (row.status, row.company_id, row.score) == (
                "matched",
                best_id,
                request_scores[best_id],
            )
        else:
            assert (row.status, row.company_id, row.score) == ("no_matching", None, 1)
    assert {row.status for row in resolved_rows} == {"error", "matched", "no_matching"}


@pytest.mark.parametrize(
    "query",
    [
        search.vector_index_cells,
        search.vector_search_approx,
        search.vector_search_recall,
        resolution.entity_resolution_by_vector,
        streams.vector_index_sync,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
