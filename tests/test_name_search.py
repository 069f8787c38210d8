"""Tests for fuzzy name search and clustering, checked against brute-force pairwise comparison."""

import itertools
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from exposurelink.operators import components, gram_counts, gram_math
from exposurelink.operators import similarity as joining
from exposurelink.operators.components import connected_components
from exposurelink.operators.duplicates import cluster_names, find_near_duplicates
from exposurelink.operators.name_search import NameSearch, index_names
from exposurelink.plans import search, search_sql
from tests import awkward
from tests.helpers import (
    assert_rows_equal,
    assert_tables_equal,
    make_df,
    collect_sorted_rows,
    run_sql,
)


def norm(name):
    legal_forms = {"inc", "llc", "ltd", "plc", "group", "ag", "gmbh", "sa", "corp"}
    return " ".join(
        word
        for word in re.findall(r"[^\W_]+", (name or "").lower())
        if word not in legal_forms
    )


def grams(name):
    text = f" {norm(name)} "
    return {text[start : start + 3] for start in range(len(text) - 2)}


def similarity(left, right):
    return len(left & right) / max(len(left | right), 1)


def generate_similar_names(seed, count):
    """Generate names of varying length, using few syllables so that many pairs score near any threshold."""
    rng = random.Random(seed)
    syllables = ["ka", "ro", "min", "a", " ", "ex", "tul", " bank"]
    short_names = [
        "".join(rng.choices(syllables, k=rng.randint(1, 9))) for _ in range(count)
    ]
    long_names = [
        " ".join(f"w{i * 7919}" for i in range(rng.randint(12, 40))) for _ in range(8)
    ]
    return short_names + long_names


@pytest.fixture(params=["single grams", "single grams, tiled", "gram pairs, tiled"])
def any_join_size(request, monkeypatch):
    if "tiled" in request.param:
        request.getfixturevalue("large_join")
    monkeypatch.setattr(
        joining, "GRAM_PAIRS_FROM", 0 if "pairs" in request.param else 10**9
    )


@pytest.fixture
def large_join(hot_keys, monkeypatch):
    """Force small inputs through every large-join code path: sharding, tiling, batching, pre-pass and gram pairs."""
    for name, value in dict(
        GRAMS_PER_SHARD=2500,
        NAMES_PER_TILE_SIDE=250,
        SCOUTING_FROM=99,
        GRAM_PAIRS_FROM=0,
    ).items():
        monkeypatch.setattr(joining, name, value)
    monkeypatch.setattr(gram_math, "PAIRS_PER_STEP", 500)


def test_search_matches_brute_force(spark, any_join_size):
    names = list(
        enumerate(generate_similar_names(1, 400) + awkward.NAMES + ["Karo Bank"] * 200)
    )
    queries = list(
        enumerate(
            generate_similar_names(2, 150)
            + awkward.REQUESTED_NAMES
            + ["karo bank"] * 80
        )
    )
    searcher = NameSearch(
        index_names(make_df(spark, "id bigint, name string", names)), count=7
    )
    hits = searcher.with_hits(
        make_df(spark, "request_id bigint, master_entity string", queries)
    )

    corpus = [(company_id, name, grams(name)) for company_id, name in names]
    expected = []
    for request_id, text in queries:
        query_grams = grams(text)
        ranked = sorted(
            (-similarity(query_grams, name_grams), company_id, name)
            for company_id, name, name_grams in corpus
        )[:7]
        expected += [
            (request_id, rank, *hit[1:], -hit[0])
            for rank, hit in enumerate(ranked, 1)
            if hit[0] <= -0.5
        ]
    assert_rows_equal(
        collect_sorted_rows(hits.selectExpr("request_id", "inline(hits)")), expected
    )


def test_wide_search_finds_low_similarity_hits_among_many_weaker_candidates(
    spark, any_join_size
):
    names = list(enumerate(generate_similar_names(6, 900)))
    queries = list(enumerate(f"{name} zu" for name in generate_similar_names(7, 80)))
    searcher = NameSearch.wide(
        index_names(make_df(spark, "id bigint, name string", names))
    )
    hits = searcher.with_hits(
        make_df(spark, "request_id bigint, master_entity string", queries)
    )

    corpus = [(company_id, name, grams(name)) for company_id, name in names]
    expected = []
    for request_id, text in queries:
        query_grams = grams(text)
        ranked = sorted(
            (-similarity(query_grams, name_grams), company_id, name)
            for company_id, name, name_grams in corpus
        )[:5]
        expected += [
            (request_id, rank, *hit[1:], -hit[0])
            for rank, hit in enumerate(ranked, 1)
            if hit[0] <= -0.3
        ]
    assert_rows_equal(
        collect_sorted_rows(hits.selectExpr("request_id", "inline(hits)")), expected
    )


def test_candidate_pairs_grow_subquadratically_for_fund_series(spark, monkeypatch):
    pair_count = spark.sparkContext.accumulator(0)
    original_bounds = gram_math.Tile._bounds

    def spy_bounds(tile, left, right):
        pair_count.add(len(left))
        return original_bounds(tile, left, right)

    def count_compared_pairs(size):
        names = [
            (i, f"Northwind Global Opportunities Fund Series {i}") for i in range(size)
        ]
        names_df = make_df(spark, "id bigint, name string", names)
        before_search = pair_count.value
        queries = names_df.filter("id % 2 = 0").toDF("request_id", "master_entity")
        hits = dict(
            collect_sorted_rows(
                NameSearch(index_names(names_df)).with_candidates(queries),
                "request_id",
                "candidate_ids",
            )
        )
        corpus_grams = [grams(name) for _, name in names]
        after_search = pair_count.value
        for request_id in range(0, size, 98):
            assert (
                hits[request_id]
                == sorted(
                    range(size),
                    key=lambda row: -similarity(
                        corpus_grams[request_id], corpus_grams[row]
                    ),
                )[:5]
            )
        assert set(
            collect_sorted_rows(cluster_names(names_df), "cluster_id", "cluster_size")
        ) == {(0, size)}
        return after_search - before_search, pair_count.value - after_search

    monkeypatch.setattr(gram_math.Tile, "_bounds", spy_bounds)
    assert all(
        0 < large < 3 * small
        for small, large in zip(count_compared_pairs(2000), count_compared_pairs(4000))
    )


def make_single_signature_postings(norm_names):
    return pa.table(
        {
            "norm_name": norm_names,
            "signatures": [[7]] * len(norm_names),
            "skipped": [[0]] * len(norm_names),
        }
    )


@pytest.mark.parametrize("threshold", [0.3, 0.5, 1.0])
def test_long_posting_list_search_is_exact_without_enumerating_all_pairs(
    monkeypatch, threshold
):
    pair_counts = []
    original_bounds = gram_math.Tile._bounds
    monkeypatch.setattr(
        gram_math.Tile,
        "_bounds",
        lambda tile, a, b: pair_counts.append(len(a)) or original_bounds(tile, a, b),
    )
    queries, corpus = (
        [*filter(None, map(norm, generate_similar_names(seed, size)))]
        for seed, size in [(8, 450), (9, 2500)]
    )
    min_scores = np.minimum(threshold + np.arange(len(queries)) % 3 / 10, 1)
    actual = gram_math.Tile(
        make_single_signature_postings(queries), make_single_signature_postings(corpus)
    ).best_partners(min_scores, 5)

    corpus, expected = list(map(grams, corpus)), []
    for query_idx, query_grams in enumerate(map(grams, queries)):
        ranked = sorted(
            (-similarity(query_grams, name_grams), row)
            for row, name_grams in enumerate(corpus)
        )[:5]
        expected += [
            (query_idx, row, -score)
            for score, row in ranked
            if -score >= min_scores[query_idx]
        ]
    assert list(zip(*actual)) == expected
    assert sum(pair_counts) < len(queries) * len(corpus) / 100


def test_candidates_with_too_few_remaining_grams_are_pruned(monkeypatch):
    candidate_counts = []
    original_counted = gram_math.Tile._counted

    def spy_counted(tile, queries, corpus, starts, ends, min_scores):
        candidate_counts.append((ends - starts).clip(0).sum())
        return original_counted(tile, queries, corpus, starts, ends, min_scores)

    monkeypatch.setattr(gram_math.Tile, "_counted", spy_counted)
    corpus = [f"karo bank{suffix}" for suffix in ("", " of exmin") for _ in range(5000)]
    queries = pa.table(
        {"norm_name": ["zuv karo bank"], "signatures": [[7]], "skipped": [[4]]}
    )
    _, matches, scores = gram_math.Tile(
        queries, make_single_signature_postings(corpus)
    ).best_partners(np.array([0.5]), 5)
    assert list(zip(matches, scores)) == [(row, 9 / 13) for row in range(5)]
    assert sum(candidate_counts) == 5000


def generate_dissimilar_names(seed, count, suffixes=("",)):
    """Generate names with very few similar pairs. More syllable ``suffixes`` make each gram rarer."""
    rng = random.Random(seed)
    syllables = list(
        map(
            "".join,
            itertools.product(
                "bdfgklmprstvz", ("a", "e", "io", "ou", "yn", "el"), suffixes
            ),
        )
    )
    return ["".join(rng.choices(syllables, k=rng.randint(6, 12))) for _ in range(count)]


@pytest.fixture
def rows_sent(spark, monkeypatch):
    """Capture the tiled join's inputs and output for the pre-pass and main pass of a search over 6,000 names."""
    captured = []
    original_in_tiles = joining._in_tiles

    def spy_in_tiles(queries, corpus, *args):
        matches = original_in_tiles(queries, corpus, *args)
        captured.append(
            {
                "asked": queries.toArrow(),
                "stored": corpus.toArrow(),
                "found": matches.toArrow(),
            }
        )
        return matches

    monkeypatch.setattr(joining, "_in_tiles", spy_in_tiles)
    monkeypatch.setattr(joining, "SCOUTING_FROM", 1)
    names_df = make_df(
        spark,
        "id bigint, name string",
        list(enumerate(generate_dissimilar_names(12, 6000))),
    )
    queries = names_df.filter("id < 1000").toDF("request_id", "master_entity")
    hits = collect_sorted_rows(
        NameSearch(index_names(names_df)).with_candidates(queries),
        "request_id",
        "candidate_ids",
    )
    assert [ids[0] for _, ids in hits] == list(range(1000))
    return captured


def test_search_shuffles_few_rows(rows_sent):
    pre_pass, main_pass = rows_sent
    assert len(main_pass["stored"]) < 600 and len(main_pass["asked"]) < 100
    posting_counts = [
        len(step["stored"]["signatures"].combine_chunks().flatten())
        for step in (pre_pass, main_pass)
    ]
    assert posting_counts[0] < posting_counts[1] / 2
    pairs = list(
        zip(*main_pass["found"].select(["norm_name", "id"]).to_pydict().values())
    )
    assert len(pairs) == len(set(pairs))


def test_full_overlap_count_runs_only_for_queries_with_many_candidates(monkeypatch):
    query_counts = []
    original_matches = gram_counts.GramBitmapBlock.matches

    def spy_matches(block, gram_ids, min_overlaps):
        query_counts.append(len(min_overlaps))
        return original_matches(block, gram_ids, min_overlaps)

    monkeypatch.setattr(gram_counts.GramBitmapBlock, "matches", spy_matches)
    corpus = [*generate_dissimilar_names(13, 2000, "chjmnqrswxz"), "a", "ab", "abc"]
    queries = [
        name[: len(name) * (5 + row % 6) // 10] for row, name in enumerate(corpus[:200])
    ] + ["a", "abc", "abcd"]
    tile = gram_math.Tile(
        make_single_signature_postings(queries), make_single_signature_postings(corpus)
    )
    actual = tile.best_partners(np.full(len(queries), 0.5), 5)

    corpus, expected = list(map(grams, corpus)), []
    for query_idx, query_grams in enumerate(map(grams, queries)):
        ranked = sorted(
            (-similarity(query_grams, name_grams), row)
            for row, name_grams in enumerate(corpus)
        )[:5]
        expected += [(query_idx, row, -score) for score, row in ranked if -score >= 0.5]
    assert list(zip(*actual)) == expected
    assert sum(query_counts) < len(queries) / 2


def signature_of(hashes):
    return hashes % (1 << 48)


def make_prefix_postings(norm_names, threshold):
    """Build an inverted index that maps each prefix signature to a table of its postings."""
    gram_sets = gram_math.GramSets(pa.array(norm_names))
    posting_lists = {}
    for row, signatures in enumerate(
        np.split(gram_sets.values(signature_of), np.cumsum(gram_sets.sizes)[:-1])
    ):
        for skipped, signature in enumerate(
            sorted(signatures)[: len(signatures) - int(len(signatures) * threshold) + 1]
        ):
            posting = {
                "row": row,
                "norm_name": norm_names[row],
                "signatures": [signature],
                "skipped": [skipped],
            }
            posting_lists.setdefault(signature, []).append(posting)
    return {
        signature: pa.Table.from_pylist(postings)
        for signature, postings in posting_lists.items()
    }


@pytest.mark.parametrize("threshold", [0.3, 0.5])
def test_ignoring_skipped_grams_reduces_lookups_without_losing_hits(
    monkeypatch, threshold
):
    lookup_counts = []
    original_shortlist = gram_counts.GramBitmapBlock.shortlist
    queries, corpus = (
        [*filter(None, map(norm, generate_similar_names(seed, size)))]
        for seed, size in [(14, 200), (15, 1500)]
    )
    query_postings, corpus_postings = (
        make_prefix_postings(norm_names, threshold) for norm_names in (queries, corpus)
    )

    def spy_shortlist(block, gram_ids, ends):
        lookup_counts.append(np.count_nonzero(block._line_of[gram_ids]))
        return original_shortlist(block, gram_ids, ends)

    def run_search(*tile_args):
        lookup_counts.clear()
        hits = [set() for _ in queries]
        for signature in query_postings.keys() & corpus_postings.keys():
            left = query_postings[signature]
            right = corpus_postings[signature]
            matches = gram_math.Tile(left, right, *tile_args).best_partners(
                np.full(len(left), threshold), 5
            )
            for left_idx, right_idx, score in zip(*matches):
                hits[left["row"][left_idx].as_py()].add(
                    (-score, right["row"][right_idx].as_py())
                )
        return [sorted(query_hits)[:5] for query_hits in hits], sum(lookup_counts)

    monkeypatch.setattr(gram_counts.GramBitmapBlock, "shortlist", spy_shortlist)
    hits, total_lookups = run_search(signature_of)
    corpus_grams = list(map(grams, corpus))
    for actual, query_grams in zip(hits, map(grams, queries)):
        ranked = sorted(
            (-similarity(query_grams, name_grams), row)
            for row, name_grams in enumerate(corpus_grams)
        )[:5]
        assert actual == [hit for hit in ranked if -hit[0] >= threshold]
    assert 0 < total_lookups < 0.8 * run_search()[1]


def test_full_tile_peak_memory_per_character_is_bounded():
    norm_names = [
        f"northwind global opportunities fund series {i} accumulating shares"
        for i in range(40_000)
    ]
    queries = make_single_signature_postings(norm_names[:10])
    corpus = make_single_signature_postings(norm_names)
    tracemalloc.start()
    try:
        gram_math.Tile(queries, corpus).best_partners(np.full(10, 0.5), 5)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 20 * sum(map(len, norm_names))


def measure_tile_memory(queries, corpus):
    postings = make_single_signature_postings(queries), make_single_signature_postings(
        corpus
    )
    tracemalloc.start()
    try:
        return (gram_math.Tile(*postings), tracemalloc.get_traced_memory()[0])[1]
    finally:
        tracemalloc.stop()


FUND_SERIES = [
    f"northwind global opportunities fund series {i} accumulating shares"
    for i in range(20_000)
]


def test_tile_uses_four_bytes_per_gram():
    assert measure_tile_memory(FUND_SERIES[:10], FUND_SERIES) < 6 * sum(
        map(len, FUND_SERIES)
    )


def test_tile_deduplicates_names_across_both_sides():
    assert measure_tile_memory(FUND_SERIES, FUND_SERIES) < 1.4 * measure_tile_memory(
        FUND_SERIES[:10], FUND_SERIES
    )


def test_grams_do_not_collide_with_large_alphabet():
    rng = random.Random(10)
    alphabet = [
        chr(code) for start in (0x4E00, 0x20000) for code in range(start, start + 900)
    ]
    words = ["".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(3000)]
    norm_names = [" ".join(pair) for pair in itertools.pairwise(words)]
    rows = np.arange(len(norm_names))
    actual = gram_math.GramSets(pa.array(norm_names)).similarities(rows[:-1], rows[1:])
    assert list(actual) == [
        similarity(grams(left), grams(right))
        for left, right in itertools.pairwise(norm_names)
    ]


def test_wide_search_is_independent_of_join_strategy_and_query_batch(request, spark):
    index = index_names(
        make_df(
            spark,
            "id bigint, name string",
            list(enumerate(generate_similar_names(4, 240))),
        )
    )
    queries = make_df(
        spark,
        "request_id bigint, master_entity string",
        list(enumerate(generate_similar_names(5, 100))),
    )
    baseline = collect_sorted_rows(NameSearch.wide(index).with_candidates(queries))
    request.getfixturevalue("large_join")
    assert (
        collect_sorted_rows(
            NameSearch.wide(index).with_candidates(queries.filter("request_id < 30"))
        )
        == baseline[:30]
    )


@pytest.mark.parametrize("threshold", [0.4, 0.75])
def test_near_duplicates_match_brute_force(spark, any_join_size, threshold):
    names = list(enumerate(generate_similar_names(3, 400) + awkward.NAMES))
    deduplicated = sorted(
        {
            norm(name): (company_id, grams(name))
            for company_id, name in reversed(names)
        }.values()
    )
    pairs = [
        (a[0], b[0], similarity(a[1], b[1]))
        for a, b in itertools.combinations(deduplicated, 2)
    ]
    actual = find_near_duplicates(
        make_df(spark, "id bigint, name string", names), threshold
    )
    assert_rows_equal(
        collect_sorted_rows(actual, "id_a", "id_b", "similarity"),
        [pair for pair in pairs if pair[2] >= threshold],
    )


def test_near_duplicate_join_probes_fewer_shards_per_name_than_it_indexes(
    spark, monkeypatch
):
    row_counts, original_tiles = [], joining.tiles

    def spy_tiles(queries, corpus, *args, **kwargs):
        row_counts[:] = queries.count(), corpus.count()
        return original_tiles(queries, corpus, *args, **kwargs)

    names_df = make_df(
        spark,
        "id bigint, name string",
        list(enumerate(generate_similar_names(11, 300))),
    )
    expected = collect_sorted_rows(find_near_duplicates(names_df))
    monkeypatch.setattr(joining, "tiles", spy_tiles)
    monkeypatch.setattr(joining, "GRAMS_PER_SHARD", 50)
    assert collect_sorted_rows(find_near_duplicates(names_df)) == expected != []
    assert row_counts[0] < 0.8 * row_counts[1]


@pytest.mark.parametrize("data", ["sample_dir", "large_dir", "awkward_dir"])
def test_wide_search_has_no_false_negatives_or_false_positives(request, spark, data):
    data_dir = request.getfixturevalue(data)
    columns = ("request_id", "rank", "company_id", "candidate", "similarity")
    hits = collect_sorted_rows(search.name_search_approx(spark, data_dir), *columns)
    queries = dict(
        collect_sorted_rows(
            run_sql(data_dir, "SELECT request_id, master_entity FROM master_entities")
        )
    )
    for request_id, query_hits in itertools.groupby(hits, lambda hit: hit[0]):
        query_hits = list(query_hits)
        assert [hit[1] for hit in query_hits] == [1, 2, 3, 4, 5][: len(query_hits)]
        assert query_hits == sorted(query_hits, key=lambda hit: (-hit[4], hit[2]))
        assert all(
            hit[4] == similarity(grams(queries[request_id]), grams(hit[3])) >= 0.3
            for hit in query_hits
        )

    actual_pairs = {(hit[0], hit[2]) for hit in hits}
    exact_hits = collect_sorted_rows(
        run_sql(data_dir, search_sql.COMPLETE_WIDE_NAME_SEARCH), *columns
    )
    for min_similarity, min_recall in [(0.3, 0.85), (0.7, 0.99)]:
        expected_pairs = {
            (hit[0], hit[2]) for hit in exact_hits if hit[4] >= min_similarity
        }
        assert (
            len(expected_pairs & actual_pairs) >= min_recall * len(expected_pairs) > 0
        )
    assert_rows_equal(hits, exact_hits)


def test_connected_components_merges_long_chains_and_large_stars_across_tasks(
    spark, monkeypatch, hot_keys
):
    monkeypatch.setattr(components, "EDGES_PER_TASK", 300)
    groups = [list(range(1000)), list(range(-500, 0)), [7000, 7001]]
    edges = [
        *itertools.pairwise(groups[0]),
        *((-1, leaf) for leaf in groups[1]),
        (7001, 7000),
        (7001, 7000),
    ]
    labelled = collect_sorted_rows(
        connected_components(make_df(spark, "a bigint, b bigint", edges)),
        "component",
        "node",
    )
    actual = [
        [node for _, node in members]
        for _, members in itertools.groupby(labelled, lambda row: row[0])
    ]
    assert sorted(actual) == sorted(groups)


def test_connected_components_handles_more_edges_than_per_task_limit(spark):
    length = components.EDGES_PER_TASK // 2
    chains = spark.range(3 * length).selectExpr("id AS a", "id + 3 AS b")
    labelled = connected_components(chains).selectExpr("component", "node % 3 AS chain")
    sizes = collect_sorted_rows(labelled.groupBy("component", "chain").count())
    assert [size for _, _, size in sizes] == [length + 1] * 3 and len(
        {component for component, *_ in sizes}
    ) == 3


def test_clusters_are_independent_of_join_strategy(spark, large_join, awkward_dir):
    expected = run_sql(awkward_dir, search_sql.COMPANY_CLUSTERS)
    assert_tables_equal(search.company_clusters(spark, awkward_dir).toArrow(), expected)


def test_find_near_duplicates_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        find_near_duplicates(make_df(spark, "id bigint, name string", [(1, "a")]), 0)
