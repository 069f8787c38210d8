"""Test SimHash fingerprints, similar pairs and near-duplicate groups against brute-force pairwise comparison."""

import itertools
import random

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from exposurelink.llm import queries, simhash
from exposurelink.llm.corpus import read_table
from exposurelink.llm.simhash import (
    find_similar_fingerprints,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.helpers import assert_rows_equal, make_df, collect_sorted_rows, settings
from tests.llm.texts import EDGE_CASE_ROWS, documents, prose, add_conflicting_columns

NEAR_DUPLICATES = [
    (doc_id, prose("family", 300) + " " + prose(doc_id, doc_id % 7))
    for doc_id in range(60)
]


def signed(bits):
    return bits - (bits >> 63 << 64)


def fingerprint(text):
    words = (text or "").encode().lower().split()
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 3]), 42)
        for start in range(len(words[:-2] or words[:1]))
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_simhash_groups(rows):
    """Yield each row's ID and fingerprint, the minimum ID in its group, and that group's fingerprints."""
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    groups = {bits: frozenset([bits]) for _, bits in fingerprints}
    for left, right in itertools.combinations(groups, 2):
        if (left ^ right).bit_count() <= 2:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    for doc_id, bits in fingerprints:
        member_ids = [
            other_id
            for other_id, other_bits in fingerprints
            if other_bits in groups[bits] and other_id is not None
        ]
        yield doc_id, bits, min(member_ids, default=None), groups[bits]


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_finds_exactly_the_pairs_within_hamming_distance(spark, hot_keys, distance):
    rng, fingerprints = random.Random(distance), set()
    for base_bits in (0, 2**64 - 1, rng.getrandbits(64)):
        bit_positions = [0, 1, 2, 3, 30, 62, 63]
        fingerprints |= {
            base_bits
            ^ sum(1 << bit for bit in rng.sample(bit_positions, rng.randint(0, 4)))
            for _ in range(40)
        }
    pairs = [
        sorted(map(signed, pair)) for pair in itertools.combinations(fingerprints, 2)
    ]
    expected = sorted(
        (a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance
    )
    fingerprints_df = make_df(
        spark, "fingerprint bigint", [(signed(bits),) for bits in fingerprints]
    )
    assert (
        collect_sorted_rows(find_similar_fingerprints(fingerprints_df, distance))
        == expected
    )


def test_groups_edge_case_rows_and_many_exact_duplicates(spark, hot_keys, monkeypatch):
    monkeypatch.setattr(simhash, "_SHINGLES_PER_STEP", 1000)
    rows = (
        EDGE_CASE_ROWS
        + NEAR_DUPLICATES
        + [(100 + i, "the same four words") for i in range(80)]
    )
    expected = [
        (doc_id, signed(bits), min_id)
        for doc_id, bits, min_id, _ in brute_force_simhash_groups(rows)
    ]
    assert_rows_equal(
        collect_sorted_rows(
            near_duplicate_groups(add_conflicting_columns(documents(spark, rows)))
        ),
        expected,
    )


def test_duplicates_with_null_ids_do_not_skew_partitions(spark):
    duplicates_df = documents(spark, [(None, "the same four words")] * 640).repartition(
        32
    )
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        partition_counts_df = (
            near_duplicate_groups(duplicates_df).groupBy(F.spark_partition_id()).count()
        )
        partition_sizes = [
            size for (size,) in collect_sorted_rows(partition_counts_df, "count")
        ]
    assert sum(partition_sizes) == 640
    assert max(partition_sizes) < 320


def test_deduplication_keeps_one_row_per_group(spark):
    corpus_df = add_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS + NEAR_DUPLICATES)
    )
    deduplicated_df = drop_near_duplicates(corpus_df)
    expected_by_group = {
        group: (min_id, "mine")
        for _, _, min_id, group in brute_force_simhash_groups(
            EDGE_CASE_ROWS + NEAR_DUPLICATES
        )
    }
    assert deduplicated_df.columns == corpus_df.columns
    assert_rows_equal(
        collect_sorted_rows(deduplicated_df, "doc_id", "key"),
        list(expected_by_group.values()),
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    rows = collect_sorted_rows(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, f"{bits:016x}", min_id)
        for doc_id, bits, min_id, _ in brute_force_simhash_groups(rows)
    ]
    assert collect_sorted_rows(queries.simhash_groups(spark, sample_dir)) == expected
