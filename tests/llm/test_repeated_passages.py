"""Test suffix arrays against naive sorting, and repeated passage removal against brute-force window counts."""

import random
import re
import tracemalloc
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from exposurelink.llm import queries, repeated_passages
from exposurelink.llm.corpus import read_table
from exposurelink.llm.repeated_passages import remove_repeated_passages
from exposurelink.llm.suffix_array import (
    shares_prefix_with_previous,
    build_suffix_array,
)
from tests.helpers import assert_rows_equal, collect_sorted_rows
from tests.llm.texts import EDGE_CASE_ROWS, documents, prose, add_conflicting_columns


def brute_force_passage_removal(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        hash(data[start : start + length])
        for data in texts
        for start in range(len(data) - length + 1)
    )
    for (doc_id, _), data in zip(rows, texts):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if counts[hash(data[start : start + length])] > 1:
                removal_mask[start : start + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        yield doc_id, spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def collect_removal_results(result_df):
    return [
        (row.doc_id, [tuple(span) for span in row.spans], bytes(row.kept))
        for row in result_df.collect()
    ]


@pytest.mark.parametrize("letters", [1, 2, 4, 256])
def test_suffix_array_and_shared_prefixes_match_naive_sort(letters):
    rng = random.Random(letters)
    for _ in range(60):
        pattern = bytes(rng.choices(range(letters), k=rng.randint(1, 300)))
        text = pattern * rng.randint(1, 4) + bytes(
            rng.choices(range(letters), k=rng.randint(0, 20))
        )
        data, length = np.frombuffer(text, np.uint8), rng.randint(1, 40)
        suffix_array = build_suffix_array(data)
        assert suffix_array.tolist() == sorted(
            range(len(text)), key=lambda start: text[start:]
        )
        windows = [text[start : start + length] for start in suffix_array]
        expected = [
            len(window) == length and window == previous
            for previous, window in zip([None, *windows], windows)
        ]
        assert (
            shares_prefix_with_previous(data, suffix_array, length).tolist() == expected
        )


def test_large_suffix_array_has_bounded_memory_per_input_byte():
    unique_text = prose("large", 100_000).encode()
    data = np.frombuffer(unique_text + b"\0" + unique_text[:100_000], np.uint8)
    tracemalloc.start()
    try:
        is_repeat = shares_prefix_with_previous(data, build_suffix_array(data), 400)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert is_repeat.sum() == 100_000 - 399
    assert peak_bytes < 75 * len(data)


def test_handles_edge_case_rows_and_passages_near_length_threshold(spark):
    at_threshold, below_threshold = (
        prose(seed, 200).encode("ascii", "ignore").decode()[:size]
        for seed, size in [(1, 400), (2, 399)]
    )
    rows = EDGE_CASE_ROWS + [
        (1, f"1{at_threshold}2{below_threshold}3"),
        (2, f"4{below_threshold}5{at_threshold}6"),
        (3, prose(3, 100) + " | " + prose(3, 100)),
        (4, "ab" * 201),
        (5, "cd" * 200 + "c"),
        (6, prose(4, 100)[:300]),
        (7, prose(4, 100)[300:600]),
        (8, prose(4, 100)),
    ]
    result_df = remove_repeated_passages(
        add_conflicting_columns(documents(spark, rows))
    )
    actual = collect_removal_results(result_df)
    assert_rows_equal(actual, list(brute_force_passage_removal(rows, 400)))
    assert (1, [(1, 401)], f"12{below_threshold}3".encode()) in actual
    assert result_df.columns.count("kept") == 1 and {"key", "row", "with.dot"} < set(
        result_df.columns
    )


def test_removal_with_word_count_threshold_matches_brute_force(spark):
    rng, length, min_words = random.Random(1), 20, 7
    fragments = ["a ", "b ", "ab", "é\n", " "]
    rows = [(doc_id, "".join(rng.choices(fragments, k=50))) for doc_id in range(60)]
    rows += [
        rows[0],
        *EDGE_CASE_ROWS[:5],
        (70, "x" * 30 + " c d e f g hi"),
        (71, "yxx c d e f g hij" + "k" * 30),
    ]
    texts = [(text or "").encode() for _, text in rows]

    def iter_passages(data):
        for start in range(len(data)):
            for end in range(start + 1, min(start + length, len(data)) + 1):
                passage = data[start:end]
                if len(passage) == length or (
                    passage == passage.strip() and len(passage.split()) >= min_words
                ):
                    yield passage, range(start, end)

    counts = Counter(passage for data in texts for passage, _ in iter_passages(data))
    expected = []
    for (doc_id, _), data in zip(rows, texts):
        removed_offsets = {
            offset
            for passage, offsets in iter_passages(data)
            if counts[passage] > 1
            for offset in offsets
        }
        expected.append(
            (
                doc_id,
                bytes(
                    byte
                    for offset, byte in enumerate(data)
                    if offset not in removed_offsets
                ),
            )
        )
    assert_rows_equal(
        collect_sorted_rows(
            remove_repeated_passages(documents(spark, rows), length, words=min_words),
            "doc_id",
            "kept",
        ),
        expected,
    )


def test_finds_all_repeats_with_skewed_anchors_and_multiple_suffix_arrays(
    spark, hot_keys, monkeypatch
):
    monkeypatch.setattr(repeated_passages, "VARIANTS_PER_ANCHOR", 5)
    monkeypatch.setattr(repeated_passages, "FEW_VARIANTS", 2)
    monkeypatch.setattr(repeated_passages, "BYTES_PER_ARRAY", 2000)
    rng = random.Random(0)
    shared_text = prose("common", 60)
    rows = [
        (i, prose(i, 12) + shared_text[: rng.randint(30, 70)] + prose(-i, 9))
        for i in range(120)
    ]
    rows += [
        (200 + offset, shared_text[:offset] + "#" + shared_text[offset:])
        for offset in range(0, 300, 7)
    ]
    rows += [(600 + i, "".join(rng.choices("ab", [30, 1], k=200))) for i in range(20)]
    rows += [(700 + i, prose("copy", 30)) for i in range(100)]
    assert_rows_equal(
        collect_removal_results(remove_repeated_passages(documents(spark, rows), 48)),
        list(brute_force_passage_removal(rows, 48)),
    )


def test_whole_characters_option_preserves_valid_utf8(spark):
    rows = [(1, "aé0123456789éb"), (2, "cĩ0123456789èd")]
    assert collect_sorted_rows(
        remove_repeated_passages(documents(spark, rows), 10, whole_characters=True),
        "kept",
    ) == [(b"ab",), (b"cd",)]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = collect_sorted_rows(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for (_, text), (doc_id, spans, retained_bytes) in zip(
            rows, brute_force_passage_removal(rows, 400)
        )
    ]
    assert (
        collect_sorted_rows(queries.repeated_passage_removal(spark, data_dir))
        == expected
    )
